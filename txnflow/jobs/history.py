"""History jobs over the dimension extracts, and point-in-time lookups against them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txnflow.functions.columns import event_ts
from txnflow.jobs.common import RUN_NOW, UTC, run_store, staged
from txnflow.operators.history import as_of, point_in_time
from txnflow.plans import history
from txnflow.plans.facts import fct_fraud_events
from txnflow.schemas import DIM_ACCOUNT_COLUMNS
from txnflow.session import use_utc
from txnflow.sources.tables import TableStore, read_table

# Moment at which the account dimension is reconstructed.
AS_OF = dt.datetime(2025, 3, 20, tzinfo=UTC)
# Later date at which stored activity flags are re-evaluated.
ACTIVITY_NOW = dt.datetime(2026, 3, 15, tzinfo=UTC)


def _account_history(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    use_utc(spark)
    extracts = read_table(spark, data_dir, "account_extracts")
    return history.replay_extracts(extracts, store, "snp_dim_accounts", history.snapshot_accounts)


def snapshot_accounts_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _account_history(spark, data_dir, run_store(spark, "snp-accounts"))


def snapshot_transaction_types_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    extracts = read_table(spark, data_dir, "type_extracts")
    store = run_store(spark, "snp-types")
    return history.replay_extracts(extracts, store, "snp_dim_transaction_types", history.snapshot_transaction_types)


def accounts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _account_history(spark, data_dir, run_store(spark, "accounts-as-of"))
    return as_of(hist, ["account_id"], DIM_ACCOUNT_COLUMNS, AS_OF)


def point_in_time_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    store = run_store(spark, "point-in-time")
    hist = _account_history(spark, data_dir, store)
    events = fct_fraud_events(staged(spark, data_dir), RUN_NOW).select(
        "transaction_id", "origin_account_id", event_ts("time_step").alias("event_ts"))
    out = point_in_time(events, "origin_account_id", "event_ts", hist, "account_id",
                        ["account_role", "last_seen_date_key", "is_active"])
    return out.select("transaction_id", "origin_account_id", "event_ts", "version_valid_from",
                      "account_role", "last_seen_date_key", "is_active")


def account_activity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return history.account_activity_status(read_table(spark, data_dir, "account_extracts"), ACTIVITY_NOW)
