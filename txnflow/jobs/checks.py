"""Quality jobs: check suites, violation listings and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txnflow.jobs.common import RUN_NOW, UTC, raw_table, run_store, staged, stored_staging
from txnflow.operators.checks import enforce_gate
from txnflow.plans import quality
from txnflow.plans.balances import agg_account_balances
from txnflow.plans.dimensions import dim_accounts, dim_dates, dim_transaction_types
from txnflow.plans.facts import fct_balance_movements, fct_fraud_events

# Times at which the freshness of the raw table is judged.
FRESHNESS_TIMES = [
    dt.datetime(2025, 4, 2, 0, 0, tzinfo=UTC),
    dt.datetime(2025, 4, 2, 12, 0, tzinfo=UTC),
    dt.datetime(2025, 4, 3, 12, 0, tzinfo=UTC),
]


def raw_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_source_checks(raw_table(spark, data_dir))


def raw_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_freshness(raw_table(spark, data_dir), FRESHNESS_TIMES)


def null_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_value_violations(raw_table(spark, data_dir))


def accepted_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_type_violations(staged(spark, data_dir))


def negative_amount_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_amount_violations(staged(spark, data_dir))


def flag_consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_consistency_violations(staged(spark, data_dir))


def balance_delta_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_delta_violations(staged(spark, data_dir))


def staging_quality_gate(spark: SparkSession, data_dir: str, stop_on_error: bool = False) -> DataFrame:
    """Check the staged batch before it is merged and keep the report.

    The report is written next to the batch. With `stop_on_error` a failing
    error-level check raises before any trusted-layer write; the report job
    itself returns the report either way.
    """
    store = run_store(spark, "gate")
    batch = stored_staging(spark, data_dir, store)
    report = store.write(quality.staging_checks(batch, severity="error"), "gate_report")
    if stop_on_error:
        enforce_gate(report.collect())
    return report


def trusted_checks_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trusted tables over all raw rows, write them, and check them."""
    store = run_store(spark, "trusted-checks")
    stg = stored_staging(spark, data_dir, store)
    dates = store.write(dim_dates(spark), "dim_dates")
    accounts = store.write(dim_accounts(stg, RUN_NOW), "dim_accounts")
    types = store.write(dim_transaction_types(stg, RUN_NOW), "dim_transaction_types")
    events = store.write(fct_fraud_events(stg, RUN_NOW), "fct_fraud_events")
    movements = store.write(fct_balance_movements(stg, RUN_NOW), "fct_balance_movements")
    balances = store.write(agg_account_balances(movements, RUN_NOW), "agg_account_balances")
    return quality.trusted_checks(dates, accounts, types, events, movements, balances)
