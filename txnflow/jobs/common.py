"""Shared inputs of the jobs: run clocks and the staged transaction table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txnflow.plans.staging import stage_transactions
from txnflow.session import new_run_dir, use_utc
from txnflow.sources.tables import TableStore, read_table

UTC = dt.timezone.utc
# Clock of a full rebuild: the morning after the last loaded day.
RUN_NOW = dt.datetime(2025, 4, 2, tzinfo=UTC)
# Two-run incremental workload: the first run sees loads up to this date.
FIRST_RUN_LAST_LOAD = dt.date(2025, 3, 15)
FIRST_RUN_NOW = dt.datetime(2025, 3, 16, tzinfo=UTC)
SECOND_RUN_NOW = RUN_NOW
# Transactions up to this step train models; later ones test them (three weeks of hours).
TRAIN_LAST_STEP = 504


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "raw_transactions")


def staged(spark: SparkSession, data_dir: str, now: dt.datetime = RUN_NOW) -> DataFrame:
    """Staging over every raw row, as a lazy plan."""
    return stage_transactions(raw_table(spark, data_dir), now)


def run_store(spark: SparkSession, label: str) -> TableStore:
    """A table store in a fresh folder under the shared work folder."""
    return TableStore(spark, new_run_dir(spark, label))


def stored_staging(spark: SparkSession, data_dir: str, store: TableStore, now: dt.datetime = RUN_NOW) -> DataFrame:
    """Build staging once and write it, so later steps read the written table."""
    return store.write(staged(spark, data_dir, now), "stg_transactions")
