"""Jobs over the landing zone's listing and line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.jobs.common import run_store
from txnflow.session import use_utc
from txnflow.sources import landing
from txnflow.sources.ingest import dataset_prefix
from txnflow.sources.tables import read_table

DATASET = "momo"


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files waiting under the dataset prefix, in the order they will be consumed."""
    use_utc(spark)
    return landing.waiting_files(read_table(spark, data_dir, "landing_objects"), dataset_prefix(DATASET))


def batch_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against delivered data lines for every file in the landing zone."""
    return landing.reconcile_batches(read_table(spark, data_dir, "landing_lines"))


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines of the dataset's waiting files with a reason, kept in the error location."""
    lines = read_table(spark, data_dir, "landing_lines").where(
        F.col("file_path").startswith(dataset_prefix(DATASET)))
    bad = landing.bad_lines(landing.parse_lines(lines))
    store = run_store(spark, "quarantine")
    return store.write(bad, f"landing/error/{DATASET}")
