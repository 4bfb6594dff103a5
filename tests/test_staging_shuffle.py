"""What staging moves between tasks to find each transaction's latest delivery."""

from __future__ import annotations

import datetime as dt

from txnflow.plans.staging import stage_transactions
from txnflow.schemas import RAW_SCHEMA

NOW = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _delivery(step, amount, fraud, stamp, opening=100.0):
    """A transaction made up for these tests."""
    return (step, "TRANSFER", amount, "C1", opening, opening - amount, "C2", 0.0, amount, fraud, 0, stamp.date(), stamp)


def _source(spark, rows, folder):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(folder)
    return folder


def test_staging_shuffles_short_keys_and_no_derived_columns(spark):
    later = NOW + dt.timedelta(days=1)
    raw = spark.createDataFrame([_delivery(1, 5.0, 0, NOW), _delivery(1, 5.0, 0, later, opening=90.0)], RAW_SCHEMA)
    staged = stage_transactions(raw, later)
    row = staged.first()
    assert (float(row["orig_balance_before"]), float(row["orig_balance_delta"]), float(row["dest_balance_delta"])) == (90.0, 5.0, 5.0)
    assert len(row["transaction_id"]) == 32
    plan = staged._jdf.queryExecution().optimizedPlan()
    window = next(line for line in plan.toString().splitlines() if "Window [" in line or "Window(" in line)
    below = plan.toString().split(window)[1]
    assert "unhex" in below and "orig_balance_delta" not in below
