"""Which rows are compared to find redelivered transactions. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from txnflow.plans.analytics import redelivered_transaction_changes
from txnflow.schemas import RAW_SCHEMA

NOW = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_only_redelivered_transactions_are_compared(spark):
    def delivery(orig, stamp, fraud=0):
        return (1, "TRANSFER", 5.0, orig, 100.0, 95.0, "C9", 0.0, 5.0, fraud, 0, stamp.date(), stamp)

    later = NOW + dt.timedelta(days=1)
    rows = [delivery("C1", NOW), delivery("C1", later, 1), delivery("C2", NOW), delivery("C2", NOW, 1), delivery("C3", later), delivery("C4", NOW), delivery("C4", later)]
    changes = redelivered_transaction_changes(spark.createDataFrame(rows, RAW_SCHEMA))
    found = sorted((r["deliveries"], r["loads"], r["versions"], r["fraud_changed"]) for r in changes.collect())
    assert found == [(2, 2, 1, False), (2, 2, 2, True)]
    # The wide versions of all other transactions are left out before they are grouped.
    assert "LeftSemi" in changes._jdf.queryExecution().optimizedPlan().toString().split("Expand", 1)[1]
