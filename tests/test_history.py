"""Type 2 history: insert, change, no change, delete and return; as-of and point-in-time reads.

The extracts below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from txnflow.plans.history import snapshot_accounts, snapshot_transaction_types

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2025, 3, day, hour, tzinfo=UTC)


ACC_SCHEMA = ("account_id string, account_role string, first_seen_date_key int, last_seen_date_key int, "
              "is_active boolean, _inserted_date date, _created_timestamp timestamp, _updated_timestamp timestamp")


def acc(aid, last, updated):
    return (aid, "customer", 20250301, last, True, dt.date(2025, 3, 1), ts(1), updated)


def run_accounts(spark, extracts):
    history = None
    for now, rows in extracts:
        history = snapshot_accounts(history, spark.createDataFrame(rows, ACC_SCHEMA), now).cache()
    return history


def test_account_versions(spark):
    extracts = [
        (ts(3), [acc("C1", 20250302, ts(2)), acc("C2", 20250302, ts(2))]),
        # C1 updated; C2 unchanged; C3 new with a NULL stamp (present, opens nothing)
        (ts(6), [acc("C1", 20250305, ts(5)), acc("C2", 20250302, ts(2)), acc("C3", 20250305, None)]),
        # C2 missing: closed at the run time
        (ts(9), [acc("C1", 20250305, ts(5))]),
        # C2 returns with a later stamp: new version from that stamp; a repeated row counts once
        (ts(12), [acc("C1", 20250305, ts(5)), acc("C2", 20250311, ts(11)), acc("C2", 20250311, ts(11))]),
    ]
    h = run_accounts(spark, extracts)
    rows = sorted((r["account_id"], r["valid_from"], r["valid_to"]) for r in h.collect())

    def n(day, hour=0):
        return dt.datetime(2025, 3, day, hour)  # naive UTC, as collected

    assert rows == [
        ("C1", n(2), n(5)), ("C1", n(5), None),
        ("C2", n(2), n(9)), ("C2", n(11), None),
    ]
    assert h.where("valid_to IS NULL").groupBy("account_id").count().where("count > 1").count() == 0
    assert h.select("scd_id").distinct().count() == h.count()


TYPE_SCHEMA = "transaction_type_id string, transaction_type_description string, is_cash_related boolean, is_active boolean"


def test_type_versions_open_only_on_change(spark):
    runs = [
        (ts(3), [("a", "Direct debit", False, True), ("b", "Merchant payment", False, True)]),
        (ts(6), [("a", "Direct debit", False, True), ("b", None, False, True)]),          # b changes to NULL
        (ts(9), [("a", "Direct debit", False, False), ("b", None, False, True)]),          # a inactive; b same
        (ts(12), [("b", None, False, True)]),                                             # a missing
        (ts(15), [("a", "Direct debit", False, False), ("b", "Merchant payment ", False, True)]),  # back; blank
    ]
    history = None
    for now, rows in runs:
        history = snapshot_transaction_types(history, spark.createDataFrame(rows, TYPE_SCHEMA), now).cache()
    got = sorted((r["transaction_type_id"], r["valid_from"].day, r["valid_to"].day if r["valid_to"] else None)
                 for r in history.collect())
    assert got == [("a", 3, 9), ("a", 9, 12), ("a", 15, None), ("b", 3, 6), ("b", 6, 15), ("b", 15, None)]
    assert history.where(F.col("updated_at") != F.col("valid_from")).count() == 0
