"""Figures that depend on earlier loads, days and payments, worked out by hand. All rows here are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from txnflow.jobs.common import RUN_NOW
from txnflow.plans.reported import customer_funds_by_day, fraud_figures_as_reported
from txnflow.plans.staging import stage_transactions
from txnflow.schemas import RAW_SCHEMA


def raw_rows(spark, rows):
    """(load day of April, hour it was stamped, step, amount, origin, destination, balances after, fraud) as raw rows."""
    fields = RAW_SCHEMA.fieldNames()
    out = []
    for day, hour, step, amount, orig, dest, after_orig, after_dest, fraud in rows:
        values = {"step": step, "type": "TRANSFER", "amount": amount, "nameorig": orig, "newbalanceorig": after_orig, "namedest": dest,
                  "newbalancedest": after_dest, "oldbalanceorg": 0.0, "oldbalancedest": 0.0, "isfraud": fraud, "isflaggedfraud": 0,
                  "_ingestion_date": dt.date(2025, 4, day), "_raw_ingestion_timestamp": dt.datetime(2025, 4, day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)}
        out.append(tuple(values[f] for f in fields))
    return spark.createDataFrame(out, RAW_SCHEMA)


def test_fraud_figures_follow_late_and_corrected_labels(spark):
    raw = raw_rows(spark, [
        (1, 0, 1, 10.0, "C1", "C2", 0.0, 0.0, 1),
        (1, 0, 2, 20.0, "C1", "C2", 0.0, 0.0, 0),
        (3, 0, 1, 10.0, "C1", "C2", 0.0, 0.0, 0),      # the label is withdrawn
        (3, 0, 30, 5.0, "C1", "C2", 0.0, 0.0, None),   # a second day, label unknown
        (6, 0, 2, 20.0, "C1", "C2", 0.0, 0.0, 1),      # the label comes late
        (6, -144, 1, 10.0, "C1", "C2", 0.0, 0.0, 1),   # stamped before the withdrawal: changes nothing
        (7, 0, None, 1.0, "C1", "C2", 0.0, 0.0, 1),    # without a step: only its load date counts
    ])
    got = {(r["report_date"].day, r["event_day"].day): tuple(r)[2:] for r in fraud_figures_as_reported(raw, RUN_NOW).collect()}
    none, ten, twenty = Decimal(0), Decimal(10), Decimal(20)
    assert got == {(1, 1): (2, 1, ten), (3, 1): (2, 0, none), (3, 2): (1, 0, none), (6, 1): (2, 1, twenty), (6, 2): (1, 0, none),
                   (7, 1): (2, 1, twenty), (7, 2): (1, 0, none)}


def test_idle_accounts_keep_their_last_balance(spark):
    stg = stage_transactions(raw_rows(spark, [
        (1, 0, 1, 1.0, "C1", "C2", 100.0, 50.0, 0),
        (1, 0, 5, 1.0, "C1", "C1", 70.0, 80.0, 1),      # to itself: the receiving side is the later entry
        (1, 0, 30, 1.0, "C2", "M1", 20.0, None, 0),     # no balance of M1 is known yet
        (1, 0, 80, 1.0, None, "M1", 9.0, 7.0, 0),
    ]), RUN_NOW)
    got = {(r["event_day"].day, r["account_role"]): tuple(r)[2:] for r in customer_funds_by_day(stg).collect()}
    assert got == {(1, "customer"): (2, 2, Decimal(130)), (2, "customer"): (2, 1, Decimal(100)),
                   (4, "customer"): (2, 0, Decimal(100)), (4, "merchant"): (1, 1, Decimal(7))}
