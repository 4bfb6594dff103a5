"""Staging, star schema and balances against their SQL statements, on clean and odd data."""

from __future__ import annotations

import pytest

CORE = [
    "stage_transactions",
    "fraud_loss_by_type",
    "build_dim_accounts",
    "build_dim_transaction_types",
    "build_fct_fraud_events",
    "build_fct_balance_movements",
    "build_agg_account_balances",
]


def test_golden_keys(spark):
    """Key of a known delivered row, and its movement key with the other part order."""
    import datetime as dt

    from txnflow.plans.facts import event_key
    from txnflow.plans.staging import stage_transactions
    from txnflow.schemas import RAW_SCHEMA

    row = (1, "PAYMENT", 100.0, "C1", 1000.0, 900.0, "M1", 0.0, 0.0, 0, 0,
           dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc))
    raw = spark.createDataFrame([row, row], RAW_SCHEMA)
    stg = stage_transactions(raw, dt.datetime(2024, 1, 1, 10, 10, tzinfo=dt.timezone.utc))
    got = stg.select("transaction_id", event_key().alias("movement_id")).collect()
    assert len(got) == 1
    assert got[0]["transaction_id"] == "f6adcbec5cfdd2451f3b35a798f14d26"
    assert got[0]["movement_id"] == "15aab1782135919dd61d2a46f6bc052d"
