"""Staging: keyed, typed and deduplicated transactions from the raw table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.columns import flag, money, surrogate_key
from txnflow.operators.dedup import latest_per_key
from txnflow.schemas import STG_COLUMNS


def transaction_id(step="step", type_="type", amount="amount", orig="nameorig", dest="namedest") -> Column:
    """Key of a delivered transaction: step, type, amount (as money text), origin, destination."""
    return surrogate_key(F.col(step), F.col(type_), money(amount), F.col(orig), F.col(dest))


def balance_change(more: Column | str, less: Column | str) -> Column:
    """`more` minus `less` as money; NULL when out of range."""
    more, less = (F.col(c) if isinstance(c, str) else c for c in (more, less))
    return (more - less).try_cast("decimal(18,2)")


def standardize(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Rename, type and key raw rows; one output row per raw row."""
    before_o, after_o = money("oldbalanceorg"), money("newbalanceorig")
    before_d, after_d = money("oldbalancedest"), money("newbalancedest")
    extra = [c for c in raw.columns if c not in _RAW_INPUTS]
    return raw.select(
        transaction_id().alias("transaction_id"),
        F.col("nameorig").alias("account_origin"),
        F.col("namedest").alias("account_destination"),
        F.col("step").alias("time_step"),
        F.col("type").alias("transaction_type"),
        money("amount").alias("transaction_amount"),
        before_o.alias("orig_balance_before"),
        after_o.alias("orig_balance_after"),
        balance_change(before_o, after_o).alias("orig_balance_delta"),
        before_d.alias("dest_balance_before"),
        after_d.alias("dest_balance_after"),
        balance_change(after_d, before_d).alias("dest_balance_delta"),
        flag("isfraud").alias("is_fraud"),
        flag("isflaggedfraud").alias("is_flagged_fraud"),
        F.col("_ingestion_date"),
        F.col("_raw_ingestion_timestamp"),
        F.lit(now).cast("timestamp").alias("_kitchen_ingestion_timestamp"),
        *extra,
    )


_RAW_INPUTS = {
    "step", "type", "amount", "nameorig", "oldbalanceorg", "newbalanceorig", "namedest",
    "oldbalancedest", "newbalancedest", "isfraud", "isflaggedfraud", "_ingestion_date",
    "_raw_ingestion_timestamp",
}


def dedup_latest_delivery(staged: DataFrame) -> DataFrame:
    """One row per transaction_id: latest raw stamp first, ties to the greatest remaining columns.

    A redelivered or hot key is reduced before the shuffle. What is shuffled is
    the key's 16 bytes, not its hex text, and no balance changes: they follow
    from the balances, which stand before them in the order of ties.
    """
    slim = staged.withColumn("transaction_id", F.unhex("transaction_id")).drop("orig_balance_delta", "dest_balance_delta")
    rest = [c for c in slim.columns if c not in ("transaction_id", "_raw_ingestion_timestamp")]
    latest = latest_per_key(slim, ["transaction_id"], ["_raw_ingestion_timestamp", *rest])
    return latest.withColumns({
        "transaction_id": F.lower(F.hex("transaction_id")),
        "orig_balance_delta": balance_change("orig_balance_before", "orig_balance_after"),
        "dest_balance_delta": balance_change("dest_balance_after", "dest_balance_before"),
    }).select(*staged.columns)


def stage_transactions(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Staging table from raw rows: keyed, renamed, money as decimal, latest delivery wins."""
    staged = dedup_latest_delivery(standardize(raw, now))
    extra = [c for c in staged.columns if c not in STG_COLUMNS]
    return staged.select(*STG_COLUMNS, *extra)
