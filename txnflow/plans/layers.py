"""What each load date brought, and where its rows went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.plans.facts import is_clean, is_suspicious


def no_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def calendar_daily_facts(calendar: DataFrame, movements: DataFrame, fraud_events: DataFrame) -> DataFrame:
    """The calendar with the rows and value of both facts per day, 0 on days without any."""
    out = calendar
    for facts, rows, value in ((movements, "movements", "movement_value"), (fraud_events, "fraud_events", "fraud_event_value")):
        daily = facts.groupBy("date_key").agg(F.count(F.lit(1)).alias(rows), F.sum("transaction_amount").cast("decimal(28,2)").alias(value))
        out = out.join(daily, "date_key", "left").withColumns(
            {rows: F.coalesce(rows, F.lit(0).cast("long")), value: F.coalesce(value, no_money())})
    return out


def layer_row_reconciliation(raw: DataFrame, stg: DataFrame) -> DataFrame:
    """Per load date: raw rows, staged rows, and the staged rows in the fraud fact, the movement fact or neither.

    Each fact holds exactly the staged rows that qualify for it, so their flags
    tell where a row went, without a join. A row is in neither when one flag is
    NULL and the other is not true.
    """
    neither = ~(is_suspicious() | F.coalesce(is_clean(), F.lit(False)))
    staged = stg.groupBy(F.col("_ingestion_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(is_suspicious()).alias("fraud_event_rows"),
        F.count_if(is_clean()).alias("movement_rows"),
        F.count_if(neither).alias("unrouted_rows"),
        F.sum(F.when(neither, F.col("transaction_amount"))).cast("decimal(28,2)").alias("unrouted_value"))
    loads = raw.groupBy(F.col("_ingestion_date").alias("load_date")).agg(F.count(F.lit(1)).alias("raw_rows"))
    counts = ["fraud_event_rows", "movement_rows", "unrouted_rows"]
    staged_rows = F.coalesce("staged_rows", F.lit(0).cast("long"))
    return loads.join(staged, "load_date", "left").select(
        "load_date", "raw_rows", staged_rows.alias("staged_rows"), (F.col("raw_rows") - staged_rows).alias("superseded_rows"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("unrouted_value", no_money()).alias("unrouted_value"))
