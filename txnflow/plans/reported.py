"""Figures per day that depend on what came before: fraud as it was known at each load, and money held in accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.columns import ACCOUNT_ROLES, account_role, event_date, is_true
from txnflow.operators.dedup import latest_per_key
from txnflow.plans.staging import standardize


def fraud_figures_as_reported(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Fraud figures of every event day as they stood after each load date.

    A delivery can only change a transaction's label: step and amount belong to
    its key. So each load adds its new transactions and the labels it changed,
    and these changes are summed over the load dates. No load date's staging is
    built anew. Deliveries are compared by all columns, as staging does, since a
    load can carry an older stamp than the one before it.
    """
    rows = standardize(raw.where("step IS NOT NULL"), now)
    order = ["_raw_ingestion_timestamp", *[c for c in rows.columns if c not in ("transaction_id", "_raw_ingestion_timestamp")]]
    delivered = latest_per_key(rows, ["transaction_id", "_ingestion_date"], order)
    loads = Window.partitionBy("transaction_id").orderBy("_ingestion_date")
    labels = delivered.select("transaction_id", "_ingestion_date", "time_step", "transaction_amount",
                              is_true(F.max(F.struct(*order)).over(loads)["is_fraud"]).cast("int").alias("fraud"))
    earlier = F.lag("fraud").over(loads)
    changes = labels.select(
        F.col("_ingestion_date").alias("report_date"), event_date("time_step").alias("event_day"), "transaction_amount",
        earlier.isNull().cast("int").alias("added"), (F.col("fraud") - F.coalesce(earlier, F.lit(0))).alias("relabelled"))
    by_load = changes.groupBy("event_day", "report_date").agg(
        F.sum("added").alias("added"), F.sum("relabelled").alias("relabelled"),
        F.coalesce(F.sum(F.col("transaction_amount") * F.col("relabelled")), F.lit(0)).alias("value"))
    # From here on there is one row per event day and load date at most.
    day = Window.partitionBy("event_day").orderBy("report_date")
    dates = raw.select(F.col("_ingestion_date").alias("report_date")).distinct()
    until = F.coalesce(F.date_sub(F.lead("report_date").over(day), 1), F.col("latest"))
    figures = by_load.withColumn("latest", dates.agg(F.max("report_date")).scalar()).select(
        "event_day", F.sum("added").over(day).alias("transactions"), F.sum("relabelled").over(day).alias("fraud_transactions"),
        F.sum("value").over(day).cast("decimal(28,2)").alias("fraud_value"), F.sequence("report_date", until).alias("valid"))
    return figures.withColumn("report_date", F.explode("valid")).join(dates, "report_date").select(
        "report_date", "event_day", "transactions", "fraud_transactions", "fraud_value")


def customer_funds_by_day(stg: DataFrame) -> DataFrame:
    """Money held at the end of each day per account role, idle accounts at their last known balance.

    An account adds to a day only what its closing balance changed since its
    previous active day, so idle accounts need no row for the days in between.
    """
    sides = F.array(F.struct(F.col("account_origin").alias("account_id"), F.col("orig_balance_after").alias("balance"), F.lit(0).alias("side")),
                    F.struct(F.col("account_destination").alias("account_id"), F.col("dest_balance_after").alias("balance"), F.lit(1).alias("side")))
    entries = stg.where("time_step IS NOT NULL").select(
        event_date("time_step").alias("event_day"), "time_step", "transaction_id", F.inline(sides)).where("account_id IS NOT NULL AND balance IS NOT NULL")
    closing = latest_per_key(entries, ["account_id", "event_day"], ["time_step", "transaction_id", "side"])
    before = F.lag("balance").over(Window.partitionBy("account_id").orderBy("event_day"))
    changes = closing.select("event_day", account_role("account_id").alias("role"), before.isNull().alias("is_new"),
                             (F.col("balance") - F.coalesce(before, F.lit(0).cast("decimal(18,2)"))).alias("change"))

    def of_role(role: str):
        ours = F.col("role") == role
        return F.struct(F.lit(role).alias("account_role"), F.count_if(ours & F.col("is_new")).alias("added"), F.count_if(ours).alias("active_accounts"),
                        F.coalesce(F.sum(F.when(ours, F.col("change"))), F.lit(0)).alias("change"))

    daily = changes.groupBy("event_day").agg(F.array(*[of_role(r) for r in ACCOUNT_ROLES]).alias("roles")).select("event_day", F.inline("roles"))
    so_far = Window.partitionBy("account_role").orderBy("event_day")
    return daily.select("event_day", "account_role", F.sum("added").over(so_far).alias("accounts"), "active_accounts",
                        F.sum("change").over(so_far).cast("decimal(28,2)").alias("total_balance")).where("accounts > 0")
