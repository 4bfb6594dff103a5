"""Fraud and activity analyses over staging, the facts and the raw table.

Each function takes DataFrames and returns a DataFrame; none collects rows to
the driver. Aggregations run with map-side partial aggregation, so hot keys
(a merchant receiving a tenth of all payments, a busy day) are reduced before
any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.columns import EVENT_EPOCH, event_date, event_ts, is_true, type_code
from txnflow.operators.merge import written_once
from txnflow.operators.windows import top_k_per_group

def _zero_money():
    return F.lit(0).cast("decimal(28,2)")


def _fraud_rate(num: str = "fraud_transactions", den: str = "transactions"):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def fraud_loss_by_type(fraud_events: DataFrame) -> DataFrame:
    """Count and value of confirmed fraud per transaction type code (flagged-only rows excluded)."""
    return (
        fraud_events.where(is_true("is_fraud"))
        .groupBy("transaction_type_code")
        .agg(F.count(F.lit(1)).alias("fraud_count"), F.sum("transaction_amount").alias("fraud_value"))
    )


def flag_precision_recall(stg: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of the live flag per code and over all rows.

    One `rollup` pass: the grand-total row is told apart from a NULL code by `grouping`.
    """
    rows = stg.where(F.col("is_fraud").isNotNull() & F.col("is_flagged_fraud").isNotNull()).select(
        type_code("transaction_type").alias("code"), "is_fraud", "is_flagged_fraud"
    )
    fraud, flagged = F.col("is_fraud"), F.col("is_flagged_fraud")
    agg = rows.rollup("code").agg(
        F.grouping("code").alias("_total"),
        F.count_if(fraud & flagged).alias("tp"),
        F.count_if(fraud & ~flagged).alias("fn"),
        F.count_if(~fraud & flagged).alias("fp"),
        F.count_if(~fraud & ~flagged).alias("tn"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("code")).alias("code"),
        "tp", "fn", "fp", "tn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def fraud_by_window(stg: DataFrame, duration: str, slide: str | None = None,
                    epoch: dt.datetime = EVENT_EPOCH) -> DataFrame:
    """Transactions, confirmed fraud and fraud rate per event-time window (tumbling or sliding).

    Transactions are counted per hour first, so overlapping windows share out
    hours and not every single transaction.
    """
    hours = (
        stg.where(F.col("time_step").isNotNull())
        .groupBy("time_step")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_true("is_fraud")).alias("fraud"))
        .select(event_ts("time_step", epoch).alias("event_ts"), "n", "fraud")
    )
    win = F.window("event_ts", duration, slide) if slide else F.window("event_ts", duration)
    return (
        hours.groupBy(win.alias("w"))
        .agg(F.sum("n").alias("transactions"), F.sum("fraud").alias("fraud_transactions"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "transactions",
            "fraud_transactions",
            _fraud_rate().alias("fraud_rate"),
        )
    )


def account_fraud_exposure(fraud_events: DataFrame, k: int = 20) -> DataFrame:
    """Top k accounts per role by value of confirmed fraud sent or received."""
    legs = F.array(
        F.struct(F.lit("origin").alias("role"), F.col("origin_account_id").alias("account_id"),
                 F.col("transaction_amount").alias("amount")),
        F.struct(F.lit("destination").alias("role"), F.col("destination_account_id").alias("account_id"),
                 F.col("transaction_amount").alias("amount")),
    )
    per_account = (
        fraud_events.where(is_true("is_fraud"))
        .select(F.inline(legs))
        .where(F.col("account_id").isNotNull())
        .groupBy("role", "account_id")
        .agg(F.count(F.lit(1)).alias("fraud_count"),
             F.coalesce(F.sum("amount"), _zero_money()).alias("fraud_value"))
    )
    ranked = top_k_per_group(per_account, ["role"], [F.desc("fraud_value"), F.asc("account_id")], k)
    return ranked.select("role", "rank", "account_id", "fraud_count", "fraud_value")


def fraud_summary_rollup(stg: DataFrame, epoch: dt.datetime = EVENT_EPOCH) -> DataFrame:
    """Transactions, value and fraud by event day and type, with day subtotals and a grand total."""
    rows = stg.select(
        event_date("time_step", epoch).alias("event_date"),
        type_code("transaction_type").alias("code"),
        "transaction_amount",
        is_true("is_fraud").alias("fraud"),
    )
    agg = rows.rollup("event_date", "code").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").alias("total_value"),
        F.count_if("fraud").alias("fraud_transactions"),
        F.coalesce(F.sum(F.when(F.col("fraud"), F.col("transaction_amount"))), _zero_money()).alias("fraud_value"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select(
        level.cast("int").alias("level"), "event_date", "code", "transactions",
        F.col("total_value").cast("decimal(28,2)").alias("total_value"), "fraud_transactions",
        F.col("fraud_value").cast("decimal(28,2)").alias("fraud_value"), _fraud_rate().alias("fraud_rate"),
    )


def hourly_activity_profile(stg: DataFrame) -> DataFrame:
    """Transactions, value and fraud per hour of day and transaction code."""
    return (
        stg.where(F.col("time_step").isNotNull())
        .select(
            F.pmod(F.col("time_step") - 1, F.lit(24)).cast("int").alias("hour_of_day"),
            type_code("transaction_type").alias("code"),
            "transaction_amount",
            "is_fraud",
        )
        .groupBy("hour_of_day", "code")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("transaction_amount").alias("total_value"),
            F.count_if(is_true("is_fraud")).alias("fraud_transactions"),
        )
    )


def top_merchants_by_receipts(stg: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants receiving the most payment value; a global top-k (partial per partition)."""
    per_merchant = (
        stg.where((type_code("transaction_type") == "PAYMENT") & F.col("account_destination").startswith("M"))
        .groupBy(F.col("account_destination").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("payments"),
             F.coalesce(F.sum("transaction_amount"), _zero_money()).alias("received"))
    )
    top = per_merchant.orderBy(F.desc("received"), F.asc("account_id")).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("received"), F.asc("account_id")))
    return top.select(rank.alias("rank"), "account_id", "payments", "received")


def _day_legs(stg: DataFrame, epoch: dt.datetime) -> DataFrame:
    legs = F.array(
        F.struct(F.col("account_origin").alias("account_id"), F.lit(True).alias("sender")),
        F.struct(F.col("account_destination").alias("account_id"), F.lit(False).alias("sender")),
    )
    return (
        stg.where(F.col("time_step").isNotNull())
        .select(event_date("time_step", epoch).alias("event_date"), F.inline(legs))
        .where(F.col("account_id").isNotNull())
    )


def daily_active_accounts(stg: DataFrame, epoch: dt.datetime = EVENT_EPOCH) -> DataFrame:
    """Distinct accounts active per event day, in either role, plus senders and receivers.

    Two aggregations instead of three COUNT DISTINCTs: first one row per
    (day, account) with its roles, then counts per day.
    """
    per_account = _day_legs(stg, epoch).groupBy("event_date", "account_id").agg(
        F.max(F.col("sender").cast("int")).alias("s"), F.max((~F.col("sender")).cast("int")).alias("r")
    )
    return per_account.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.count_if(F.col("s") == 1).alias("senders"),
        F.count_if(F.col("r") == 1).alias("receivers"),
    )


def approx_distinct_accounts_daily(stg: DataFrame, rsd: float = 0.01, epoch: dt.datetime = EVENT_EPOCH) -> DataFrame:
    """HyperLogLog++ estimate of distinct active accounts per event day (relative std. error `rsd`)."""
    return (
        _day_legs(stg, epoch)
        .groupBy("event_date")
        .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_active_accounts"))
    )


def approx_amount_quantiles_by_type(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amount per code from mergeable quantile summaries.

    Rank error is at most n / accuracy, and every estimate is one of the amounts.
    """
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9, 0.99], accuracy)
    return (
        stg.where(F.col("transaction_amount").isNotNull())
        .select(type_code("transaction_type").alias("code"), F.col("transaction_amount").cast("double").alias("amount"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def destination_counts(stg: DataFrame) -> DataFrame:
    """Rows per destination, NULL destinations as their own group (map-side combined)."""
    return stg.groupBy(F.col("account_destination").alias("account_id")).agg(F.count(F.lit(1)).alias("n"))


def heavy_destinations(counts: DataFrame, total_rows: int, min_share: float = 0.01) -> DataFrame:
    """Destinations receiving at least `min_share` of all `total_rows` rows, with their share.

    `counts` is `destination_counts(...)`: the shuffle carried one row per
    destination per task, and the total is the sum of that table.
    """
    return counts.where(F.col("account_id").isNotNull() & (F.col("n") >= F.lit(min_share * total_rows))).select(
        "account_id", (F.col("n") / F.lit(float(total_rows))).alias("approx_share"))


def stratified_fraud_sample(stg: DataFrame, rate: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep every confirmed fraud (weight 1) and a `rate` Bernoulli sample of the rest (weight 1/rate).

    The draw is a hash of the transaction id and a seed rather than `rand()`,
    so a recomputed partition after an executor loss selects the same rows.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), "transaction_id"), F.lit(buckets))
    fraud = is_true("is_fraud")
    keep = fraud | (u < F.lit(int(rate * buckets)))
    weight = F.when(fraud, F.lit(1)).otherwise(F.lit(int(round(1 / rate))))
    return stg.where(keep).select(
        "transaction_id", "transaction_type", "transaction_amount", "is_fraud", weight.cast("int").alias("weight")
    )


def account_pair_flows(stg: DataFrame) -> DataFrame:
    """Edge list of the payment network: money and counts per ordered (origin, destination)."""
    return (
        stg.where(F.col("account_origin").isNotNull() & F.col("account_destination").isNotNull())
        .groupBy(F.col("account_origin").alias("origin"), F.col("account_destination").alias("destination"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum("transaction_amount"), _zero_money()).alias("total_value"),
            F.count_if(is_true("is_fraud")).alias("fraud_transactions"),
            F.min("time_step").alias("first_step"),
            F.max("time_step").alias("last_step"),
        )
    )


def mule_cashout_chains(stg: DataFrame, max_gap_steps: int = 1) -> DataFrame:
    """Pairs of a transfer into an account and a same-amount cash-out by it within `max_gap_steps`.

    The transfer side is expanded to each step its cash-out may fall in, so the
    join is a pure equi-join on (account, amount, step): no range predicate and
    no all-pairs product inside an account.
    """
    code = type_code("transaction_type")
    transfers = stg.where(
        (code == "TRANSFER") & F.col("account_destination").isNotNull()
        & F.col("transaction_amount").isNotNull() & F.col("time_step").isNotNull()
    ).select(
        F.col("transaction_id").alias("transfer_id"),
        F.col("account_destination").alias("mule_account"),
        F.col("account_origin").alias("victim_account"),
        F.col("transaction_amount").alias("amount"),
        F.col("time_step").alias("transfer_step"),
        F.col("is_fraud").alias("t_fraud"),
        F.explode(F.sequence(F.col("time_step"), F.col("time_step") + max_gap_steps)).alias("cashout_step"),
    )
    cashouts = stg.where(
        (code == "CASH_OUT") & F.col("account_origin").isNotNull()
        & F.col("transaction_amount").isNotNull() & F.col("time_step").isNotNull()
    ).select(
        F.col("transaction_id").alias("cashout_id"),
        F.col("account_origin").alias("mule_account"),
        F.col("account_destination").alias("cashout_destination"),
        F.col("transaction_amount").alias("amount"),
        F.col("time_step").alias("cashout_step"),
        F.col("is_fraud").alias("c_fraud"),
    )
    pairs = transfers.join(cashouts, ["mule_account", "amount", "cashout_step"], "inner")
    return pairs.select(
        "transfer_id", "cashout_id", "mule_account", "victim_account", "cashout_destination", "amount",
        "transfer_step", "cashout_step",
        F.coalesce(F.col("t_fraud") & F.col("c_fraud"), F.lit(False)).alias("both_fraud"),
    )


def balance_continuity_breaks(stg: DataFrame) -> DataFrame:
    """Per origin account, debits whose opening balance differs from the previous debit's closing one.

    Debits are ordered by (time_step, transaction_id). The check runs in two
    levels so that a hot account is never sorted in one task: breaks inside
    each (account, step) slice come from a window over that slice and are
    summed into a per-slice summary (count, first opening, last closing
    balance); breaks between consecutive slices come from a window over the
    summary, which has at most one row per account and hour. The summary
    keeps the slice partitioning, so the plan needs two exchanges.
    """
    rows = stg.where(F.col("account_origin").isNotNull() & F.col("time_step").isNotNull()).select(
        F.col("account_origin").alias("account_id"), "time_step", "transaction_id",
        F.col("orig_balance_before").alias("b"), F.col("orig_balance_after").alias("a"),
    )
    in_slice = Window.partitionBy("account_id", "time_step").orderBy("transaction_id")
    prev = F.lag("a").over(in_slice)
    rows = rows.select("*", F.coalesce(prev.isNotNull() & F.col("b").isNotNull() & (F.col("b") != prev),
                                       F.lit(False)).alias("inner_break"))
    slices = rows.groupBy("account_id", "time_step").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("inner_break").alias("inner_breaks"),
        F.min_by("b", "transaction_id").alias("first_before"),
        F.max_by("a", "transaction_id").alias("last_after"),
    )
    by_step = Window.partitionBy("account_id").orderBy("time_step")
    prev_after = F.lag("last_after").over(by_step)
    edge = F.coalesce(prev_after.isNotNull() & F.col("first_before").isNotNull()
                      & (F.col("first_before") != prev_after), F.lit(False))
    slices = slices.select("account_id", "n", "inner_breaks", edge.cast("long").alias("edge_break"))
    return slices.groupBy("account_id").agg(
        F.sum("n").alias("debits"), (F.sum("inner_breaks") + F.sum("edge_break")).alias("breaks"),
    ).select("account_id", F.col("debits").cast("long").alias("debits"), F.col("breaks").cast("long").alias("breaks"),
             (F.col("breaks") / F.col("debits")).cast("double").alias("break_rate"))


def row_count_drift(raw: DataFrame, n: int = 7, threshold: float = 0.2) -> DataFrame:
    """Loads whose row count is more than `threshold` away from the mean of the previous `n` loads.

    The window runs over one row per load date, so its single partition is
    bounded by the number of loads, not by the data.
    """
    counts = raw.groupBy(F.col("_ingestion_date").alias("load_date")).agg(F.count(F.lit(1)).alias("rows"))
    prior = F.avg("rows").over(Window.orderBy("load_date").rowsBetween(-n, -1))
    out = counts.select("load_date", "rows", prior.alias("prior_mean"))
    drift = F.try_divide(F.col("rows") - F.col("prior_mean"), F.col("prior_mean"))
    return out.select(
        "load_date", "rows", "prior_mean", drift.alias("drift"),
        F.coalesce(F.abs(drift) > F.lit(threshold), F.lit(False)).alias("is_drift"),
    )


def event_lateness_by_load(raw: DataFrame, late_hours: float = 30.0, epoch: dt.datetime = EVENT_EPOCH) -> DataFrame:
    """Per load date: rows, worst lateness and the share of rows later than `late_hours`."""
    event_end_us = (F.lit(int(epoch.timestamp())) + F.col("step").cast("long") * 3600) * 1_000_000
    lateness = (F.unix_micros("_raw_ingestion_timestamp") - event_end_us) / F.lit(3.6e9)
    rows = raw.where(F.col("step").isNotNull()).select(
        F.col("_ingestion_date").alias("load_date"), lateness.alias("lateness_hours")
    )
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("lateness_hours").alias("max_lateness_hours"),
        F.count_if(F.col("lateness_hours") > late_hours).alias("rows_over_30h"),
    ).select("load_date", "rows", "max_lateness_hours", "rows_over_30h",
             (F.col("rows_over_30h") / F.col("rows")).cast("double").alias("share_over_30h"))


def _keyed_versions(raw: DataFrame) -> DataFrame:
    """Raw rows with their transaction key and the business content as one comparable value."""
    from txnflow.plans.staging import transaction_id
    from txnflow.schemas import RAW_BUSINESS_COLUMNS

    return raw.select(
        transaction_id().alias("transaction_id"),
        F.struct(*RAW_BUSINESS_COLUMNS).alias("version"),
        "isfraud",
        "_raw_ingestion_timestamp",
    )


def collapsed_transactions(raw: DataFrame) -> DataFrame:
    """(transaction, load) pairs where one load delivered differing rows under one key.

    First one row per (key, load, version) with its count, then per (key,
    load): both steps aggregate partially before their shuffles.
    """
    per_version = _keyed_versions(raw).groupBy("transaction_id", "_raw_ingestion_timestamp", "version").agg(
        F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("transaction_id", F.col("_raw_ingestion_timestamp").alias("load_ts"))
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def redelivered_transaction_changes(raw: DataFrame) -> DataFrame:
    """Transactions delivered in two or more loads, and whether content or fraud label changed.

    First and last load tell the redelivered keys apart with one small partial
    result per key; only their rows are then compared. These are reduced to one
    per (key, load, version) before the exact distinct counts. A NULL fraud
    label counts as its own value.
    """
    keyed = _keyed_versions(raw).withColumn("transaction_id", F.unhex("transaction_id"))
    load = F.col("_raw_ingestion_timestamp")
    again = keyed.groupBy("transaction_id").agg(F.min(load).alias("first"), F.max(load).alias("last")).where("first < last")
    per = keyed.join(written_once(again.select("transaction_id")), "transaction_id", "left_semi") \
        .groupBy("transaction_id", "_raw_ingestion_timestamp", "version").agg(
            F.count(F.lit(1)).alias("n"), F.first("isfraud").alias("isfraud"))
    fraud_key = F.coalesce(F.col("isfraud").cast("string"), F.lit("null"))
    out = per.groupBy("transaction_id").agg(
        F.sum("n").alias("deliveries"),
        F.count_distinct("_raw_ingestion_timestamp").alias("loads"),
        F.count_distinct("version").alias("versions"),
        F.min("_raw_ingestion_timestamp").alias("first_load_ts"),
        F.max("_raw_ingestion_timestamp").alias("last_load_ts"),
        (F.count_distinct(fraud_key) > 1).alias("fraud_changed"),
    )
    return out.select(
        F.lower(F.hex("transaction_id")).alias("transaction_id"), F.col("deliveries").cast("long").alias("deliveries"), "loads", "versions",
        "first_load_ts", "last_load_ts", "fraud_changed")


def mule_account_profile(stg: DataFrame, max_gap_steps: int = 1) -> DataFrame:
    """Per account receiving transfers: what it received, from how many senders, and how much of it
    left again as a same-amount cash-out within `max_gap_steps` (see `mule_cashout_chains`).

    Distinct senders are counted in two aggregations (distinct (account,
    sender) pairs, then pairs per account), both combined map-side, so an
    account with very many senders is never de-duplicated in one task.
    """
    transfers = stg.where((type_code("transaction_type") == "TRANSFER") & F.col("account_destination").isNotNull())
    received = transfers.groupBy(F.col("account_destination").alias("account_id")).agg(
        F.count(F.lit(1)).alias("transfers_received"),
        F.coalesce(F.sum("transaction_amount"), _zero_money()).alias("value_received"),
        F.count_if(is_true("is_fraud")).alias("fraud_transfers_received"),
    )
    senders = (
        transfers.where(F.col("account_origin").isNotNull())
        .groupBy(F.col("account_destination").alias("account_id"), "account_origin").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("distinct_senders"))
    )
    cashed = (
        mule_cashout_chains(stg, max_gap_steps)
        .select(F.col("mule_account").alias("account_id"), "transfer_id", "amount").distinct()
        .groupBy("account_id").agg(F.count(F.lit(1)).alias("transfers_cashed_out"),
                                   F.sum("amount").alias("value_cashed_out"))
    )
    out = received.join(senders, "account_id", "left").join(cashed, "account_id", "left")
    return out.select(
        "account_id", "transfers_received", F.col("value_received").cast("decimal(28,2)").alias("value_received"),
        F.coalesce("distinct_senders", F.lit(0)).alias("distinct_senders"), "fraud_transfers_received",
        F.coalesce("transfers_cashed_out", F.lit(0)).alias("transfers_cashed_out"),
        F.coalesce("value_cashed_out", _zero_money()).cast("decimal(28,2)").alias("value_cashed_out"),
        F.try_divide(F.coalesce("value_cashed_out", _zero_money()).cast("double"),
                     F.col("value_received").cast("double")).alias("cashed_out_share"),
    )
