"""Fraud networks: rings of accounts joined by confirmed fraud, and where fraud money went next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.columns import is_true, type_code
from txnflow.operators.graph import connected_components, reach_forward
from txnflow.sources.tables import TableStore

# Codes whose money leaves the origin for another account.
MONEY_MOVING_CODES = ["TRANSFER", "CASH_OUT"]


def fraud_rings(stg: DataFrame, store: TableStore) -> DataFrame:
    """Per account in a fraud ring: ring id (least account id), ring size and fraud value."""
    fraud = store.write(
        stg.where(is_true("is_fraud") & F.col("account_origin").isNotNull() & F.col("account_destination").isNotNull())
        .select(F.col("account_origin").alias("src"), F.col("account_destination").alias("dst"),
                "transaction_amount"),
        "fraud_edges",
    )
    comp = connected_components(fraud, store)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    values = (
        fraud.join(comp, fraud["src"] == comp["node"])
        .groupBy("component")
        .agg(F.coalesce(F.sum("transaction_amount"), F.lit(0).cast("decimal(28,2)")).alias("component_value"))
    )
    return comp.join(sizes, "component").join(values, "component", "left").select(
        F.col("node").alias("account_id"), F.col("component").alias("component_id"), "component_size",
        F.coalesce("component_value", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("component_value"),
    )


def fraud_money_trail(stg: DataFrame, store: TableStore, max_hops: int = 3) -> DataFrame:
    """For each confirmed fraud transaction, the accounts its money can reach by later transfers.

    Hop 0 is the fraud's destination; each further hop follows a transfer or
    cash-out out of a reached account at or after the step the money arrived.
    Output: seed transaction, its origin (the victim), the account reached,
    the earliest step the money can arrive there and the hops of that path.
    """
    code = type_code("transaction_type")
    seeds = stg.where(is_true("is_fraud") & F.col("account_destination").isNotNull() & F.col("time_step").isNotNull())
    seed_rows = seeds.select(F.col("transaction_id").alias("seed_id"), F.col("account_destination").alias("account_id"),
                             F.col("time_step").alias("step"))
    moves = stg.where(code.isin(MONEY_MOVING_CODES) & F.col("account_origin").isNotNull()
                      & F.col("account_destination").isNotNull() & F.col("time_step").isNotNull()).select(
        F.col("account_origin").alias("origin"), F.col("account_destination").alias("destination"),
        F.col("time_step").alias("step")).distinct()
    moves = store.write(moves, "trail_moves")
    reached = reach_forward(seed_rows, moves, store, max_hops)
    victims = seeds.select(F.col("transaction_id").alias("seed_id"), F.col("account_origin").alias("victim_account"))
    return reached.join(victims, "seed_id").select(
        F.col("seed_id").alias("fraud_transaction_id"), "victim_account", F.col("account_id").alias("reached_account"),
        F.col("hops").cast("int").alias("hops"), F.col("first_step").cast("int").alias("first_step"))


def fraud_ring_growth(stg: DataFrame, store: TableStore) -> DataFrame:
    """How each fraud ring grew: per ring and event day with new fraud, the accounts and value so far.

    Ring membership is the final one (`fraud_rings`). An account joins its
    ring on the day of its first fraud transaction; value counts each fraud
    transaction on its event day. Fraud without a step has no day: it forms
    a NULL-day row that sorts first, so every ring ends at its full totals. The cumulative window runs per ring over
    its active days only, so its partitions are bounded by a ring's days.
    """
    from pyspark.sql import Window

    from txnflow.functions.columns import event_date

    rings = fraud_rings(stg, store).select("account_id", "component_id")
    fraud = stg.where(is_true("is_fraud") & F.col("account_origin").isNotNull()
                      & F.col("account_destination").isNotNull()).select(
        "account_origin", "account_destination", "transaction_amount",
        event_date("time_step").alias("event_date"))
    legs = F.array(F.struct(F.col("account_origin").alias("account_id")),
                   F.struct(F.col("account_destination").alias("account_id")))
    first_day = (fraud.select("event_date", F.inline(legs))
                 .groupBy("account_id").agg(F.min("event_date").alias("event_date")))
    joins = (first_day.join(rings, "account_id")
             .groupBy("component_id", "event_date").agg(F.count(F.lit(1)).alias("new_accounts")))
    value = (fraud.join(rings, fraud["account_origin"] == rings["account_id"])
             .groupBy("component_id", "event_date")
             .agg(F.count(F.lit(1)).alias("fraud_transactions"),
                  F.coalesce(F.sum("transaction_amount"), F.lit(0).cast("decimal(28,2)")).alias("fraud_value")))
    days = value.join(joins, ["component_id", "event_date"], "full").na.fill(0, ["new_accounts", "fraud_transactions"])
    so_far = Window.partitionBy("component_id").orderBy(F.col("event_date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    return days.select(
        "component_id", "event_date",
        F.col("new_accounts").cast("long").alias("new_accounts"),
        F.sum("new_accounts").over(so_far).cast("long").alias("ring_accounts"),
        F.col("fraud_transactions").cast("long").alias("fraud_transactions"),
        F.sum(F.coalesce("fraud_value", F.lit(0).cast("decimal(28,2)"))).over(so_far).cast("decimal(28,2)")
        .alias("ring_value"),
    )
