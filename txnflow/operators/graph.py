"""Graph operators on edge DataFrames: connected components and bounded forward reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.sources.tables import TableStore


def connected_components(edges: DataFrame, store: TableStore, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the least node id of the node's connected component.

    Each round finds the least label around every node, gives it to the node
    and also to the node that its old label names, then jumps each label to
    its own label's label. Lowering the named node too lets whole groups merge
    at once, so long chains take few rounds; rounds go on until no label
    changes. Every round is written to the store, so lineage stays one round
    deep and a lost executor recomputes at most one round.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    e = store.write(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "cc_edges")
    labels = store.write(e.select(F.col("a").alias("node")).distinct().select("node", F.col("node").alias("label")),
                         "cc_labels")
    while True:
        around = (
            e.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("least"))
            .join(labels, "node").where(F.col("least") < F.col("label"))
        )
        lower = around.select(F.inline(F.array(F.struct("node", "least"), F.struct(F.col("label").alias("node"), "least")))) \
            .groupBy("node").agg(F.min("least").alias("least"))
        step = labels.join(lower, "node", "left").select("node", F.least("label", "least").alias("label"), F.col("label").alias("old"))
        named = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = store.write(step.join(named, "label", "left").select("node", F.least("label", "next").alias("label"), "old"), "cc_labels")
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def reach_forward(seeds: DataFrame, moves: DataFrame, store: TableStore, max_hops: int = 3) -> DataFrame:
    """Accounts reachable from each seed by later moves, up to `max_hops` hops.

    seeds: (seed_id, account_id, step) - where the money is and since when.
    moves: (origin, destination, step) - money leaving `origin` at `step`.
    A move continues a path when its step is at or after the arrival step.
    Only the earliest arrival per (seed, account) is kept: a later arrival
    can reach nothing an earlier one cannot, so dominated paths are pruned
    before each join. Returns (seed_id, account_id, hops, first_step), where
    hops belongs to the earliest-arriving path found.
    """
    reached = store.write(seeds.select("seed_id", "account_id", F.lit(0).alias("hops"),
                                       F.col("step").alias("first_step")), "trail")
    frontier = reached
    for hop in range(1, max_hops + 1):
        nxt = (
            frontier.join(moves, frontier["account_id"] == moves["origin"])
            .where(moves["step"] >= frontier["first_step"])
            .select("seed_id", F.col("destination").alias("account_id"), moves["step"].alias("first_step"))
            .groupBy("seed_id", "account_id").agg(F.min("first_step").alias("first_step"))
        )
        # Keep only arrivals that are new or earlier than what is already known.
        known = reached.select("seed_id", "account_id", F.col("first_step").alias("known_step"))
        improved = nxt.join(known, ["seed_id", "account_id"], "left").where(
            F.col("known_step").isNull() | (F.col("first_step") < F.col("known_step"))
        ).select("seed_id", "account_id", F.lit(hop).alias("hops"), "first_step")
        frontier = store.write(improved, "trail_frontier")
        merged = reached.join(frontier.select("seed_id", "account_id"), ["seed_id", "account_id"], "left_anti") \
            .unionByName(frontier)
        reached = store.write(merged, "trail")
        if frontier.isEmpty():
            break
    return reached
