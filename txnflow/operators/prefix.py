"""Running totals and last known values over long orders, without one task that holds a whole order or a busy key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.merge import written_once

# Rows of one key that a single task sorts without trouble.
BUSY_KEY = 500_000


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], descending: bool = True,
                   partitions: int | None = None) -> DataFrame:
    """Add `cum_<v>` = sum of `v` over all rows up to and including this one in `order_col` order.

    `order_col` must be unique. Rows are range-partitioned on the order and
    written once with their range's number, as a second partitioning could
    draw other bounds from its sample. Each range computes local running sums, and the totals of earlier ranges (one
    row per range, a bounded table) are added back. A plain
    `Window.orderBy(...)` would move every row into one task instead.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = written_once(df.repartitionByRange(n, order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                        for v in value_cols])
    local = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select("*", *[F.sum(v).over(local).alias(f"_l_{v}") for v in value_cols])
    out = with_local.join(F.broadcast(offsets), "_range")
    return out.select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"cum_{v}") for v in value_cols])


def running_totals_by_key(df: DataFrame, key: str, order: list[Column], values: dict[str, Column], busy: int = BUSY_KEY) -> DataFrame:
    """Add `values`, each summed over the rows of the same `key` up to and including this one.

    `order` must tell all rows of a key apart. Keys with at most `busy` rows
    are shuffled once and summed in a plain window; only the rows of busier
    keys take the longer way over ranges.
    """
    stored = written_once(df)
    upto = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def whole(rows: DataFrame) -> DataFrame:
        return rows.select("*", *[F.sum(v).over(upto).alias(n) for n, v in values.items()])

    large = written_once(stored.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy).select(key))
    if large.isEmpty():
        return whole(stored)
    large = F.broadcast(large)
    return whole(stored.join(large, key, "left_anti").select(*df.columns)).unionByName(
        _totals_over_ranges(stored.join(large, key, "left_semi").select(*df.columns), key, order, values))


def _totals_over_ranges(df: DataFrame, key: str, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Running totals of busy keys, without a task that holds all rows of one.

    Rows are dealt out by ranges of key and order, so a busy key spreads over
    many tasks; what each range adds is carried on to the key's later ranges.
    Only keys that reach into a further range have such a carry, at most one
    for each range.
    """
    ranged = written_once(df.repartitionByRange(F.col(key), *order).withColumn("_range", F.spark_partition_id()))
    parts = ranged.groupBy(key, "_range").agg(*[F.sum(v).alias(f"_t_{n}") for n, v in values.items()])
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(key, "_range", *[F.sum(f"_t_{n}").over(before).alias(f"_c_{n}") for n in values],
                           F.lag("_range").over(Window.partitionBy(key).orderBy("_range")).alias("_earlier"))
    carried = carried.where("_earlier IS NOT NULL").drop("_earlier")
    local = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.select("*", *[F.sum(v).over(local).alias(f"_l_{n}") for n, v in values.items()])
    return summed.join(carried, ["_range", key], "left").select(
        *df.columns, *[(F.col(f"_l_{n}") + F.coalesce(f"_c_{n}", F.lit(0))).alias(n) for n in values])


def carried_forward(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Fill `value` where it is NULL with the last one of the same `key` at or before the row's `time`.

    A key has at most one value for each time. Rows are dealt out by ranges of
    key and time, those of one moment by their content, and a key's last value
    in a range is carried on to its later ranges.
    """
    order = [F.col(key), F.col(time).asc_nulls_first(), F.col(value).isNull()]
    ranged = written_once(df.repartitionByRange(*order, F.xxhash64(*df.columns)).withColumn("_range", F.spark_partition_id()))
    last = ranged.groupBy(key, "_range").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(time))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "_range", F.last("_last", ignorenulls=True).over(before).alias("_carried")).where("_carried IS NOT NULL")
    local = Window.partitionBy("_range", key).orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(local)).join(carried, ["_range", key], "left")
    return filled.select(*[F.coalesce("_local", "_carried").alias(value) if c == value else F.col(c) for c in df.columns])
