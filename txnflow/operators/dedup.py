"""Keep one row per key by an ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in `order` (compared left to right, NULL lowest).

    Written as `row_number() = 1`, which Spark plans as a partial
    WindowGroupLimit before the shuffle and a final one after it: each map
    task forwards at most one row per key, so a key with many rows (a
    redelivered transaction, a busy account) is reduced before the exchange
    and never sorted whole in one task. The sort is code-generated, unlike
    an aggregate over a wide struct.
    """
    ordering = [F.col(c).desc_nulls_last() for c in order]
    rest = [F.col(c).desc_nulls_last() for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*ordering, *rest)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
