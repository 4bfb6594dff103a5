"""Ranking helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by `order`, with a `rank` column.

    `row_number() <= k` lets Spark insert a partial per-partition limit
    (WindowGroupLimit) before the shuffle, so each task sends at most k rows
    per group.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.select("*", rank.alias("rank")).where(F.col("rank") <= k)
