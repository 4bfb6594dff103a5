"""Running totals over many distinct values, whether or not Spark reuses equal exchanges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnflow.operators.prefix import running_totals, running_totals_by_key


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_every_total_is_right_on_a_million_values(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    n = 1_000_000
    # Multiplying by a number prime to n deals the values 0 to n-1 out of order.
    values = spark.range(n).select((F.col("id") * 7919 % n).alias("v"), F.lit(1).alias("one"))
    try:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        out = running_totals(values, "v", ["one"], descending=False)
        wrong = F.count_if(F.col("cum_one") != F.col("v") + 1)
        assert tuple(out.agg(F.count("v"), wrong).first()) == (n, 0)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_only_rows_of_busy_keys_are_dealt_out_by_ranges(spark):
    rows = spark.createDataFrame([(k, n) for k, size in (("a", 30), ("b", 3), ("c", 1)) for n in range(size)], "k string, n int")
    expected = sorted((r["k"], r["n"], r["n"] * (r["n"] + 1) // 2) for r in rows.collect())
    for busy, ranges in ((100, False), (5, True), (0, True)):
        totals = running_totals_by_key(rows, "k", [F.col("n")], {"total": F.col("n")}, busy=busy)
        assert sorted(map(tuple, totals.collect())) == expected
        assert ("_range" in totals._jdf.queryExecution().optimizedPlan().toString()) == ranges
