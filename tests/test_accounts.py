"""Statements with a busy account, look-backs, drifting balances, and a load taken back. All rows made here are invented."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from txnflow.operators.prefix import running_totals_by_key
from txnflow.plans.staging import stage_transactions


def test_running_totals_carry_a_busy_key_over_ranges(spark):
    rng = random.Random(1)
    rows = [("busy" if rng.random() < 0.7 else f"k{rng.randrange(40)}", n, rng.randint(-5, 5)) for n in range(5000)]
    df = spark.createDataFrame(rows, "k string, n int, v int").repartition(7)
    got = {r["n"]: (r["total"], r["no"]) for r in running_totals_by_key(df, "k", [F.col("n").asc()], {"total": F.col("v"), "no": F.lit(1)}).collect()}
    sums, counts = defaultdict(int), defaultdict(int)
    for k, n, v in rows:
        sums[k] += v
        counts[k] += 1
        assert got[n] == (sums[k], counts[k])
