"""Fraud rings and money trails against brute force; streams against their batch equivalents."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time
from collections import defaultdict

from pyspark.sql import functions as F

from txnflow.jobs.common import run_store, staged
from txnflow.plans.fraud_graph import fraud_money_trail, fraud_rings

UTC = dt.timezone.utc


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_fraud_rings_match_union_find(spark, odd_dir):
    stg = staged(spark, odd_dir)
    got = {r["account_id"]: (r["component_id"], r["component_size"], float(r["component_value"]))
           for r in fraud_rings(stg, run_store(spark, "test-rings")).collect()}
    rows = stg.where("is_fraud AND account_origin IS NOT NULL AND account_destination IS NOT NULL") \
        .select("account_origin", "account_destination", "transaction_amount").collect()
    comp = _components([(r[0], r[1]) for r in rows])
    roots = {n: min((m for m in comp if comp[m] == comp[n])) for n in comp}
    size = defaultdict(int)
    value = defaultdict(float)
    for n in comp:
        size[roots[n]] += 1
    for r in rows:
        value[roots[r[0]]] += float(r[2] or 0)
    want = {n: (roots[n], size[roots[n]], round(value[roots[n]], 2)) for n in comp}
    assert {k: (v[0], v[1], round(v[2], 2)) for k, v in got.items()} == want


def test_money_trail_matches_breadth_first_search(spark, sf_small):
    stg = staged(spark, sf_small)
    got = {(r["fraud_transaction_id"], r["reached_account"]): (r["hops"], r["first_step"])
           for r in fraud_money_trail(stg, run_store(spark, "test-trail")).collect()}
    code = F.upper(F.trim("transaction_type"))
    moves = defaultdict(list)
    for r in stg.where(code.isin("TRANSFER", "CASH_OUT") & F.col("account_origin").isNotNull()
                       & F.col("account_destination").isNotNull() & F.col("time_step").isNotNull()).collect():
        moves[r["account_origin"]].append((r["time_step"], r["account_destination"]))
    want = {}
    for s in stg.where("is_fraud AND account_destination IS NOT NULL AND time_step IS NOT NULL").collect():
        best = {s["account_destination"]: (0, s["time_step"])}
        frontier = dict(best)
        for hop in range(1, 4):
            nxt = {}
            for acct, (_, arrived) in frontier.items():
                for step, dest in moves[acct]:
                    if step >= arrived and (dest not in nxt or step < nxt[dest][1]):
                        nxt[dest] = (hop, step)
            frontier = {a: v for a, v in nxt.items() if a not in best or v[1] < best[a][1]}
            best.update(frontier)
        for acct, v in best.items():
            want[(s["transaction_id"], acct)] = v
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}


def _loads_dir(spark, data_dir, base):
    """One Parquet file per load stamp, oldest first (input laid out for the test)."""
    raw = spark.read.parquet(f"{data_dir}/raw_transactions.parquet")
    stamps = [r[0] for r in raw.select("_raw_ingestion_timestamp").distinct().orderBy(1).collect()][:12]
    src = f"{base}/source"
    os.makedirs(src)
    t0 = time.time() - 100
    for i, s in enumerate(stamps):
        tmp = f"{base}/tmp{i}"
        raw.where(F.col("_raw_ingestion_timestamp") == F.lit(s)).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.copyfile(f"{tmp}/{part}", f"{src}/load_{i:04d}.parquet")
        os.utime(f"{src}/load_{i:04d}.parquet", (t0 + i, t0 + i))
    return src, stamps[-1]


def test_ring_growth_ends_at_ring_totals(spark, odd_dir):
    from txnflow.plans.fraud_graph import fraud_ring_growth

    stg = staged(spark, odd_dir)
    store = run_store(spark, "test-growth")
    growth = fraud_ring_growth(stg, store)
    rings = fraud_rings(stg, store)
    last = {r["component_id"]: (r["ring_accounts"], float(r["ring_value"])) for r in growth.groupBy("component_id")
            .agg(F.max_by(F.struct("ring_accounts", "ring_value"), F.coalesce("event_date", F.lit("1900-01-01").cast("date"))).alias("s")).select("component_id", "s.*").collect()}
    totals = {r["component_id"]: (r["component_size"], float(r["component_value"]))
              for r in rings.select("component_id", "component_size", "component_value").distinct().collect()}
    assert last == totals
