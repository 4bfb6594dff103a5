"""Approximate and sampling queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from txnflow.jobs import analysis
from txnflow.jobs.common import staged
from txnflow.functions.columns import type_code

DATASETS = ["sf_small", "sf_mid", "odd_dir"]


@pytest.mark.parametrize("which", DATASETS)
def test_stratified_sample(spark, request, which):
    d = request.getfixturevalue(which)
    stg = staged(spark, d)
    sample = analysis.stratified_fraud_sample(spark, d)
    fraud_ids = {r[0] for r in stg.where("is_fraud").select("transaction_id").collect()}
    got = sample.collect()
    assert {r["transaction_id"] for r in got if r["weight"] == 1} == fraud_ids
    m = stg.where("NOT coalesce(is_fraud, false)").count()
    kept = sum(1 for r in got if r["weight"] == 100)
    assert abs(kept - 0.01 * m) <= 4 * math.sqrt(0.01 * 0.99 * m)
    assert len({r["transaction_id"] for r in got}) == len(got)


@pytest.mark.parametrize("which", DATASETS)
def test_distinct_accounts_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {r["event_date"]: r["active_accounts"] for r in analysis.daily_active_accounts(spark, d).collect()}
    approx = {r["event_date"]: r["approx_active_accounts"] for r in analysis.approx_distinct_accounts_daily(spark, d).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("which", DATASETS)
def test_quantile_ranks_within_one_percent(spark, request, which):
    d = request.getfixturevalue(which)
    rows = staged(spark, d).where("transaction_amount IS NOT NULL").select(
        type_code("transaction_type").alias("code"), F.col("transaction_amount").cast("double").alias("a")).collect()
    by_code = {}
    for r in rows:
        by_code.setdefault(r["code"], []).append(r["a"])
    for r in analysis.approx_amount_quantiles_by_type(spark, d).collect():
        values = by_code[r["code"]]
        n = len(values)
        assert r["n"] == n
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert q in values
            at_most = sum(1 for v in values if v <= q)
            assert math.floor((p - 0.01) * n) <= at_most <= math.ceil((p + 0.01) * n)


@pytest.mark.parametrize("which", DATASETS)
def test_heavy_destinations(spark, request, which):
    d = request.getfixturevalue(which)
    stg = staged(spark, d)
    total = stg.count()
    exact = {r[0]: r[1] / total for r in stg.groupBy("account_destination").count().collect() if r[0] is not None}
    got = {r["account_id"]: r["approx_share"] for r in analysis.approx_heavy_destinations(spark, d).collect()}
    assert {a for a, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[a] >= 0.005 and abs(s - exact[a]) <= 0.1 * exact[a] for a, s in got.items())
