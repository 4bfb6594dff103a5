"""Landing-zone reading, parsing, quarantine, loading and reloading on small files built here.

All file contents below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from txnflow.schemas import EXPECTED_HEADER
from txnflow.streaming.file_ingest import stream_landing

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 4, 6, 6, tzinfo=UTC)
GOOD = "800,PAYMENT,10.50,C1,100.00,89.50,M1,0.00,0.00,0,0"


def _write(root, name, lines, mtime, newline="\n", bom=False):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        if bom:
            f.write("﻿")
        for line in lines:
            f.write(line + newline)
    os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def zone(tmp_path):
    root = str(tmp_path)
    t = time.time() - 1000
    _write(root, "landing/incoming/momo/batch_0040_000004rows.csv", [
        EXPECTED_HEADER,
        GOOD,
        "x,CASH_OUT,5.00,C2,5.00,0.00,C3,0.00,5.00,0,0",             # bad step
        '801,TRANSFER,"1,234.50",C2,5.00,0.00,C3,0.00,5.00,0,0',     # quoted comma in amount
        "802,CASH_IN,NaN,C2,5.00,0.00,C3,0.00,5.00,0,0",             # not a finite number
        "",
        "803,PAYMENT,1.0E7,C4,, ,M1,0.00,0.00,0,0,1",               # twelve fields
        "804, cash_in ,2.00,C5,,0.00,C6,,1.7E+07,0,",               # good: empty fields are NULL
    ], t + 30)
    _write(root, "landing/incoming/momo/batch_0041_000002rows.csv", [
        EXPECTED_HEADER, GOOD, "805,DEBIT,3.00,C7,3.00,0.00,C8,0.00,3.00,0,0"], t + 10, newline="\r\n", bom=True)
    _write(root, "landing/incoming/momo/batch_0042_000001rows.csv", [
        "step,amount,type,nameorig,oldbalanceorg,newbalanceorig,namedest,oldbalancedest,newbalancedest,isfraud,isflaggedfraud",
        "806,3.00,DEBIT,C7,3.00,0.00,C8,0.00,3.00,0,0"], t + 20)
    _write(root, "landing/incoming/momo_v2/batch_0043_000001rows.csv", [EXPECTED_HEADER, GOOD], t + 5)
    return root


def _names(root):
    return sorted(f"landing/incoming/momo/{n}" for n in os.listdir(f"{root}/landing/incoming/momo"))


def test_file_stream_restarts_without_loss_or_repeat(spark, zone, tmp_path):
    raw_dir, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    stream_landing(spark, zone, "momo", raw_dir, ckpt)
    n1 = spark.read.parquet(raw_dir).count()
    _write(zone, "landing/incoming/momo/batch_0044_000001rows.csv", [EXPECTED_HEADER, GOOD], time.time())
    stream_landing(spark, zone, "momo", raw_dir, ckpt)
    stream_landing(spark, zone, "momo", raw_dir, ckpt)  # nothing new
    raw = spark.read.parquet(raw_dir)
    assert n1 == 4 and raw.count() == 5
    assert sorted(r["batch_no"] for r in raw.select("batch_no").distinct().collect()) == [40, 41, 44]
