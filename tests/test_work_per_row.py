"""What larger tables must not multiply: rows handed to windows, tasks drawn into one, and tables read again. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.readwriter import DataFrameWriter
from txnflow.plans.analytics import fraud_by_window
from txnflow.plans.staging import stage_transactions
from txnflow.schemas import EXPECTED_HEADER
from txnflow.sources.raw_loads import RawTable, run_load

NOW = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_overlapping_windows_share_out_hours(spark):
    rows = spark.createDataFrame([(1, True), (1, None), (3, False), (None, True)], "time_step int, is_fraud boolean")
    windows = fraud_by_window(rows, "6 hours", "1 hour")
    found = sorted((r["window_start"], r["transactions"], r["fraud_transactions"]) for r in windows.collect())
    assert [f[1:] for f in found] == [(2, 1)] * 2 + [(3, 1)] * 4 + [(1, 0)] * 2
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [time_step" in plan.split("Expand", 1)[1]


def test_load_log_is_not_joined_in_one_task(spark, tmp_path, monkeypatch):
    incoming = tmp_path / "landing" / "incoming" / "momo"
    os.makedirs(incoming)
    (incoming / "batch_0001_000001rows.csv").write_text(f"{EXPECTED_HEADER}\n1,PAYMENT,10.50,C1,100,89.5,M1,0,0,0,0\n")
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        plans[path.rsplit("/", 1)[1]] = self._df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    table = RawTable(spark, str(tmp_path / "raw"))
    assert run_load(spark, str(tmp_path), "momo", table, NOW) == 1 and table.log().count() == 1
    assert plans["_log"].startswith("Repartition 1, true")
