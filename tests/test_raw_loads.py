"""Loads into a raw table: what becomes of each file, and crashes between any two steps. The lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from txnflow.__main__ import main
from txnflow.schemas import EXPECTED_HEADER
from txnflow.sources import raw_loads
from txnflow.sources.raw_loads import RawTable, run_load

NOW = dt.datetime(2025, 4, 6, 6, tzinfo=dt.timezone.utc)
GOOD = "{},PAYMENT,10.50,C1,100,89.5,M1,0,0,0,0"


@pytest.fixture
def zone(tmp_path) -> str:
    put(tmp_path, "momo/batch_0001_000003rows.csv", [EXPECTED_HEADER, GOOD.format(1), GOOD.format(1), "x,1"])
    put(tmp_path, "momo/batch_0002_000001rows.csv", ["type,step", "CASH_IN,2"])
    put(tmp_path, "momo/batch_0003_000000rows.csv", [EXPECTED_HEADER])
    put(tmp_path, "momo_v2/batch_0001_000001rows.csv", [EXPECTED_HEADER, GOOD.format(9)])
    return str(tmp_path)


def put(root, name: str, lines: list[str]) -> None:
    path = f"{root}/landing/incoming/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.writelines(line + "\n" for line in lines)


def steps(table: RawTable) -> list[int]:
    return sorted(r["step"] for r in table.read().collect())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_every_file_is_accounted_for(spark, zone, file_format):
    table = RawTable(spark, f"{zone}/raw", file_format)
    assert steps(table) == [] and run_load(spark, zone, "momo", table, NOW) == 1
    found = {r["file_path"].rsplit("/", 1)[1][:10]: tuple(r)[2:] for r in table.log().collect()}
    assert found == {"batch_0001": (True, 2, 1, "landing/processed/momo/batch_0001_000003rows.csv"),
                     "batch_0002": (False, 0, 1, "landing/error/momo/batch_0002_000001rows.csv"),
                     "batch_0003": (True, 0, 0, "landing/processed/momo/batch_0003_000000rows.csv")}
    assert all(os.path.exists(f"{zone}/{f[-1]}") for f in found.values())
    assert os.listdir(f"{zone}/landing/incoming/momo_v2") and not [n for n in os.listdir(f"{zone}/landing/incoming/momo") if n[0] != "."]
    assert run_load(spark, zone, "momo", table, NOW) is None
    # A file may come again under its old name; nothing that was moved before is overwritten.
    put(zone, "momo/batch_0001_000003rows.csv", [EXPECTED_HEADER, GOOD.format(5)])
    assert run_load(spark, zone, "momo", table, NOW) == 2
    assert run_load(spark, zone, "momo", table, NOW) is None
    assert steps(table) == [1, 1, 5]


@pytest.mark.parametrize("broken", ["write_load", "finish_moves", "move"])
def test_a_crash_neither_loses_nor_repeats_a_row(spark, zone, monkeypatch, broken):
    table = RawTable(spark, f"{zone}/raw")

    def crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if broken == "move":  # the first file is moved, the second is not
            move, moved = raw_loads.FileArea.move, []
            patch.setattr(raw_loads.FileArea, "move", lambda *a: crash() if moved else moved.append(move(*a)))
        else:
            patch.setattr(raw_loads, broken, crash)
        with pytest.raises(KeyboardInterrupt):
            run_load(spark, zone, "momo", table, NOW)
    assert steps(table) == ([] if broken == "write_load" else [1, 1])
    put(zone, "momo/batch_0004_000001rows.csv", [EXPECTED_HEADER, GOOD.format(4)])
    while run_load(spark, zone, "momo", table, NOW):
        pass
    assert steps(table) == [1, 1, 4]
    assert not [n for n in os.listdir(f"{zone}/landing/incoming/momo") if n[0] != "."]


def test_a_crash_before_the_commit_replaces_what_was_written(spark, zone, monkeypatch):
    table = RawTable(spark, f"{zone}/raw")
    with monkeypatch.context() as patch:
        patch.setattr(raw_loads, "moved", lambda *_: 1 / 0)  # after the rows, before the log
        with pytest.raises(ZeroDivisionError):
            run_load(spark, zone, "momo", table, NOW)
    assert os.path.exists(f"{zone}/raw/load_no=1") and steps(table) == []
    assert run_load(spark, zone, "momo", table, NOW) == 1 and steps(table) == [1, 1]


def test_load_command(spark, zone, capsys):
    command = ["load", zone, "--dataset", "momo", "--table", f"{zone}/raw", "--format", "orc"]
    main(command)
    assert "batch_0001" in capsys.readouterr().out
    main(command)
    assert "no files wait" in capsys.readouterr().out
    assert steps(RawTable(spark, f"{zone}/raw", "orc")) == [1, 1]
