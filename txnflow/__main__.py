"""Run a job from the command line.

    python -m txnflow list
    python -m txnflow <job> <data_dir> [--out PATH] [--master local[8]] [--show N]
    python -m txnflow load <root> --dataset NAME --table PATH [--format orc] [--master local[8]]

The job's result is written as Parquet to --out, or shown (first N rows).
Intermediate tables go under spark.checkpoint.dir, which the cluster or
--work must name. `load` takes the files that wait under
<root>/landing/incoming/<dataset>/ into a raw table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from txnflow.jobs import accounts, analysis, checks, daily, fraud, history, incremental, landing, models
from txnflow.session import build_session, use_utc
from txnflow.sources.raw_loads import RawTable, run_load

MODULES = (models, analysis, checks, incremental, history, daily, landing, fraud, accounts)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txnflow")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--work", help="shared work folder, when the cluster sets none")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--dataset", help="load: the dataset whose files to take")
    parser.add_argument("--table", help="load: folder of the raw table")
    parser.add_argument("--format", default="parquet", help="load: storage format of the table")
    args = parser.parse_args(argv)
    if args.job == "load":
        if not (args.data_dir and args.dataset and args.table):
            parser.error("load needs a root folder, --dataset and --table")
        spark = build_session(args.master)
        use_utc(spark)
        table = RawTable(spark, args.table, args.format)
        number = run_load(spark, args.data_dir, args.dataset, table, dt.datetime.now(dt.timezone.utc))
        if number is None:
            print("no files wait")
        else:
            table.log().where(f"load_no = {number}").orderBy("file_path").show(args.show, truncate=False)
        return
    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            print(name)
        return
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = build_session(args.master)
    if args.work:
        spark.sparkContext.setCheckpointDir(args.work)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
