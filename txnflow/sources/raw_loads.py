"""Loads of landing files into a raw table that survive a crash at any point.

A load claims its files, writes their rows into its own folder, commits by
adding the files to the table's log, and then moves them out of the incoming
folder. Readers see committed loads only. The next load first ends what the
last one left: an uncommitted load is done again with the same files and number,
and files of a committed one are moved. One load of a table runs at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.schemas import EXPECTED_HEADER, RAW_COLUMNS, RAW_SCHEMA
from txnflow.sources import landing
from txnflow.sources.files import FileArea

LOG_SCHEMA = "load_no int, file_path string, accepted boolean, loaded_rows long, quarantined_rows long, final_path string"
INCOMING = "landing/incoming/"


def moved(name: str, folder: str) -> str:
    """Where a waiting file goes: the same path under another landing folder."""
    return f"landing/{folder}/{name.removeprefix(INCOMING)}"


class RawTable:
    """`<path>/load_no=<n>` holds the rows of load n, `_claims/<n>` the names of its files, `_log` all committed files."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.files = FileArea(spark, self.path)

    def log(self) -> DataFrame:
        """Every file taken by a committed load: its load, rows loaded and set aside, and where it was moved."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log")
        except AnalysisException:  # no load yet
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def read(self) -> DataFrame:
        """The rows of committed loads, and load_no."""
        done = [r[0] for r in self.log().where("loaded_rows > 0").select("load_no").distinct().collect()]
        if not done:
            return self.spark.createDataFrame([], RAW_SCHEMA).withColumn("load_no", F.lit(0))
        return (self.spark.read.format(self.file_format).schema(RAW_SCHEMA).option("basePath", self.path)
                .load([f"{self.path}/load_no={n}" for n in sorted(done)]))


def run_load(spark: SparkSession, root: str, dataset: str, table: RawTable, now: dt.datetime) -> int | None:
    """Load the files that wait under `<root>/landing/incoming/<dataset>/`; None if there are none.

    Malformed lines go to `landing/error/<dataset>/` with a reason, and so do
    files whose first line is not the header. The other files go to
    `landing/processed/<dataset>/`.
    """
    zone = FileArea(spark, root)
    last = table.log().agg(F.max("load_no")).first()[0] or 0
    if last:
        finish_moves(zone, table, last)
    number = last + 1
    claim = f"_claims/{number:08d}"
    if table.files.exists(claim):  # a load broke off before its commit
        names = [r[0] for r in spark.read.text(f"{table.path}/{claim}").collect()]
    else:
        names = zone.names(f"{INCOMING}{dataset}")
        if not names:
            return None
        table.files.create(claim, "\n".join(names))
    write_load(spark, zone, dataset, names, table, number, now)
    finish_moves(zone, table, number)
    return number


def write_load(spark: SparkSession, zone: FileArea, dataset: str, names: list[str], table: RawTable, number: int, now: dt.datetime) -> None:
    """Write the rows and malformed lines of the named files, then commit; done again, it replaces what it wrote."""
    lines = landing.read_lines(spark, [f"{zone.root}/{n}" for n in names], root=zone.root)
    parsed = landing.parse_lines(lines).persist()
    good = landing.stamp(landing.good_rows(parsed), now)
    good.select(*RAW_COLUMNS).write.mode("overwrite").format(table.file_format).save(f"{table.path}/load_no={number}")
    landing.bad_lines(parsed).write.mode("overwrite").parquet(f"{zone.root}/landing/error/{dataset}/_lines/load_no={number}")

    head = F.regexp_replace(F.regexp_replace("line", "\r$", ""), "^" + landing.BOM, "")
    accepted = lines.where("line_no = 1").select("file_path", (head == EXPECTED_HEADER).alias("accepted"))
    rows = parsed.groupBy("file_path").agg(F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
                                           F.count_if(F.col("reason").isNotNull()).alias("quarantined_rows"))
    ok = F.coalesce("accepted", F.lit(False))
    # A name that was delivered before gets the load's number as well.
    again = [n for n in names if any(zone.exists(moved(n, folder)) for folder in ("processed", "error"))]
    files = spark.createDataFrame([(n, f"-{number}" if n in again else "") for n in names], "file_path string, mark string").join(accepted, "file_path", "left").join(rows, "file_path", "left")
    target = F.when(ok, moved("", "processed")).otherwise(moved("", "error"))
    log = files.select(F.lit(number).alias("load_no"), "file_path", ok.alias("accepted"),
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("loaded_rows", "quarantined_rows")],
                       F.concat(target, F.replace("file_path", F.lit(INCOMING), F.lit("")), "mark").alias("final_path"))
    # One row per file. Unlike coalesce(1), this leaves the joins before it in tasks of their own.
    log.repartition(1).write.mode("append").parquet(f"{table.path}/_log")
    parsed.unpersist()


def finish_moves(zone: FileArea, table: RawTable, number: int) -> None:
    """Move the files of a committed load that still lie where they arrived, unless this has been done."""
    done = f"_claims/{number:08d}.moved"
    if table.files.exists(done):
        return
    for file in table.log().where(F.col("load_no") == number).collect():
        if zone.exists(file["file_path"]):
            zone.move(file["file_path"], file["final_path"])
    table.files.create(done, "")
