"""Landing files to the raw table as a file stream: each file consumed exactly once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.sources import landing
from txnflow.sources.ingest import dataset_prefix, write_files
from txnflow.streaming.raw_stream import _run


def _load_micro_batch(spark: SparkSession, text: DataFrame, epoch: int, root: str, dataset: str,
                      raw_dir: str) -> None:
    """Parse one micro-batch of lines and write each file's rows to the file's own partition.

    The stamp is taken when the micro-batch runs. Writing with dynamic
    partition overwrite makes a retried micro-batch replace, not repeat, its
    rows; files that share a batch number do not touch each other.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    lines = landing.number_lines(text, "path")
    parsed = landing.parse_lines(lines).persist()
    bad = landing.bad_lines(parsed)
    if not bad.isEmpty():
        bad.write.mode("overwrite").parquet(f"{root}/landing/error/{dataset}/epoch={epoch:08d}")
    good = landing.stamp(landing.good_rows(parsed), now)
    if not good.isEmpty():
        write_files(good, raw_dir)
    parsed.unpersist()


def stream_landing(spark: SparkSession, root: str, dataset: str, raw_dir: str, checkpoint: str,
                   files_per_batch: int = 1) -> None:
    """Consume every new file of the dataset, oldest first, and stop when none is left.

    The checkpoint records consumed files, so a restart continues after the
    last committed micro-batch and a run with no new files adds nothing.
    """
    root = root.rstrip("/")
    source = f"{root}/{dataset_prefix(dataset)}"
    rel = F.regexp_extract(F.col("_metadata.file_path"),
                           r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + landing._path_regex(root) + "/(.*)$", 1)
    stream = (
        spark.readStream.format("text").option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(source)
        .select("value", rel.alias("path"), F.col("_metadata.file_block_start").alias("block_start"))
    )
    q = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: _load_micro_batch(spark, df, epoch, root, dataset, raw_dir))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
