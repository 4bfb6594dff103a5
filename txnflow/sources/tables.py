"""Reading and writing the package's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def compact(writer: DataFrameWriter) -> DataFrameWriter:
    """Compress with zstd: hex keys, which fill most of these tables, take half the room that snappy needs."""
    return writer.option("compression", "zstd")


class TableStore:
    """Versioned Parquet tables under one folder.

    Every write goes to a new version folder and the returned DataFrame reads
    that folder back, so a table is never overwritten while it is being read
    and each write cuts the lineage of the plan that produced it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, int] = {}

    def path(self, name: str, version: int | None = None) -> str:
        version = self._versions.get(name, 0) if version is None else version
        return f"{self.root}/{name}/v{version:05d}"

    def exists(self, name: str) -> bool:
        return name in self._versions

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        version = self._versions.get(name, 0) + 1
        path = self.path(name, version)
        writer = compact(df.write.mode("errorifexists"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._versions[name] = version
        if partition_by:
            return self.read(name)
        # The schema is known, so reading back needs no footer-inference job.
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
