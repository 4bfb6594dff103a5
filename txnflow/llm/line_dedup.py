"""Removal of repeated runs of lines, found by overlapping three-line windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.texts import whole_text

LINES = 3


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value worked out once a row, also where `use` asks for it again for each item of an array."""
    return F.transform(F.array(value), use)[0]


def _window_keys(lines: Column) -> Column:
    """Two hashes of every three consecutive lines, in order, from hashes of the lines; none for shorter texts."""
    hashes = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b")))

    def keys(line: Column) -> Column:
        last = F.size(line) - (LINES - 1)
        starts = F.when(last >= 1, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.xxhash64(*[F.get(line, i + n)["a"] for n in range(LINES)]).alias("a"),
                                                      F.hash(*[F.get(line, i + n)["b"] for n in range(LINES)]).alias("b")))

    return _once(hashes, keys)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, kept (the text left).

    A line goes if it lies in three consecutive lines that also stand earlier:
    in a document with a smaller doc_id, or further up in the same one.
    Overlapping windows merge, so a repeated passage goes as a whole, and its
    first occurrence stays. Null texts count as one empty line; a null doc_id
    is larger than any other; rows that repeat both doc_id and text get the
    same result, as one document.
    """
    rows = docs.select("doc_id", whole_text().alias("content")).withColumn("text_hash", F.xxhash64("content"))
    ident = ["no_id", "order_id", "text_hash"]
    rows = rows.select("doc_id", F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("order_id"),
                       "text_hash", "content")
    windows = rows.select(*ident, F.posexplode(_window_keys(F.split("content", "\n"))).alias("at", "key")).select(*ident, "at", "key.a", "key.b")
    place = F.struct(*ident, "at")
    repeated = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = windows.join(repeated, ["a", "b"]).where(place > F.col("first")).groupBy(*ident).agg(F.collect_set("at").alias("starts"))
    lines = F.split("content", "\n")
    covered = F.flatten(F.transform("starts", lambda s: F.array(*(s + (i + 1) for i in range(LINES)))))
    stay = F.array_except(F.sequence(F.lit(1), F.size(lines)), covered)
    kept = F.when(F.col("starts").isNull(), F.col("content")).otherwise(_once(lines, lambda line: F.array_join(F.transform(stay, lambda i: F.get(line, i - 1)), "\n")))
    removed = F.when(F.col("starts").isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(stay))
    return rows.join(later, ident, "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), removed.cast("long").alias("n_removed"), kept.alias("kept"))
