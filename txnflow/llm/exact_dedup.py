"""Exact deduplication of texts that are equal up to white space, safe against huge groups of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.texts import SPACES, whole_text


def normalized_text() -> Column:
    return F.regexp_replace(whole_text(), SPACES, " ")


def _fingerprint() -> list[Column]:
    text = normalized_text()
    return [F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("second_hash")]


def text_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per distinct text: text_sha256, second_hash, keep_id, group_size.

    Copies are combined three times: within each input split (Spark's partial
    aggregation), then within each of `salts` salted parts of a digest's
    group, then across the salts. The full text is part of the grouping key
    at every stage, so two texts with one digest never merge, and no task
    ever sees more than one row per split or salt of a huge group.
    """
    key = ["text_sha256", "second_hash", "normalized"]
    rows = docs.select("doc_id", normalized_text().alias("normalized")).select(
        "doc_id", "normalized", F.sha2("normalized", 256).alias("text_sha256"),
        F.xxhash64("normalized").alias("second_hash"), F.pmod(F.hash("doc_id"), F.lit(salts)).alias("salt"))
    salted = rows.groupBy("salt", *key).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return salted.groupBy(*key).agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")) \
        .drop("normalized")


def _members(docs: DataFrame) -> DataFrame:
    """Distinct (doc_id, text) with the number of rows that repeat it."""
    return docs.select("doc_id", *_fingerprint()).groupBy("doc_id", "text_sha256", "second_hash") \
        .agg(F.count(F.lit(1)).alias("repeats"))


def mark_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id is kept. Null texts count
    as empty; a null doc_id is larger than any other; of rows that repeat both
    doc_id and text exactly one is kept. An empty table gives an empty result,
    and columns other than doc_id and text are not read.
    """
    return (
        _members(docs).join(text_groups(docs, salts), ["text_sha256", "second_hash"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The documents that `mark_copies` keeps, with all their columns."""
    key = ["text_sha256", "second_hash"]
    winners = text_groups(docs, salts)
    named = docs.select(F.struct("*").alias("row"), *_fingerprint())
    first = named.join(winners, key).where(F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
    # A group of one row needs no tie-break. Elsewhere rows may repeat a doc_id together with its text.
    single = first.where("group_size = 1").select("row.*")
    tied = first.where("group_size > 1").dropDuplicates(key).select("row.*")
    return single.unionByName(tied)
