"""Draws documents that resemble a target set of texts, by importance weights on hashed word features.

Features that the target uses more than the corpus does raise a document's
weight. Adding Gumbel noise to the weights and keeping the highest sums draws
without replacement in proportion to them, with no pass per drawn document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.texts import store
from txnflow.llm.word_pairs import hashed_features


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all `texts` fall in each bucket; only these totals reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype="int64")
        for batch in batches:
            for _, features in hashed_features(batch["text"], buckets):
                counts += np.bincount(features, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    per_task = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, dtype="int64")
    for row in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus frequency, one count added to each bucket."""
    ours, theirs = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * ours / ((s + 1) * theirs)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype="int64")


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight: the mean gain of a document's features, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, total = np.zeros(len(batch), dtype="int64"), np.zeros(len(batch), dtype="int64")
            for rows, features in hashed_features(batch["text"], len(gains)):
                first, here = rows.min(), rows - rows.min()
                counted = np.bincount(here)
                number[first:first + len(counted)] += counted
                # Sums of whole numbers far below 2**53 are exact in doubles.
                total[first:first + len(counted)] += np.bincount(here, weights=gains[features]).astype("int64")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array((number + 1) // 2), pa.array(number), pa.array(total // np.maximum(number, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw that depends on seed and id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                     buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank (null unless drawn).

    Drawn are `percent` of the documents with at least `min_words` words, by
    the highest scores, ties to the smaller doc_id. Null, empty and wordless
    texts weigh 0 and are never drawn. Repeated rows are scored and drawn each;
    a null doc_id counts as an empty one; an empty target makes every feature
    equally welcome; an empty corpus gives an empty result. Only `doc_id` and
    `text` are read.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    scored = store(weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scored")
    long_enough = F.col("n_words") >= min_words

    # Scores are whole numbers in a range that the gains and the noise bound, so
    # their histogram stays small, and the noise spreads documents over it: no
    # score holds more than about one in 2,700 of them.
    scores = scored.where(long_enough).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = scores.select(F.col("score").alias("drawn_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                           F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    placed = scored.join(scores.where("before < drawn"), (F.col("score") == F.col("drawn_score")) & long_enough, "left")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    near = placed.where("drawn_score IS NOT NULL").withColumn("rank", F.when(rank <= F.col("drawn"), rank))
    rest = placed.where("drawn_score IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return near.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
