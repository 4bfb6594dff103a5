"""Toxicity scores: a learned lexicon, found despite misspellings, weighed by its context."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.lexicon import FuzzyLexicon
from txnflow.llm.texts import store, whole_text

QUOTES = "\"“”„«»‹›"
EDGES = ".,;:!?()[]{}<>*'’‘…-_/|" + QUOTES


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


class TextScanner:
    """Counts lexicon hits in a text by context; looks each distinct word up once."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], window: int, memo_words: int = 700_000):
        self.lexicon = FuzzyLexicon(words, stems)
        self.window = window
        self.memo_words = memo_words
        self.seen: set[str] = set()
        self.hits: dict[str, tuple[float, bool]] = {}

    def features(self, text: str) -> list[float]:
        """Weight of direct, quoted and misspelled hits, their density and the number of different terms."""
        words = text.lower().split()
        distinct = set(words)
        if len(self.seen) > self.memo_words:
            self.seen.clear()
        new = distinct - self.seen
        self.seen |= new
        for word in new:
            found = self.lexicon.find(word.strip(EDGES))
            if found[0]:
                self.hits[word] = found
        direct = quoted = misspelled = 0.0
        terms = self.hits.keys() & distinct
        if terms:
            for at, word in enumerate(words):
                if word in terms:
                    weight, near = self.hits[word]
                    if self.is_quoted(words, at):
                        quoted += weight
                    elif near:
                        misspelled += weight
                    else:
                        direct += weight
        return [math.log1p(direct), direct / math.sqrt(len(words) + 10), math.log1p(quoted), math.log1p(misspelled),
                math.log1p(len({w.strip(EDGES) for w in terms}))]

    def is_quoted(self, words: list[str], at: int) -> bool:
        """Whether quotation marks open before the word and close after it, both within the window."""
        before = "".join(words[max(0, at - self.window):at]) + words[at][:1]
        after = words[at][1:] + "".join(words[at + 1:at + 1 + self.window])
        return any(q in before for q in QUOTES) and any(q in after for q in QUOTES)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and weights, small enough to travel with a task."""

    words: dict[str, float]
    stems: dict[str, float]
    weights: tuple[float, ...]
    window: int = 6

    def scores(self, batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        scanner, weights = TextScanner(self.words, self.stems, self.window), np.array(self.weights)
        for batch in batches:
            x = np.array([[1.0, *scanner.features(t.as_py() or "")] for t in batch[column]]).reshape(-1, len(weights))
            yield batch, _logistic(x @ weights)

    def below(self, docs: DataFrame, threshold: float) -> DataFrame:
        """The rows of `docs`, unchanged, whose text scores below the threshold."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, score in self.scores(batches, "text"):
                yield batch.filter(pa.array(score < threshold))

        return docs.mapInArrow(run, docs.schema)

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) of every row; null counts as an empty text."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, score in self.scores(batches, "content"):
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], ["doc_id", "score"])

        return docs.select(F.col("doc_id").cast("long"), whole_text().alias("content")).mapInArrow(run, "doc_id long, score double")


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton steps; no hit may speak for a clean text."""
    free = np.ones(x.shape[1], bool)
    while True:
        xs, w = x[:, free], np.zeros(free.sum())
        penalty = np.diag([1e-6, *[ridge] * (free.sum() - 1)])
        for _ in range(steps):
            p = _logistic(xs @ w)
            w += np.linalg.solve(xs.T @ (xs * (p * (1 - p) + 1e-9)[:, None]) + penalty, xs.T @ (y - p) - penalty @ w)
        full = np.zeros(x.shape[1])
        full[free] = w
        if (full[1:] >= 0).all():
            return full
        free &= (full >= 0) | (np.arange(len(full)) == 0)


def learn_lexicon(sample: DataFrame, toxic: int, clean: int, size: int, min_docs: int) -> tuple[dict[str, float], dict[str, float]]:
    """Words, and stems of four to six letters, that mark toxic documents in the labelled sample.

    A term's weight is the log of how much more often toxic documents hold it,
    taken at the lower end of its sampling error, so that rare chance finds
    stay out. At most `size` terms are kept.
    """
    words = F.array_distinct(F.split(F.lower("content"), r"[^\p{L}\p{M}\p{N}]+"))

    def stems(letters: int) -> Column:
        longer = F.filter("words", lambda w: F.length(w) > letters)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, letters), F.lit("*")))

    terms = sample.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat("words", *map(stems, (4, 5, 6))))).alias("term"))
    t, c = F.col("t"), F.col("c")
    low = (t - F.sqrt(t)) / toxic
    weight = F.log(low / ((c + F.sqrt(c + 1.0)) / clean))
    found = (
        terms.where(F.length("term") >= 3).groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .where(t >= min_docs).withColumn("weight", weight).where("weight > 1.5")
        .orderBy(F.desc(F.col("weight") * F.sqrt("t")), "term").limit(size).collect()
    )
    both = {r["term"]: r["weight"] for r in found}
    return {k: v for k, v in both.items() if k[-1] != "*"}, {k[:-1]: v for k, v in both.items() if k[-1] == "*"}


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, lexicon_size: int = 400, min_docs: int = 5) -> ToxicityModel:
    """Fit the model on at most `sample_rows` labelled documents outside the held-out quarter.

    The sample is drawn by a hash of doc_id. Labels other than 0 and 1 and
    labels without a document are passed over; without both classes every
    text gets the score 0.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    sample = store(docs.select("doc_id", whole_text().alias("content")).join(F.broadcast(chosen), "doc_id").select("content", "toxic"), "toxicity-sample")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return ToxicityModel({}, {}, (-30.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    model = ToxicityModel(*learn_lexicon(sample, n[1], n[0], lexicon_size, min_docs), ())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TextScanner(model.words, model.stems, model.window)
        for batch in batches:
            x = [scanner.features(t.as_py()) for t in batch["content"]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch["toxic"]], ["x", "toxic"])

    rows = sample.mapInArrow(run, "x array<double>, toxic int").collect()
    weights = fit_weights(np.array([[1.0, *r["x"]] for r in rows]), np.array([float(r["toxic"]) for r in rows]))
    return ToxicityModel(model.words, model.stems, tuple(map(float, weights)))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **fit: int) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from `threshold` on).

    Only the text decides the score. Null and empty texts are scored as texts
    without a hit; repeated rows are scored each; further columns are not read.
    """
    return learn_toxicity(docs, labels, **fit).score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **fit: int) -> DataFrame:
    """The documents scored below `threshold`, with all their columns."""
    return learn_toxicity(docs, labels, **fit).below(docs, threshold)
