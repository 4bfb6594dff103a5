"""From raw documents to packed training sequences, one filter after another.

Each stage takes the documents that the previous one kept and returns those it
keeps, with all their columns; the last returns the packing. Results are
written to the shared work folder between stages, so a lost executor costs no
more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnflow.llm.exact_dedup import drop_copies
from txnflow.llm.jaccard_join import keep_one_of_similar
from txnflow.llm.packing import pack_documents
from txnflow.llm.queries import tokenizer_file
from txnflow.llm.repeats import cut_repeated_bytes
from txnflow.llm.texts import read_documents, store
from txnflow.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject toxic documents, by a model learned from the stored labels."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of texts equal up to white space."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return keep_one_of_similar(docs, words=5, percent=80)


def repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 50 bytes or more that an earlier document already holds."""
    return cut_repeated_bytes(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated strings", repeated_strings),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
