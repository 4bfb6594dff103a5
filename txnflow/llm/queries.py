"""The operators bound to stored tables, with production parameters: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.exact_dedup import mark_copies
from txnflow.llm.importance_sampling import draw_like_target
from txnflow.llm.jaccard_join import group_similar
from txnflow.llm.line_dedup import drop_repeated_lines
from txnflow.llm.packing import pack_documents
from txnflow.llm.repeats import remove_repeated_bytes, remove_repeated_passages
from txnflow.llm.sentencepiece_codec import check_encoding
from txnflow.llm.texts import read_documents
from txnflow.llm.token_counts import count_tokens
from txnflow.llm.toxicity import score_toxicity
from txnflow.llm.vector_search import top_inner_products
from txnflow.llm.window_filling import fill_sequences


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return group_similar(read_documents(spark, data_dir), words=4, percent=85)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    return remove_repeated_bytes(read_documents(spark, data_dir), window=50)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that repeat anywhere."""
    return remove_repeated_passages(read_documents(spark, data_dir), window=35)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies, up to white space, of one with a smaller id."""
    return mark_copies(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed a context of 512 tokens."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), limit=512)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to be marked as toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return score_toxicity(read_documents(spark, data_dir), labels)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), capacity=4096)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without runs of lines that stand earlier in the corpus."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stored vectors closest to every fiftieth one, by inner product."""
    return top_inner_products(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), query_every=50, k=5)


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and checksum of each document's SentencePiece ids, checked for parity and for their way back."""
    return check_encoding(read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents drawn for likeness to the benchmark texts."""
    return draw_like_target(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def filled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4,096 tokens without padding."""
    filled = fill_sequences(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), capacity=4096)
    return filled.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
