"""What the text operators share: white space, stored tables, shared work folders, stable letters."""

from __future__ import annotations

import unicodedata
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.session import shared_dir

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

# Information separators: white space to Python but not to tokenizer libraries.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm-{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class SettledLetters(dict):
    """Tells whether a character means the same to every Unicode version since 3.2.

    Tokenizer libraries carry their own Unicode tables. A shortcut that splits
    text in Python is exact only for characters on which all tables agree;
    texts with any other character take the library's own path.
    """

    def __init__(self, except_for: str = ""):
        super().__init__((c, False) for c in except_for)

    def __missing__(self, char: str) -> bool:
        old = unicodedata.ucd_3_2_0.category(char)
        self[char] = settled = old not in ("Cn", "Cs", "Co") and old == unicodedata.category(char)
        return settled

    def covers(self, text: str) -> bool:
        if any(c in text for c in SEPARATORS):
            return False
        return text.isascii() or all(map(self.__getitem__, set(text)))
