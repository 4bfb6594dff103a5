"""Token counts per document without encoding the documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.texts import whole_text
from txnflow.llm.word_pieces import PieceTokenizer

# How byte-level vocabularies split a text before merging (contractions, words, numbers, signs, blanks).
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLANK_RUN = re.compile(r"\s{2,}(?=\S)")


class TokenCounter(PieceTokenizer):
    """Counts tokens as the tokenizer file's library would give them.

    A pre-token that is a vocabulary entry usually encodes as that one token,
    but merges can lead elsewhere. So every vocabulary string is encoded once
    when the counter is built, and only the proven ones count as one token
    without merging. Everything else is merged, once per distinct word while
    it stays in a memo of at most `memo_words` words.
    """

    def __init__(self, path: str, memo_words: int = 700_000):
        super().__init__(path, PRE_TOKEN)
        self.memo_words = memo_words
        self.single = self.prove_single_tokens()
        self.plain: dict[str, int] = {}
        self.spaced: dict[str, int] = {}

    def prove_single_tokens(self) -> frozenset[str]:
        ids = sorted(set(self.tokenizer.get_vocab().values()))
        strings = [s for s in self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
                   if s and "\ufffd" not in s and s not in self.specials]
        encoded = self.tokenizer.encode_batch(strings, add_special_tokens=False)
        return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1)

    def word(self, word: str, lead: str = "") -> int:
        return sum(1 if p in self.single else len(self.piece_ids(p)) for p in self.pieces(word, lead))

    def words(self, words: list[str], memo: dict[str, int], lead: str) -> int:
        if len(memo) > self.memo_words:
            memo.clear()
        for new in set(words).difference(memo):
            memo[new] = self.word(new, lead)
        return sum(map(memo.__getitem__, words))

    def stretch(self, text: str) -> int:
        """Tokens of a text in which a blank always belongs to the word after it."""
        first, *rest = text.split(" ")
        return (self.words([first], self.plain, "") if first else 0) + self.words(rest, self.spaced, " ")

    def count(self, text: str) -> int:
        if self.needs_library(text):
            return len(self.library_ids(text))
        total, at = 0, 0
        for run in BLANK_RUN.finditer(text):
            # Of several blanks before a word, the last one stays with the word.
            total += (self.stretch(text[at:run.start()]) if run.start() > at else 0) + self.word(run.group()[:-1])
            at = run.end() - 1
        tail = text[at:]
        body = tail.rstrip()
        if len(tail) - len(body) > 1:
            return total + (self.stretch(body) if body else 0) + self.word(tail[len(body):])
        return total + (self.stretch(tail) if tail else 0)


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than `limit` tokens).

    Counts equal the library's, without begin, end or other added special
    tokens; a special string inside a text is one token, as is its default.
    Null and empty texts have no tokens; repeated rows are counted each.
    `tokenizer_file` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            counts = pa.array([counter.count(t.as_py()) for t in batch["content"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    text = whole_text()
    return docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("content")) \
        .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)
