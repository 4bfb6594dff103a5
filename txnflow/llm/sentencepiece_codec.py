"""SentencePiece models run by the tokenizers library: rebuilt from the model file, checked for parity."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from txnflow.llm.rolling import in_steps
from txnflow.llm.texts import whole_text

MARK = "▁"  # stands for a blank in pieces
NORMAL, UNIGRAM = 1, 1
WORDS_PER_CALL = 256


def read_message(data: bytes) -> dict[int, list]:
    """The fields of a protobuf message by number: integers, or bytes for all else."""

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    fields: dict[int, list] = {}
    at = 0
    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            value: int | bytes = varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            value, at = data[at:at + size], at + size
        fields.setdefault(tag >> 3, []).append(value)
    return fields


class SentencePieceModel:
    """What a model file says: pieces with scores and kinds, and how texts are normalized."""

    def __init__(self, data: bytes):
        message = read_message(data)
        pieces = [read_message(p) for p in message[1]]
        self.pieces = [(p[1][0].decode(), struct.unpack("<f", p[2][0])[0] if 2 in p else 0.0, p.get(3, [NORMAL])[0]) for p in pieces]
        trainer, normalizer = (read_message(message[n][0]) if n in message else {} for n in (2, 3))
        self.kind = trainer.get(3, [UNIGRAM])[0]
        self.byte_fallback = bool(trainer.get(35, [0])[0])
        self.unknown = trainer.get(40, [0])[0]
        self.charsmap = normalizer.get(2, [b""])[0]
        self.dummy_prefix = bool(normalizer.get(3, [1])[0])
        self.squeeze_blanks = bool(normalizer.get(4, [1])[0])

    def merges(self) -> list[tuple[str, str]]:
        """For models that merge pairs: every way to put a piece together, best piece first."""
        score = {p: s for p, s, kind in self.pieces if kind == NORMAL}
        found = [(-s, len(left), left, p[len(left):]) for p, s in score.items()
                 for left in (p[:i] for i in range(1, len(p))) if left in score and p[len(left):] in score]
        return [(left, right) for _, _, left, right in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        unknown = self.pieces[self.unknown][0]
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.byte_fallback)
        else:
            model = models.BPE({p: i for i, (p, _, _) in enumerate(self.pieces)}, self.merges(), unk_token=unknown,
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_blanks:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(MARK))
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        strip = [decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []
        out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        return out


class Codec:
    """Encodes and decodes texts; each distinct word is encoded, compared with the
    sentencepiece library and decoded once while it stays in a memo, which is
    emptied when it holds more than `memo_words`.

    Where no piece reaches from a word into the next blank, a text's ids are
    its words' ids in a row, and it comes back when all its words do. Other
    models take whole texts.
    """

    def __init__(self, path: str, memo_words: int = 500_000):
        with open(path, "rb") as f:
            self.model = SentencePieceModel(f.read())
        self.tokenizer = self.model.tokenizer()
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        joined = any(re.search(f"[^{MARK}]{MARK}", p) for p, _, _ in self.model.pieces)
        self.by_word = self.model.dummy_prefix and not joined and not self.model.charsmap and not self.model.squeeze_blanks
        self.memo_words = memo_words
        self.memo: dict[str, bytes] = {}
        self.differing: set[str] = set()  # by the two libraries' ids
        self.lost: set[str] = set()  # not given back by their ids
        self.opening = np.array([p.startswith(MARK) for p, _, _ in self.model.pieces])

    def parts(self, text: str) -> list[str]:
        """Words without the blank before them; further blanks stay with the word after them."""
        if not self.by_word:
            return [text]
        text = text.replace(MARK, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [p[1:] for p in re.findall(" +[^ ]+| +$", " " + text)]
        return text.split(" ")

    def learn(self, new: list[str]) -> None:
        """Encode and decode new parts. Words go many to a call, as a call costs more than a word."""
        plain, alone = [], []
        for part in new:
            (plain if self.by_word and part and " " not in part else alone).append(part)
        groups = [plain[i:i + WORDS_PER_CALL] for i in range(0, len(plain), WORDS_PER_CALL)]
        texts = [" ".join(g) for g in groups]
        encoded, expected = self.both(texts)
        for group, text, ids, right, back in zip(groups, texts, encoded, expected, self.decode(expected)):
            begins = np.flatnonzero(self.opening[right]).tolist()
            if ids != right or back != text or len(begins) != len(group):  # find out which words differ
                alone += group
                continue
            packed = np.array(right, "<u4").tobytes()
            self.memo.update((word, packed[4 * a:4 * b]) for word, a, b in zip(group, begins, [*begins[1:], len(right)]))
        for part, ids, right in zip(alone, *self.both(alone)):
            if not part and self.by_word:  # a blank at the end of a text
                ids = right = [self.library.piece_to_id(MARK)]
            self.memo[part] = struct.pack(f"<{len(right)}I", *right)
            if ids != right:
                self.differing.add(part)
            if self.decode([right])[0] != part.replace(MARK, " "):
                self.lost.add(part)

    def both(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Each text's ids by the rebuilt tokenizer and by the sentencepiece library."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], self.library.encode(texts, num_threads=1)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool, bool]]:
        """Each text's packed little-endian ids, whether both libraries agree on them, and whether they decode to the text."""
        # Emptied only between calls: known words must stay until their texts are put together.
        if len(self.memo) > self.memo_words:
            for known in (self.memo, self.differing, self.lost):
                known.clear()
        parts = [self.parts(t) if t else [] for t in texts]
        if new := list(set().union(*parts).difference(self.memo)):
            self.learn(new)
        out = []
        for text, known in zip(texts, parts):
            ids = b"".join(map(self.memo.__getitem__, known))
            returns = self.lost.isdisjoint(known) or self.decode([np.frombuffer(ids, "<u4").tolist()])[0] == text.replace(MARK, " ")
            out.append((ids, self.differing.isdisjoint(known), returns))
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts of some lists of ids."""
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, ids, parity.

    The ids are the sentencepiece library's, without begin and end; `parity`
    tells whether the rebuilt tokenizer gives the same ids for every word. Null
    and empty texts have no ids. `model_file` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            encoded = [e for texts in in_steps(batch["content"]) for e in codec.encode(texts.to_pylist())]
            ids, same, _ = zip(*encoded) if encoded else ((), (), ())
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(same, pa.bool_())], ["doc_id", "ids", "parity"])

    return _contents(docs).mapInArrow(run, "doc_id long, ids array<int>, parity boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """One row per row of `encoded` (doc_id, ids): doc_id, text. Blank marks come back as blanks, null ids as null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            texts = codec.decode([i or [] for i in batch["ids"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string(), mask=batch["ids"].is_null().to_numpy(zero_copy_only=False))], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(run, "doc_id long, text string")


def check_encoding(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_crc32, parity, round_trip.

    Encodes as `encode_documents` and decodes as `decode_documents`, in one
    pass and each word once. ids_crc32 is over the ids as little-endian 32-bit numbers;
    `round_trip` tells whether the whole text comes back (with the blank mark
    as a blank).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            rows = []
            for column in in_steps(batch["content"]):
                rows += [(len(ids) // 4, zlib.crc32(ids), *checks) for ids, *checks in codec.encode(column.to_pylist())]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], names)

    types = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
    names = ["doc_id", "n_tokens", "ids_crc32", "parity", "round_trip"]
    return _contents(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, parity boolean, round_trip boolean")


def _contents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("content"))
