"""Fills training sequences with tokenized documents: best fit, longest first, and no padding.

Documents are packed where they are read, some thousand at a time, so nothing
is shuffled and a lost executor costs its own tasks. What does not fill a
whole sequence joins the next documents of the task; the task's last tokens
go to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.packing import WordEncoder, pack_ids
from txnflow.llm.texts import whole_text

# Tokens that a task gathers before it packs them, 4 bytes each.
GATHERED_TOKENS = 2_000_000


class Piece(NamedTuple):
    """`length` tokens of a document from `start` on; `ids` holds the document's tokens from `held_from` on."""

    length: int
    start: int
    doc_id: int | None
    doc_tokens: int
    ids: bytes
    held_from: int = 0

    def part(self, skip: int, length: int) -> Piece:
        return self._replace(start=self.start + skip, length=length)

    def tokens(self) -> bytes:
        at = 4 * (self.start - self.held_from)
        return self.ids[at:at + 4 * self.length]

    def detached(self) -> Piece:
        """The same piece without the rest of its document."""
        return self._replace(ids=self.tokens(), held_from=self.start)


class OpenWindows:
    """Open windows by the room they have left, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, room: int, sequence: int, offset: int) -> None:
        if room:
            self.windows[room].append((sequence, offset))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.windows[room].pop()

    def tightest(self, length: int) -> int:
        """The least room of at least `length`; 0 if no window has that much."""
        node = self.leaves + length
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return 0
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves

    def widest(self) -> int:
        """The most room that any window has; 0 if all are full."""
        node = 1
        while self.open[1] and node < self.leaves:
            node = 2 * node + 1 if self.open[2 * node + 1] else 2 * node
        return node - self.leaves if self.open[1] else 0


def fill_windows(pieces: list[Piece], sizes: list[int], first_sequence: int) -> tuple[list[tuple[Piece, int, int]], list[Piece]]:
    """Fill windows of the given sizes, which hold no more tokens than the pieces do.

    Returns (piece, sequence, offset) and the pieces left over. A piece is cut
    only when no window has room for it: the widest one takes its beginning,
    and the end waits among the pieces of its own length.
    """
    windows = OpenWindows(max(sizes, default=0))
    for n, size in enumerate(sizes):
        windows.add(size, first_sequence + n, 0)
    waiting: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        waiting[piece.length].append(piece)
    placed, left = [], []
    for length in range(max(waiting, default=0), 0, -1):
        for piece in waiting.pop(length, ()):
            room = windows.tightest(length) if length < windows.leaves else 0
            if not room:
                room = windows.widest()
                if not room:
                    left.append(piece)
                    continue
                waiting[length - room].append(piece.part(room, length - room))
                piece = piece.part(0, room)
            sequence, offset = windows.take(room)
            placed.append((piece, sequence, offset))
            windows.add(room - piece.length, sequence, offset + piece.length)
    return placed, left


# ASCII signs that stand on their own after a word; the apostrophe can start a contraction.
SIGNS = string.punctuation.replace("'", "")


class StemEncoder(WordEncoder):
    """Remembers the parts of words too: many new words are known ones with other signs after them."""

    def __init__(self, path: str, memo_words: int = 700_000):
        super().__init__(path, memo_words)
        self.memo = KnownParts(self)

    def encode(self, text: str) -> bytes:
        if self.needs_library(text):
            return pack_ids(self.library_ids(text))
        if len(self.memo) > self.memo_words:
            self.memo.clear()
        return b"".join(map(self.memo.__getitem__, unicodedata.normalize("NFC", text).lower().split()))


class KnownParts(dict):
    """Ids by word or part of a word, worked out when first asked for."""

    def __init__(self, encoder: StemEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(SIGNS)
        parts = [stem, word[len(stem):]] if stem.isalpha() and len(stem) < len(word) else self.encoder.pieces(word)
        if len(parts) != 1:
            ids = b"".join(map(self.__getitem__, parts))
        elif word.isascii() and word.isprintable():
            ids = pack_ids([t.id for t in self.encoder.merge(parts[0])])
        else:
            ids = pack_ids(self.encoder.piece_ids(parts[0]))
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(path: str) -> StemEncoder:
    return StemEncoder(path)


def fill_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and the piece's ids.

    `ids` are little-endian unsigned 32-bit numbers. Each document is its
    tokens followed by `end_id`; null and empty texts are that one id. Documents
    longer than `capacity` are first cut into full sequences; others are cut
    only where that saves padding. Repeated rows are packed each, columns other
    than doc_id and text are not read, and an empty table gives an empty result.
    """

    def pack(pieces: list[Piece], sizes: list[int], first: int) -> tuple[pa.RecordBatch, list[Piece]]:
        placed, left = fill_windows(pieces, sizes, first)
        columns = zip(*((p.doc_id, p.start, p.length, p.doc_tokens, sequence, offset, p.tokens())
                        for p, sequence, offset in placed))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names), left

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), pack_ids([end_id])
        sequence, pieces, tokens = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["content"]):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                pieces += [Piece(min(capacity, n - at), at, doc_id.as_py(), n, ids) for at in range(0, n, capacity)]
                tokens += n
                if tokens >= max(GATHERED_TOKENS, capacity):
                    full = tokens // capacity
                    rows, left = pack(pieces, [capacity] * full, sequence)
                    yield rows
                    pieces, tokens, sequence = [p.detached() for p in left], tokens - full * capacity, sequence + full
        full = tokens // capacity
        rest = tokens - full * capacity
        powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        if pieces:
            yield pack(pieces, [capacity] * full + powers, sequence)[0]

    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("content")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
