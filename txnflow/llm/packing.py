"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Only how many pieces there are of each length matters for the packing, so the
packing itself is solved on that histogram, whose size is bounded by the
sequence length and not by the corpus. Spark cuts the documents, counts the
lengths, ranks the pieces within their length and looks up each one's place.
"""

from __future__ import annotations

import struct
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.texts import store, whole_text
from txnflow.llm.word_pieces import PieceTokenizer

# How the word vocabulary splits a normalized text: contractions, words, single digits, signs.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Place(NamedTuple):
    """Pieces number first_rank, first_rank + 1, ... of one length: `per_sequence` of them side by
    side from `offset` on in each of the consecutive sequences starting at `sequence`."""

    length: int
    first_rank: int
    sequence: int
    offset: int
    per_sequence: int


class SequencePlan:
    """Packs a histogram of piece lengths into sequences of `capacity` tokens."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = Counter({length: n for length, n in histogram.items() if n > 0})
        self.used: Counter[int] = Counter()
        self.places: list[Place] = []
        self.sequences = 0
        self.fix_dominating_sets()
        self.fixed_sequences = self.sequences
        self.best_fit()

    def put(self, length: int, n: int, sequence: int, offset: int, per_sequence: int = 1) -> None:
        self.places.append(Place(length, self.used[length], sequence, offset, per_sequence))
        self.used[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def fix(self, length: int, partner: int | None, n: int) -> None:
        self.put(length, n, self.sequences, 0)
        if partner:
            self.put(partner, n, self.sequences, length)
        self.sequences += n

    def fix_dominating_sets(self) -> None:
        """Close sequences that some optimal packing contains (Martello and Toth's dominance).

        For the largest piece, a set dominates when every other set that fits
        beside it could be exchanged for it without needing more sequences:
        the piece alone if nothing fits beside it; with a partner that fills
        the sequence exactly; with the largest partner that fits, if no two
        pieces fit. Each fix shrinks the instance, so passes repeat until
        one fixes nothing.
        """
        changed = True
        while changed:
            changed = False
            lengths = sorted(self.left)
            for length in reversed(lengths):
                while n := self.left.get(length, 0):
                    room = self.capacity - length
                    others = self.left.copy()
                    others[length] -= 1
                    small = list(islice((x for x in lengths if others.get(x, 0) > 0), 2))
                    two = 2 * small[0] if small and others[small[0]] > 1 else sum(small) if len(small) > 1 else None
                    if not small or small[0] > room:
                        partner = None
                    elif others.get(room, 0) > 0:
                        partner = room
                    elif two is None or two > room:
                        partner = max(x for x in lengths if x <= room and others.get(x, 0) > 0)
                    else:
                        break
                    self.fix(length, partner, n if partner is None else n // 2 if partner == length else min(n, self.left[partner]))
                    changed = True

    def best_fit(self) -> None:
        """Longest first, each piece into the open sequence it leaves the least room in."""
        rooms: list[int] = []  # sorted rooms for which `open_runs` has sequences
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def leave_open(room: int, sequence: int, n: int) -> None:
            if room and n:
                if not open_runs[room]:
                    insort(rooms, room)
                open_runs[room].append((sequence, n))

        for length in sorted(self.left, reverse=True):
            while n := self.left.get(length, 0):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    sequence, run = open_runs[room].pop()
                    if not open_runs[room]:
                        rooms.pop(at)
                else:
                    room = self.capacity
                    sequence, run = self.sequences, -(-n // (room // length))
                    self.sequences += run
                each = room // length
                full = min(run, n // each)
                if full:
                    self.put(length, full * each, sequence, self.capacity - room, each)
                    leave_open(room - each * length, sequence, full)
                if full < run:
                    rest = n - full * each if n // each == full else 0
                    if rest:
                        self.put(length, rest, sequence + full, self.capacity - room, rest)
                        leave_open(room - rest * length, sequence + full, 1)
                        full += 1
                    leave_open(room, sequence + full, run - full)


class WordEncoder(PieceTokenizer):
    """Encodes texts as the tokenizer file's library does, merging each distinct word once.

    The vocabulary drops white space and never merges across it, so a text's
    ids are its words' ids in a row. Words are kept, packed as little-endian
    32-bit ids, in a memo of at most `memo_words`.
    """

    def __init__(self, path: str, memo_words: int = 700_000):
        # Sigma is lower-cased by context in Python, dotted I to two characters.
        super().__init__(path, WORD_PARTS, unsettled="\u03a3\u0130")
        self.memo_words = memo_words
        self.memo: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        return pack_ids([i for piece in self.pieces(word) for i in self.piece_ids(piece)])

    def encode(self, text: str) -> bytes:
        if self.needs_library(text):
            return pack_ids(self.library_ids(text))
        words = unicodedata.normalize("NFC", text).lower().split()
        if len(self.memo) > self.memo_words:
            self.memo.clear()
        if new := list(set(words).difference(self.memo)):
            self.memo.update(zip(new, map(self.word, new)))
        return b"".join(map(self.memo.__getitem__, words))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenized documents as pieces of at most `capacity` tokens, numbered by length within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = _encoder(tokenizer_file), TaskContext.get().partitionId(), Counter()
        end = pack_ids([end_id])
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["content"]):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(part), seen[length]))
                    seen[length] += 1
            if rows:
                row, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types)),
                     pa.array([task] * len(rows), pa.int32())], names)

    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task_rank", "task"]
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("content")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, task_rank long, task int")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Each document is its token ids followed by `end_id`; null and empty texts
    are that one id. Only documents longer than `capacity` are cut. Repeated
    rows are packed each, columns other than doc_id and text are not read and
    an empty table gives an empty result.
    """
    pieces = store(cut_documents(docs, tokenizer_file, capacity, end_id), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    by_length: dict[int, list[Place]] = defaultdict(list)
    for place in SequencePlan(histogram, capacity).places:
        by_length[place.length].append(place)
    places = {length: np.array(rows, dtype="int64").T for length, rows in by_length.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch[c].to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty(len(lengths), "int64"), np.empty(len(lengths), "int64")
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                _, first, start, begin, each = places[length]
                at = np.searchsorted(first, ranks[rows], "right") - 1
                nth = ranks[rows] - first[at]
                sequence[rows] = start[at] + nth // each[at]
                offset[rows] = begin[at] + nth % each[at] * length
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return pieces.join(starts, ["length", "task"]).select(*kept, (F.col("before") + F.col("task_rank")).alias("rank")) \
        .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
