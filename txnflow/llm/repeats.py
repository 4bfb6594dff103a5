"""Finds every repeated window of a fixed length in a corpus, and removes what repeated windows cover.

A window is `window` consecutive tokens (bytes or words) of one text. Sorting
all windows of a corpus would move many times its size, so positions are
ranked by growing lengths, and only those that are still repeated go on:

1. Windows are grouped into runs that share an anchor, the stretch of `gram`
   tokens with the least hash (see `rolling.anchored_runs`). The runs are
   sorted by (hash of the anchor, hash of the run's whole content). A content
   seen before settles all windows of its run; an anchor seen nowhere else
   settles that none of them repeats. A run whose anchor recurs in another
   content stays open.
2. Every window of an open run reaches at least half of the missing length to
   the left or to the right of its anchor. The anchors are ranked again with
   so much added on either side; where that is unique, the windows are settled.
3. The windows that are left are ranked by their whole length.

Each sort is dealt out by hash into buckets of bounded size. A task first
settles among its own entries and sends one representative per content and a
few contents per anchor, so a passage shared by a third of all documents
reaches its bucket once per task and not once per document. Entries travel as
packed columns, one row per task and bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from txnflow.llm.rolling import BYTE_CODES, StretchHash, anchored_runs, anchors_of, mix, text_bytes, word_spans
from txnflow.llm.texts import store, whole_text

Columns = dict[str, np.ndarray]

ENTRY = {"doc": "i8", "tag": "i4", "first": "u4", "length": "u1", "twice": "u1", "key": "u8"}
FOUND = {"doc": "i8", "tag": "i4", "first": "u4", "length": "u1", "state": "u1"}
SPAN = {"first": "u4", "length": "u1"}
COVERED, OPEN = 1, 2

ENTRIES_PER_SEND = 300_000
TOKENS_PER_STEP = 1 << 17
CONTENTS_PER_ANCHOR = 8
TEXT_PER_BUCKET = 8_000_000

SENT = "bucket long, sender long, entries binary"
FINDINGS = "doc_id long, tag int, covered binary, open binary"


def pack(columns: Columns, kinds: dict[str, str]) -> bytes:
    """Columns as byte planes; equal high bytes then lie together and compress away."""
    parts = []
    for name, kind in kinds.items():
        values = np.ascontiguousarray(columns[name], kind)
        if name == "doc":
            values = np.diff(values, prepend=0)
        parts.append(values.view("u1").reshape(len(values), values.itemsize).T.tobytes())
    return b"".join(parts)


def unpack(blob: bytes, kinds: dict[str, str]) -> Columns:
    n, at, out = len(blob) // sum(np.dtype(k).itemsize for k in kinds.values()), 0, {}
    for name, kind in kinds.items():
        size = np.dtype(kind).itemsize * n
        values = np.ascontiguousarray(np.frombuffer(blob, "u1", size, at).reshape(np.dtype(kind).itemsize, n).T).view(kind).reshape(n)
        out[name] = np.cumsum(values) if name == "doc" else values
        at += size
    return out


def spans_of(findings: list[bytes] | None) -> Columns:
    """What several senders found in one text, in order; rows with the same text may have found the same."""
    runs = join_columns([unpack(b, SPAN) for b in findings or ()], SPAN)
    _, rows = np.unique(runs["first"].astype("u8") << np.uint64(8) | runs["length"], return_index=True)
    return pick(runs, rows)


def join_columns(parts: list[Columns], kinds: dict[str, str]) -> Columns:
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.empty(0, kind) for k, kind in kinds.items()}


def pick(columns: Columns, rows: np.ndarray) -> Columns:
    return {k: v[rows] for k, v in columns.items()}


@dataclass(frozen=True)
class Rule:
    """When a window counts as repeated: it also starts in a document with a smaller id, or anywhere else."""

    earlier_document: bool

    def settle(self, e: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each entry: whether it is repeated, whether it stands for its content, and the
        how-manieth content of its anchor it has (from 0; -1: the anchor's only one)."""
        order = np.argsort(e["key"], kind="stable")
        n, key = len(order), e["key"][order]
        if not n:
            return np.empty(0, bool), np.empty(0, bool), np.empty(0, "int64")
        new = np.ones(n, bool)
        new[1:] = key[1:] != key[:-1]
        starts, content = np.flatnonzero(new), np.cumsum(new) - 1
        if self.earlier_document:
            doc = e["doc"][order]
            least = np.minimum.reduceat(doc, starts)[content]
            repeated, stands = doc > least, doc == least
        else:
            many = np.diff(np.append(starts, n)) > 1
            repeated, stands = (many | (np.maximum.reduceat(e["twice"][order], starts) > 0))[content], new
        fresh = np.ones(n, bool)
        fresh[1:] = (key[1:] ^ key[:-1]) >> np.uint64(32) != 0
        begin, of_anchor = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        several = np.add.reduceat(new.astype("int64"), begin) > 1
        nth = np.where(several[of_anchor], content - content[begin][of_anchor], -1)
        back = np.empty(n, "int64")
        back[order] = np.arange(n)
        return repeated[back], stands[back], nth[back]


def send(parts: Iterator[Columns], rule: Rule, buckets: int, anchors: bool) -> Iterator[pa.RecordBatch]:
    """Settle each task's entries among themselves and deal out what others must see.

    `anchors`: keys are (anchor, content) and an anchor with several contents
    leaves its runs open; else keys are whole windows.
    """
    task, sends, held, size = TaskContext.get().partitionId(), 0, [], 0

    def flush() -> pa.RecordBatch:
        e = join_columns(held, ENTRY)
        repeated, stands, nth = rule.settle(e)
        e["twice"] = repeated.astype("u1")
        beyond = anchors & stands & (nth >= CONTENTS_PER_ANCHOR)
        sent = stands & ~beyond
        # What is not sent is settled here: repeated, or open because its anchor has many contents.
        sender = task << 24 | sends
        rows = []
        for known, code in ((repeated & ~stands, COVERED), (beyond, OPEN), (beyond & repeated, COVERED)):
            if known.any():
                rows.append((sender % buckets, pack({**pick(e, known), "twice": np.full(known.sum(), 2 + code)}, ENTRY)))
        out = pick(e, sent)
        group = out["key"] >> np.uint64(32) if anchors else out["key"]
        bucket = (mix(group) % np.uint64(buckets)).astype("u2" if buckets < 1 << 16 else "i8")
        order = np.argsort(bucket, kind="stable")
        out, bucket = pick(out, order), bucket[order].astype("i8")
        at = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows += [(int(bucket[a]), pack({k: v[a:b] for k, v in out.items()}, ENTRY)) for a, b in zip(at, [*at[1:], len(bucket)])]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([sender] * len(rows), pa.int64()),
                                           pa.array([r[1] for r in rows], pa.binary())], ["bucket", "sender", "entries"])

    for part in parts:
        held.append(part)
        size += len(part["key"])
        if size >= ENTRIES_PER_SEND:
            yield flush()
            held, size, sends = [], 0, sends + 1
    if size:
        yield flush()


def find(sent: DataFrame, rule: Rule, anchors: bool) -> DataFrame:
    """Settle each bucket, then gather per sender what was found: one row per sender and document with findings.

    A document whose entries left in several sends has several rows.
    """

    def settle(table: pa.Table) -> pa.Table:
        blobs = [unpack(b.as_py(), ENTRY) for b in table["entries"]]
        e = join_columns(blobs, ENTRY)
        known = e["twice"] >= 2
        repeated, stands, nth = rule.settle(pick(e, ~known))
        e["state"] = np.where(known, e["twice"] - 2, 0).astype("u1")
        e["state"][~known] = repeated * COVERED | (anchors & stands & (nth >= 0)) * OPEN
        at = np.cumsum([0, *(len(b["key"]) for b in blobs)])
        found = [pack(pick({k: e[k][a:b] for k in FOUND}, e["state"][a:b] > 0), FOUND) for a, b in zip(at, at[1:])]
        return pa.table({"sender": table["sender"], "found": pa.array(found, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        f = join_columns([unpack(b.as_py(), FOUND) for b in table["found"]], FOUND)
        f = pick(f, np.lexsort((f["first"], f["tag"], f["doc"])))
        change = np.ones(len(f["doc"]), bool)
        change[1:] = (f["doc"][1:] != f["doc"][:-1]) | (f["tag"][1:] != f["tag"][:-1])
        at = np.flatnonzero(change)
        spans: dict[int, list[bytes]] = {COVERED: [], OPEN: []}
        for a, b in zip(at, [*at[1:], len(change)]):
            for state, packed in spans.items():
                rows = (f["state"][a:b] & state) > 0
                packed.append(pack({k: f[k][a:b][rows] for k in SPAN}, SPAN))
        return pa.table({"doc_id": pa.array(f["doc"][at], pa.int64()), "tag": pa.array(f["tag"][at], pa.int32()),
                         "covered": pa.array(spans[COVERED], pa.binary()), "open": pa.array(spans[OPEN], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(settle, "sender long, found binary") \
        .groupBy("sender").applyInArrow(gather, FINDINGS)


@dataclass(frozen=True)
class Tokens:
    """Texts as sequences of bytes or of words between ASCII white space."""

    words: bool

    def codes(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts = text_bytes(column)
        if not self.words:
            return BYTE_CODES[data], starts
        begin, end, first = word_spans(data, starts)
        return mix(StretchHash(BYTE_CODES[data]).of(begin, end)), first

    def in_steps(self, batch: pa.RecordBatch, overlap: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, tokens skipped, codes, starts) of steps that fit the processor's cache.

        A text longer than a step comes in parts that overlap by `overlap`
        tokens, so that each of its windows is whole in exactly one part.
        """
        _, at = text_bytes(batch["content"])
        row = 0
        while row < len(batch):
            to = max(row + 1, int(np.searchsorted(at, at[row] + TOKENS_PER_STEP, "right")) - 1)
            codes, starts = self.codes(batch["content"].slice(row, to - row))
            if to == row + 1 and len(codes) > 2 * TOKENS_PER_STEP:
                for skip in range(0, max(1, len(codes) - overlap), TOKENS_PER_STEP):
                    part = codes[skip:skip + TOKENS_PER_STEP + overlap]
                    yield row, skip, part, np.array([0, len(part)])
            else:
                yield row, 0, codes, starts
            row = to


def runs_of(batches: Iterator[pa.RecordBatch], tokens: Tokens, window: int, gram: int) -> Iterator[Columns]:
    for batch in batches:
        ids, tags = batch["doc_id"].to_numpy(), batch["tag"].to_numpy()
        for row, skip, codes, starts in tokens.in_steps(batch, window - 1):
            runs = anchored_runs(codes, starts, window, gram)
            text = np.searchsorted(starts, runs.first, "right") - 1
            key = (mix(runs.anchor) & np.uint64(0xFFFFFFFF00000000)) | (mix(runs.content) >> np.uint64(32))
            yield {"doc": ids[row + text], "tag": tags[row + text], "first": (runs.first - starts[text] + skip).astype("u4"),
                   "length": (runs.last - runs.first + 1).astype("u1"), "twice": np.zeros(len(text), "u1"), "key": key}


def open_runs_of(batches: Iterator[pa.RecordBatch], tokens: Tokens) -> Iterator[tuple[StretchHash, StretchHash, Columns]]:
    """The open runs of some texts at a time, placed in their joint hashes, with where each run's text begins and ends."""
    for batch in batches:
        ids, tags = batch["doc_id"].to_numpy(), batch["tag"].to_numpy()
        _, at = text_bytes(batch["content"])
        row = 0
        while row < len(batch):
            to = max(row + 1, int(np.searchsorted(at, at[row] + TOKENS_PER_STEP, "right")) - 1)
            codes, starts = tokens.codes(batch["content"].slice(row, to - row))
            parts = [spans_of(b.as_py()) for b in batch["open"].slice(row, to - row)]
            text = np.repeat(np.arange(to - row), [len(p["first"]) for p in parts])
            runs = join_columns(parts, SPAN)
            runs |= {"doc": ids[row + text], "tag": tags[row + text], "begin": starts[text], "end": starts[text + 1]}
            runs["first"] = runs["first"] + starts[text]
            yield StretchHash(codes), StretchHash(codes, 1), runs
            row = to


def entries(runs: Columns, first: np.ndarray, length: np.ndarray, key: np.ndarray) -> Columns:
    return {"doc": runs["doc"], "tag": runs["tag"], "first": (first - runs["begin"]).astype("u4"), "length": length.astype("u1"),
            "twice": np.zeros(len(first), "u1"), "key": key}


def stretch_key(one: StretchHash, two: StretchHash, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix(mix(one.of(start, end)) ^ two.of(start, end))


def longer_anchors_of(batches: Iterator[pa.RecordBatch], tokens: Tokens, window: int, gram: int) -> Iterator[Columns]:
    """Each open run in two parts: windows that reach far to the left of the anchor, and the others."""
    half = (window - gram + 1) // 2
    for one, two, runs in open_runs_of(batches, tokens):
        first, last = runs["first"], runs["first"] + runs["length"] - 1
        anchor = anchors_of(one, first, last, window, gram)
        for side, begin, end, start, stop in (
            (0, first, np.minimum(last, anchor - half), anchor - half, anchor + gram),
            (1, np.maximum(first, anchor - half + 1), last, anchor, anchor + window - half + 1),
        ):
            some = begin <= end
            r = pick(runs, some)
            key = stretch_key(one, two, start[some], stop[some]) ^ np.uint64(side)
            yield entries(r, begin[some], (end - begin + 1)[some], key)


def open_windows_of(batches: Iterator[pa.RecordBatch], tokens: Tokens, window: int) -> Iterator[Columns]:
    for one, two, runs in open_runs_of(batches, tokens):
        first = spread(runs)
        yield entries(pick(runs, np.repeat(np.arange(len(runs["first"])), runs["length"])), first, np.ones(len(first)),
                      stretch_key(one, two, first, first + window))


def spread(runs: Columns) -> np.ndarray:
    """The start of every window in the runs."""
    length = runs["length"].astype("int64")
    before = np.cumsum(length) - length
    return np.repeat(runs["first"].astype("int64") - before, length) + np.arange(length.sum())


def covered_tokens(size: int, window: int, *findings: list[bytes] | None) -> np.ndarray:
    """Which of a text's tokens lie in a repeated window."""
    change = np.zeros(size + 1, "int64")
    for blobs in findings:
        if blobs:
            runs = spans_of(blobs)
            first = runs["first"].astype("int64")
            np.add.at(change, first, 1)
            np.add.at(change, first + runs["length"] + window - 1, -1)
    return np.cumsum(change[:size]) > 0


def remove_repeats(docs: DataFrame, words: bool, window: int, gram: int, earlier_document: bool,
                   report: Callable[[bytes, Callable[[int], np.ndarray]], tuple], schema: str,
                   carried: list[str] | None = None) -> DataFrame:
    """One row per document: doc_id and what `report(text, covered)` gives, in the columns of `schema`.

    `covered(n)` tells which of a text's n tokens a repeated window covers.
    With `carried`, a struct `row` of these columns takes the place of doc_id.

    Null texts count as empty. A null doc_id counts as larger than any other.
    Rows may repeat a doc_id: with the same text they get the same result,
    with another text each is judged by itself, and neither is earlier.
    """
    tokens, rule = Tokens(words), Rule(earlier_document)
    no_id = (1 << 63) - 1
    row = F.struct(*(F.col(f"`{c}`") for c in carried)) if carried else F.col("doc_id").cast("long")
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(no_id)).alias("doc_id"), whole_text().alias("content"),
                        row.alias("row"))
    size = named.agg(F.sum(F.octet_length("content")), F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    # Only where ids repeat, the text's hash must tell rows apart.
    named = named.select("doc_id", (F.hash("content") if size[1] != size[2] else F.lit(0)).alias("tag"), "content", "row")
    buckets = (size[0] or 0) // TEXT_PER_BUCKET + 16

    runs = named.drop("row").mapInArrow(lambda it: send(runs_of(it, tokens, window, gram), rule, buckets, True), SENT)
    settled = store(find(runs, rule, True), "repeated-runs")
    by_text = ["doc_id", "tag"]

    def by_document(found: DataFrame, column: str, name: str) -> DataFrame:
        return found.where(F.length(column) > 0).groupBy(by_text).agg(F.collect_set(column).alias(name))

    def with_open(found: DataFrame, column: str) -> DataFrame:
        return named.join(by_document(found, column, "open"), by_text).select("doc_id", "tag", "content", "open")

    halves = with_open(settled, "open").mapInArrow(
        lambda it: send(longer_anchors_of(it, tokens, window, gram), Rule(False), buckets, False), SENT)
    windows = with_open(find(halves, Rule(False), False), "covered").mapInArrow(
        lambda it: send(open_windows_of(it, tokens, window), rule, buckets, False), SENT)
    late = by_document(find(windows, rule, False), "covered", "late")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n in range(len(batch)):
                content, covered, late = (batch[c][n].as_py() for c in ("content", "covered", "late"))
                rows.append(report(content.encode(), lambda size: covered_tokens(size, window, covered, late)))
            columns = zip(*rows) if rows else [()] * len(reported)
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(c, reported.field(i).type) for i, c in enumerate(columns))],
                                             ["row", *reported.names])

    reported = to_arrow_schema(StructType.fromDDL(schema))
    out = StructType([StructField("row", named.schema["row"].dataType), *StructType.fromDDL(schema)])
    judged = named.join(by_document(settled, "covered", "covered"), by_text, "left").join(late, by_text, "left") \
        .select("row", "content", "covered", "late").mapInArrow(apply, out)
    return judged if carried else judged.withColumnRenamed("row", "doc_id")


def remove_repeated_bytes(docs: DataFrame, window: int = 50, gram: int = 24) -> DataFrame:
    """Cut from each text what a document with a smaller doc_id already says, byte by byte.

    Every byte covered by a `window`-byte string that also starts in a document
    with a smaller doc_id goes. One row per document: doc_id, n_bytes,
    n_removed, n_spans (maximal removed stretches), kept_sha256.
    """

    def report(text: bytes, covered: Callable[[int], np.ndarray]) -> tuple:
        gone = covered(len(text))
        removed = int(gone.sum())
        kept = np.frombuffer(text, "u1")[~gone].tobytes() if removed else text
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return len(text), removed, spans, hashlib.sha256(kept).hexdigest()

    return remove_repeats(docs, False, window, gram, True, report, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeated_bytes(docs: DataFrame, window: int = 50, gram: int = 24) -> DataFrame:
    """The documents with their texts as `remove_repeated_bytes` leaves them, all columns kept.

    Part of a character left at a cut goes too. A column `n_chars` follows the new text.
    """

    def report(text: bytes, covered: Callable[[int], np.ndarray]) -> tuple:
        gone = covered(len(text))
        return ((np.frombuffer(text, "u1")[~gone].tobytes() if gone.any() else text).decode(errors="ignore"),)

    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeats(docs, False, window, gram, True, report, "new_text string", carried=others)
    columns = {c: F.col("row").getField(c) for c in others} | {"text": F.col("new_text")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def remove_repeated_passages(docs: DataFrame, window: int = 35, gram: int = 9) -> DataFrame:
    """Cut every passage of `window` words or more that stands more than once, wherever, all its places included.

    One row per document: doc_id, n_words, n_removed, kept_sha256 (of the kept
    words joined by one space).
    """

    def report(text: bytes, covered: Callable[[int], np.ndarray]) -> tuple:
        words = text.translate(ONE_SPACE).split(b" ")
        words = [w for w in words if w]
        gone = covered(len(words))
        kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
        return len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()

    return remove_repeats(docs, True, window, gram, False, report, "n_words long, n_removed long, kept_sha256 string")


ONE_SPACE = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in range(256))
