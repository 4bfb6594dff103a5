"""Groups documents whose word shingles overlap, by partition-and-enumerate signatures (PartEnum).

Two sets with a Jaccard similarity of at least s differ in at most
k = (1 - s) / (1 + s) * (their sizes' sum) elements. Split the hash range of
all shingles into more than k parts, and at least one part of the two sets is
equal. So each set signs each of its parts, and similar sets share a signature.
Parts and k depend on a band of sizes; a set signs in its own band and in the
next one, so that sets of neighbouring bands meet too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.repeats import join_columns, pack, unpack
from txnflow.llm.rolling import LOWER_CODES, StretchHash, in_steps, mix, text_bytes, word_spans
from txnflow.llm.texts import store, whole_text
from txnflow.operators.graph import connected_components
from txnflow.session import new_run_dir
from txnflow.sources.tables import TableStore

SIGNATURE = {"doc": "i8", "key": "u8"}
SKETCH_BITS = 2048
SIGNATURES_PER_SEND = 1_500_000
TEXT_PER_BUCKET = 8_000_000
BLOCK = 8192
PAIRS_AT_ONCE = 1 << 18
PAIRS_PER_TURN = 1 << 16


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: `words` consecutive words, A-Z in lower case.

    A text with fewer words has its whole sequence as its only shingle, one
    without words has none.
    """
    for part in in_steps(column):
        data, starts = text_bytes(part)
        begin, end, first = word_spans(data, starts)
        codes = mix(StretchHash(LOWER_CODES[data]).of(begin, end))
        one, two = StretchHash(codes), StretchHash(codes, 1)
        for a, b in zip(first[:-1], first[1:]):
            start = np.arange(a, max(a + 1, b - words + 1) if b > a else a)
            stop = np.minimum(start + words, b)
            yield np.unique(mix(one.of(start, stop)) ^ two.of(start, stop))


class Bands:
    """Size bands for a similarity of at least `percent` in 100, with the parts each band is split into."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]
        self.splits: dict[int, tuple[int, int]] = {}

    def of(self, size: int) -> int:
        """Sizes in a band and the next one cover all partners of a size."""
        while self.lows[-1] <= size:
            self.lows.append(max(self.lows[-1] + 1, self.lows[-1] * 100 // self.percent + 1))
        return int(np.searchsorted(self.lows, size, "right")) - 1

    def parts(self, band: int) -> tuple[int, int]:
        """(number of parts, differences at most) for sets that meet in this band.

        There are enough parts that even the smallest set seldom leaves so
        many of them empty that it must sign again.
        """
        if band not in self.splits:
            while len(self.lows) <= band + 1:
                self.of(self.lows[-1])
            smallest, largest = self.lows[max(0, band - 1)], self.lows[band + 1] - 1
            n = k = 2 * largest * (100 - self.percent) // (100 + self.percent)
            spare = -1.0
            while n - k <= spare or n == k:
                n += 1
                empty = n * math.exp(-smallest / n)
                spare = empty + math.sqrt(empty) if n > 4 else 0
            self.splits[band] = n, k
        return self.splits[band]


def signatures(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """The signatures of one set.

    Equal parts may both be empty, and empty parts say nothing. Where a set
    has so many of them that all parts it shares with a partner could be
    empty, it signs once more with another split; its partner, having the
    same empty parts, does too or shares a filled part already.
    """
    out = []
    own = bands.of(len(shingles))
    for band in (own, own + 1):
        n, k = bands.parts(band)
        split = 0
        while True:
            part = (mix(shingles + np.uint64(split + 1)) >> np.uint64(32)).astype("int64") % n
            order = np.argsort(part, kind="stable")
            at = np.flatnonzero(np.diff(part[order], prepend=-1))
            filled = part[order][at].astype("u8")
            content = np.add.reduceat(mix(shingles)[order], at)
            out.append(mix(content + mix(filled + np.uint64(band << 40 | split << 32))))
            if n - len(at) < n - k:
                break
            split += 1
    return np.concatenate(out)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of 2,048 classes of shingles whether the set holds an odd number of them.

    Two sketches differ in no more bits than the sets do in elements, so a
    pair whose sketches differ too much can be ruled out without error.
    """
    count = np.bincount((mix(shingles) >> np.uint64(40)).astype("int64") % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits((count & 1).astype("u1")).tobytes()


def describe(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_hash and parity sketch of every row with a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["content"], words))
            whole = np.array([mix(s).sum(dtype="uint64") if len(s) else 0 for s in sets], "uint64").view("int64")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()),
                 pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_hash long, sketch binary")


def sign(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """All signatures, dealt out by hash; within a task, only the first of equal sets signs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen, held, size = Bands(percent), set(), [], 0

        def flush() -> pa.RecordBatch:
            e = join_columns(held, SIGNATURE)
            bucket = (e["key"] % np.uint64(buckets)).astype("u2" if buckets < 1 << 16 else "i8")
            order = np.argsort(bucket, kind="stable")
            e, bucket = {k: v[order] for k, v in e.items()}, bucket[order].astype("i8")
            at = np.flatnonzero(np.diff(bucket, prepend=-1))
            blobs = [pack({k: v[a:b] for k, v in e.items()}, SIGNATURE) for a, b in zip(at, [*at[1:], len(bucket)])]
            return pa.RecordBatch.from_arrays([pa.array(bucket[at], pa.int64()), pa.array(blobs, pa.binary())], ["bucket", "entries"])

        for batch in batches:
            for doc, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["content"], words)):
                whole = int(mix(shingles).sum(dtype="uint64"))
                if len(shingles) and whole not in seen:
                    seen.add(whole)
                    keys = signatures(shingles, bands)
                    held.append({"doc": np.full(len(keys), doc), "key": keys})
                    size += len(keys)
                if size >= SIGNATURES_PER_SEND:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    return docs.mapInArrow(run, "bucket long, entries binary")


def meet(signed: DataFrame) -> DataFrame:
    """The groups of documents that share a signature, each different group once per bucket: meeting, doc_id."""

    def run(table: pa.Table) -> pa.Table:
        e = join_columns([unpack(b.as_py(), SIGNATURE) for b in table["entries"]], SIGNATURE)
        order = np.lexsort((e["doc"], e["key"]))
        doc, key = e["doc"][order], e["key"][order]
        new = np.diff(key, prepend=key[:1] ^ np.uint64(1)) != 0
        again = ~new & (np.diff(doc, prepend=doc[:1] - 1) == 0)
        doc, new = doc[~again], new[~again]
        starts = np.flatnonzero(new)
        size = np.diff(np.append(starts, len(doc)))
        meeting = np.add.reduceat(mix(doc.astype("u8")), starts) if len(doc) else np.empty(0, "u8")
        _, first = np.unique(meeting, return_index=True)
        chosen = np.zeros(len(starts), bool)
        chosen[first] = True
        rows = np.repeat(chosen & (size > 1), size)
        return pa.table({"meeting": pa.array(np.repeat(meeting, size)[rows].view("int64")), "doc_id": pa.array(doc[rows])})

    return signed.groupBy("bucket").applyInArrow(run, "meeting long, doc_id long")


def close_pairs(sketch: np.ndarray, size: np.ndarray, group: np.ndarray, percent: int, rows: range, columns: range) -> Iterator[np.ndarray]:
    """(row, column, sketch distance, largest distance allowed) of pairs whose sketches allow the similarity,
    at least PAIRS_AT_ONCE at a time. Pairs that lie in one group when their row is reached are left out."""
    held, n = [], 0
    for a in rows:
        b = np.arange(max(columns.start, a + 1), columns.stop)
        b = b[group[b] != group[a]]
        allowed = (size[a] + size[b]) * (100 - percent) // (100 + percent)
        distance = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype="int64")
        near = (distance <= allowed) & (np.minimum(size[a], size[b]) * 100 >= percent * np.maximum(size[a], size[b]))
        if near.any():
            held.append(np.stack([np.full(near.sum(), a), b[near], distance[near], allowed[near]]))
            n += held[-1].shape[1]
        if n >= PAIRS_AT_ONCE:
            yield np.concatenate(held, axis=1)
            held, n = [], 0
    if held:
        yield np.concatenate(held, axis=1)


def join_groups(group: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join groups, in place, by the pairs that are expected to hold, closest first: those pairs, and borderline ones."""
    labels, at = np.unique(group, return_inverse=True)
    root = list(range(len(labels)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    order = np.argsort(pairs[2], kind="stable")
    pairs = pairs[:, order]
    # The sketch hides about distance^2 / bits differences.
    expected = pairs[2] + 2 * pairs[2] * pairs[2] / SKETCH_BITS + 2 <= pairs[3]
    sure = pairs[:2, expected]
    joins = np.zeros(sure.shape[1], bool)
    for n, (a, b) in enumerate(at[sure].T.tolist()):
        left, right = find(a), find(b)
        if left != right:
            joins[n] = True
            root[right] = left
    group[:] = labels[[find(x) for x in range(len(labels))]][at]
    return sure[:, joins], pairs[:2, ~expected]


def choose_links(sketch: np.ndarray, size: np.ndarray, component: np.ndarray, rejected: np.ndarray, percent: int,
                 rows: range, columns: range, borderline: int) -> np.ndarray:
    """The pairs (row, column) to compare in full: those that connect what is not connected yet.

    A pair well within the limit is expected to hold, so it stands for all
    others between its two sides; a borderline pair stands only for itself.
    Should an expected pair fail, the next turn offers its substitutes. With
    more than `borderline` such pairs found, the rest waits for the next turn.
    `rejected` holds row * number of rows + column of pairs that failed, sorted.
    """
    group, chosen, doubtful = component.copy(), [], np.empty((2, 0), "int64")
    for pairs in close_pairs(sketch, size, group, percent, rows, columns):
        if len(rejected):
            key = pairs[0] * len(group) + pairs[1]
            pairs = pairs[:, rejected[np.minimum(np.searchsorted(rejected, key), len(rejected) - 1)] != key]
        sure, more = join_groups(group, pairs)
        chosen.append(sure)
        doubtful = np.concatenate([doubtful, more], axis=1)
        doubtful = doubtful[:, group[doubtful[0]] != group[doubtful[1]]]
        if doubtful.shape[1] > borderline:
            break
    return np.concatenate([*chosen, doubtful], axis=1)


def rejected_pairs(ids: np.ndarray, partners: pa.ChunkedArray) -> np.ndarray:
    """Failed pairs among `ids` in the form `choose_links` takes, from each one's list of partners."""
    owner = np.repeat(np.arange(len(ids)), pc.fill_null(pc.list_value_length(partners), 0).to_numpy())
    other = pc.list_flatten(partners).to_numpy()
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, other, sorter=order), len(ids) - 1)]
    owner, at = owner[ids[at] == other], at[ids[at] == other]
    return np.sort(np.minimum(owner, at) * len(ids) + np.maximum(owner, at))


def in_blocks(members: DataFrame, large: DataFrame | None, turn: int, tasks: int) -> DataFrame:
    """The members with `task` and `block`; those of `large` meetings (meeting, blocks) are dealt out in blocks.

    In the first two turns each block is a meeting of its own, with other
    members each time, and a document goes to its largest meeting only: near
    copies have most of their meetings in common. That connects a large group
    of them without looking at all its pairs. Later turns look at every large
    meeting that is not connected by then. Its largest component is not
    compared with itself; only the others meet all blocks.
    """
    shared = F.pmod(F.xxhash64("meeting"), F.lit(tasks))
    if large is None:
        return members.withColumns({"task": shared, "block": F.lit(0).cast("long")})
    known = members.join(large, "meeting", "left")
    small = known.where("blocks IS NULL").withColumns({"task": shared, "block": F.lit(0).cast("long")}).drop("blocks")
    dealt = known.where("blocks IS NOT NULL")
    if turn < 2:
        rest = [c for c in dealt.columns if c not in ("doc_id", "meeting", "blocks")]
        dealt = dealt.groupBy("doc_id").agg(F.max(F.struct("blocks", "meeting")).alias("at"), *[F.first(c).alias(c) for c in rest]) \
            .select("doc_id", "at.*", *rest)
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(turn)), "blocks")).withColumn("other", F.col("block"))
    else:
        parts = dealt.groupBy("meeting", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("meeting").agg(
            F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
        parts = parts.select("meeting", F.col("main.component").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("mains"),
                             F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("others"))
        inside, by_id = F.col("component") == F.col("main"), F.xxhash64("doc_id", F.lit(turn))
        dealt = dealt.join(parts, "meeting") \
            .withColumn("block", F.when(inside, F.col("others") + F.pmod(by_id, "mains")).otherwise(F.pmod(by_id, "others"))) \
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(inside, 0).otherwise(F.col("mains")))))
    dealt = dealt.withColumn("meeting", F.xxhash64("meeting", F.least("block", "other"), F.greatest("block", "other"))) \
        .withColumn("task", F.col("meeting"))
    return small.unionByName(dealt.select(*small.columns))


def candidates(members: DataFrame, percent: int, borderline: int) -> DataFrame:
    """Pairs to compare among (task, meeting, block, doc_id, component, n_shingles, sketch, rejected) rows.

    Where a meeting has two blocks, only pairs between them count.
    """

    def run(table: pa.Table) -> pa.Table:
        order = np.lexsort([table[c].to_numpy() for c in ("doc_id", "block", "meeting")])
        table = table.take(pa.array(order))
        meeting, block, ids, component, size = (table[c].to_numpy() for c in ("meeting", "block", "doc_id", "component", "n_shingles"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), "u8").reshape(len(ids), -1)
        at = np.flatnonzero(np.diff(meeting, prepend=meeting[:1] - 1))
        out = [np.empty((2, 0), "int64")]
        for a, b in zip(at, [*at[1:], len(ids)]):
            if (component[a:b] == component[a]).all():
                continue
            first = int(np.searchsorted(block[a:b], block[a], "right"))
            rows, columns = (range(first), range(first, b - a)) if first < b - a else (range(b - a), range(b - a))
            rejected = rejected_pairs(ids[a:b], table["rejected"].slice(a, b - a))
            out.append(ids[a:b][choose_links(sketch[a:b], size[a:b], component[a:b], rejected, percent, rows, columns, borderline)])
        pairs = np.sort(np.concatenate(out, axis=1), axis=0)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return members.groupBy("task").applyInArrow(run, "a long, b long").distinct()


def compare(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs with `linked`: whether 100 * common shingles >= percent * all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch["left"], words), shingle_sets(batch["right"], words)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    left = docs.select(F.col("doc_id").alias("a"), F.col("content").alias("left"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("content").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long, linked boolean")


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when their sets of `words`-word shingles have a
    Jaccard similarity of at least `percent` in 100; component_id is the least
    doc_id reachable by links. Every link between different texts is either
    compared in full or already implied by others that were. Texts without
    words and rows without a doc_id are linked with nothing. Rows that repeat
    a doc_id count as one document, with the longest of their texts.
    """
    spark = docs.sparkSession
    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), whole_text().alias("content"))
    total = named.agg(F.sum(F.octet_length("content")), F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    repeats = total[1] != total[2]
    if repeats:
        named = named.groupBy("doc_id").agg(F.max_by("content", F.struct(F.length("content"), "content")).alias("content"))
    buckets = (total[0] or 0) // TEXT_PER_BUCKET + 16
    profile = store(describe(named, words), "shingle-sets")
    filled = profile.where("n_shingles > 0")
    classes = filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("component"))
    same = filled.join(classes, ["set_hash", "n_shingles"]).select("doc_id", "component", "n_shingles", "sketch")
    meetings = meet(sign(named, words, percent, buckets)).join(same, "doc_id") \
        .groupBy("meeting", "component").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    meetings = store(meetings.withColumnRenamed("component", "doc_id"), "shared-signatures")

    large = store(meetings.groupBy("meeting").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1"), "large-meetings")
    if large.isEmpty():
        large = None

    compared = None
    components = None
    for turn in count():
        members = meetings
        if compared is None:
            members = members.withColumn("component", F.col("doc_id")).withColumn("rejected", F.lit(None).cast("array<long>"))
        else:
            failed = compared.where("NOT linked").groupBy(F.col("a").alias("doc_id")).agg(F.collect_list("b").alias("rejected"))
            members = members.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")) \
                .join(failed, "doc_id", "left")
        new = store(candidates(in_blocks(members, large, turn, buckets), percent, PAIRS_PER_TURN << min(turn, 5)), "pairs")
        if new.isEmpty():
            if large is None or turn > 1:
                break
            continue
        result = compare(new, named, words, percent)
        compared = store(result if compared is None else compared.unionByName(result), "compared-pairs")
        tables = TableStore(spark, new_run_dir(spark, "similar"))
        components = connected_components(compared.where("linked"), tables, "a", "b").withColumnRenamed("node", "doc_id")

    by_class = same.select("doc_id", "component")
    if components is not None:
        by_class = by_class.join(components.select(F.col("doc_id").alias("component"), F.col("component").alias("joined")), "component", "left") \
            .select("doc_id", F.coalesce("joined", "component").alias("component"))
    ids = docs.select(F.col("doc_id").cast("long")) if repeats or docs.where("doc_id IS NULL").limit(1).count() else None
    out = profile.select("doc_id", "n_shingles").join(by_class, "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return out if ids is None else ids.join(out, "doc_id", "left")


def keep_one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those similar to one with a smaller doc_id, all columns kept."""
    dropped = group_similar(docs, words, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
