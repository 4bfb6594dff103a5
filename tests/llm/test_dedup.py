"""Deduplication operators against brute force on small rows built here, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from txnflow.llm import jaccard_join, repeats
from txnflow.llm.exact_dedup import drop_copies, mark_copies
from txnflow.llm.jaccard_join import group_similar, keep_one_of_similar
from txnflow.llm.line_dedup import drop_repeated_lines
from txnflow.llm.repeats import cut_repeated_bytes, remove_repeated_bytes, remove_repeated_passages

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Invented texts that share passages of many lengths, with near copies, ties, null and empty ones."""
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(80)]
    passages = [" ".join(rng.choices(words, k=k)) for k in (4, 9, 20, 36, 60, 90)]
    rows: list[str | None] = [None, "", " ", "aaaa " * 60, "aaaa " * 60, "x" * 49, "x" * 51, "x" * 300]
    for _ in range(60):
        own = rng.choices(words, k=rng.choice([1, 3, 6, 30, 120]))
        rows.append(" ".join(own[:len(own) // 2]) + rng.choice([" ", "\n", "  "]) + rng.choice(passages) + " " + " ".join(own[len(own) // 2:]))
        if rng.random() < 0.5:
            changed = rows[-1].split(" ")
            changed[rng.randrange(len(changed))] = "other"
            rows.append(" ".join(changed))
    return list(enumerate(rows))


def test_copies(spark, texts):
    rows = [*texts, (900, "a \t b"), (901, "a b"), (901, "a b"), (None, "a b"), (None, None)]
    got = mark_copies(spark.createDataFrame(rows, SCHEMA).withColumn("keep_id", F.lit("clash"))).collect()
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    kept = defaultdict(int)
    for r in got:
        ids = by_hash[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (min(i for i in ids if i is not None), len(ids))
        kept[r["text_sha256"]] += r["kept"]
    assert set(kept.values()) == {1}
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("extra", F.lit(1))
    assert drop_copies(docs).columns == docs.columns
    assert drop_copies(docs).count() == len(groups)


def test_repeated_bytes(spark, texts):
    first: dict[bytes, int] = {}
    for doc_id, text in texts:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc_id)
    expected = {}
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    docs = spark.createDataFrame(texts, SCHEMA).repartition(4)
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_bytes(docs).collect()} == expected
    cut = cut_repeated_bytes(docs.withColumn("n_chars", F.lit(0).cast("long")))
    assert cut.columns == ["doc_id", "text", "n_chars"]
    assert cut.where(F.length("text") != F.col("n_chars")).isEmpty()


def test_repeated_passages(spark, texts):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts}
    seen: dict[tuple, int] = defaultdict(int)
    for w in words.values():
        for i in range(len(w) - 34):
            seen[tuple(w[i:i + 35])] += 1
    expected = {}
    for doc_id, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected[doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = remove_repeated_passages(spark.createDataFrame(texts, SCHEMA).repartition(4)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


@pytest.fixture
def small_sends(monkeypatch):
    """Entries leave after every part of a text, and long texts come in many parts."""
    monkeypatch.setattr(repeats, "ENTRIES_PER_SEND", 1)
    monkeypatch.setattr(repeats, "TOKENS_PER_STEP", 100)
    cloudpickle.register_pickle_by_value(repeats)  # else workers import the module with its own values
    yield
    cloudpickle.unregister_pickle_by_value(repeats)


@pytest.mark.parametrize("check", [test_repeated_bytes, test_repeated_passages])
def test_repeats_of_a_text_sent_in_parts(spark, texts, small_sends, check):
    rng = random.Random(5)
    long = [" ".join(f"v{rng.randrange(10**6)}" for _ in range(900)) for _ in range(2)]
    check(spark, [*texts, (1000, " ".join(long)), (1001, " ".join(reversed(long)))])


def test_similar_documents(spark, texts):
    sets = {}
    for doc_id, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("W", "w"))
        sets[doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    component = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    got = group_similar(spark.createDataFrame(texts, SCHEMA).repartition(4), words=4, percent=85).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {d: (len(s), component[d]) for d, s in sets.items()}


def test_similar_documents_in_blocks(spark, texts, monkeypatch):
    """Groups larger than a block are compared in parts, with the same result."""
    for name, value in (("BLOCK", 4), ("PAIRS_AT_ONCE", 3), ("PAIRS_PER_TURN", 20)):
        monkeypatch.setattr(jaccard_join, name, value)
    cloudpickle.register_pickle_by_value(jaccard_join)  # else workers import the module with its own values
    try:
        near = [" ".join(f"u{i}" for i in range(60) if i != gap) for gap in range(0, 60, 3)]
        test_similar_documents(spark, [*texts, *enumerate(near, 1000)])
    finally:
        cloudpickle.unregister_pickle_by_value(jaccard_join)


def test_near_copies_are_linked_without_holding_all_pairs():
    n = 5000  # 12.5 million close pairs
    sketch = np.zeros((n, 32), "u8")
    sketch[np.arange(n), np.arange(n) % 32] = 1 + np.arange(n) // 32
    tracemalloc.start()
    links = jaccard_join.choose_links(sketch, np.full(n, 1000), np.arange(n), np.empty(0, "int64"), 80, range(n), range(n), 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links.shape == (2, n - 1)
    assert peak < 150e6


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb"), (4, "q\nq\nq\nq"), (5, None), (None, "a\nb\nc")]
    got = {r["doc_id"]: tuple(r[1:]) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (4, 0, "a\nb\nc\nd"), 2: (6, 4, "x\ny"), 3: (2, 0, "a\nb"), 4: (4, 3, "q"), 5: (1, 0, ""), None: (3, 3, "")}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(9)
    rows = [(n, "\n".join(rng.choices(["a", "b", "", "é c", "long " * 50], k=rng.randrange(12)))) for n in range(150)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        lines, covered = text.split("\n"), set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if window in seen:
                covered.update(range(at, at + 3))
            seen.add(window)
        expected[doc_id] = (len(lines), len(covered), "\n".join(line for n, line in enumerate(lines) if n not in covered))
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {r["doc_id"]: tuple(r[1:]) for r in got.collect()} == expected


@pytest.mark.parametrize("operator", [mark_copies, drop_copies, remove_repeated_bytes, remove_repeated_passages,
                                      group_similar, keep_one_of_similar, drop_repeated_lines])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()
