"""Sampling towards a target and filling of sequences against plain versions of both."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from txnflow.llm import window_filling, word_pairs
from txnflow.llm.importance_sampling import draw_like_target
from txnflow.llm.queries import tokenizer_file
from txnflow.llm.window_filling import OpenWindows, fill_sequences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[int]:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(n)
    words = ["Tax", "tax", "élan", "中文", "x1", "of", "the", "w" * 70, "a,b", "İx"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 19, 20, 21, 60]))) for _ in range(n)]
    return [*texts, texts[0], None, "", " \n", "word " * 4000, "y" * 9000 + " end"]


@pytest.mark.parametrize("step", [60, 1000, 1 << 18])
def test_features_equal_a_plain_checksum(monkeypatch, step):
    monkeypatch.setattr(word_pairs, "STEP", step)
    texts, got = made_up_texts(150), defaultdict(list)
    for rows, buckets in word_pairs.hashed_features(pa.array(["cut off", *texts])[1:], 10_000):
        for row, bucket in zip(rows.tolist(), buckets.tolist()):
            got[row].append(bucket)
    assert [sorted(got[i]) for i in range(len(texts))] == [sorted(features(t)) for t in texts]


def test_drawn_documents(spark):
    texts, target = made_up_texts(200), ["the tax of the x1", None, "tax 中文 tax"]
    corpus, wanted = Counter(), Counter()
    for text in texts:
        corpus.update(features(text))
    for text in target:
        wanted.update(features(text))
    ours, theirs = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    expected, eligible = {}, []
    for doc_id, text in enumerate(texts):
        found = features(text)
        gains = [math.floor(1000 * math.log((wanted[f] + 1) * ours / ((corpus[f] + 1) * theirs))) for f in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc_id] = [doc_id, len(found), weight, score, None]
        if len(found) >= 39:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:len(eligible) * 25 // 100]):
        expected[doc_id][4] = rank + 1
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = draw_like_target(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(list, got.collect())) == list(expected.values())
    assert draw_like_target(docs.limit(0), docs).collect() == []


def test_tightest_window():
    rng, windows, rooms = random.Random(3), OpenWindows(50), []
    for _ in range(400):
        if rooms and rng.random() < 0.5:
            length = rng.randint(1, 50)
            best = min((r for r in rooms if r >= length), default=0)
            assert (windows.tightest(length), windows.widest()) == (best, max(rooms))
            if best:
                windows.take(best)
                rooms.remove(best)
        else:
            rooms.append(rng.randint(1, 50))
            windows.add(rooms[-1], 0, 0)


@pytest.mark.parametrize("gathered", [150, 2_000_000])
def test_sequences_hold_every_token_once_without_padding(spark, monkeypatch, gathered):
    monkeypatch.setattr(window_filling, "GATHERED_TOKENS", gathered)
    library, texts = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), made_up_texts(120)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in fill_sequences(docs.repartition(3), tokenizer_file("word_bpe_49k.json"), capacity=100).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        documents[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in enumerate(texts):
        parts = sorted(documents[doc_id])
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert sum((p[1] for p in parts), []) == ids
        assert all(start == sum(len(p[1]) for p in parts[:n]) and total == len(ids) for n, (start, _, total) in enumerate(parts))
    short = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 100 or end & (end - 1) == 0
        short += end < 100
    assert short <= 3 * 7
    assert fill_sequences(docs.limit(0), tokenizer_file("word_bpe_49k.json")).collect() == []
