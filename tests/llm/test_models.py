"""Tokenizers, packing, toxicity and vector search against their libraries or brute force."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from txnflow.llm.lexicon import FuzzyLexicon
from txnflow.llm.packing import SequencePlan, pack_documents
from txnflow.llm.queries import tokenizer_file, toxicity_scores
from txnflow.llm.sentencepiece_codec import Codec, check_encoding, decode_documents, encode_documents
from txnflow.llm.token_counts import count_tokens
from txnflow.llm.vector_search import top_inner_products

# Made-up texts with unusual blanks, letters and special strings.
ODD = ["", None, "  a  b\n\n c ", "a\x1cb c", "x<|endoftext|>y  z", "ΑΣ ΣΑΣ", "İx", "\n \n", "  ", "a b　c", "don't 'S 12345 _a_ ##",
       "\ttab\t\tx\r\n y   ", "é é", "\U0001f600\U0001fae0 ok", "a \n", " 'll x's", "▁x ▁", "<s> <0x0A>", "long words " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(3)


def test_token_counts(docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD)}
    got = count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 512) and r["n_bytes"] == len((ODD[r["doc_id"]] or "").encode()) for r in got)


def test_sentencepiece_parity_and_round_trip(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for r in check_encoding(docs, tokenizer_file("piece_bpe_32k.model")).collect():
        ids = library.encode(ODD[r["doc_id"]] or "")
        assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        assert r["parity"] and r["round_trip"]


def test_sentencepiece_ids_are_returned_and_decoded(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_documents(docs, path)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(ODD)}
    assert {r["doc_id"]: r["text"] for r in decode_documents(encoded, path).collect()} == {i: (t or "").replace("▁", " ") for i, t in enumerate(ODD)}


def test_packing_places_every_token_once(docs):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=100).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    for doc_id, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        cuts = [ids[i:i + 100] for i in range(0, len(ids), 100)]
        assert sorted(pieces[doc_id]) == [(n, 100 * n, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for n, c in enumerate(cuts)]


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying every place for each piece."""
    best = len(lengths)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[at]}:
            left = rooms.copy()
            left.remove(room)
            place(at + 1, [*left, room - lengths[at]])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_dominance_never_costs_a_sequence():
    rng = random.Random(7)
    for _ in range(150):
        lengths = tuple(sorted((rng.randint(1, 20) for _ in range(8)), reverse=True))
        plan = SequencePlan(Counter(lengths), 20)
        fixed = Counter(p.length for p in plan.places if p.sequence < plan.fixed_sequences)
        assert plan.sequences <= fewest(lengths, 20) + 1
        if len(plan.places) == sum(fixed.values()):
            assert plan.sequences == fewest(lengths, 20)


def test_lexicon_finds_misspellings():
    lexicon = FuzzyLexicon({"stupid": 3.0, "bad": 2.0}, {"foul": 1.0})
    for word in ("stupid", "stpid", "stuupid", "stupit", "sutpid", "stupi"):
        assert lexicon.find(word) == (3.0, word != "stupid"), word
    for word in ("stuppit", "bat", "fou", "stup", ""):
        assert lexicon.find(word)[0] == 0, word
    assert lexicon.find("foulness") == (1.0, False)


def test_toxicity_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in toxicity_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in held]) > 0.95


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [float("nan")] * 8), (1000, [None] + [1.0] * 7), (None, [9.0] * 8)]
    whole = np.floor(vectors * 256).astype("int64")
    expected = []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in top_inner_products(table, shard_rows=200).collect()) == expected


def test_sentencepiece_ids_stay_right_when_the_memo_is_emptied():
    path = tokenizer_file("piece_bpe_32k.model")
    codec, library = Codec(path, memo_words=3), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ("one two three four", "four five one", "A one B", "one"):
        ids = library.encode(text)
        assert codec.encode([text])[0][0] == b"".join(i.to_bytes(4, "little") for i in ids)


def test_sentencepiece_libraries_get_new_words_in_few_calls(monkeypatch):
    codec, calls = Codec(tokenizer_file("piece_bpe_32k.model")), []
    both = codec.both
    monkeypatch.setattr(codec, "both", lambda texts: calls.append(len(texts)) or both(texts))
    texts = [f"made{n} up{n}  words{n} é{n}\U0001fae0 " for n in range(500)]
    expected = codec.library.encode(texts)
    assert codec.encode(texts) == [(struct.pack(f"<{len(i)}I", *i), True, True) for i in expected]
    # 1,500 plain words in six groups; 500 with a further blank before them and the blank at the end by themselves.
    assert calls == [6, 501]
    # A word that the rebuilt tokenizer gets wrong is told apart from the others of its group.
    wrong = codec.tokenizer.encode("other", add_special_tokens=False).ids
    monkeypatch.setattr(codec, "both", lambda texts: ([wrong if "odd" in t else i for t, i in zip(texts, both(texts)[0])], both(texts)[1]))
    assert [same for _, same, _ in codec.encode(["fine odd", "fine new"])] == [False, True]
