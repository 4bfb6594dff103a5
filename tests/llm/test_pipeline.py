"""The corpus pipeline on a small made-up corpus, from raw documents to packed sequences."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("tal", "mor", "ven", "sil", "kar") for b in ("o", "ina", "est", "um", "ette", "ar")]
    texts = {n: " ".join(rng.choices(words, k=80)) for n in range(60)}
    texts |= {n: f"you vile scum {texts[n]}" for n in range(40, 60)}
    texts |= {100: texts[0].replace(" ", "  "), 101: texts[1] + " more", 102: None, 103: "", 104: "fresh start " + texts[2][:200]}
    toxic = set(range(40, 60))
    spark.createDataFrame([(n, t, "en", "web", len(t or "")) for n, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1, int(n in toxic)) for n in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed, sequences = defaultdict(int), defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert not toxic & packed.keys()
    assert set(range(40)) | {104} <= packed.keys() and not {100, 101} & packed.keys()
    assert packed[104] < min(packed[n] for n in range(40)) / 2  # only its own beginning is left
    for places in sequences.values():
        assert sum(length for _, length in places) == max(a + b for a, b in places) <= 4096
