"""The stages from raw documents to training sequences, on made-up rows with missing, repeated and large ids."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_keeps_ids_and_words(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abdegiklmnoprstu", k=5)) for _ in range(400)]

    def text(i):
        return " ".join(rng.choices(words, k=40 + i))  # the word count tells the texts apart

    ids = [None] * 10 + [7] * 10 + [2 ** 60 + 1 + i for i in range(20)]
    rows = [(doc_id, text(i), "en", "ab"[i % 2]) for i, doc_id in enumerate(ids)]
    rows += [(2 ** 61 + i, rows[-1][1] + " again" * i, "en", "b") for i in range(3)]  # near copies of the last text
    rows += [(1, None, "en", "a"), (2, "", None, None)]
    (spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
     .write.parquet(str(tmp_path / "documents.parquet")))

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sizes = {(r[0], len(r[1].split())) for r in rows[:40]}
    taken = Counter((r.doc_id, r.n_words) for r in found)
    assert set(taken) <= sizes and max(taken.values()) <= 2
    total = sum(n for _, n in sizes)
    assert abs(sum(r.n_words for r in found) - 1.5 * total) <= 80  # half a text for each source
    held = defaultdict(list)
    for r in found:
        held[r.bin].append((r.doc_id, r.n_words))
    assert all(len(set(b)) == len(b) and sum(n for _, n in b) <= 2048 for b in held.values())
