"""The word model against one counted in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log10

import pytest

from precinct.llm import kneser_ney

SCHEMA = "doc_id long, text string, score string"


def plain_scores(train, texts):
    split = lambda t: [*(t or "").encode().lower().split(), None]
    pairs = Counter(p for t in train for p in zip([0, *split(t)], split(t)))
    total, after, before = Counter(), defaultdict(Counter), Counter()
    for (a, b), n in pairs.items():
        total[a] += n
        after[a][min(n, 3)] += 1
        before[b] += 1
    spectrum = lambda c: [sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]
    high, low = kneser_ney._discounts(spectrum(pairs)), kneser_ney._discounts(spectrum(before))
    rest = sum(low[min(v, 3)] for v in before.values()) / len(pairs) / (len(before) + 1)

    def p(a, b):
        lower = max(before[b] - low[min(before[b], 3)], 0) / len(pairs) + rest
        if not total[a]:
            return lower
        left = sum(high[k] * after[a][k] for k in (1, 2, 3)) / total[a]
        return max(pairs[a, b] - high[min(pairs[a, b], 3)], 0) / total[a] + left * lower

    return [sum(log10(p(a, b)) for a, b in zip([0, *split(t)], split(t))) for t in texts]


def test_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 2000)  # several model files
    rng = random.Random(3)
    texts = [" ".join(f"w{min(int(rng.expovariate(0.2)), 60)}" for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    texts += [None, "", "W1 w1", "unseen words w2"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    model = kneser_ney.train(spark.createDataFrame(rows[:60], SCHEMA))
    found = kneser_ney.score(spark.createDataFrame(rows, SCHEMA), model).orderBy("doc_id").collect()
    assert [r.score for r in found] == pytest.approx(plain_scores(texts[:60], texts), abs=1e-9)
    counts = Counter(w for t in texts[:60] for w in [*t.split(), None])
    spread = sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert found[83].base_score == pytest.approx(
        sum(log10((counts[w] + 0.5) / spread) for w in ["unseen", "words", "w2", None]))
    assert (found[80].n_tokens, found[80].n_known, found[83].n_known) == (1, 1, 2)


def test_model_without_texts(spark):
    model = kneser_ney.train(spark.createDataFrame([], SCHEMA))
    found = kneser_ney.score(spark.createDataFrame([(None, "a b", None)], SCHEMA), model).first()
    assert (found.doc_id, found.n_tokens, found.n_known, found.score) == (None, 3, 0, 0.0)
