"""Ranked phrases against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from precinct.llm import phrases

SCHEMA = "text string, lang string, phrase string, n string"


def lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    ranked = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1):
            ranked.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(ranked)


@pytest.mark.parametrize("task_rows", [40, 1_000_000])
def test_phrases_match_a_plain_count(spark, monkeypatch, task_rows):
    # Small tasks make frequent phrases span several of them.
    monkeypatch.setattr(phrases, "TASK_ROWS", task_rows)
    rng = random.Random(8)
    words = ["the", "The", "of", "été", "É", "𝒳", "a\x01b", "a", "x'y"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 40))) for _ in range(120)]
    texts += ["one two three four five six"] * 15 + ["hot pair " * 60, None, "", " \n", "ends here", "ends", "ends here"]
    rows = [(text, rng.choice(["en", "en", "fr", None]), "clash", None) for text in texts]
    found = phrases.ranked_phrases(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count=6, top=40).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, 6, 40)


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    counts = spark.createDataFrame([("en", "a", 2 * big), ("en", "b", big), ("en", "a b", big)], "lang string, phrase string, n long")
    totals = spark.createDataFrame([("en", 10 * big)], "lang string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, least: (totals, counts))
    (row,) = phrases.ranked_phrases(counts).collect()
    assert tuple(row) == ("en", 1, "a b", big, 2 * big, big, 10 * big, 5000)


def test_empty_table(spark):
    assert phrases.ranked_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
