"""Near-duplicate groups against an all-pairs comparison of full shingle sets."""

from __future__ import annotations

import random

import pytest

from precinct.llm import near_dups
from precinct.llm.components import components

SCHEMA = "doc_id long, text string, component string"


def brute_force(rows, width, percent):
    sets, parent = {}, {}
    for i, text, _ in rows:
        words = (text or "").encode().lower().split()
        parent[i] = i
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or {tuple(words)} - {()}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, width, monkeypatch):
    # Small blocks make the comparison of unsettled buckets run over several of them.
    monkeypatch.setattr(near_dups, "BLOCK_NODES", 16)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(60)]
    texts = [edited(base, rng, rng.randrange(0, 7)) for _ in range(60)]
    texts += [" ".join(rng.choices(base, k=30)) for _ in range(20)]
    texts += [None, "", " \t\n", "one", "One", "one two", "ONE  TWO", "É a b", "é a b", texts[0], texts[0].upper()]
    rows = [(i * 3, text, "extra") for i, text in enumerate(texts)]
    rng.shuffle(rows)
    found = near_dups.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=width).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(rows, width, 80)


def test_empty_table_and_repeated_rows(spark):
    assert near_dups.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c d e f", None)] * 3 + [(None, "a b c d e f", None)]
    found = near_dups.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, 1, False)] + [(1, 1, True)] * 3


def test_stage_keeps_one_row_of_each_group(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, "other words", "z")]
    kept = near_dups.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[3]]


def test_stage_keeps_different_texts_under_one_id(spark):
    rows = [(None, "a b c d e f", "x"), (None, "quite another text", "x"), (None, "and a third one", "x"),
            (None, "A b c d e f", "x"), (5, "some words here", "y"), (5, "nothing in common", "y"),
            (5, "and a third one", "y"), (6, "", "z"), (7, "", "z")]
    kept = near_dups.without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [
        (0, "a b c d e f"), (0, "quite another text"), (5, "and a third one"), (5, "nothing in common"),
        (5, "some words here"), (6, ""), (7, "")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 130)}}
