"""Mixes stay near their targets; bins respect capacity and conflicts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from precinct.llm import mixing, packing

SCHEMA = "doc_id long, text string, source string, copies string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "a", "a", "b", "é", None]), "x", "y") for i in range(900)]
    rows += [(1000, None, "a", "x", "y"), (1001, " \n", None, "x", "y"), (1002, "w " * 700, "b", "x", "y"), rows[0]]
    return spark.createDataFrame(rows, SCHEMA)


def near_targets(found):
    taken, targets, sizes, largest = Counter(), {}, Counter(), Counter()
    for r in found:
        assert 0 <= r.copies <= 2 and (r["size"] or not r.copies)
        taken[r.source] += r.copies * r["size"]
        sizes[r.source] += r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
        targets[r.source] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in targets:
        assert targets[source] <= 2 * sizes[source] + 1e-6
        # Only the last open document of a source is rounded on its own.
        assert abs(taken[source] - targets[source]) <= largest[source] / 2


def test_sources_come_near_their_targets(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 20)  # three levels for the largest source
    found = mixing.copy_numbers(docs).collect()
    assert len(found) == 904
    near_targets(found)
    again = mixing.copy_numbers(docs.repartition(7)).collect()
    assert sorted((r.id, r.copies) for r in again) == sorted((r.id, r.copies) for r in found)


#: Too large for a double, as ids are once a column with gaps is held as floats.
LARGE = 2 ** 60 + 1


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Texts without an id, under one id in two sources, under large ids, and one row five times."""
    rows = [(None, f"n{i} " * (1 + i % 40), "a", "x", "y") for i in range(300)]
    rows += [(7, f"r{i} " * (1 + i % 30), "ab"[i % 2], "x", "y") for i in range(200)]
    rows += [(LARGE + i, f"l{i} " * (1 + i % 50), "b", "x", "y") for i in range(200)]
    return spark.createDataFrame(rows + [(None, "same " * 9, "c", "x", "y")] * 5, SCHEMA)


def test_mix_with_odd_ids(odd_ids):
    rows = Counter(tuple(r) for r in odd_ids.collect())
    found = mixing.copy_numbers(odd_ids).collect()
    assert Counter(r.id for r in found) == Counter(r.doc_id for r in odd_ids.collect())
    near_targets(found)
    mixed = Counter(tuple(r) for r in mixing.mixed(odd_ids).collect())
    assert all(n <= 2 * rows[row] for row, n in mixed.items())
    words = Counter()
    for row, n in mixed.items():
        words[row[2]] += n * len(row[1].split())
    assert words == Counter({s: sum(r.copies * r["size"] for r in found if r.source == s) for s in "abc"})


def test_mix_repeats_rows(docs):
    numbers = Counter()
    for r in mixing.copy_numbers(docs).collect():
        numbers[r.id] += r.copies
    assert Counter(r.doc_id for r in mixing.mixed(docs).collect()) == +numbers


def check_packing(rows, found, capacity):
    """Every text is covered once, in bins that hold no text twice and no more than their capacity."""
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r.n_words)
        if r.n_words:
            bins[r.bin].append(r)
    sizes = defaultdict(list)
    for r in rows:
        n = len((r.text or "").split())
        sizes[r.doc_id] += [capacity] * (n // capacity) + ([n % capacity] if n % capacity or not n else [])
    assert {i: sorted(n) for i, n in pieces.items()} == {i: sorted(n) for i, n in sizes.items()}
    for held in bins.values():
        assert sum(r.n_words for r in held) <= capacity
        assert sorted(r.position for r in held) == list(range(len(held)))
    return bins


def test_every_word_is_packed_once(docs, odd_ids):
    rows = docs.collect()
    bins = check_packing(rows, packing.packed(docs, capacity=100).collect(), 100)
    texts = {r.doc_id: r.text for r in rows}
    for held in bins.values():
        assert len({texts[r.doc_id] for r in held}) == len(held)
    starts = sorted((r.first_word, r.n_words) for r in packing.packed(docs, capacity=300).collect() if r.doc_id == 1002)
    assert starts == [(0, 300), (300, 300), (600, 100)]
    check_packing(odd_ids.collect(), packing.packed(odd_ids, capacity=100).collect(), 100)


def test_short_texts_of_one_source_fill_bins(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat(concat('w', id, ' '), 20) AS text", "'a' AS source")
    bins = packing.packed(docs).where("n_words > 0").select("bin").distinct().count()
    assert 20_000 * 20 / (bins * 2048) > 0.95


def plain_best_fit(sizes, sources, clusters, capacity, share):
    """The same choice by looking at every bin for every item."""
    bins, placed = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        fits = [(capacity - sum(s for s, _, _ in held), k) for k, held in enumerate(bins)
                if sum(s for s, _, _ in held) + size <= capacity
                and (cluster < 0 or cluster not in [c for _, _, c in held])]
        free = [(room, k) for room, k in fits
                if sum(s for s, o, _ in bins[k] if o == source) < share * capacity]
        if not fits:
            bins.append([])
        into = min(free or fits)[1] if fits else len(bins) - 1
        bins[into].append((size, source, cluster))
        placed.append(into)
    return placed


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([60, 50, 40, 40], [0, 1, 2, 3], [0, -1, 0, -1], 100) == [0, 1, 1, 0]
    rng = random.Random(3)
    for n in range(40):
        items = sorted(((rng.randrange(1, 60), rng.randrange(3), rng.randrange(-1, 5)) for _ in range(5 * n)),
                       key=lambda item: (-item[0], item))
        columns = [list(c) for c in zip(*items)] or [[], [], []]
        assert packing.best_fit(*columns, 100, 0.4) == plain_best_fit(*columns, 100, 0.4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.copy_numbers(empty).count() == mixing.mixed(empty).count() == packing.packed(empty).count() == 0
