"""Trees of shared beginnings against plain enumeration of every beginning."""

from __future__ import annotations

import hashlib
import random

import pytest

from precinct.llm import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string, key string"


def brute_force(rows):
    nodes = {}
    for conv_id, turns, *_ in rows:
        if conv_id is None:
            continue
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members, ends = nodes.setdefault(turns[:d], ([], []))
            members.append(conv_id)
            if d == len(turns):
                ends.append(conv_id)
    leaves, saved, children = (dict.fromkeys(nodes, 0) for _ in range(3))
    for path in sorted(nodes, key=len, reverse=True):
        saved[path] += (len(nodes[path][0]) - 1) * len(path[-1][1]) if path else 0
        leaves[path] = leaves[path] or 1
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return sorted((min(members), len(path), min(nodes[path[:-1]][0]) if path else -1, len(members), children[path],
                   leaves[path], saved[path], hashlib.sha256(",".join(map(str, sorted(ends))).encode()).hexdigest())
                  for path, (members, ends) in nodes.items())


# The turns are made up for this test.
def made_up_turns(rng):
    return [(rng.choice(["user", "assistant", None]), rng.choice(["yes", "no 𝒳", "", None])) for _ in range(rng.randint(0, 5))]


@pytest.mark.parametrize(("task_rows", "merged", "piece"), [(6, 2, 2), (20_000, 64, 100_000)])
def test_nodes_match_enumeration(spark, monkeypatch, task_rows, merged, piece):
    # Small ranges make nodes and lists of ids span several tasks and several rounds of merging.
    for name, value in (("TASK_ROWS", task_rows), ("MERGED", merged), ("PIECE_IDS", piece)):
        monkeypatch.setattr(prefix_tree, name, value)
    rng = random.Random(4)
    rows = [(rng.randrange(10**17), made_up_turns(rng), None, "clash") for _ in range(90)]
    rows += [(2**60 + k, [("user", "often asked"), ("assistant", "often answered")], None, None) for k in range(40)]
    rows += [(500, [("user", "long")] * 400, None, None), (501, [("user", "long")] * 398 + [("user", "end")], None, None),
             (502, None, None, None), (None, [("user", "no id")], None, None), (502, [], None, None)]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found) == brute_force(rows)


def test_one_conversation_and_none(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(7, [], None, None)]
    assert [tuple(r)[:7] for r in prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()] == [
        (7, 0, None, 1, 0, 1, 0)]
