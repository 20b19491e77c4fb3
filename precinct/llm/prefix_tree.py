"""The tree of conversations' shared beginnings, and the characters that sharing saves.

Sorted by their turns, conversations that begin alike are neighbours, and the number of
turns that two neighbours share is where their branches meet. Each task takes a range of
the sorted conversations as separate branches and joins neighbours with union-find, those
that share most turns first; every join makes a branching node.

A node is complete unless its conversations reach the edge of the task's range. Those
that do lie on two paths, to the task's first and last conversation. Only these paths are
handed on: groups of neighbouring tasks are merged, which completes the nodes that no
longer reach an edge, until one group is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.tables import beside_texts, stored

#: Conversations that one task joins.
TASK_ROWS = 20_000
#: Neighbouring tasks, or groups of them, whose open paths are merged at once.
MERGED = 64
#: Conversation ids in one piece of a list that may go on in the next task.
PIECE_IDS = 100_000

#: Bytes of a turn's digest in a path.
_TURN = 16
_NOTHING = hashlib.sha256().hexdigest()
#: kind: a complete ``node``, an ``open`` one of range ``part``, or a piece of the ids that
#: ``end`` at an open one. Open nodes have a key; edge says which ends of the range they
#: reach: 1 the first, 2 the last, 3 both.
_SCHEMA = ("kind string, key binary, parent binary, part int, edge int, conv_id long, depth long, parent_conv_id long, "
           "n_convs long, n_children long, n_leaves long, saved_tokens long, chars long, ends string")
_FIELDS = [column.split()[0] for column in _SCHEMA.split(", ")]
_TYPES = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
_ARROW = pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in _SCHEMA.split(", "))])


def _root(up: list[int], i: int) -> int:
    """Whom ``i`` was joined to in the end; shortens the way there."""
    while up[i] != i:
        up[i] = up[up[i]]
        i = up[i]
    return i


def _shared_turns(a: bytes, b: bytes) -> int:
    k, most = 0, min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // _TURN
    while a[k:k + _TURN] == b[k:k + _TURN]:
        k += _TURN
    return k // _TURN


def _keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    keys = [b""]
    for k in range(0, len(path), _TURN):
        keys.append(hashlib.md5(keys[-1] + path[k:k + _TURN]).digest())
    return keys


class _Node:
    """The conversations that share their first ``depth`` turns, as far as they are joined yet."""

    __slots__ = ("chars", "conv_id", "depth", "edge", "ends", "n_children", "n_convs", "n_leaves", "parent",
                 "row", "saved_tokens", "up")

    def __init__(self, row: int, depth: int, conv_id: int, edge: int, n_convs: int = 1):
        self.row, self.depth, self.conv_id, self.edge, self.n_convs = row, depth, conv_id, edge, n_convs
        self.n_children = self.n_leaves = self.saved_tokens = 0
        self.ends: tuple[int, int] | None = None
        self.parent = self.up = None

    def final(self) -> _Node:
        node = self
        while node.up is not None:
            node = node.up
        return node

    def risen(self, chars: list[list[int]]) -> _Node:
        """The node one turn up. What reaches an edge is left for it to be added later."""
        self.parent = above = _Node(self.row, self.depth - 1, self.conv_id, self.edge, self.n_convs)
        if not self.edge:
            above.n_children = 1
            above.n_leaves = self.n_leaves or 1
            above.saved_tokens = self.saved_tokens + (self.n_convs - 1) * chars[self.row][self.depth - 1]
        return above

    def join(self, right: _Node) -> None:
        """Take in the same node as found from conversations further right."""
        right.up = self
        self.conv_id = min(self.conv_id, right.conv_id)
        self.edge |= right.edge
        self.n_convs += right.n_convs
        self.n_children += right.n_children
        self.n_leaves += right.n_leaves
        self.saved_tokens += right.saved_tokens
        if right.ends:
            self.ends = (self.ends or right.ends)[0], right.ends[1]


def _joined(paths: list[bytes], ids: list[int], chars: list[list[int]]) -> list[_Node]:
    """All nodes of a sorted range of conversations."""
    last = len(paths) - 1
    top = [_Node(i, len(path) // _TURN, ids[i], (i == 0) | 2 * (i == last)) for i, path in enumerate(paths)]
    nodes = list(top)
    for i, node in enumerate(nodes):
        node.ends = i, i + 1
    up = list(range(len(paths)))

    def raised(node: _Node, depth: int) -> _Node:
        while node.depth > depth:
            node = node.risen(chars)
            nodes.append(node)
        return node

    shared = [_shared_turns(a, b) for a, b in zip(paths, paths[1:])]
    for i in sorted(range(last), key=lambda i: -shared[i]):
        left, right = _root(up, i), _root(up, i + 1)
        top[left] = raised(top[left], shared[i])
        top[left].join(raised(top[right], shared[i]))
        up[right] = left
    raised(top[_root(up, 0)], 0)
    return [node for node in nodes if node.up is None]


def _range_nodes(batches: Iterator[pa.RecordBatch], piece_ids: int) -> Iterator[pa.RecordBatch]:
    """Join one task's range, given as (path, conv_id, chars) in order."""
    rows = [batch.to_pydict() for batch in batches]
    paths, ids, chars = ([x for part in rows for x in part[c]] for c in ("path", "conv_id", "chars"))
    if not paths:
        return
    first, last = _keys(paths[0]), _keys(paths[-1])
    key = lambda node: (first if node.edge & 1 else last)[node.depth]
    part, found = TaskContext.get().partitionId(), []
    for node in _joined(paths, ids, chars):
        row = {c: getattr(node, c) for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")}
        above, (lo, hi) = node.parent and node.parent.final(), node.ends or (0, 0)
        if node.edge:
            row |= {"kind": "open", "key": key(node), "parent": key(above) if above else None, "part": part,
                    "edge": node.edge, "chars": chars[node.row][node.depth - 1] if node.depth else 0}
            found += [{"kind": "end", "key": row["key"], "part": part, "conv_id": ids[k],
                       "ends": ",".join(map(str, ids[k:min(k + piece_ids, hi)]))} for k in range(lo, hi, piece_ids)]
        else:
            row |= {"kind": "node", "parent": key(above) if above.edge else None,
                    "parent_conv_id": None if above.edge else above.conv_id,
                    "ends": hashlib.sha256(",".join(map(str, ids[lo:hi])).encode()).hexdigest()}
            row["n_leaves"] = row["n_leaves"] or 1
            row["saved_tokens"] += (node.n_convs - 1) * chars[node.row][node.depth - 1]
        found.append(row)
    for k in range(0, len(found), 10_000):
        yield pa.RecordBatch.from_pylist(found[k:k + 10_000], _ARROW)


def _merged(width: int, last_round: bool) -> Callable[[pa.Table], pa.Table]:
    """Merge the open nodes of ``width`` neighbouring ranges; those that reach the group's edges stay open."""
    def merge(table: pa.Table) -> pa.Table:
        rows, nodes = sorted(table.to_pylist(), key=lambda r: r["part"]), {}
        first, last = rows[0]["part"], rows[-1]["part"]
        for r in rows:
            edge = 0 if last_round else r["edge"] & ((r["part"] == first) | 2 * (r["part"] == last))
            node = nodes.setdefault(r["key"], r | {"edge": 0, "n_convs": 0, "n_children": 0, "n_leaves": 0,
                                                   "saved_tokens": 0})
            node["edge"] |= edge
            node["conv_id"] = min(node["conv_id"], r["conv_id"])
            for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[c] += r[c]
        for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
            node["part"] = first // width
            if not node["edge"]:
                node["kind"] = "node"
                node["n_leaves"] = node["n_leaves"] or 1
                node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
                if node["parent"] is not None:
                    above = nodes[node["parent"]]
                    above["n_children"] += 1
                    above["n_leaves"] += node["n_leaves"]
                    above["saved_tokens"] += node["saved_tokens"]
        return pa.Table.from_pylist(list(nodes.values()), _ARROW)
    return merge


def _list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash lists of ids that arrive in pieces, in order, without ever holding a whole list."""
    key, digest = None, None
    done = lambda: pa.RecordBatch.from_pylist([{"key": key, "ends": digest.hexdigest()}],
                                              pa.schema([("key", pa.binary()), ("ends", pa.string())]))
    for batch in batches:
        for own, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own == key:
                digest.update(b",")
            else:
                if digest:
                    yield done()
                key, digest = own, hashlib.sha256()
            digest.update(piece.encode())
    if digest:
        yield done()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations as a node of a tree.

    ``conversations`` has conv_id and ``turns``, an array of (role, text) in order; a null
    role or text is empty, null turns are none. Returns for each node: conv_id, its least
    member; depth, its turns; parent_conv_id, null for the root; n_convs, its members;
    n_children; n_leaves and saved_tokens of its subtree, where a node saves its last text
    once for every member but one, in characters; and ends_sha256, the hash of the ordered
    ids of the members without a further turn, joined by commas.

    Every row is a member of its own, also under a repeated id; rows without id are left
    out. An empty table has no nodes.
    """
    text = lambda turn: F.coalesce(turn["text"], F.lit(""))
    role = lambda turn: F.coalesce(turn["role"], F.lit(""))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    digests = F.transform(turns, lambda t: F.md5(F.concat(F.char_length(role(t)).cast("string"), F.lit(" "), role(t), text(t))))
    paths = stored(conversations.where("conv_id IS NOT NULL").select(
        F.unhex(F.array_join(digests, "")).alias("path"), F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.char_length(text(t))).alias("chars")), "paths")
    dealt = paths.repartitionByRange(paths.count() // TASK_ROWS + 1, "path", "conv_id")
    piece_ids = PIECE_IDS
    found = stored(dealt.sortWithinPartitions("path", "conv_id")
                   .mapInArrow(lambda rows: _range_nodes(rows, piece_ids), _SCHEMA), "tree")

    waiting, paths_done = found.where("kind = 'open'"), found.limit(0)
    ranges = waiting.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0] + 1
    while ranges:
        group = F.floor(F.col("part") / MERGED)
        merged = stored(waiting.groupBy(group).applyInArrow(_merged(MERGED, ranges <= MERGED), _SCHEMA), "merged-paths")
        paths_done = paths_done.union(merged.where("kind = 'node'"))
        waiting = merged.where("kind = 'open'")
        ranges = 0 if ranges <= MERGED else -(-ranges // MERGED)

    hashes = (found.where("kind = 'end'").select("key", "ends", "part", "conv_id").repartition("key")
              .sortWithinPartitions("key", "part", "conv_id").select("key", "ends")
              .mapInArrow(_list_hashes, "key binary, ends string"))
    paths_done = stored(paths_done.drop("ends").join(hashes, "key", "left").select(*_FIELDS), "open-paths")
    parents = paths_done.select(F.col("key").alias("parent"), F.col("conv_id").alias("open_parent"))
    return (found.where("kind = 'node'").union(paths_done).join(beside_texts(parents), "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends", F.lit(_NOTHING)).alias("ends_sha256")))
