"""Near-duplicate texts: banded MinHash candidates under sequential Bayesian checks.

Texts are sets of word shingles. Equal sets are one node from the start, so
exact copies cost nothing more. The nodes' MinHash signatures are cut into
bands; nodes that share a band's values are candidates. A candidate pair is
compared batch by batch of its signature and dropped as soon as the posterior
probability that it is similar enough falls under the accepted miss
probability; the pairs that are left are confirmed on their full sets.

Within a band's bucket every node is first compared with one leader only, which
is linear in the bucket. Most large buckets hold copies of one text and are
settled by that. The buckets that still join several components afterwards are
compared in full, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.components import components
from precinct.llm.tables import beside_texts, read, stored
from precinct.llm.words import hashed_words, mix, seeded, slices

#: A pair of similarity 0.8 shares no band with probability (1 - 0.8^7)^50 = 8e-6.
BANDS, ROWS = 50, 7
#: Accepted probability that the signature check drops a pair that is similar enough.
MISS = 1e-6
#: Signature values compared before each look at the posterior.
BATCH = 50
#: Nodes that one task compares with each other.
BLOCK_NODES = 2048

_FACTORS = (seeded(BANDS * ROWS, 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    words, at = hashed_words(texts)
    factors = seeded(width, 3) | np.uint64(1)
    joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        joined += words[k:k + len(joined)] * factors[k]
    joined = mix(joined)
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        if hi - lo >= width:
            yield np.unique(joined[lo:hi - width + 1])
        elif hi > lo:
            short = (words[lo:hi] * factors[:hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            yield mix(np.array([short]))
        else:
            yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key, equal for equal sets."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True))
               .view(np.int64)[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low bytes of the set's MinHash values."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(values), 512):
        np.minimum(least, (values[lo:lo + 512, None] * _FACTORS).min(axis=0), out=least)
    return least.astype(np.uint8)


def least_matches(percent: int, miss: float = MISS) -> dict[int, int]:
    """Matches needed after each batch for a pair to stay a candidate.

    With a uniform prior, the posterior probability of a similarity of at least
    t after m matches in n values is that of at most m hits in n + 1 trials of t.
    """
    t, needed = percent / 100, {}
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        needed[n] = m
    return needed


def still_similar(one: np.ndarray, other: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Which rows of two signature matrices pass every batch's bound."""
    alive = np.arange(max(len(one), len(other)))
    matches = np.zeros(len(alive), np.int32)
    start = 0
    for n, least in needed.items():
        a = one[:, start:n] if len(one) == 1 else one[alive, start:n]
        matches = matches + (a == other[alive, start:n]).sum(axis=1, dtype=np.int32)
        alive, matches = alive[matches >= least], matches[matches >= least]
        start = n
    return alive


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), BANDS * ROWS)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows = [(set_key(s), len(s), signature(s).tobytes()) if len(s) else (None, 0, None)
                    for s in shingle_sets(batch.column(1), width)]
            keys, sizes, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(signatures, pa.binary())], ["id", "text_key", "node", "n", "signature"])

    return docs.mapInArrow(sketch, "id long, text_key long, node long, n long, signature binary")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of the nodes in ``wanted`` (node, id), from the text of document ``id``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            sets = list(shingle_sets(batch.column(1), width))
            ends = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(ends, values)], ["node", "shingles"])

    ids = stored(wanted.select("id").distinct(), "near-ids")
    return (docs.join(beside_texts(ids), docs["id"].eqNullSafe(ids["id"]), "left_semi").select("id", "text")
            .mapInArrow(build, "node long, shingles array<long>").dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.toDF("b", "y"), "b").join(sets.toDF("a", "x"), "a")
            .select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("total"))
            .where(F.col("common") * (100 + percent) >= F.col("total") * percent)
            .select("a", "b"))


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that the sequential signature check keeps."""
    needed = least_matches(percent)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = still_similar(_matrix(batch.column(2)), _matrix(batch.column(3)), needed)
            yield batch.select(["a", "b"]).take(pa.array(keep))

    signatures = nodes.select("node", "signature")
    return (pairs.join(signatures.toDF("b", "t"), "b").join(signatures.toDF("a", "s"), "a")
            .select("a", "b", "s", "t").mapInArrow(check, "a long, b long"))


def _block_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between different components among the nodes of each cluster.

    ``members`` has cluster, node, component, signature and shingles. A cluster
    of more than BLOCK_NODES nodes is dealt into blocks, and each pair of blocks
    is one group, so no task holds more than two blocks.
    """
    needed = least_matches(percent)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, component = (group.column(k).to_numpy() for k in ("node", "component"))
        part = group.column("part").to_numpy()
        signatures = _matrix(group.column("signature"))
        sets = [np.asarray(x) for x in group.column("shingles").to_numpy()]
        known, one, other = component.copy(), [], []
        across = part.min() != part.max()
        for i in range(len(node) - 1):
            later = np.flatnonzero(known[i + 1:] != known[i]) + i + 1
            if across:
                later = later[part[later] != part[i]]
            if not len(later):
                continue
            for j in later[still_similar(signatures[i:i + 1], signatures[later], needed)]:
                if known[i] == known[j]:
                    continue
                total = len(sets[i]) + len(sets[j])
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common * (100 + percent) >= total * percent:
                    known[known == known[j]] = known[i]
                    one.append(node[i])
                    other.append(node[j])
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(other, pa.int64())})

    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks"))
    part = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda k: F.struct(F.least(k, "part").alias("low"),
                                           F.greatest(k, "part").alias("high")))
    return (members.join(blocks, "cluster").withColumn("part", part)
            .withColumn("pair", F.explode(pairs))
            .groupBy("cluster", "pair").applyInArrow(compare, "a long, b long"))


def _text_key(text: Column) -> Column:
    return F.xxhash64(text.cast("binary"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """Each row's id, text_key, n (set size), component and the component's least id.

    The component is a node, or null for texts without shingles.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"),
                       _text_key(F.col(text_col)).alias("text_key"))
    rows = stored(_sketches(docs, shingle_words), "near-rows")
    nodes = stored(rows.where("node is not null").groupBy("node")
                   .agg(F.min("id").alias("id"), F.first("signature").alias("signature")),
                   "near-nodes")

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substr("signature", k * ROWS + 1, F.lit(ROWS))))
    banded = nodes.select("node", F.explode(band).alias("band"))
    leaders = (banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("size"))
               .where("size > 1"))
    buckets = stored(banded.join(leaders, "band"), "near-buckets")
    pairs = (buckets.where("node != leader")
             .select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())
    pairs = stored(_plausible(pairs, nodes, percent), "near-pairs")

    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(_sets(docs, nodes.join(ends, "node"), shingle_words), "near-sets")
    links = stored(_confirmed(pairs, sets, percent), "near-links")
    reached = components(links)

    placed = (buckets.where("size > 2").join(reached, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    open_bands = (placed.groupBy("band")
                  .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low != high").select("band"))
    unsettled = stored(placed.join(open_bands, "band")
                       .select("leader", "node", "component").distinct(), "near-unsettled")
    clusters = components(unsettled.select(F.col("leader").alias("a"), F.col("node").alias("b")))
    members = (unsettled.select("node", "component").distinct()
               .join(clusters.toDF("node", "cluster"), "node", "left")
               .withColumn("cluster", F.coalesce("cluster", "node")))
    members = members.join(nodes, "node")
    more_sets = _sets(docs, members, shingle_words)
    more = stored(_block_links(members.join(more_sets, "node"), percent), "near-links")

    reached = components(links.union(more))
    rows = (rows.drop("signature").join(reached, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    least = (rows.where("component is not null").groupBy("component")
             .agg(F.min("id").alias("least")))
    return rows.join(least, "component", "left").select("id", "text_key", "n", "component", "least")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id column, n_shingles (set size),
    component_id (smallest id reachable over links, itself included) and kept
    (whether the row has that id). Null, empty and blank texts have no shingles
    and link with nothing. Rows repeated with one id share a component and are
    all kept or all dropped; a null id is never the smallest of others. Other
    columns are ignored, and an empty table gives an empty result.
    """
    component_id = F.coalesce("least", "id")
    return (_grouped(docs, id_col, text_col, shingle_words, percent)
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    component_id.alias("component_id"),
                    F.coalesce(F.col("id") == component_id, component_id.isNull()).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Different texts under one doc_id, or under none, are different documents. Texts
    without words belong to no group; of those only rows equal in doc_id and text are reduced.
    """
    blank = F.col("component").isNull()
    kept = stored(_grouped(docs, "doc_id", "text", 5, 80).where(blank | F.col("id").eqNullSafe(F.col("least")))
                  .groupBy("component", F.when(blank, F.col("id")), F.when(blank, F.col("text_key")))
                  .agg(F.min("id").alias("id"), F.min("text_key").alias("text_key"), F.count("*").alias("rows"))
                  .select("id", "text_key", "rows"), "near-kept")
    same = docs["doc_id"].eqNullSafe(kept["id"]) & (_text_key(docs["text"]) == kept["text_key"])
    chosen = docs.join(beside_texts(kept), same, "left_semi")
    # Texts only move if there are repeated rows to reduce.
    return chosen if kept.where("rows > 1").isEmpty() else chosen.dropDuplicates(["doc_id", "text"])


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=2)
