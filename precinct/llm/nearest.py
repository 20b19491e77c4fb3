"""Approximate nearest neighbours with a forest of sorted hash prefixes.

Each tree gives every vector a long string of hash bits, the sides of random planes it lies
on, and keeps the strings as one sorted array. Vectors that share a prefix are a run of that
array. A query descends to its longest matches in all trees and then ascends in all of them at
once, one bit at a time, until the runs hold enough candidates, which are scored exactly.
In a small shard that can be all of its entries.

The index is dealt into shards with a forest each, and queries visit the shards in blocks.
Equal vectors are one entry, so a vector with very many copies is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.llm.tables import read, stored

TREES, BITS = 32, 24
#: Entries of the runs, repeats included, that a query looks at, as a share of its shard.
#: Evenly spread vectors need this much for a recall over 0.9; clustered ones get by with less.
CANDIDATE_SHARE = 1.0
SHARD_VECTORS, BLOCK_QUERIES = 16_384, 1024


class Forest:
    """The trees of one shard."""

    def __init__(self, vectors: np.ndarray, largest: float, seed: int = 0):
        self.vectors = vectors
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((TREES, vectors.shape[1] + 1, BITS))
        # One more component gives all vectors the same length, so that the nearest
        # direction is also the largest inner product.
        rest = np.sqrt(np.maximum(largest ** 2 - (vectors ** 2).sum(axis=1), 0))
        codes = self._codes(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1)
        return np.stack([(vectors @ p > 0) @ weights for p in self.planes])

    def runs(self, queries: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """First and last place of each query's run in each tree, at the level where it has enough.

        Enough is the share of the shard and, since the trees' runs repeat entries, also one
        run of more than k entries, or the whole shard.
        """
        least = min(k + 1, len(self.vectors))
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros_like(codes), np.full_like(codes, len(self.vectors))
        open_ = np.ones(codes.shape[1], bool)
        for level in range(BITS + 1):  # from the longest prefix upwards
            at = codes[:, open_] >> level << level
            low[:, open_] = [np.searchsorted(c, a) for c, a in zip(self.codes, at)]
            high[:, open_] = [np.searchsorted(c, a + (1 << level)) for c, a in zip(self.codes, at)]
            held = (high - low)[:, open_]
            open_[open_] = (held.sum(axis=0) < share * len(self.vectors)) | (held.max(axis=0) < least)
            if not open_.any():
                break
        return low.T, high.T

    def search(self, queries: np.ndarray, k: int, share: float = CANDIDATE_SHARE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Entries and inner products of each query's k best candidates, best first."""
        for query, low, high in zip(queries, *self.runs(queries, k, share)):
            found = np.zeros(len(self.vectors), bool)
            for order, a, b in zip(self.order, low, high):
                found[order[a:b]] = True
            found = np.flatnonzero(found)
            scores = self.vectors[found] @ query
            if len(found) > k:
                # Everything that ties with the k-th stays, so ties can go to smaller ids.
                keep = scores >= np.partition(scores, -k)[-k]
                found, scores = found[keep], scores[keep]
            best = np.argsort(-scores, kind="stable")
            yield found[best], scores[best]


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and vectors, as bytes of doubles, without null, zero or non-finite vectors."""
    for batch in batches:
        ids, vectors = [], []
        for i, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            if i is None or not values.is_valid or values.values.null_count:
                continue
            vector = np.asarray(values.values, dtype=float) + 0.0  # -0.0 equals 0.0
            if vector.any() and np.isfinite(vector).all():
                ids.append(i)
                vectors.append(vector)
        yield pa.RecordBatch.from_pydict({
            "id": pa.array(ids, pa.int64()), "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
            "norm": pa.array([float(np.sqrt(v @ v)) for v in vectors], pa.float64())})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product for each row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score (the inner product in double precision),
    ties going to smaller ids. A row is no neighbour of its own. Null, zero and empty
    vectors and those that hold null or non-finite components take no part, nor do
    null ids; vectors of different lengths are never compared. Repeated ids count as
    one row if their vectors are equal. Other columns are ignored.
    """
    queries = vectors.where(is_query).select(F.col(id_col).cast("long").alias("id")).distinct()
    rows = stored(vectors.select(F.col(id_col).cast("long"), F.col(vector_col))
                  .mapInArrow(_usable, "id long, vector binary, norm double").dropDuplicates(["id", "vector"])
                  .withColumn("key", F.xxhash64("vector")), "vectors")
    asked = stored(rows.join(queries, "id").select("id", "key", "vector"), "vector-queries")
    # Of equal vectors, only the k + 1 smallest ids can be among anyone's k nearest.
    first = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    entries = stored(rows.withColumn("copy", first).where(F.col("copy") <= k + 1).groupBy("key")
                     .agg(F.first("vector").alias("vector"), F.max("norm").alias("norm"),
                          F.sort_array(F.collect_list("id")).alias("ids")), "vector-entries")
    count, largest = entries.agg(F.count("*"), F.max("norm")).first()
    wanted = stored(asked.dropDuplicates(["key"]).select("key", "vector"), "vector-queries")
    shards, blocks = 1 + count // SHARD_VECTORS, 1 + wanted.count() // BLOCK_QUERIES

    def search(group: tuple, entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(queries):
            forest = Forest(np.stack([np.frombuffer(v) for v in entries["vector"]]), largest)
            asked = np.stack([np.frombuffer(v) for v in queries["vector"]])
            ids = entries["ids"].to_numpy()
            for key, (at, scores) in zip(queries["key"], forest.search(asked, k + 1)):
                own = pd.DataFrame({"key": key, "score": np.repeat(scores, [len(ids[i]) for i in at]),
                                    "vec_id": np.concatenate([ids[i] for i in at])})
                found.append(own.sort_values(["score", "vec_id"], ascending=[False, True]).head(k + 1))
        return pd.concat(found) if found else pd.DataFrame({"key": [], "score": [], "vec_id": []})

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))

    size = F.octet_length("vector").alias("size")
    dealt = entries.select("vector", "ids", size, F.pmod("key", F.lit(shards)).cast("int").alias("shard"),
                           every(blocks).alias("block"))
    asking = wanted.select("key", "vector", size, every(shards).alias("shard"),
                           F.pmod("key", F.lit(blocks)).cast("int").alias("block"))
    place = ("size", "shard", "block")
    found = (dealt.groupBy(*place).cogroup(asking.groupBy(*place))
             .applyInPandas(search, "key long, score double, vec_id long"))

    def ranked(by: str) -> Column:
        return F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "vec_id"))

    found = stored(found.withColumn("rank", ranked("key")).where(F.col("rank") <= k + 1), "vector-found")
    return (asked.select(F.col("id").alias("query_id"), "key").join(found, "key")
            .where("query_id != vec_id").withColumn("rank", ranked("query_id")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding among all embeddings."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
