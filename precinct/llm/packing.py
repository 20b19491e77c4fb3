"""Packing documents into training sequences of fixed length by constrained best fit.

Documents go, longest first, into the open bin with the least room that still
holds them. Bins are kept in order of their room and carry bitmaps of the
duplicate clusters they hold and of the sources that have their share; if the tightest
bin conflicts with the document, the search goes on to the next one in that order until a
compatible bin is found. Clusters never meet in a bin; sources do before a new bin is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.tables import read, row_key, stored, word_count

#: Words packed by one task: some 2,000 bins of 2,048 words.
SHARD_WORDS = 4_000_000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int,
             source_share: float = 0.5) -> list[int]:
    """Bin of each item, in the given order.

    ``sources`` and ``clusters`` are numbers from 0; cluster -1 conflicts with nothing. Items of one cluster
    never share a bin. A bin of which a source has filled ``source_share`` takes more of
    it only if no other bin has room.
    """
    order: list[tuple[int, int]] = []  # (room, bin) of the open bins
    clusters_in: list[int] = []  # bitmaps
    sources_in: list[int] = []  # bitmaps of the sources that have their share
    words: dict[tuple[int, int], int] = {}
    placed: list[int] = []
    last, start = None, (0, -1)
    for item in zip(sizes, sources, clusters):
        size, source, cluster = item
        # A copy of the last item meets the same conflicts, so its search goes on where that one ended.
        at = bisect_left(order, start if item == last and cluster >= 0 else (size, -1))
        second = None
        while at < len(order):
            into = order[at][1]
            if cluster < 0 or not clusters_in[into] >> cluster & 1:
                if not sources_in[into] >> source & 1:
                    break
                second = at if second is None else second
            at += 1
        start = order[second] if second is not None else order[at] if at < len(order) else (capacity + 1, -1)
        if at == len(order) and second is not None:
            at = second
        if at < len(order):
            room, into = order.pop(at)
        else:
            room, into = capacity, len(clusters_in)
            clusters_in.append(0)
            sources_in.append(0)
        if cluster >= 0:
            clusters_in[into] |= 1 << cluster
        held = words[into, source] = words.get((into, source), 0) + size
        if held >= source_share * capacity:
            sources_in[into] |= 1 << source
        if room > size:
            insort(order, (room - size, into))
        else:
            clusters_in[into] = sources_in[into] = 0
        last = item
        placed.append(into)
    return placed


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for equal values, the most frequent value first, and how often each item's value occurs."""
    _, number, counts = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return rank[number], counts[number]


def packed(docs: DataFrame, capacity: int = 2048, source_share: float = 0.5, id_col: str = "doc_id",
           text_col: str = "text", source_col: str = "source",
           cluster_col: str | None = None) -> DataFrame:
    """Pack every word of ``docs`` into bins of at most ``capacity`` words.

    Returns one row per piece of a document: the id column, first_word and n_words
    (the piece's place in the text), bin, and position (order in the bin). A text
    longer than a bin fills whole bins and leaves one rest to be packed. The rests of two texts
    of one duplicate cluster (equal texts, unless cluster_col names another; null is no
    cluster) never share a bin. A source that has source_share of a bin gets more of it
    only where no other bin has room. Texts without words, null ones among them, return one
    row with n_words 0 and no bin. Every row is packed, also without an id or under one that
    other rows have. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"), docs[text_col].alias("text"),
                       docs[cluster_col or text_col].alias("cluster"))
    sizes = stored(docs.select("id", row_key(docs).alias("row"), F.xxhash64("source").alias("source"),
                               F.when(F.col("cluster").isNotNull(), F.xxhash64("cluster")).alias("cluster"),
                               word_count("text").alias("size")), "pack-sizes")
    shards = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        size, row, source = (rows[c].to_numpy() for c in ("size", "row", "source"))
        whole, rest = size // capacity, size % capacity
        # Full bins hold one piece each and need no search.
        full = np.repeat(np.arange(len(size)), whole)
        pieces = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
        cluster = pc.fill_null(rows["cluster"], 0).to_numpy()
        part = np.lexsort((row, cluster, source, -rest))
        part = part[rest[part] > 0]
        number, times = _numbered(cluster[part])
        alone = (times == 1) | rows["cluster"].is_null().to_numpy()[part]
        into = best_fit(rest[part].tolist(), _numbered(source[part])[0].tolist(),
                        np.where(alone, -1, number).tolist(), capacity, source_share)
        into = np.array(into, np.int64)
        by_bin = np.argsort(into, kind="stable")
        position = np.empty(len(part), np.int64)
        position[by_bin] = np.arange(len(part)) - np.searchsorted(into[by_bin], into[by_bin])
        shard = key[0].as_py() << 32
        return pa.table({
            "id": rows["id"].take(pa.array(np.concatenate([full, part]))),
            "first_word": np.concatenate([pieces * capacity, whole[part] * capacity]),
            "n_words": np.concatenate([np.full(len(full), capacity), rest[part]]),
            "bin": shard + np.concatenate([np.arange(len(full)), len(full) + into]),
            "position": np.concatenate([np.zeros(len(full), np.int64), position])})

    kind = sizes.schema["id"].dataType.simpleString()
    filled = (sizes.where("size > 0").withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
              .groupBy("shard").applyInArrow(
                  pack, f"id {kind}, first_word long, n_words long, bin long, position long"))
    blank = sizes.where("size = 0").select(
        "id", F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("long"),
        F.lit(None).cast("long"))
    return filled.union(blank).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 words."""
    return packed(read(spark, data_dir, "documents"))
