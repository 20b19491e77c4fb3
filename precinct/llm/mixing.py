"""Mixing sources to target weights by pivotal rounding of copy numbers.

Each source gets a word budget; dividing it by the source's words gives the
number of copies of each of its documents, usually a fraction. Whole copies are
certain. The fractions are settled in pairs: words are moved at random from one
document to the other until one of the two has a whole number, which keeps the
source's expected words unchanged. Blocks of documents settle all but one of
their members, the open ones of many blocks meet in the next level, and so on
up to one open document for each source, which is rounded.
"""

from __future__ import annotations

import zlib
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.tables import decided, read, row_key, stored, word_count
from precinct.operators.ordering import with_row_number

#: Documents that one task settles together.
BLOCK_DOCUMENTS = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_percent: int,
                   max_copies: int) -> DataFrame:
    """Word budgets of the sources in ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    total_percent of all words. None gets more than max_copies times its words;
    what exceeds that is shared again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("documents"))
    ranked = with_row_number(sources, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight), "mix-sources")
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * total_percent / 100
    limit, level, capped = F.col("source_size") * float(max_copies), 0.0, -1
    while True:
        full = limit <= F.col("weight") * level
        row = ranked.agg(F.count_if(full), F.sum(F.when(full, limit)),
                         F.sum(F.when(~full, F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, level = row[0], (total - (row[1] or 0)) / row[2]
    return ranked.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def settle(size: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round all shares but one at most, keeping the sum of size times share."""
    share = share.tolist()
    size = size.tolist()
    draws = rng.random(len(size)).tolist()
    i = None
    for j in range(len(size)):
        if share[j] in (0.0, 1.0):
            continue
        if i is None:
            i = j
            continue
        up = min((1 - share[i]) * size[i], share[j] * size[j])
        down = min(share[i] * size[i], (1 - share[j]) * size[j])
        moved = up if draws[j] * (up + down) < down else -down
        share[i] += moved / size[i]
        share[j] -= moved / size[j]
        for k in (i, j):
            if min(share[k], 1 - share[k]) < 1e-9:
                share[k] = float(round(share[k]))
        i = next((k for k in (i, j) if share[k] not in (0.0, 1.0)), None)
    return np.array(share)


def _settle_block(seed: int, last: bool):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        # The largest documents are settled first.
        order = np.lexsort((rows["row"].to_numpy(), -rows["words"].to_numpy()))
        rows = rows.take(pa.array(order))
        rng = np.random.default_rng(zlib.crc32(repr((seed, *(k.as_py() for k in key))).encode()))
        share = settle(rows["words"].to_numpy().astype(float), rows["share"].to_numpy(), rng)
        if last:
            share = np.floor(share + 0.5)
        return rows.set_column(rows.column_names.index("share"), "share", pa.array(share))

    return run


def _taken(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...],
           total_percent: int, max_copies: int, seed: int) -> DataFrame:
    """Copies that the mix takes of each distinct row, all of its repetitions together.

    Columns: row (its row_key), id, source, size, times (how often it occurs), source_size, target, copies.
    """
    units = stored(docs.select(row_key(docs).alias("row"), docs[id_col].alias("id"), docs[source_col].alias("source"),
                               word_count(docs[text_col]).alias("size"))
                   .groupBy("row", "id", "source", "size").agg(F.count("*").alias("times")), "mix-sizes")
    sources = source_targets(units.select("source", (F.col("size") * F.col("times")).alias("size")),
                             weights, total_percent, max_copies)
    copies = F.col("times") * F.col("target") / F.col("source_size")
    share = F.when(F.col("size") > 0, copies - F.floor(copies)).otherwise(0.0)
    blocks = F.ceil(F.col("documents") / BLOCK_DOCUMENTS)
    rows = (units.join(sources, units["source"].eqNullSafe(sources["source"]))
            .select("row", "id", units["source"], F.col("size").alias("words"), "times", share.alias("share"),
                    F.pmod(F.xxhash64("row"), blocks).alias("block")))
    largest = sources.agg(F.max("documents")).first()[0] or 0
    settled = []
    while True:
        largest = ceil(largest / BLOCK_DOCUMENTS)
        last = largest <= 1
        done = stored(rows.groupBy("source", "block")
                      .applyInArrow(_settle_block(seed + len(settled), last), rows.schema), "mix-level")
        settled.append(done.where("share in (0, 1)"))
        if last:
            break
        rows = (done.where("share not in (0, 1)")
                .withColumn("block", F.floor(F.col("block") / BLOCK_DOCUMENTS)))
    chosen = settled[0]
    for level in settled[1:]:
        chosen = chosen.union(level)
    whole = F.when(F.col("words") > 0, F.floor(copies) + F.col("share")).otherwise(0)
    return (chosen.join(sources, chosen["source"].eqNullSafe(sources["source"]))
            .select("row", "id", chosen["source"], F.col("words").alias("size"), "times", "source_size", "target",
                    whole.cast("long").alias("copies")))


def copy_numbers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                 total_percent: int = 150, max_copies: int = 2, seed: int = 0) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per input row: id, source, size (words), source_size, target
    (its source's budget in words) and copies, from 0 to max_copies. Documents
    without words, null texts among them, get no copies. Null is a source of its own. Every
    row is a document, whatever its id: ids may be missing or repeated. Rows equal in all
    columns share their copies as evenly as whole numbers allow. The same
    input and seed give the same result, however it is partitioned. Other columns
    have no further effect; an empty table gives an empty result.
    """
    taken = _taken(docs, id_col, text_col, source_col, weights, total_percent, max_copies, seed)
    each = taken.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("nth"))
    own = F.floor(F.col("copies") / F.col("times")) + (F.col("nth") <= F.col("copies") % F.col("times")).cast("long")
    return each.select("id", "source", "size", "source_size", "target", own.alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """Repeat each document as often as the mix takes it, which may be never.

    Returns the columns of ``docs``. Documents without words are left out. Every row is a
    document of its own, also without an id or under one that other rows have.
    """
    taken = (_taken(docs, "doc_id", "text", "source", (5, 2, 1), 150, 2, 0)
             .where("copies > 0").select("row", "times", "copies"))
    rows = decided(docs, taken)
    if not taken.where("times > 1").isEmpty():
        # Copies are numbered over all repetitions of a row, so one of them stands for all.
        rows = rows.where("times = 1").union(rows.where("times > 1").dropDuplicates(["row"]))
    return rows.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    copies = copy_numbers(read(spark, data_dir, "documents"))
    return copies.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"))
