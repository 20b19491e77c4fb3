"""Collocations: phrases that occur far more often than their parts would together.

Phrases are counted by sorting. Each word of the corpus begins a suffix of up to
MAX_WORDS words; all phrases that begin there are prefixes of it, so in sorted suffixes
every phrase is one run, and the run's size is its count. The suffixes are sorted with
multikey three-way quicksort: a part is split by one word of its suffixes into less,
equal and greater, the equal part goes on with the next word, and any part with fewer
occurrences than asked for is abandoned.

The corpus is dealt out in two rounds. First only the leading two words of each suffix
are counted, everywhere at once; suffixes are then cut before their first rare pair,
which leaves a fraction of them. Those are dealt to tasks by range, so a very frequent
beginning spans several tasks, and the runs at a task's edges are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.llm.tables import read, stored
from precinct.llm.words import located_words, mix, seeded, text_bytes

#: Longest phrase, in words.
MAX_WORDS = 5
#: A phrase needs so many occurrences.
MIN_COUNT = 100
#: Phrases returned for each language.
TOP = 2000
#: A phrase is dropped when a longer one has this share of its occurrences.
WITHIN_PERCENT = 100
#: Suffixes that one task sorts, and that are written out at once.
TASK_ROWS, BATCH_ROWS = 200_000, 20_000
#: Text bytes whose suffixes one task holds at once, unless a single text is longer.
HELD_BYTES = 2 << 20
#: Bits of the table of frequent beginnings, 32 MB whatever the corpus. Beginnings that
#: share a bit with a frequent one are sorted in vain, no more.
TABLE_BITS = 1 << 28

_ENDS = np.arange(256, dtype=np.uint8)
_ENDS[[ord(c) for c in ".,;:!?"]] = 0x0A
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = seeded(2, 11) | np.uint64(1)


class _Beginnings:
    """The words of a batch of texts, and the keys of each word and of the pair it begins."""

    def __init__(self, texts: pa.Array, languages: np.ndarray):
        data, at = text_bytes(texts)
        self.data = _ENDS[data]  # marks that part pieces become line ends, which are blanks too
        self.words, self.first = located_words(self.data, at)
        self.text = np.searchsorted(at, self.first, side="right") - 1
        blanks = np.flatnonzero((self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D)))
        ends = np.append(blanks, len(self.data))[np.searchsorted(blanks, self.first)]
        self.sizes = np.minimum(ends, at[self.text + 1]) - self.first
        breaks = np.cumsum((self.data >= 0x0A) & (self.data <= 0x0D), dtype=np.int32)
        piece = breaks[self.first] if len(self.first) else self.first
        #: Whether the next word stands in the same piece.
        self.goes_on = np.zeros(len(piece), bool)
        self.goes_on[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.language = languages[self.text]
        own = self.words + self.language
        self.word_keys = mix(own * _FACTORS[0])
        self.pair_keys = mix(own * _FACTORS[1] + np.roll(self.words, -1))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Beginnings, pa.RecordBatch]]:
    """Batches of (language, language key, text), HELD_BYTES of text or one text at a time."""
    for batch in batches:
        sizes = np.cumsum(np.diff(text_bytes(batch.column(2))[1]))
        lo = 0
        while lo < len(batch):
            done = sizes[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(sizes, done + HELD_BYTES, side="right")))
            part = batch.slice(lo, hi - lo)
            keys = part.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            yield _Beginnings(part.column(2), keys), part
            lo = hi


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found, _ in _batches(batches):
        keys, counts = np.unique(np.concatenate([found.word_keys, found.pair_keys[found.goes_on]]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _frequent_beginnings(texts: DataFrame, min_count: int) -> np.ndarray:
    """A table of TABLE_BITS bits, set for the keys of frequent words and pairs."""
    bit = F.col("key").bitwiseAND(F.lit(TABLE_BITS - 1))
    parts = (texts.mapInArrow(_count_beginnings, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count)
             .groupBy(F.shiftright(bit, 15).alias("part"))
             .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(0x7FFF))).alias("bits")))
    table = np.zeros((TABLE_BITS >> 15, 4096), np.uint8)
    for part, bits in parts.collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _suffix_texts(found: _Beginnings, begins: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``lengths`` words from each of ``begins``, lower-cased, each followed by one blank."""
    total = np.concatenate([[0], np.cumsum(lengths)])
    word = np.repeat(begins - total[:-1], lengths) + np.arange(total[-1])
    sizes = found.sizes[word] + 1
    ends = np.concatenate([[0], np.cumsum(sizes)])
    source = np.repeat(found.first[word] - ends[:-1], sizes) + np.arange(ends[-1])
    data = _LOWER[found.data[np.minimum(source, len(found.data) - 1)]] if len(source) else np.zeros(0, np.uint8)
    data[ends[1:] - 1] = 0x20
    offsets = ends[total].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _suffixes(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The suffixes of each batch, cut before their first rare pair, equal ones as one row.

    A row without words holds how many words the batch has in a language.
    """
    def frequent(keys: np.ndarray) -> np.ndarray:
        bits = keys & np.uint64(TABLE_BITS - 1)
        return (table[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0

    factors = seeded(MAX_WORDS, 12) | np.uint64(1)
    for found, rows in _batches(batches):
        if not len(found.words):
            continue
        goes_on = found.goes_on & frequent(found.pair_keys)
        lengths, keys = np.ones(len(goes_on), np.int64), found.word_keys.copy()
        reached = goes_on.copy()
        for k in range(1, MAX_WORDS):
            lengths += reached
            keys += np.where(reached, np.roll(found.words, -k) * factors[k], np.uint64(0))
            reached &= np.roll(goes_on, -k)
        used = np.flatnonzero((lengths > 1) | frequent(found.word_keys))
        _, first, counts = np.unique(mix(keys[used]), return_index=True, return_counts=True)
        begins = used[first]
        _, some, totals = np.unique(found.language, return_index=True, return_counts=True)
        begins, counts = np.concatenate([begins, some]), np.concatenate([counts, totals])
        lengths = np.concatenate([lengths[used[first]], np.zeros(len(some), np.int64)])
        lot = np.full(len(begins), found.words.sum(dtype=np.uint64)).view(np.int64)
        for k in range(0, len(begins), BATCH_ROWS):
            own = slice(k, k + BATCH_ROWS)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(found.text[begins[own]])), _suffix_texts(found, begins[own], lengths[own]),
                 pa.array(counts[own].astype(np.int64)), pa.array(lot[own])], ["lang", "suffix", "n", "lot"])


def _runs(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Sort the suffixes (rows of word numbers, -1 past their end) and find all runs of ``least`` and more.

    Yields one pointer into each run, the run's length in words, and its count. This is
    multikey quicksort: parts wait on a stack with the word they are split by next.
    """
    waiting = [(np.arange(len(words)), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        by = words[pointers, depth]
        pivot = by[len(by) // 2]
        weights = counts[pointers]
        for part in (by < pivot, by > pivot):
            if weights[part].sum() >= least:
                waiting.append((pointers[part], depth))
        equal = by == pivot
        count = int(weights[equal].sum())
        if pivot >= 0 and count >= least:
            pointers = pointers[equal]
            yield int(pointers[0]), depth + 1, count
            if depth + 1 < words.shape[1]:
                waiting.append((pointers, depth + 1))


def _edge_counts(lang: pa.Array, suffix: pa.Array, n: pa.Array) -> dict[tuple[str, str], int]:
    """Counts of all phrases that begin a task's first or last suffix, and so may go on elsewhere."""
    edges = {}
    for pick in (pc.min, pc.max):
        at = pick(lang)
        own = pc.equal(lang, at)
        suffixes, counts = suffix.filter(own), n.filter(own)
        words = pick(suffixes).as_py().split(" ")[:-1]
        for k in range(1, len(words) + 1):
            phrase = " ".join(words[:k])
            edges[at.as_py(), phrase] = pc.sum(counts.filter(pc.starts_with(suffixes, phrase + " "))).as_py()
    return edges


def _count_runs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of one task's range of suffixes."""
    rows = pa.Table.from_batches(batches, pa.schema([("lang", pa.string()), ("suffix", pa.string()), ("n", pa.int64())]))
    if not len(rows):
        return
    lang, suffix, n = (c.combine_chunks() for c in rows.columns)
    found = _edge_counts(lang, suffix, n)
    edges = set(found)
    split = pc.split_pattern(suffix, " ")
    starts = split.offsets.to_numpy()
    numbers = split.values.dictionary_encode().indices.to_numpy()
    words = np.full((len(suffix), MAX_WORDS + 1), -1, np.int32)
    words[:, 0] = lang.dictionary_encode().indices.to_numpy()
    for k in range(MAX_WORDS):
        there = np.flatnonzero(np.diff(starts) > k + 1)  # the last blank leaves an empty word behind
        words[there, k + 1] = numbers[starts[there] + k]
    for row, length, count in _runs(words, n.to_numpy(), least):
        key = lang[row].as_py(), " ".join(suffix[row].as_py().split(" ")[:length - 1])
        if length > 1 and key not in edges:
            found[key] = count
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
         pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Count all words of ``docs`` (text, lang), and its phrases of up to MAX_WORDS words.

    Returns (lang, n) with the words of each language, and (lang, phrase, n) with every
    phrase of at least ``min_count`` occurrences that belongs to a frequent pair, and the
    words of those. Phrases don't cross punctuation or line ends.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("key"), F.col("text").cast("binary").alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(_frequent_beginnings(texts, min_count))
    suffixes = stored(texts.mapInArrow(lambda rows: _suffixes(rows, table.value),
                                       "lang string, suffix string, n long, lot long"), "suffixes")
    table.destroy()
    totals = suffixes.where("suffix = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    used = suffixes.where("suffix != ''")
    dealt = used.repartitionByRange(used.count() // TASK_ROWS + 1, "lang", "suffix", "lot")
    counts = (dealt.select("lang", "suffix", "n")
              .mapInArrow(lambda rows: _count_runs(rows, min_count), "lang string, phrase string, n long")
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    return totals, stored(counts, "phrases")


def ranked_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of each language whose words keep together most.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``, a null text is empty,
    and repeated rows count as often as they occur. Cutting a phrase of a occurrences in
    two gives parts of l and r; its score is floor(1000 * a * n / (l * r)) for the cut
    where that is least, n being the language's words. Phrases that nearly always stand
    inside a longer one are dropped. Returns lang, rank, phrase, a, l, r, n and score, the
    first ``top`` by score, a and phrase. An empty table gives an empty result.
    """
    totals, counts = phrase_counts(docs, min_count)
    words = F.split("phrase", " ")
    cuts = (counts.withColumnRenamed("n", "a").withColumn("words", words).where(F.size("words") > 1)
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("first", F.array_join(F.slice("words", 1, F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(totals, "lang"))
    wide = {c: F.col(c).cast("decimal(20,0)") for c in ("a", "n", "l", "r")}
    cuts = stored(cuts.withColumn("score", F.call_function(
        "div", wide["a"] * wide["n"] * F.lit(1000), wide["l"] * wide["r"])), "phrase-cuts")
    within = lambda n: 100 * F.col("a") >= WITHIN_PERCENT * F.col(n)
    inner = (cuts.where(F.col("k") == 1).where(within("r")).select("lang", F.col("rest").alias("phrase"))
             .union(cuts.where(F.col("k") == F.size("words") - 1).where(within("l")).select("lang", "first")))
    best = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
            .select("lang", "phrase", "cut.*").join(inner, ["lang", "phrase"], "left_anti"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def ranked_document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return ranked_phrases(read(spark, data_dir, "documents"))
