"""An interpolated modified Kneser-Ney word model, counted and applied with Spark.

Training hashes the words of whole texts, counts pairs of neighbouring words in
every partition and merges the counts by hash range. Each range is written to the
shared folder as one file of sorted arrays. Scoring workers map those files into
memory, so a worker touches only the pages that its texts need.

A text is its words followed by one end token. A pair's key holds 32 bits of each
word's hash; single words are counted by their full 64-bit hash.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.tables import read, stored
from precinct.llm.words import hashed_words, seeded, slices
from precinct.session import fresh_dir

START, END = seeded(2, 4)
#: Text bytes whose pairs share one model file.
SHARD_BYTES = 32 << 20
#: Tokens counted in memory before their counts are passed on.
FLUSH_TOKENS = 2_000_000

_BLOBS = "kind string, shard long, keys binary, counts binary"
_HALF = np.uint64(32)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end token after each text, the token before each, and the texts' offsets."""
    words, at = hashed_words(texts)
    tokens = np.insert(words, at[1:], END)
    at = at + np.arange(len(at))
    before = np.roll(tokens, 1)
    before[at[:-1]] = START
    return tokens, before, at


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (before >> _HALF << _HALF) | (tokens >> _HALF)


def _shard_of(keys: np.ndarray, bits: int, shards: int) -> np.ndarray:
    """Range shards: equal parts of the key space, in key order."""
    return (keys >> np.uint64(bits - 32)) * np.uint64(shards) >> _HALF


def _dealt(kind: str, keys: np.ndarray, counts: np.ndarray, bits: int, shards: int) -> pa.RecordBatch:
    """Sorted keys and their counts as one row for each shard that has any."""
    shard = _shard_of(keys, bits, shards)
    cuts = np.flatnonzero(np.diff(shard, prepend=np.uint64(shards + 1)))
    ends = np.append(cuts[1:], len(keys))
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(cuts), pa.string()), pa.array(shard[cuts].astype(np.int64)),
         pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
         pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, ends)], pa.binary())],
        ["kind", "shard", "keys", "counts"])


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a shard in order, with the sums of their counts."""
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in group.column("keys").to_pylist()])
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in group.column("counts").to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(counts[order].astype(np.uint64), first)


def _write(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """One file of arrays behind a header of their lengths; a rerun task replaces its own file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.array([len(x) for x in arrays], np.int64).tobytes())
        for x in arrays:
            out.write(np.ascontiguousarray(x))
    store.move(part, f"{path}/{name}")


def _mapped(folder: str, name: str, kinds: list[type]) -> list[np.ndarray]:
    """The arrays of a model file, mapped into memory; empty ones if the range has no file.

    A store that the machine can't map gets a local copy, unlinked once it is mapped.
    """
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return [np.zeros(0, k) for k in kinds]
    local = isinstance(store, fs.LocalFileSystem)
    if not local:
        handle, copy = tempfile.mkstemp()
        with store.open_input_stream(path) as source, os.fdopen(handle, "wb") as target:
            while block := source.read(1 << 24):
                target.write(block)
        path = copy
    data = np.memmap(path, np.uint8, "r")
    if not local:
        os.unlink(path)
    at, arrays = 8 * len(kinds), []
    for size, kind in zip(data[:at].view(np.int64).tolist(), kinds):
        end = at + size * np.dtype(kind).itemsize
        arrays.append(data[at:end].view(kind))
        at = end
    return arrays


def _discounts(n: list[float]) -> list[float]:
    """Discounts of counts 0, 1, 2 and 3 or more from how many keys occur 1 to 4 times."""
    if min(n) <= 0:
        return [0.0, 0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3))]


def _spectrum(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


@dataclass
class WordModel:
    """A trained model: where its files lie and its corpus-wide figures."""

    folder: str
    pair_shards: int
    word_shards: int
    tokens: int
    vocabulary: int
    pair_types: int
    pair_discounts: list[float]
    word_discounts: list[float]
    word_spectrum: list[int]
    files: dict = field(default_factory=dict, repr=False, compare=False)

    def _find(self, kind: str, types: list[type], keys: np.ndarray, bits: int,
              shards: int, by: int = 0) -> list[np.ndarray]:
        """Values beside each of the sorted ``keys`` in the model's files, 0 where absent.

        ``types`` are those of all arrays of the file, ``by`` that of the keys.
        """
        values = [j for j in range(len(types)) if j != by]
        if kind == "pairs":
            values = [1] if by == 0 else [3, 4, 5, 6]
        found = [np.zeros(len(keys), np.int64) for _ in values]
        shard = _shard_of(keys.astype(np.uint64), bits, shards)
        cuts = np.flatnonzero(np.diff(shard, prepend=np.uint64(shards + 1)))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)]):
            name = f"{kind}-{int(shard[a]):06d}"
            if name not in self.files:
                self.files[name] = _mapped(self.folder, name, types)
            arrays = self.files[name]
            if len(arrays[by]):
                at = np.minimum(np.searchsorted(arrays[by], keys[a:b]), len(arrays[by]) - 1)
                hit = arrays[by][at] == keys[a:b]
                for out, j in zip(found, values):
                    out[a:b] = np.where(hit, arrays[j][at], 0)
        return found

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        """How often each token occurs in the training texts."""
        keys, where = np.unique(tokens, return_inverse=True)
        return self._find("words", [np.uint64, np.uint64], keys, 64, self.word_shards)[0][where]

    def log10_probability(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the token before it."""
        pairs, where = np.unique(_pairs(before, tokens), return_inverse=True)
        words, word_of = np.unique((pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), return_inverse=True)
        firsts, first_of = np.unique((pairs >> _HALF).astype(np.uint32), return_inverse=True)
        discount = np.array(self.word_discounts)
        contexts, = self._find("preceded", [np.uint32, np.uint32], words, 32, self.word_shards)
        rest = np.dot(self.word_discounts[1:], self.word_spectrum) / max(self.pair_types, 1)
        lower = (contexts - discount[np.minimum(contexts, 3)]) / max(self.pair_types, 1)
        lower += (rest if self.pair_types else 1.0) / (self.vocabulary + 1)

        layout = [np.uint64, np.uint32, np.uint32, np.uint64, np.uint32, np.uint32, np.uint32]
        seen, = self._find("pairs", layout, pairs, 64, self.pair_shards)
        total, *spread = self._find("pairs", layout, firsts, 32, self.pair_shards, by=2)
        discount = np.array(self.pair_discounts)
        left = sum(d * n for d, n in zip(self.pair_discounts[1:], spread))
        left = np.where(total > 0, left / np.maximum(total, 1), 1.0)
        higher = (seen - discount[np.minimum(seen, 3)]) / np.maximum(total, 1)[first_of]
        return np.log10(higher + left[first_of] * lower[word_of])[where]


def train(texts: DataFrame, text_col: str = "text") -> WordModel:
    """Count the pairs of all ``texts`` and write the model below the shared folder.

    Null and empty texts count as one end token each; a table without rows gives a
    model that spreads all probability evenly. Repeated rows count each time.
    """
    spark = texts.sparkSession
    folder = fresh_dir(spark, "word-model")
    folder = folder if ":/" in folder else f"file://{folder}"
    texts = texts.select(F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pair_shards = 1 + size // SHARD_BYTES
    word_shards = 1 + pair_shards // 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            tokens, pairs = (np.concatenate(x) for x in zip(*held))
            yield _dealt("words", *np.unique(tokens, return_counts=True), 64, word_shards)
            yield _dealt("pairs", *np.unique(pairs, return_counts=True), 64, pair_shards)
            held.clear()

        for batch in batches:
            for part in slices(batch, 0):
                tokens, before, _ = _tokens(part.column(0))
                held.append((tokens, _pairs(before, tokens)))
                if sum(len(x) for x, _ in held) >= FLUSH_TOKENS:
                    yield from flush()
        if held:
            yield from flush()

    def merge(group: pa.Table) -> pa.Table:
        """Write a shard's file; return its figures and, for pairs, the contexts of each word."""
        kind, shard = group.column("kind")[0].as_py(), group.column("shard")[0].as_py()
        keys, counts = _merged(group)
        figures = {"total": int(counts.sum()), "types": len(keys), "spectrum": _spectrum(counts).tolist()}
        rows = [figures | {"kind": kind, "shard": shard, "keys": None, "counts": None}]
        if kind == "pairs":
            firsts = (keys >> _HALF).astype(np.uint32)
            cuts = np.flatnonzero(np.diff(firsts, prepend=~firsts[:1]))
            spread = [np.add.reduceat(x, cuts, dtype=np.uint32)
                      for x in (counts == 1, counts == 2, counts > 2)]
            _write(folder, f"pairs-{shard:06d}", [
                keys, counts.astype(np.uint32), firsts[cuts], np.add.reduceat(counts, cuts), *spread])
            words, contexts = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
            blobs = _dealt("preceded", words, contexts, 32, word_shards).to_pylist()
            rows += [x | {"total": 0, "types": 0, "spectrum": None} for x in blobs]
        elif kind == "words":
            _write(folder, f"words-{shard:06d}", [keys, counts])
        else:
            _write(folder, f"preceded-{shard:06d}", [keys.astype(np.uint32), counts.astype(np.uint32)])
        return pa.Table.from_pylist(rows, schema=merged_schema)

    merged_schema = pa.schema([
        ("kind", pa.string()), ("shard", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
        ("total", pa.int64()), ("types", pa.int64()), ("spectrum", pa.list_(pa.int64()))])
    columns = f"{_BLOBS}, total long, types long, spectrum array<long>"
    first = stored(texts.mapInArrow(count, _BLOBS).groupBy("kind", "shard")
                   .applyInArrow(merge, columns), "word-counts")
    second = stored(first.where("keys is not null").select("kind", "shard", "keys", "counts")
                    .groupBy("kind", "shard").applyInArrow(merge, columns), "word-counts")
    figures = {r["kind"]: r for r in (
        first.union(second).where("keys is null").groupBy("kind")
        .agg(F.sum("total").alias("total"), F.sum("types").alias("types"),
             F.array(*(F.sum(F.col("spectrum")[k]) for k in range(4))).alias("spectrum"),
             ).collect())}
    pairs, words, preceded = (figures.get(k, {"total": 0, "types": 0, "spectrum": [0] * 4})
                              for k in ("pairs", "words", "preceded"))
    once, twice = preceded["spectrum"][:2]
    return WordModel(folder, pair_shards, word_shards, words["total"], words["types"], pairs["types"],
                     _discounts(pairs["spectrum"]), _discounts(preceded["spectrum"]),
                     [once, twice, preceded["types"] - once - twice])


def score(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: the id column, n_tokens, n_known, train_tokens, base_score and score.

    score is the model's log10 probability of the text and base_score that of a
    smoothed single-word model; n_known counts tokens seen in training. Null and
    empty texts consist of the end token. Repeated rows and null ids are scored
    like any other row; other columns are ignored.
    """
    spread = model.tokens + 0.5 * (model.vocabulary + 1)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                tokens, before, at = _tokens(part.column(1))
                counts = model.word_counts(tokens)
                base = np.log10((counts + 0.5) / spread)
                full = model.log10_probability(before, tokens)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(at)),
                     pa.array(np.add.reduceat((counts > 0).astype(np.int64), at[:-1])),
                     pa.array(np.full(len(part), model.tokens)),
                     pa.array(np.add.reduceat(base, at[:-1])), pa.array(np.add.reduceat(full, at[:-1]))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rate, f"id {kind}, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double").withColumnRenamed("id", id_col)


def is_held_out(id_col: str, folds: int = 5, fold: int = 1) -> Column:
    """Whether an id falls in the fold kept out of training, by the checksum of its text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the documents and score all of them."""
    docs = read(spark, data_dir, "documents")
    model = train(docs.where(~is_held_out("doc_id")))
    scored = score(docs, model)
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), *scored.columns[1:])
