"""Language identification that weighs a text against what is known around it.

The likelihood of the text under a model of byte trigrams for each language is combined by
Bayes' rule with the declared language, the country suffix of the address and a prior for
the host. The priors come from grouped sums over all rows and are smoothed from
host to domain to the whole corpus, so a host with few pages leans on its domain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.tables import decided, read, row_key, stored
from precinct.llm.words import text_bytes

#: The answer for texts that resemble no known language.
UNKNOWN = "und"
#: Trigrams beyond which a longer text adds no certainty.
FULL_EVIDENCE = 200
#: Trust in a declared language and in a country suffix.
DECLARED_TRUST, SUFFIX_TRUST = 0.9, 0.7
#: Rows of its domain (or of the corpus) that a host's prior starts from.
PRIOR_ROWS = 20.0
#: Languages of country suffixes.
SUFFIX_LANGUAGES = {"at": "de", "de": "de", "es": "es", "fr": "fr", "mx": "es", "uk": "en", "us": "en"}

_CODES = 1 << 16
_STEP_BYTES = 1 << 20
#: Letters in lower case, parts of non-ASCII characters as they are, all other bytes 0.
_LETTERS = np.array([b + 32 * (b < 91) if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint32)


def _trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Window by window: trigram codes, where each text's codes start, and which texts those are.

    Code 0 stands for three bytes without a letter, which say nothing.
    """
    data, at = text_bytes(texts)
    for lo in range(0, len(data), _STEP_BYTES):
        part = _LETTERS[data[lo:lo + _STEP_BYTES + 2]]
        codes = (part[:-2] * 40503 + part[1:-1] * 9973 + part[2:] * 251) & (_CODES - 1)
        first = np.searchsorted(at, lo, "right") - 1
        last = np.searchsorted(at, lo + len(codes), "left")
        starts = np.clip(at[first:last] - lo, 0, None)
        # Trigrams that reach into the next text count for the text they start in.
        filled = np.diff(starts, append=len(codes)) > 0
        yield codes, starts[filled], np.arange(first, last)[filled]


@dataclass
class TextModel:
    """Log probabilities of trigram codes, one row for each language."""

    languages: list[str]
    table: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Rows of the texts' log likelihood for each language and, last, for none.

        They are scaled down so that FULL_EVIDENCE trigrams weigh most; empty texts give zeros.
        """
        total = np.zeros((len(texts), len(self.languages) + 1))
        n = np.zeros(len(texts))
        for codes, starts, which in _trigrams(texts):
            if not len(which):
                continue
            for k, row in enumerate(self.table):
                total[which, k] += np.add.reduceat(row[codes], starts, dtype=float)
            n[which] += np.add.reduceat(codes != 0, starts, dtype=float)
        total[:, -1] = -n * np.log(_CODES)
        return total * (FULL_EVIDENCE / np.maximum(n, FULL_EVIDENCE))[:, None]


def fit(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
        sample_rows: int = 2000) -> TextModel:
    """Fit a text model on at most ``sample_rows`` different texts, chosen by their hash.

    Rows without text or language are left out; without any row no language is known.
    """
    rows = (labelled.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(language_col).alias("language"), F.col(text_col).cast("binary").alias("text"),
                    F.xxhash64(text_col, language_col).alias("row")))
    sample = rows.select("row").distinct().orderBy("row").limit(sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), dtype=object)
            for language in set(languages):
                own = batch.column(1).filter(pa.array(languages == language))
                for codes, _, _ in _trigrams(own):
                    counts[language] = counts.get(language, 0) + np.bincount(codes, minlength=_CODES)
        for language, found in counts.items():
            codes = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"language": [language] * len(codes), "code": codes.astype(np.int32),
                                              "n": found[codes].astype(np.int64)})

    found = (rows.join(F.broadcast(sample), "row", "left_semi").dropDuplicates(["row"]).select("language", "text")
             .mapInArrow(count, "language string, code int, n long")
             .groupBy("language", "code").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["language"].unique())
    table = np.full((len(languages), _CODES), 0.1)
    np.add.at(table, (np.searchsorted(languages, found["language"]), found["code"]), found["n"])
    table = np.log(table / table[:, 1:].sum(axis=1, keepdims=True))
    table[:, 0] = 0
    return TextModel(languages, table.astype(np.float32))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _smoothed(rows: DataFrame, n: int) -> tuple[DataFrame, list[float]]:
    """(host, prior) from the rows' text posteriors, smoothed from corpus to domain to host; the corpus prior."""
    sums = [F.sum(F.col("likely")[k]).alias(f"n{k}") for k in range(n)]
    hosts = rows.where("host is not null").groupBy("host", "domain").agg(*sums)
    domains = hosts.groupBy("domain").agg(*(F.sum(f"n{k}").alias(f"d{k}") for k in range(n)))
    total = rows.agg(*sums).first()
    corpus = np.array([x or 0.0 for x in total]) + 1.0
    corpus = (corpus / corpus.sum()).tolist()

    def blend(column: str, parent: list[Column]) -> list[Column]:
        size = sum((F.col(f"{column}{k}") for k in range(n)), F.lit(PRIOR_ROWS))
        return [(F.col(f"{column}{k}") + PRIOR_ROWS * parent[k]) / size for k in range(n)]

    domain_prior = blend("d", [F.lit(x) for x in corpus])
    return (hosts.join(domains, "domain").select("host", F.array(*blend("n", domain_prior)).alias("prior")),
            corpus)


def identified(rows: DataFrame, model: TextModel, id_col: str = "id") -> DataFrame:
    """Identify the language of each row of (id_col, text, declared, host).

    Returns the id column, language, probability, text_language (from the text alone),
    declared and host. A row whose text fits no known language better than chance is
    "und", whatever surrounds it. A null or blank text is judged by its surroundings and is
    "und" without a declared language. Null hosts take the corpus-wide prior;
    repeated rows are judged each.
    """
    names = [*model.languages, UNKNOWN]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likelihoods = model.log_likelihoods(batch.column(3))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(list(likelihoods)), pa.array(list(_softmax(likelihoods)))],
                ["id", "declared", "host", "evidence", "likely"])

    kind = rows.schema[id_col].dataType.simpleString()
    text = F.when(F.trim(F.regexp_replace("text", r"[\x09-\x0D]", " ")) != "", F.col("text"))
    seen = stored(
        rows.select(F.col(id_col).alias("id"), F.lower("declared").alias("declared"),
                    F.lower("host").alias("host"), text.cast("binary").alias("text"))
        .mapInArrow(weigh, f"id {kind}, declared string, host string, evidence array<double>, likely array<double>"),
        "language-evidence")
    seen = seen.withColumn("domain", F.substring_index("host", ".", -2))
    priors, corpus = _smoothed(seen, len(names))
    priors = stored(priors, "language-priors")

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def trusted(column: pd.Series, trust: float) -> np.ndarray:
            """Log likelihood of a stated language; silence and unknown names say nothing."""
            hit = column.to_numpy(object)[:, None] == np.array(names[:-1], object)[None, :]
            rest = (1 - trust) / max(len(names) - 1, 1)
            stated = np.where(hit, np.log(trust), np.log(rest))
            return np.column_stack([np.where(hit.any(axis=1, keepdims=True), stated, 0.0), np.zeros(len(column))])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.select(["declared", "host", "evidence", "prior"]).to_pandas()
            evidence = np.stack(rows["evidence"].to_numpy())
            prior = np.stack([corpus if p is None else p for p in rows["prior"]])
            suffix = rows["host"].str.rsplit(".", n=1).str[-1].map(SUFFIX_LANGUAGES)
            total = (evidence + np.log(prior) + trusted(rows["declared"], DECLARED_TRUST)
                     + trusted(suffix, SUFFIX_TRUST))
            blank = ~evidence.any(axis=1)
            strange = evidence.argmax(axis=1) == len(names) - 1
            strange = np.where(blank, ~rows["declared"].isin(names[:-1]), strange)
            total[~strange, -1] = -np.inf
            chosen = np.where(strange, len(names) - 1, total.argmax(axis=1))
            by_text = np.where(blank, len(names) - 1, evidence.argmax(axis=1))
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "language": np.array(names)[chosen],
                "probability": _softmax(total)[np.arange(len(rows)), chosen],
                "text_language": np.array(names)[by_text], "declared": batch["declared"], "host": batch["host"]})

    return (seen.join(priors, "host", "left").select("id", "declared", "host", "evidence", "prior")
            .mapInArrow(fuse, f"id {kind}, language string, probability double, text_language string, "
                              "declared string, host string").withColumnRenamed("id", id_col))


def page_text(html: str) -> Column:
    """Visible text of a page: scripts, styles, comments and tags become blanks."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")


def identified_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, with a text model fitted on labelled documents."""
    model = fit(read(spark, data_dir, "documents"))
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1), F.lit(""))
    host = F.nullif(F.regexp_extract("url", r"://([^/?#:]+)", 1), F.lit(""))
    pages = read(spark, data_dir, "pages").select(
        "page_id", page_text("html").alias("text"), declared.alias("declared"), host.alias("host"))
    return identified(pages, model, "page_id")


def in_known_language(docs: DataFrame) -> DataFrame:
    """Keep the documents in a known language and state it in ``lang``.

    The declared language is ``lang`` and the source takes the place of the host; both
    also train the text model. Every row is judged by its own text, also without a doc_id or
    under one that other rows have. Null and blank texts stay if they declare a known
    language. An empty table gives an empty one.
    """
    found = identified(docs.select(row_key(docs).alias("row"), "text", F.col("lang").alias("declared"),
                                   F.col("source").alias("host")), fit(docs), "row")
    known = (found.where(F.col("language") != UNKNOWN).groupBy("row")
             .agg(F.min("language").alias("identified_language")))
    return decided(docs, known).select(
        *(F.col("identified_language" if c == "lang" else f"doc.`{c}`").alias(c) for c in docs.columns))
