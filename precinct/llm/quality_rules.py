"""Quality rules for whole texts: repetition inside a text, and lines that a host repeats across documents.

Menus, notices and licence lines stand in many documents of one host. Lines are
normalised and hashed, the distinct texts holding each are counted per host, and lines
over the host's limit count as removed. A document that loses most of its characters
that way is rejected, as is one that is short or repeats itself.

Everything is Spark SQL. Whole texts are read once; what follows works on one small row
for each document or line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.tables import beside_texts, read, stored

#: Words of the windows whose repetition marks a text as repeating itself.
WINDOW_WORDS = 8
#: A text needs so many words, and at most this share of them in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: A line is removed when more distinct texts of its host hold it than both limits allow.
LINE_TEXTS, LINE_TEXTS_PER_THOUSAND = 5, 2
#: Share of a document's characters that must be left.
MIN_LEFT_PERCENT = 50


def _windows() -> Column:
    """A hash for each run of WINDOW_WORDS words, from the words' own in ``hashes``."""
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW_WORDS)
    words = lambda i: [F.get("hashes", i + k) for k in range(WINDOW_WORDS)]
    return F.when(F.size("hashes") >= WINDOW_WORDS, F.transform(starts, lambda i: F.xxhash64(*words(i))))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words under any of the ``windows`` that occurs at least twice.

    Only texts with such a window sort theirs. Equal windows are neighbours then; their
    places are put in order, and each covers the words up to the next one.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    df = df.withColumn("by_hash", F.when(repeats, by_hash)).drop("windows")
    again = F.filter("by_hash", lambda w, i: F.coalesce(F.get("by_hash", i - 1)["hash"] == w["hash"], F.lit(False))
                     | F.coalesce(F.get("by_hash", i + 1)["hash"] == w["hash"], F.lit(False)))
    df = df.withColumn("places", F.array_sort(F.transform(again, lambda w: w["place"]))).drop("by_hash")
    following = F.slice("places", 2, F.greatest(F.size("places"), F.lit(1)))  # a missing last one reads as null
    covered = F.zip_with("places", following,
                         lambda at, then: F.least(F.coalesce(then - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, words: n + words)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("places")


def _measured(docs: DataFrame, id_col: str, host_col: str) -> DataFrame:
    """One small row for each document: its figures, and key and length of each of its lines.

    Keys join host and line, so the lines of two hosts never meet.
    """
    text = F.coalesce("text", F.lit(""))
    host = F.xxhash64(host_col)
    df = docs.select(
        F.col(id_col).alias("doc_id"), host.alias("host"), F.xxhash64(text).alias("text_key"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    df = df.select(
        "doc_id", "host", "text_key", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda line: F.struct(
            F.xxhash64("host", F.lower(F.regexp_replace(F.trim(line), r"[0-9]+", "0"))).alias("key"),
            F.char_length(line).alias("chars"))).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    df = _with_repeated_words(df.withColumn("windows", _windows()).drop("hashes"))
    return df.withColumn("row", F.monotonically_increasing_id())


def _frequent_lines(rows: DataFrame) -> DataFrame:
    """Keys of the lines that more distinct texts of their host hold than its limit."""
    texts = rows.select("host", "text_key", F.explode("lines.key").alias("key")).distinct()
    counts = texts.groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") > LINE_TEXTS)
    hosts = (rows.select("host", "text_key").distinct().groupBy("host")
             .agg(F.count("*").alias("host_texts")))
    over = F.col("n") * 1000 > F.col("host_texts") * LINE_TEXTS_PER_THOUSAND
    return stored(counts.join(hosts, "host").where(over).select("key"), "frequent-lines")


def judged_quality(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source") -> DataFrame:
    """Judge each document by its own repetition and by the lines its host repeats.

    ``docs`` has an id, a host and ``text``. Returns one row for each row of ``docs``:
    doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    equal to an earlier one), n_repeat_words (words in repeated windows), removed_chars
    and line_chars (characters in removed lines and in all), base_failed and kept.

    Copies of a text count once, so an exact copy never condemns a line. Rows are judged
    one by one, also under a null or repeated id; all rows without host share one. A null
    text is empty and fails. An empty table gives an empty result.
    """
    rows = stored(_measured(docs, id_col, host_col), "measured-texts")
    removed = (rows.select("row", F.explode("lines").alias("line"))
               .select("row", "line.key", "line.chars")
               .join(beside_texts(_frequent_lines(rows)), "key")
               .groupBy("row").agg(F.sum("chars").alias("removed_chars")))
    line_chars = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda n, chars: n + chars)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    left = 100 * (F.col("line_chars") - F.col("removed_chars")) >= MIN_LEFT_PERCENT * F.col("line_chars")
    return (rows.join(removed, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    F.coalesce("removed_chars", F.lit(0)).cast("long").alias("removed_chars"),
                    line_chars.alias("line_chars"))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & left))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document, with its source as host."""
    return judged_quality(read(spark, data_dir, "documents"))
