"""Words of place names that are one letter away from another word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest letters of a compared word.
LEAST_LETTERS = 5

COLUMNS = ["block", "location_description"]


def misspelt_words(raw: DataFrame) -> DataFrame:
    """Pairs of words of one column that a single letter added, removed or replaced makes equal.

    Words are counted first. Two words one edit apart share a spelling once each has lost at
    most one letter, so only words with a common one are compared. The rarer word of a pair
    is the suspect; of equally common ones, the greater.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in COLUMNS]))
    words = (raw.select(texts.alias("t")).groupBy("t.column_name", "t.text").agg(F.count("*").alias("n"))
             .select("column_name", "n", F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .where(F.char_length("word") >= LEAST_LETTERS)
             .groupBy("column_name", "word").agg(F.sum("n").alias("n")))
    lost = F.transform(F.sequence(F.lit(1), F.char_length("word")), lambda i: F.concat(
        F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.char_length("word"))))
    spelt = words.withColumn("spelling", F.explode(F.array_distinct(F.concat(F.array("word"), lost))))
    other = spelt.select("column_name", "spelling", F.col("word").alias("other"), F.col("n").alias("other_n"))
    suspect = (F.col("n") < F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (F.col("word") > F.col("other")))
    return (spelt.join(other, ["column_name", "spelling"]).where(suspect)
            .where(F.levenshtein("word", "other", 1) == 1)
            .select("column_name", "word", F.col("other").alias("likely_word"), F.col("n").alias("occurrences"),
                    F.col("other_n").alias("likely_occurrences")).distinct())
