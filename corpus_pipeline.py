"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept and returns documents; the last one
returns their places in the training sequences. Every stage's result is written to
the shared folder before the next one reads it, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from precinct.llm.languages import in_known_language
from precinct.llm.mixing import mixed
from precinct.llm.near_dups import without_near_duplicates
from precinct.llm.packing import packed
from precinct.llm.tables import read, stored


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language and correct the language of the others."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents until every source has its share of words."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every word to a training sequence; copies of a text go to different ones."""
    return packed(docs)


STAGES = [
    ("languages", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
