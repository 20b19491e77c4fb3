"""Reading corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.session import fresh_dir

#: Rows of a few numbers each, some 50 MB in memory, up to which such a table is broadcast.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored rows.

    Later steps read the stored copy, so nothing before it runs again when an
    executor is lost, and Spark knows the table's real size when it plans joins.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: str | Column) -> Column:
    """Words of a text column: runs of anything but ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def beside_texts(decisions: DataFrame) -> DataFrame:
    """Prepare a stored table of ids and numbers for a join with whole texts.

    Its rows are counted: up to BROADCAST_ROWS it is sent to the texts, so they
    stay where they are; beyond that Spark shuffles both sides.
    """
    return F.broadcast(decisions) if decisions.count() <= BROADCAST_ROWS else decisions


def row_key(df: DataFrame) -> Column:
    """A 64-bit key of a row's whole content, never null; only rows equal in all columns share it."""
    columns = [F.to_json(df[f"`{name}`"]) if "map<" in kind else df[f"`{name}`"] for name, kind in df.dtypes]
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))


def decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row_key is in ``decisions``, as a struct ``doc``, beside that row's columns.

    ``decisions`` has one row for each ``row``, the key. Ids take no part, so they may be missing or repeated.
    """
    decisions = stored(decisions, "decisions")
    return (docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), row_key(docs).alias("row"))
            .join(beside_texts(decisions), "row"))
