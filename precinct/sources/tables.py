"""Reading the source tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Timestamps in the sources carry no zone; they are read as ``timestamp_ntz``
whatever type the files declare, so a session zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct import schemas

_TIMESTAMP_COLUMNS = {
    "landed_incidents": ["file_modified_at"],
    "api_pages": ["window_start", "window_end", "fetched_at"],
    "load_ledger": ["file_modified_at", "loaded_at"],
    "model_run_events": ["event_at"],
    "crime_type_history": ["updated_at", "valid_from", "valid_to"],
    "dimension_versions": ["stored_at"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` with zone-less timestamps."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    ntz = set(_TIMESTAMP_COLUMNS.get(name, []))
    if not ntz:
        return df
    return df.select([
        F.col(c).cast("timestamp_ntz").alias(c) if c in ntz else F.col(c)
        for c in df.columns
    ])


def landed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of landed CSV files with their file path and modification time."""
    return read_table(spark, data_dir, "landed_incidents").select(*schemas.LANDED_COLUMNS)


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_ledger")


def model_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_run_events")


def crime_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_type_history").select(*schemas.HISTORY_COLUMNS)


def dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row keys of each dimension as each finished build stored them."""
    return read_table(spark, data_dir, "dimension_versions")
