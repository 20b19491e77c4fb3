"""Extract jobs: API pages of complete runs into monthly landing CSV files.

A landing file ``chicago_crime_YYYYMMDD.csv`` (named after the first day of
its month) is written by Spark as a dataset folder of CSV part files, each
with the header row, so a month is written by many tasks in parallel; every
part's full path still matches the raw load's name pattern. Values survive a
read-back unchanged: quotes are doubled, values with commas, quotes or line
breaks are quoted, and outer spaces are kept.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precinct.functions.calendar import ntz_literal, previous_month_window
from precinct.session import fresh_dir
from precinct.sources import api

# CSV options that keep every value unchanged through a write and a read. A quoted
# empty field is empty text and a bare one is NULL.
CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
    "emptyValue": "", "nullValue": "\u0001",
}

# Day of the month on which the month before is extracted when no date is given.
RUN_DAY = 10

# Concurrent month writes of a backfill.
BACKFILL_PARALLELISM = 8


def landing_file_name(window_start: dt.datetime | dt.date) -> str:
    return f"chicago_crime_{window_start:%Y%m%d}.csv"


def write_landing_csv(df: DataFrame, path: str) -> None:
    """Write (or replace) one landing file as a CSV dataset folder."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_landing_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a landing file back, every column as text, bound by header name."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
            .option("enforceSchema", "false").csv(path))


def month_records(pages: DataFrame, window_start: dt.datetime) -> DataFrame:
    """Records of the window's latest complete run; fails when the window has none."""
    latest = (api.latest_complete_runs(pages)
              .where(F.col("window_start") == ntz_literal(window_start))
              .select("run_id").collect())
    if not latest:
        raise RuntimeError(f"no complete extract run for the window starting {window_start:%Y-%m-%d}")
    return api.page_records(pages.where(F.col("run_id") == latest[0].run_id))


def first_run_date(pages: DataFrame) -> dt.date:
    """The run date that extracts the first month with a complete run: ``RUN_DAY`` of the month after it."""
    month = api.latest_complete_runs(pages).agg(F.min("window_start")).first()[0]
    if month is None:
        raise RuntimeError("no month has a complete extract run")
    return (month.replace(day=1) + dt.timedelta(days=31)).replace(day=RUN_DAY).date()


def extract_month(spark: SparkSession, pages: DataFrame, run_date: dt.date,
                  landing_dir: str) -> DataFrame:
    """Write the month before ``run_date`` as its landing file and return its rows.

    The returned rows are read back from the written file. A month without
    records writes nothing and returns no rows.
    """
    start, _ = previous_month_window(run_date)
    records = month_records(pages, start).persist()
    keys = api.record_keys(records)
    flat = api.flatten_records(records, keys, leading=[])
    if not keys or flat.isEmpty():
        schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
        return spark.createDataFrame([], schema)
    path = f"{landing_dir.rstrip('/')}/{landing_file_name(start)}"
    write_landing_csv(flat, path)
    return read_landing_csv(spark, path, keys)


def backfill(spark: SparkSession, pages: DataFrame, landing_dir: str,
             work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write every window with a complete run as its landing file.

    Records are parsed once and staged as Parquet partitioned by window; the
    monthly files are then written concurrently, each from its own
    partition with its own header. Returns the written rows (landing_file
    plus the union of keys) and the windows without a complete run.
    """
    work_dir = work_dir or fresh_dir(spark, "backfill")
    latest = api.latest_complete_runs(pages).select("window_start", "run_id")
    records = api.page_records(pages).join(latest, ["window_start", "run_id"], "left_semi")
    staged = records.select(F.date_format("window_start", "'chicago_crime_'yyyyMMdd'.csv'")
                            .alias("landing_file"), "record")
    staged.write.mode("errorifexists").partitionBy("landing_file").parquet(work_dir)
    staged = spark.read.parquet(work_dir)
    keys_per_file = (staged.select("landing_file", F.explode(F.map_keys("record")).alias("k"))
                     .groupBy("landing_file").agg(F.array_sort(F.collect_set("k")).alias("keys"))
                     .collect())

    def write_one(row):
        part = staged.where(F.col("landing_file") == row.landing_file)
        write_landing_csv(api.flatten_records(part, list(row.keys), leading=[]),
                          f"{landing_dir.rstrip('/')}/{row.landing_file}")

    with ThreadPoolExecutor(max_workers=BACKFILL_PARALLELISM) as pool:
        list(pool.map(write_one, keys_per_file))

    all_keys = sorted({k for row in keys_per_file for k in row.keys})
    written = api.flatten_records(staged, all_keys, leading=["landing_file"])
    runs = api.run_summary(pages)
    missing = (runs.select("window_start", "window_end").distinct()
               .join(latest, "window_start", "left_anti"))
    return written, missing
