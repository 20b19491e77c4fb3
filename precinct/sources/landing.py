"""Landing files: which files the raw load picks, and what each version holds.

A landing file is a monthly CSV extract named ``chicago_crime_YYYYMMDD.csv``
after the first day of its month. The raw load picks a file when its whole
path matches ``FILE_PATTERN`` (case-sensitive), so ``backup/`` copies are
picked while ``.csv.partial`` leftovers and hand-made ``.CSV`` exports are
not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.functions.calendar import ntz_literal, previous_month_window
from precinct.functions.casts import ISO_DATE_TIME

# The name pattern of picked landing files, matched against the whole path.
FILE_PATTERN = r".*chicago_crime_.*\.csv"

VERSION_KEY = ["file_path", "file_modified_at"]


def is_picked(path: Column) -> Column:
    """True when the whole path matches the landing file pattern."""
    return path.rlike(f"^(?:{FILE_PATTERN})$")


def raw_rows(landed: DataFrame) -> DataFrame:
    """The RAW rows: landed rows of picked files, repeats kept."""
    return landed.where(is_picked(F.col("file_path")))


def file_versions(landed: DataFrame) -> DataFrame:
    """One row per picked file version with its row count and date range.

    The aggregation runs partially before the shuffle, so a file holding a
    large share of all rows costs one partial row per input partition.
    """
    return (raw_rows(landed)
            .groupBy(*VERSION_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("date").alias("min_date"),
                 F.max("date").alias("max_date")))


# DuckDB oracle over the source tables: picked file versions.
LANDING_FILE_VERSIONS_SQL = r"""
SELECT file_path, file_modified_at, count(*) AS row_count,
       min(date) AS min_date, max(date) AS max_date
FROM landed_incidents
WHERE regexp_full_match(file_path, '.*chicago_crime_.*\.csv')
GROUP BY file_path, file_modified_at
"""


def previous_month_rows(landed: DataFrame, run_date: dt.date) -> DataFrame:
    """Landed rows whose incident time lies in the calendar month before ``run_date``.

    The incident time is ``date`` read as an ISO local date-time; rows with a
    NULL or differently written date are dropped. A text range on the raw
    column comes first: ISO text sorts like time, so Parquet row groups
    outside the month are skipped before any parsing.
    """
    start, end = previous_month_window(run_date)
    text = F.col("date")
    ts = F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp_ntz"))
    return (landed
            .where((text >= F.lit(f"{start:%Y-%m}")) & (text < F.lit(f"{end:%Y-%m}")))
            .where((ts >= ntz_literal(start)) & (ts < ntz_literal(end))))


def previous_month_rows_sql(run_date: dt.date) -> str:
    """DuckDB oracle: landed rows of the month before ``run_date``."""
    start, end = previous_month_window(run_date)
    return f"""
SELECT * FROM landed_incidents
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?')
  AND TRY_CAST(date AS TIMESTAMP) >= TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}'
  AND TRY_CAST(date AS TIMESTAMP) < TIMESTAMP '{end:%Y-%m-%d %H:%M:%S}'
"""
