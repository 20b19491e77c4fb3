"""Keeping the stored daily mart current without rebuilding it.

A day's mart rows depend on that day's incidents alone, so a refresh builds only
the days found in landing files whose loaded version changed, and reads only the
files that hold such days. The new rows are added as one batch; a small table
says which batch is current for each day. It is replaced last, so readers see
the old mart until the new rows are complete, a stopped refresh is repeated in
full, and the stored rows of all other days stay as they are.

A second table lists the file versions and days that the mart reflects.
Comparing it with the raw table tells what a refresh has to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.functions.calendar import date_int_key
from precinct.functions.casts import to_timestamp_strict
from precinct.operators.marts import DAILY_MART_SQL
from precinct.plans import load
from precinct.plans.build import ModelChain
from precinct.plans.warehouse import Warehouse
from precinct.sources.landing import VERSION_KEY

SOURCES = ("MART", "daily_mart_sources")
BATCHES = ("MART", "daily_mart_batches")
ROWS = "daily_mart_rows"
CHANGES = ("MART", "daily_mart_changes")

MART_KEY = ["date_key", "police_district", "community_area", "ward", "crime_type_key"]
COUNTS = ["total_incidents", "violent_incidents", "property_incidents", "arrests", "domestic_incidents"]

_SOURCES_SCHEMA = "file_path string, file_modified_at timestamp_ntz, day int"
_BATCHES_SCHEMA = "day int, batch string"
_ROWS_SCHEMA = ("date_key int, date date, year int, month int, year_quarter string, police_district bigint, "
                "community_area bigint, ward bigint, crime_type_key string, crime_category string, "
                "severity_level string, total_incidents bigint, violent_incidents bigint, "
                "property_incidents bigint, arrests bigint, domestic_incidents bigint, "
                "violent_incident_rate double, arrest_rate double, batch string")


def _day(date_key: Column) -> Column:
    """The day as a number; incidents without a date share day 0."""
    return F.coalesce(date_key, F.lit(0)).alias("day")


def _raw_day() -> Column:
    return _day(date_int_key(to_timestamp_strict("date").cast("date")))


def _stored(warehouse: Warehouse, table: tuple[str, str], schema: str) -> DataFrame:
    if warehouse.exists(*table):
        return warehouse.read(*table)
    return warehouse.spark.createDataFrame([], schema)


def _paths(files: DataFrame) -> list[str]:
    """Landing file names: metadata of one entry for each monthly file."""
    return [r.file_path for r in files.select("file_path").distinct().collect()]


def read_daily_mart(warehouse: Warehouse) -> DataFrame:
    """The current rows of the stored daily mart."""
    rows = warehouse.read_log(ROWS, _ROWS_SCHEMA)
    current = _stored(warehouse, BATCHES, _BATCHES_SCHEMA)
    return (rows.withColumn("day", _day(F.col("date_key"))).join(current, ["day", "batch"], "left_semi")
            .select(*schemas.DAILY_MART_COLUMNS))


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows added, removed or holding other counts, each with its incidents and arrests on both sides."""
    def side(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(*MART_KEY, *COUNTS, F.lit(name).alias("side"))

    def counts(name: str) -> list[Column]:
        return [F.max(F.when(F.col("side") == name, F.col(c))).alias(f"{c}_{name}") for c in COUNTS]

    # Grouping, unlike a join, treats NULL keys as equal.
    rows = side(before, "before").union(side(after, "after")).groupBy(*MART_KEY).agg(
        *counts("before"), *counts("after"))
    differs = F.lit(False)
    for c in COUNTS:
        differs = differs | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    change = (F.when(F.col("total_incidents_before").isNull(), "added")
              .when(F.col("total_incidents_after").isNull(), "removed").otherwise("changed"))
    return rows.where(differs).select(
        *MART_KEY, change.alias("change"),
        F.col("total_incidents_before").alias("incidents_before"),
        F.col("total_incidents_after").alias("incidents_after"), "arrests_before", "arrests_after")


def refresh_daily_mart(warehouse: Warehouse) -> DataFrame:
    """Bring the stored daily mart in line with the raw table; one row for each mart row that changed."""
    known = _stored(warehouse, SOURCES, _SOURCES_SCHEMA)
    versions = load.read_raw(warehouse).select(*VERSION_KEY).distinct()
    added = _paths(versions.join(known, VERSION_KEY, "left_anti"))
    fresh = load.read_raw(warehouse, added).select(*VERSION_KEY, _raw_day()).distinct()
    kept = known.join(versions, VERSION_KEY, "left_semi")
    gone = known.join(versions, VERSION_KEY, "left_anti")
    days = warehouse.replace("MART", "daily_mart_stale_days", gone.select("day").union(fresh.select("day")).distinct())
    sources = kept.union(fresh.join(kept, [*VERSION_KEY, "day"], "left_anti"))

    incidents = load.read_raw(warehouse, _paths(sources.join(days, "day", "left_semi")))
    stale = incidents.withColumn("day", _raw_day()).join(days, "day", "left_semi")
    batch = uuid.uuid4().hex
    chain = ModelChain(stale)
    # Stored first, so Spark knows how small they are and joins them without moving incidents.
    for dimension in ("dim_crime_type", "dim_location", "dim_date"):
        setattr(chain, dimension, warehouse.replace("MART", f"daily_mart_{dimension}", getattr(chain, dimension)))
    warehouse.append(ROWS, chain.mart_daily.withColumn("batch", F.lit(batch)))

    old = read_daily_mart(warehouse).withColumn("day", _day(F.col("date_key"))).join(days, "day", "left_semi")
    new = warehouse.read_log(ROWS, _ROWS_SCHEMA).where(F.col("batch") == batch)
    changes = warehouse.replace(*CHANGES, mart_changes(old, new))
    current = _stored(warehouse, BATCHES, _BATCHES_SCHEMA).join(days, "day", "left_anti")
    warehouse.replace(*BATCHES, current.union(days.withColumn("batch", F.lit(batch))))
    warehouse.replace(*SOURCES, sources)
    return changes


def mart_changes_sql(pending_sql: str) -> str:
    """The same from two full builds: without the pending file versions, and with them."""
    def mart(rows: str) -> str:
        return DAILY_MART_SQL.replace("FROM landed_incidents", f"FROM {rows}")

    def newest(condition: str) -> str:
        return (f"SELECT * FROM landed_incidents WHERE {condition} "
                "QUALIFY file_modified_at = max(file_modified_at) OVER (PARTITION BY file_path)")
    key = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in MART_KEY)
    return f"""
WITH pending AS ({pending_sql}),
loaded AS MATERIALIZED ({newest("(file_path, file_modified_at) NOT IN (SELECT (file_path, file_modified_at) FROM pending)")}),
landed AS MATERIALIZED ({newest("true")}),
b AS MATERIALIZED ({mart("loaded")}), a AS MATERIALIZED ({mart("landed")})
SELECT {", ".join(f"a.{c}" for c in MART_KEY)},
       CASE WHEN b.total_incidents IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.total_incidents AS incidents_before, a.total_incidents AS incidents_after,
       b.arrests AS arrests_before, a.arrests AS arrests_after
FROM a LEFT JOIN b ON {key}
WHERE {" OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in COUNTS)}
UNION ALL
SELECT {", ".join(f"b.{c}" for c in MART_KEY)}, 'removed', b.total_incidents, NULL, b.arrests, NULL
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE {key})
"""
