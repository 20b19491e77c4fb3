"""Type-2 history of the crime-type dimension.

``merge_snapshot`` applies one snapshot: per current key, an open version
that differs in a tracked column is closed at ``as_of`` and a new version
opens; a key without an open version gets one; everything else is kept as
stored. Applying the same snapshot again changes nothing.

``replay_history`` rebuilds the history that monthly snapshots would have
produced, in one pass: the dimension at each month's cut-off is a running
aggregate over monthly partial aggregates, and versions start exactly where
a tracked value changes. History tables hold one row per crime-type version,
so their joins and windows are small whatever the incident volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct import schemas
from precinct.functions import classify, keys
from precinct.functions.calendar import ntz_literal

TRACKED = schemas.TRACKED_TYPE_COLUMNS
DIM_COLUMNS = schemas.DIM_CRIME_TYPE_COLUMNS


def version_id(key: Column, as_of: Column) -> Column:
    """Deterministic id of the version of ``key`` opened at ``as_of``."""
    return F.md5(F.concat(key, F.lit("|"), F.date_format(as_of, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def _same_tracked(left: str, right: str) -> Column:
    cond = None
    for c in TRACKED:
        test = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = test if cond is None else (cond & test)
    return cond


def _no_clash(clash: Column) -> Column:
    """True, or a failed job for a clash; as a filter it can't be optimised away."""
    message = F.concat(F.lit("crime_type_key occurs more than once: "), F.col("crime_type_key"))
    return F.when(clash, F.raise_error(message).cast("boolean")).otherwise(True)


def current_rows(dim_crime_type: DataFrame) -> DataFrame:
    """Snapshot input: dimension rows with a key; a repeated key fails the job."""
    rows = dim_crime_type.where(F.col("crime_type_key").isNotNull()).select(*DIM_COLUMNS)
    counted = F.count(F.lit(1)).over(Window.partitionBy("crime_type_key"))
    return rows.withColumn("__n", counted).where(_no_clash(F.col("__n") > 1)).drop("__n")


def merge_snapshot(history: DataFrame, current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The whole new history after applying ``current`` at ``as_of``."""
    at = ntz_literal(as_of)
    history = history.select(*schemas.HISTORY_COLUMNS)
    cur = current_rows(current)
    closed = history.where(F.col("valid_to").isNotNull())
    open_v = history.where(F.col("valid_to").isNull())

    # Open versions, closed at ``as_of`` when their key's current row differs.
    o = open_v.alias("o").join(cur.alias("c"), F.col("o.crime_type_key") == F.col("c.crime_type_key"),
                               "left")
    changed = F.col("c.crime_type_key").isNotNull() & ~_same_tracked("o", "c")
    open_out = o.select(*[F.col(f"o.{c}") for c in schemas.HISTORY_COLUMNS[:-1]],
                        F.when(changed, at).otherwise(F.col("o.valid_to")).alias("valid_to"))

    # Current keys without an open version equal to them get a new version.
    unchanged = (open_v.alias("o").join(cur.alias("c"), F.col("o.crime_type_key") ==
                                        F.col("c.crime_type_key"))
                 .where(_same_tracked("o", "c"))
                 .select(F.col("o.crime_type_key").alias("crime_type_key")).distinct())
    new = (cur.join(unchanged, "crime_type_key", "left_anti")
           .select(version_id(F.col("crime_type_key"), at).alias("scd_id"), *DIM_COLUMNS,
                   at.alias("updated_at"), at.alias("valid_from"),
                   F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    return closed.unionByName(open_out).unionByName(new)


def as_of(history: DataFrame, t: dt.datetime) -> DataFrame:
    """The versions valid at ``t``: valid_from <= t < valid_to (open versions never end)."""
    at = ntz_literal(t)
    return (history.where((F.col("valid_from") <= at)
                          & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
            .select(*DIM_COLUMNS, "valid_from"))


def changes(history: DataFrame) -> DataFrame:
    """One row per tracked column that differs between consecutive versions of a key."""
    order = Window.partitionBy("crime_type_key").orderBy("valid_from", "scd_id")
    as_text = {c: F.col(c).cast("string") for c in TRACKED}
    paired = history.select(
        "crime_type_key", "crime_category", F.col("valid_from").alias("changed_at"),
        F.row_number().over(order).alias("__n"),
        *[as_text[c].alias(f"new_{c}") for c in TRACKED],
        *[F.lag(as_text[c]).over(order).alias(f"old_{c}") for c in TRACKED])
    unpivoted = paired.where(F.col("__n") > 1).select(
        "crime_type_key", "crime_category", "changed_at",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(f"old_{c}").alias("old_value"),
                                     F.col(f"new_{c}").alias("new_value")) for c in TRACKED]))
        .alias("d"))
    return (unpivoted.where(~F.col("d.old_value").eqNullSafe(F.col("d.new_value")))
            .select("crime_type_key", "crime_category", "changed_at", "d.column_name",
                    "d.old_value", "d.new_value"))


def replay_history(stage: DataFrame) -> DataFrame:
    """The history built by monthly snapshots from an empty start.

    For each month M between the first and last incident month, the snapshot
    at T = first day of the next month sees the rows dated before T. Monthly
    partial aggregates per crime type are folded into running aggregates by a
    window over months; a version opens at T when the running smallest
    description changes (or the type first appears) and closes at the next
    such T.
    """
    dated = stage.where(F.col("incident_date").isNotNull() & F.col("crime_category").isNotNull())
    monthly = (dated.groupBy("crime_category", "fbi_code",
                             F.add_months(F.trunc("incident_date", "month"), 1).alias("cutoff"))
               .agg(F.min("crime_description").alias("m_desc"),
                    F.count(F.lit(1)).alias("m_rows"),
                    F.min("incident_date").alias("m_first"),
                    F.max("incident_date").alias("m_last")))
    run = (Window.partitionBy("crime_category", "fbi_code").orderBy("cutoff")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev = Window.partitionBy("crime_category", "fbi_code").orderBy("cutoff")
    cumulative = monthly.select(
        "crime_category", "fbi_code", "cutoff",
        F.min("m_desc").over(run).alias("crime_description"),
        F.sum("m_rows").over(run).alias("total_incidents"),
        F.min("m_first").over(run).alias("first_seen_date"),
        F.max("m_last").over(run).alias("last_seen_date"))
    marked = cumulative.withColumn(
        "__prev_desc", F.lag("crime_description").over(prev)).withColumn(
        "__first", F.row_number().over(prev) == 1)
    starts = marked.where(F.col("__first")
                          | ~F.col("__prev_desc").eqNullSafe(F.col("crime_description")))
    cat = F.col("crime_category")
    versions = starts.select(
        keys.crime_type_key(cat, F.col("fbi_code")).alias("crime_type_key"), cat,
        "crime_description", "fbi_code", "total_incidents", "first_seen_date", "last_seen_date",
        classify.is_violent(cat).alias("is_violent_crime"),
        classify.is_property(cat).alias("is_property_crime"),
        classify.severity(cat).alias("severity_level"),
        F.col("cutoff").cast("timestamp_ntz").alias("valid_from"))
    guarded = current_rows_guard(versions)
    nxt = Window.partitionBy("crime_type_key").orderBy("valid_from")
    return guarded.select(
        version_id(F.col("crime_type_key"), F.col("valid_from")).alias("scd_id"), *DIM_COLUMNS,
        F.col("valid_from").alias("updated_at"), "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"))


def current_rows_guard(versions: DataFrame) -> DataFrame:
    """Fail when two crime types share one key, at whatever cut-offs."""
    same_key = Window.partitionBy("crime_type_key")
    crime_type = F.struct("crime_category", "fbi_code")
    return (versions.withColumn("__low", F.min(crime_type).over(same_key))
            .withColumn("__high", F.max(crime_type).over(same_key))
            .where(_no_clash(F.col("crime_type_key").isNotNull() & ~F.col("__low").eqNullSafe(F.col("__high"))))
            .drop("__low", "__high"))


# DuckDB oracle: versions valid at a point in time.
def history_as_of_sql(t: dt.datetime) -> str:
    return f"""
SELECT {", ".join(DIM_COLUMNS)}, valid_from FROM crime_type_history
WHERE valid_from <= TIMESTAMP '{t:%Y-%m-%d %H:%M:%S}'
  AND (valid_to IS NULL OR TIMESTAMP '{t:%Y-%m-%d %H:%M:%S}' < valid_to)
"""


# DuckDB oracle: tracked changes between consecutive versions.
HISTORY_CHANGES_SQL = """
WITH v AS (
  SELECT *, row_number() OVER w AS n,
         lag(crime_description) OVER w AS old_crime_description,
         lag(severity_level) OVER w AS old_severity_level,
         lag(CAST(is_violent_crime AS VARCHAR)) OVER w AS old_is_violent_crime,
         lag(CAST(is_property_crime AS VARCHAR)) OVER w AS old_is_property_crime
  FROM crime_type_history
  WINDOW w AS (PARTITION BY crime_type_key ORDER BY valid_from, scd_id))
SELECT crime_type_key, crime_category, valid_from AS changed_at, column_name, old_value, new_value
FROM (
  SELECT crime_type_key, crime_category, valid_from, n, 'crime_description' AS column_name,
         old_crime_description AS old_value, crime_description AS new_value FROM v
  UNION ALL
  SELECT crime_type_key, crime_category, valid_from, n, 'severity_level',
         old_severity_level, severity_level FROM v
  UNION ALL
  SELECT crime_type_key, crime_category, valid_from, n, 'is_violent_crime',
         old_is_violent_crime, CAST(is_violent_crime AS VARCHAR) FROM v
  UNION ALL
  SELECT crime_type_key, crime_category, valid_from, n, 'is_property_crime',
         old_is_property_crime, CAST(is_property_crime AS VARCHAR) FROM v)
WHERE n > 1 AND old_value IS DISTINCT FROM new_value
"""


def snapshot_merge_sql(current_sql: str, as_of_ts: dt.datetime) -> str:
    """DuckDB oracle: the history after merging ``current_sql`` rows at ``as_of_ts``."""
    at = f"TIMESTAMP '{as_of_ts:%Y-%m-%d %H:%M:%S}'"
    differs = " OR ".join(f"h.{c} IS DISTINCT FROM c.{c}" for c in TRACKED)
    same = " AND ".join(f"h.{c} IS NOT DISTINCT FROM c.{c}" for c in TRACKED)
    dim = ", ".join(f"h.{c}" for c in DIM_COLUMNS)
    return f"""
WITH cur AS (SELECT * FROM ({current_sql}) WHERE crime_type_key IS NOT NULL),
h AS (SELECT * FROM crime_type_history)
SELECT * FROM h WHERE valid_to IS NOT NULL
UNION ALL
SELECT h.scd_id, {dim}, h.updated_at, h.valid_from,
       CASE WHEN c.crime_type_key IS NOT NULL AND ({differs}) THEN {at} ELSE h.valid_to END
FROM h LEFT JOIN cur c ON h.crime_type_key = c.crime_type_key
WHERE h.valid_to IS NULL
UNION ALL
SELECT md5(c.crime_type_key || '|' || strftime({at}, '%Y-%m-%d %H:%M:%S.%f')),
       {dim.replace("h.", "c.")}, {at}, {at}, CAST(NULL AS TIMESTAMP)
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.valid_to IS NULL
                  AND h.crime_type_key = c.crime_type_key AND {same})
"""
