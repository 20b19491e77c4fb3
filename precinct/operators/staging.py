"""Staging: typed, renamed incident rows, exactly one per raw row.

Nothing is trimmed, re-cased, filtered or merged here; repeated incidents stay
repeated. Every conversion is strict (see ``precinct.functions.casts``): a
malformed non-NULL value fails the job instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.functions import casts


def stage_columns() -> list:
    """The staging projection of a RAW row, in staging column order."""
    ts = casts.to_timestamp_strict("date")
    return [
        F.col("id"),
        F.col("case_number"),
        ts.alias("incident_timestamp"),
        ts.cast("date").alias("incident_date"),
        casts.to_whole_number_strict("year").alias("incident_year"),
        F.col("primary_type").alias("crime_category"),
        F.col("description").alias("crime_description"),
        F.col("location_description"),
        casts.to_boolean_strict("arrest").alias("was_arrested"),
        casts.to_boolean_strict("domestic").alias("is_domestic"),
        casts.to_whole_number_strict("district").alias("police_district"),
        casts.to_whole_number_strict("ward").alias("ward"),
        casts.to_whole_number_strict("community_area").alias("community_area"),
        casts.to_double_strict("latitude").alias("latitude"),
        casts.to_double_strict("longitude").alias("longitude"),
        casts.to_timestamp_strict("updated_on").alias("updated_on"),
        casts.to_whole_number_strict("beat").alias("beat"),
        F.col("iucr"),
        F.col("fbi_code"),
        casts.to_whole_number_strict("x_coordinate").alias("x_coordinate"),
        casts.to_whole_number_strict("y_coordinate").alias("y_coordinate"),
    ]


def stage_incidents(raw: DataFrame, *keep: str) -> DataFrame:
    """Type and rename RAW rows into the staging table.

    ``keep`` names raw columns (such as ``file_path``) to carry after the
    staging columns.
    """
    return raw.select(*stage_columns(), *[F.col(c) for c in keep])


def cast_violations(landed: DataFrame) -> DataFrame:
    """One row per non-NULL raw value that staging would reject.

    The checked columns become rows without a shuffle.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                casts.is_violation(c).alias("bad")) for c in casts.CHECKED_COLUMNS))
    return (landed.select("file_path", "id", F.inline(values)).where("bad")
            .select("file_path", "id", "column_name", "value"))


def clean_rows(landed: DataFrame) -> DataFrame:
    """Landed rows with no rejected value: the complement of the quarantine."""
    bad = None
    for c in casts.CHECKED_COLUMNS:
        test = casts.is_violation(c)
        bad = test if bad is None else (bad | test)
    return landed.where(~bad)


# DuckDB oracle over the source tables: the staging rows of picked files.
STAGED_INCIDENTS_SQL = r"""
WITH raw AS MATERIALIZED (
  SELECT * FROM landed_incidents WHERE regexp_full_match(file_path, '.*chicago_crime_.*\.csv'))
SELECT id, case_number,
       CAST(date AS TIMESTAMP) AS incident_timestamp,
       CAST(CAST(date AS TIMESTAMP) AS DATE) AS incident_date,
       CAST(CAST(year AS DECIMAL(38,0)) AS BIGINT) AS incident_year,
       primary_type AS crime_category,
       description AS crime_description,
       location_description,
       CASE lower(arrest) WHEN 'true' THEN true WHEN 'false' THEN false END AS was_arrested,
       CASE lower(domestic) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_domestic,
       CAST(CAST(district AS DECIMAL(38,0)) AS BIGINT) AS police_district,
       CAST(CAST(ward AS DECIMAL(38,0)) AS BIGINT) AS ward,
       CAST(CAST(community_area AS DECIMAL(38,0)) AS BIGINT) AS community_area,
       CAST(latitude AS DOUBLE) AS latitude,
       CAST(longitude AS DOUBLE) AS longitude,
       CAST(updated_on AS TIMESTAMP) AS updated_on,
       CAST(CAST(beat AS DECIMAL(38,0)) AS BIGINT) AS beat,
       iucr, fbi_code,
       CAST(CAST(x_coordinate AS DECIMAL(38,0)) AS BIGINT) AS x_coordinate,
       CAST(CAST(y_coordinate AS DECIMAL(38,0)) AS BIGINT) AS y_coordinate
FROM raw
"""

# DuckDB oracle: every rejected non-NULL raw value, picked files or not.
CAST_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_path, id, '{c}' AS column_name, {c} AS value FROM landed_incidents "
    f"WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, '{casts.accepted_form(c).replace('(?i)', '')}'"
    + (", 'i'" if c in casts.BOOLEAN_COLUMNS else "") + ")"
    for c in casts.CHECKED_COLUMNS)
