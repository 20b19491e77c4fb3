"""Daily and yearly marts over the fact, with attributes from the dimensions.

The fact is joined to pruned, size-checked broadcast dimensions and then
aggregated. The conditional sums are plain ``sum`` aggregates, so they are
combined map-side before the single shuffle on the grouping columns; a hot
area costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.functions.calendar import guarded_rate
from precinct.operators.dimensions import (CALENDAR_DIMENSION_SQL, CRIME_TYPE_DIMENSION_SQL,
                                           LOCATION_DIMENSION_SQL)
from precinct.operators.facts import keyed_fact_sql
from precinct.operators.staging import STAGED_INCIDENTS_SQL

DAILY_GROUPING = ["date_key", "date", "year", "month", "year_quarter", "police_district",
                  "community_area", "ward", "crime_type_key", "crime_category", "severity_level"]


def _counted_if(flag: str) -> F.Column:
    return F.sum(F.when(F.col(flag), F.col("incident_count")).otherwise(F.lit(0)))


def star_rows(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame,
              dim_crime_type: DataFrame | None = None) -> DataFrame:
    """Fact measures with dimension attributes; keys come from the dimension side."""
    f = fact.select(F.col("date_key").alias("f_date"), F.col("location_key").alias("f_loc"),
                    F.col("crime_type_key").alias("f_type"), "incident_count",
                    "was_arrested", "is_domestic")
    d = dim_date.select("date_key", "date", "year", "month", "year_quarter")
    loc = dim_location.select("location_key", *schemas.AREA_COLUMNS)
    rows = (f.join(d, f["f_date"] == d["date_key"], "left")
            .join(loc, f["f_loc"] == loc["location_key"], "left"))
    if dim_crime_type is not None:
        t = dim_crime_type.select(
            "crime_type_key", "crime_category", "severity_level", "is_violent_crime",
            "is_property_crime")
        rows = rows.join(t, rows["f_type"] == t["crime_type_key"], "left")
    return rows


def mart_daily_by_area(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame,
                       dim_crime_type: DataFrame) -> DataFrame:
    rows = star_rows(fact, dim_date, dim_location, dim_crime_type)
    counts = (rows.groupBy(*DAILY_GROUPING)
              .agg(F.sum("incident_count").alias("total_incidents"),
                   _counted_if("is_violent_crime").alias("violent_incidents"),
                   _counted_if("is_property_crime").alias("property_incidents"),
                   _counted_if("was_arrested").alias("arrests"),
                   _counted_if("is_domestic").alias("domestic_incidents")))
    return counts.select(
        *DAILY_GROUPING, "total_incidents", "violent_incidents", "property_incidents",
        "arrests", "domestic_incidents",
        guarded_rate(F.col("violent_incidents"), F.col("total_incidents")).alias("violent_incident_rate"),
        guarded_rate(F.col("arrests"), F.col("total_incidents")).alias("arrest_rate"))


def mart_area_yearly(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    rows = star_rows(fact, dim_date, dim_location)
    counts = (rows.groupBy("year", *schemas.AREA_COLUMNS)
              .agg(F.count(F.lit(1)).alias("total_event_rows"),
                   F.sum("incident_count").cast("bigint").alias("total_incidents"),
                   _counted_if("was_arrested").alias("arrests"),
                   _counted_if("is_domestic").alias("domestic_incidents")))
    return counts.select(
        "year", *schemas.AREA_COLUMNS, "total_event_rows", "total_incidents", "arrests",
        "domestic_incidents",
        guarded_rate(F.col("arrests"), F.col("total_incidents")).alias("arrest_rate"),
        guarded_rate(F.col("domestic_incidents"), F.col("total_incidents")).alias("domestic_rate"))


# DuckDB oracle: fact rows with their keys (the marts do not use the row key).
KEYED_FACT_SQL = keyed_fact_sql(STAGED_INCIDENTS_SQL, CALENDAR_DIMENSION_SQL,
                                LOCATION_DIMENSION_SQL, CRIME_TYPE_DIMENSION_SQL)

# DuckDB oracle: the daily mart.
DAILY_MART_SQL = f"""
WITH f AS ({KEYED_FACT_SQL}),
dd AS ({CALENDAR_DIMENSION_SQL}), dl AS ({LOCATION_DIMENSION_SQL}), dt AS ({CRIME_TYPE_DIMENSION_SQL}),
g AS (
  SELECT dd.date_key, dd.date, dd.year, dd.month, dd.year_quarter, dl.police_district,
         dl.community_area, dl.ward, dt.crime_type_key, dt.crime_category, dt.severity_level,
         CAST(sum(f.incident_count) AS BIGINT) AS total_incidents,
         CAST(sum(CASE WHEN dt.is_violent_crime THEN f.incident_count ELSE 0 END) AS BIGINT) AS violent_incidents,
         CAST(sum(CASE WHEN dt.is_property_crime THEN f.incident_count ELSE 0 END) AS BIGINT) AS property_incidents,
         CAST(sum(CASE WHEN f.was_arrested THEN f.incident_count ELSE 0 END) AS BIGINT) AS arrests,
         CAST(sum(CASE WHEN f.is_domestic THEN f.incident_count ELSE 0 END) AS BIGINT) AS domestic_incidents
  FROM f
  LEFT JOIN dd ON f.date_key = dd.date_key
  LEFT JOIN dl ON f.location_key = dl.location_key
  LEFT JOIN dt ON f.crime_type_key = dt.crime_type_key
  GROUP BY ALL)
SELECT *,
       CASE WHEN total_incidents > 0 THEN violent_incidents / total_incidents ELSE 0.0 END AS violent_incident_rate,
       CASE WHEN total_incidents > 0 THEN arrests / total_incidents ELSE 0.0 END AS arrest_rate
FROM g
"""

# DuckDB oracle: the yearly area mart.
YEARLY_MART_SQL = f"""
WITH f AS ({KEYED_FACT_SQL}),
dd AS ({CALENDAR_DIMENSION_SQL}), dl AS ({LOCATION_DIMENSION_SQL}),
g AS (
  SELECT dd.year, dl.police_district, dl.community_area, dl.ward,
         count(*) AS total_event_rows,
         CAST(sum(f.incident_count) AS BIGINT) AS total_incidents,
         CAST(sum(CASE WHEN f.was_arrested THEN f.incident_count ELSE 0 END) AS BIGINT) AS arrests,
         CAST(sum(CASE WHEN f.is_domestic THEN f.incident_count ELSE 0 END) AS BIGINT) AS domestic_incidents
  FROM f
  LEFT JOIN dd ON f.date_key = dd.date_key
  LEFT JOIN dl ON f.location_key = dl.location_key
  GROUP BY ALL)
SELECT *,
       CASE WHEN total_incidents > 0 THEN arrests / total_incidents ELSE 0.0 END AS arrest_rate,
       CASE WHEN total_incidents > 0 THEN domestic_incidents / total_incidents ELSE 0.0 END AS domestic_rate
FROM g
"""
