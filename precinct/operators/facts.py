"""The incident fact: every staging row with its three dimension keys.

Dimension lookups are left equi-joins; Spark broadcasts a dimension whose measured
size allows it. The row key is gap-free (1..N) in the order
incident_date, id as text, crime_category, each with NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators.ordering import with_row_number

FACT_ORDER = ["incident_date", "id", "crime_category"]


def attach_keys(stage: DataFrame, dim_date: DataFrame, dim_location: DataFrame,
                dim_crime_type: DataFrame, *keep: str) -> DataFrame:
    """Staging rows narrowed to the fact's columns and ``keep``, plus the three dimension keys.

    Equality joins never match NULL: an incomplete area gets no location key
    and a NULL FBI code gets no crime-type key.
    """
    narrowed = stage.select(
        "id", "incident_date", "incident_year", "crime_category", "fbi_code",
        "location_description", "was_arrested", "is_domestic", "latitude",
        "longitude", *schemas.AREA_COLUMNS, *keep)
    dates = dim_date.select(
        F.col("date").alias("incident_date"), "date_key")
    areas = dim_location.select(*schemas.AREA_COLUMNS, "location_key")
    types = dim_crime_type.select("crime_category", "fbi_code", "crime_type_key")
    return (narrowed
            .join(dates, "incident_date", "left")
            .join(areas, schemas.AREA_COLUMNS, "left")
            .join(types, ["crime_category", "fbi_code"], "left"))


def keyed_incidents(stage: DataFrame, dim_date: DataFrame, dim_location: DataFrame,
                    dim_crime_type: DataFrame) -> DataFrame:
    """The fact without its row key, which marts and reports never read."""
    return (attach_keys(stage, dim_date, dim_location, dim_crime_type)
            .withColumn("incident_count", F.lit(1)))


def fct_events(stage: DataFrame, dim_date: DataFrame, dim_location: DataFrame,
               dim_crime_type: DataFrame) -> DataFrame:
    """The fact rows, numbered before they get their hash keys, which are wider than the rest of a row."""
    order = [F.col(c).asc_nulls_last() for c in FACT_ORDER]
    columns = [c for c in schemas.FACT_COLUMNS if c in schemas.STAGE_COLUMNS]
    numbered = with_row_number(stage.select(*columns, *schemas.AREA_COLUMNS), order, "crime_event_key")
    keyed = attach_keys(numbered, dim_date, dim_location, dim_crime_type, "crime_event_key")
    return keyed.select(*[
        F.lit(1).cast("int").alias("incident_count") if c == "incident_count" else F.col(c)
        for c in schemas.FACT_COLUMNS])


# DuckDB oracle fragment: fact rows with their dimension keys, no row key.
def keyed_fact_sql(stage_sql: str, dim_date_sql: str, dim_location_sql: str,
                   dim_crime_type_sql: str) -> str:
    return f"""
WITH stage AS ({stage_sql}),
dd AS ({dim_date_sql}), dl AS ({dim_location_sql}), dt AS ({dim_crime_type_sql})
SELECT s.id, s.incident_date, s.incident_year, dd.date_key, dl.location_key,
       dt.crime_type_key, s.crime_category, s.fbi_code, s.location_description,
       1 AS incident_count, s.was_arrested, s.is_domestic, s.latitude, s.longitude
FROM stage s
LEFT JOIN dd ON s.incident_date = dd.date
LEFT JOIN dl ON s.police_district = dl.police_district
            AND s.community_area = dl.community_area AND s.ward = dl.ward
LEFT JOIN dt ON s.crime_category = dt.crime_category AND s.fbi_code = dt.fbi_code
"""
