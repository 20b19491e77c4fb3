"""The building blocks of the models, each runnable on its own over the source tables.

Every function takes ``(spark, data_dir)`` like ``precinct.jobs`` and runs one
step of the model build (a flag, a key, a lookup, a profile, a calendar
attribute) over all staging rows, so a step can be inspected or tested in
isolation with the data it sees inside the build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct import jobs, schemas
from precinct.functions import calendar, classify, keys
from precinct.operators import dimensions, facts, marts
from precinct.plans import extract, load
from precinct.plans.warehouse import Warehouse
from precinct.session import fresh_dir
from precinct.sources import landing, tables


def _stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.model_chain(spark, data_dir).stage


def complete_area_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose district, community area and ward are all known."""
    return _stage(spark, data_dir).dropna(subset=schemas.AREA_COLUMNS)


def _per_category(spark: SparkSession, data_dir: str, expr, name: str) -> DataFrame:
    cats = _stage(spark, data_dir).select("crime_category").distinct()
    return cats.select("crime_category", expr(F.col("crime_category")).alias(name))


def violent_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_category(spark, data_dir, classify.is_violent, "is_violent_crime")


def property_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_category(spark, data_dir, classify.is_property, "is_property_crime")


def severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_category(spark, data_dir, classify.severity, "severity_level")


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging narrowed to the fact's measures, with the constant incident count."""
    return _stage(spark, data_dir).select(
        "id", "incident_date", "incident_year", "crime_category", "fbi_code",
        "location_description", F.lit(1).cast("int").alias("incident_count"), "was_arrested",
        "is_domestic", "latitude", "longitude", "police_district", "community_area", "ward")


def keyed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with their date, location and crime-type keys (left lookups)."""
    chain = jobs.model_chain(spark, data_dir)
    return facts.attach_keys(chain.stage, chain.dim_date, chain.dim_location,
                             chain.dim_crime_type)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact measures beside their calendar, area and crime-type attributes."""
    chain = jobs.model_chain(spark, data_dir)
    rows = marts.star_rows(chain.keyed, chain.dim_date, chain.dim_location, chain.dim_crime_type)
    return rows.select(*marts.DAILY_GROUPING, "incident_count", "was_arrested", "is_domestic",
                       "is_violent_crime", "is_property_crime")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.date_bounds(_stage(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.date_spine(dimensions.date_bounds(_stage(spark, data_dir)))


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.crime_type_profile(_stage(spark, data_dir))


def area_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.model_chain(spark, data_dir).dim_location.drop("location_key")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir).select("id", "incident_timestamp", "incident_date",
                                          "updated_on")


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir).select(
        "id", "incident_year", "police_district", "ward", "community_area", "beat",
        "x_coordinate", "y_coordinate", "latitude", "longitude")


def cast_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir).select("id", "was_arrested", "is_domestic")


def type_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _stage(spark, data_dir).select("crime_category", "fbi_code").distinct()
    return pairs.select("crime_category", "fbi_code",
                        keys.crime_type_key(F.col("crime_category"), F.col("fbi_code"))
                        .alias("crime_type_key"))


def location_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = _stage(spark, data_dir).select(*schemas.AREA_COLUMNS).distinct()
    return areas.select(*schemas.AREA_COLUMNS,
                        keys.location_key(*(F.col(c) for c in schemas.AREA_COLUMNS))
                        .alias("location_key"))


def _calendar(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return jobs.model_chain(spark, data_dir).dim_date.select("date", *columns)


def date_int_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, ["date_key"])


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, ["year", "month", "day_of_month", "quarter", "iso_year",
                                       "iso_week"])


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, ["month_name", "month_name_short", "year_quarter",
                                       "day_name", "day_name_short"])


def weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, ["day_of_week_us", "is_weekend"])


def month_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _calendar(spark, data_dir, ["is_month_start", "is_month_end"])


def date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident month: the extract window of a run dated in the month after it."""
    months = (_stage(spark, data_dir).where(F.col("incident_date").isNotNull())
              .select(F.trunc("incident_date", "month").alias("month_start")).distinct())
    run = F.date_add(F.add_months("month_start", 1), 14)
    return months.select("month_start", run.alias("run_date"),
                         F.add_months(F.trunc(run, "month"), -1).alias("window_start"),
                         F.trunc(run, "month").alias("window_end"),
                         F.date_sub(F.add_months("month_start", 1), 1).alias("month_end"))


def monthly_csv_export(spark: SparkSession, data_dir: str, run_date: dt.date = jobs.DEFAULT_RUN_DATE,
                       landing_dir: str | None = None) -> DataFrame:
    """The landed rows of the month before ``run_date`` as a landing CSV file, read back.

    A month without rows writes no file.
    """
    rows = landing.previous_month_rows(tables.landed_incidents(spark, data_dir), run_date)
    start, _ = calendar.previous_month_window(run_date)
    path = f"{landing_dir or fresh_dir(spark, 'landing')}/{extract.landing_file_name(start)}"
    data = rows.select(*schemas.RAW_DATA_COLUMNS)
    if data.isEmpty():
        return data.limit(0)
    extract.write_landing_csv(data, path)
    return extract.read_landing_csv(spark, path, schemas.RAW_DATA_COLUMNS)


def csv_pattern_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill landing files from the API pages, then load the picked files by pattern."""
    landing_dir = fresh_dir(spark, "landing")
    extract.backfill(spark, tables.api_pages(spark, data_dir), landing_dir)
    return load.load_pending(load.read_landing_area(spark, landing_dir), Warehouse.fresh(spark))


# -- DuckDB oracles ----------------------------------------------------------

def _oracles() -> dict[str, str]:
    from precinct.operators.dimensions import (CALENDAR_DIMENSION_SQL, LOCATION_DIMENSION_SQL)
    from precinct.operators.staging import STAGED_INCIDENTS_SQL as stage
    area_ok = " AND ".join(f"{c} IS NOT NULL" for c in schemas.AREA_COLUMNS)
    upper = "upper(crime_category)"
    cal = CALENDAR_DIMENSION_SQL
    return {
        "complete_area_filter": f"SELECT * FROM ({stage}) WHERE {area_ok}",
        "violent_flag": f"""SELECT DISTINCT crime_category, coalesce({upper} IN ('HOMICIDE',
            'CRIM SEXUAL ASSAULT', 'KIDNAPPING', 'BATTERY', 'ASSAULT', 'ROBBERY',
            'OFFENSE INVOLVING CHILDREN'), false) AS is_violent_crime FROM ({stage})""",
        "property_flag": f"""SELECT DISTINCT crime_category, coalesce({upper} IN ('ROBBERY',
            'ARSON', 'BURGLARY', 'MOTOR VEHICLE THEFT', 'CRIMINAL DAMAGE', 'THEFT',
            'DECEPTIVE PRACTICE'), false) AS is_property_crime FROM ({stage})""",
        "severity_band": f"""SELECT DISTINCT crime_category,
            CASE WHEN {upper} IN ('HOMICIDE', 'CRIM SEXUAL ASSAULT', 'KIDNAPPING') THEN 'CRITICAL'
                 WHEN {upper} IN ('BATTERY', 'ASSAULT', 'ROBBERY', 'ARSON') THEN 'HIGH'
                 WHEN {upper} IN ('OFFENSE INVOLVING CHILDREN', 'BURGLARY', 'MOTOR VEHICLE THEFT',
                                  'CRIMINAL DAMAGE') THEN 'MEDIUM'
                 ELSE 'LOW' END AS severity_level FROM ({stage})""",
        "fact_projection": f"""SELECT id, incident_date, incident_year, crime_category, fbi_code,
            location_description, 1 AS incident_count, was_arrested, is_domestic, latitude,
            longitude, police_district, community_area, ward FROM ({stage})""",
        "date_bounds": f"SELECT min(incident_date) AS min_date, max(incident_date) AS max_date FROM ({stage})",
        "date_spine": f"SELECT date FROM ({cal})",
        "type_profile": f"""SELECT crime_category, fbi_code, min(crime_description) AS crime_description,
            count(*) AS total_incidents, min(incident_date) AS first_seen_date,
            max(incident_date) AS last_seen_date FROM ({stage}) GROUP BY 1, 2""",
        "area_centroid": f"SELECT * EXCLUDE (location_key) FROM ({LOCATION_DIMENSION_SQL})",
        "parse_timestamps": f"SELECT id, incident_timestamp, incident_date, updated_on FROM ({stage})",
        "cast_numbers": f"""SELECT id, incident_year, police_district, ward, community_area, beat,
            x_coordinate, y_coordinate, latitude, longitude FROM ({stage})""",
        "cast_booleans": f"SELECT id, was_arrested, is_domestic FROM ({stage})",
        "type_hash_key": f"""SELECT DISTINCT crime_category, fbi_code,
            hex(md5(crime_category || '|' || coalesce(fbi_code, ''))) AS crime_type_key FROM ({stage})""",
        "location_hash_key": f"""SELECT DISTINCT police_district, community_area, ward,
            hex(md5(coalesce(CAST(police_district AS VARCHAR), '') || '|'
                    || coalesce(CAST(community_area AS VARCHAR), '') || '|'
                    || coalesce(CAST(ward AS VARCHAR), ''))) AS location_key FROM ({stage})""",
        "date_int_key": f"SELECT date, date_key FROM ({cal})",
        "date_parts": f"SELECT date, year, month, day_of_month, quarter, iso_year, iso_week FROM ({cal})",
        "date_labels": f"""SELECT date, month_name, month_name_short, year_quarter, day_name,
            day_name_short FROM ({cal})""",
        "weekday_weekend": f"SELECT date, day_of_week_us, is_weekend FROM ({cal})",
        "month_boundaries": f"SELECT date, is_month_start, is_month_end FROM ({cal})",
        "date_shift": f"""SELECT m AS month_start, CAST(m + INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE) AS run_date,
            m AS window_start, CAST(m + INTERVAL 1 MONTH AS DATE) AS window_end,
            CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
            FROM (SELECT DISTINCT CAST(date_trunc('month', incident_date) AS DATE) AS m
                  FROM ({stage}) WHERE incident_date IS NOT NULL)""",
        "monthly_csv_export": "SELECT " + ", ".join(schemas.RAW_DATA_COLUMNS) + " FROM ("
            + landing.previous_month_rows_sql(jobs.DEFAULT_RUN_DATE) + ")",
    }


STEP_ORACLE_SQL = _oracles()
