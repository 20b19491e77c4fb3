"""The three dimensions built from staging: crime type, location, calendar.

Profiles are aggregated first and classified afterwards, so the rules run
once per crime type rather than once per incident. Every aggregate is
algebraic (count, min, max, sum), so Spark combines it map-side: a crime type
or area holding a third of all incidents still ships one partial row per
input partition.

The smallest description is a ``min`` over text, which Spark can only
aggregate by sorting. Profiles therefore run in two phases: the pass over
incidents groups by (type, description) with numeric buffers only, a hash
aggregation; the text ``min`` then runs over that result, one row per
distinct description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.functions import calendar, classify, keys
from precinct.operators.staging import STAGED_INCIDENTS_SQL


def crime_type_profile(stage: DataFrame) -> DataFrame:
    """Per exact (category, FBI code): smallest description, rows, first and last date."""
    per_description = (stage.groupBy("crime_category", "fbi_code", "crime_description")
                       .agg(F.count(F.lit(1)).alias("n"),
                            F.min("incident_date").alias("first"),
                            F.max("incident_date").alias("last")))
    return (per_description.groupBy("crime_category", "fbi_code")
            .agg(F.min("crime_description").alias("crime_description"),
                 F.sum("n").alias("total_incidents"),
                 F.min("first").alias("first_seen_date"),
                 F.max("last").alias("last_seen_date")))


def dim_crime_type(stage: DataFrame) -> DataFrame:
    """One row per (category, FBI code) with its hash key and classes."""
    profile = crime_type_profile(stage)
    cat = F.col("crime_category")
    return profile.select(
        keys.crime_type_key(cat, F.col("fbi_code")).alias("crime_type_key"),
        cat, "crime_description", "fbi_code", "total_incidents",
        "first_seen_date", "last_seen_date",
        classify.is_violent(cat).alias("is_violent_crime"),
        classify.is_property(cat).alias("is_property_crime"),
        classify.severity(cat).alias("severity_level"),
    )


def dim_location(stage: DataFrame) -> DataFrame:
    """One row per complete police area with its key, centroid and counts."""
    area = schemas.AREA_COLUMNS
    complete = stage.dropna(subset=area)
    per_place = (complete.groupBy(*area, "location_description")
                 .agg(F.sum("latitude").alias("lat_sum"), F.count("latitude").alias("lat_n"),
                      F.sum("longitude").alias("lon_sum"), F.count("longitude").alias("lon_n"),
                      F.count(F.lit(1)).alias("n"),
                      F.min("incident_date").alias("first"),
                      F.max("incident_date").alias("last")))
    profile = (per_place.groupBy(*area)
               .agg(F.min("location_description").alias("location_description"),
                    (F.sum("lat_sum") / F.sum("lat_n")).alias("avg_latitude"),
                    (F.sum("lon_sum") / F.sum("lon_n")).alias("avg_longitude"),
                    F.sum("n").alias("total_incidents"),
                    F.min("first").alias("first_seen_date"),
                    F.max("last").alias("last_seen_date")))
    return profile.select(
        keys.location_key(*(F.col(c) for c in area)).alias("location_key"),
        *schemas.DIM_LOCATION_COLUMNS[1:])


def date_bounds(stage: DataFrame) -> DataFrame:
    """One row: smallest and largest non-NULL incident date."""
    return stage.agg(F.min("incident_date").alias("min_date"),
                     F.max("incident_date").alias("max_date"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """Every day from the smallest to the largest date, inclusive; none without dates."""
    return (bounds.where(F.col("min_date").isNotNull())
            .select(F.explode(F.sequence("min_date", "max_date")).alias("date")))


def dim_date(stage: DataFrame) -> DataFrame:
    """The gap-free calendar over the observed incident dates, in date order.

    The calendar has one row per day, so its size is bounded by the date
    range rather than by the number of incidents.
    """
    days = date_spine(date_bounds(stage))
    return days.select(*calendar.calendar_attributes(F.col("date"))).orderBy("date")


# DuckDB oracle: the crime-type dimension over the staging rows.
CRIME_TYPE_DIMENSION_SQL = f"""
WITH stage AS ({STAGED_INCIDENTS_SQL}),
profile AS (
  SELECT crime_category, fbi_code, min(crime_description) AS crime_description,
         count(*) AS total_incidents, min(incident_date) AS first_seen_date,
         max(incident_date) AS last_seen_date
  FROM stage GROUP BY crime_category, fbi_code)
SELECT hex(md5(crime_category || '|' || coalesce(fbi_code, ''))) AS crime_type_key,
       crime_category, crime_description, fbi_code, total_incidents,
       first_seen_date, last_seen_date,
       coalesce(upper(crime_category) IN ('HOMICIDE', 'CRIM SEXUAL ASSAULT', 'KIDNAPPING',
           'BATTERY', 'ASSAULT', 'ROBBERY', 'OFFENSE INVOLVING CHILDREN'), false) AS is_violent_crime,
       coalesce(upper(crime_category) IN ('ROBBERY', 'ARSON', 'BURGLARY', 'MOTOR VEHICLE THEFT',
           'CRIMINAL DAMAGE', 'THEFT', 'DECEPTIVE PRACTICE'), false) AS is_property_crime,
       CASE WHEN upper(crime_category) IN ('HOMICIDE', 'CRIM SEXUAL ASSAULT', 'KIDNAPPING') THEN 'CRITICAL'
            WHEN upper(crime_category) IN ('BATTERY', 'ASSAULT', 'ROBBERY', 'ARSON') THEN 'HIGH'
            WHEN upper(crime_category) IN ('OFFENSE INVOLVING CHILDREN', 'BURGLARY',
                 'MOTOR VEHICLE THEFT', 'CRIMINAL DAMAGE') THEN 'MEDIUM'
            ELSE 'LOW' END AS severity_level
FROM profile
"""

# DuckDB oracle: the location dimension over the staging rows.
LOCATION_DIMENSION_SQL = f"""
WITH stage AS ({STAGED_INCIDENTS_SQL})
SELECT hex(md5(CAST(police_district AS VARCHAR) || '|' || CAST(community_area AS VARCHAR)
               || '|' || CAST(ward AS VARCHAR))) AS location_key,
       police_district, community_area, ward,
       min(location_description) AS location_description,
       avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       count(*) AS total_incidents, min(incident_date) AS first_seen_date,
       max(incident_date) AS last_seen_date
FROM stage
WHERE police_district IS NOT NULL AND community_area IS NOT NULL AND ward IS NOT NULL
GROUP BY police_district, community_area, ward
"""

# DuckDB oracle: the calendar over the observed incident dates.
CALENDAR_DIMENSION_SQL = f"""
WITH stage AS ({STAGED_INCIDENTS_SQL}),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(incident_date) AS lo, max(incident_date) AS hi FROM stage) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day_of_month,
       strftime(date, '%B') AS month_name, strftime(date, '%b') AS month_name_short,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS VARCHAR) || '-Q' || CAST(quarter(date) AS VARCHAR) AS year_quarter,
       CAST(year(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week_us,
       strftime(date, '%a') AS day_name_short, strftime(date, '%A') AS day_name,
       dayofweek(date) IN (0, 6) AS is_weekend,
       date = CAST(date_trunc('month', date) AS DATE) AS is_month_start,
       date = last_day(date) AS is_month_end
FROM days
"""
