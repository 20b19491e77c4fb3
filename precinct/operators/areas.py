"""Police areas and districts compared: reporting lags, expected arrests, weekly features.

Everything but the lags starts from the daily mart, so incidents are aggregated once and
the windows run over weeks, districts and categories.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators.dimensions import CALENDAR_DIMENSION_SQL, LOCATION_DIMENSION_SQL
from precinct.operators.marts import DAILY_MART_SQL
from precinct.operators.reports import exact_quantiles, lag_hours
from precinct.operators.staging import STAGED_INCIDENTS_SQL

AREA = schemas.AREA_COLUMNS


def area_reporting_lag(stage: DataFrame) -> DataFrame:
    """Per police area and month: exact lag quantiles beside the city's median of that month.

    Incidents without a complete area count as one area whose three parts are NULL.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in AREA])
    month = F.trunc("incident_timestamp", "month").alias("month")
    lags = lag_hours(stage).select(
        F.struct(month, *[F.when(complete, F.col(c)).alias(c) for c in AREA]).alias("area"),
        month, "lag_hours")
    city = exact_quantiles(lags, "month", "lag_hours", {"city_median_lag_hours": 50})
    areas = exact_quantiles(lags, "area", "lag_hours", {
        "median_lag_hours": 50, "p90_lag_hours": 90, "p99_lag_hours": 99})
    return (areas.join(lags.groupBy("area").agg(F.count(F.lit(1)).alias("rows")), "area")
            .select("area.*", "rows", "median_lag_hours", "p90_lag_hours", "p99_lag_hours")
            .join(city, "month")
            .select(*AREA, "month", "rows", "median_lag_hours", "p90_lag_hours", "p99_lag_hours",
                    "city_median_lag_hours"))


def arrest_rate_vs_expected(daily: DataFrame) -> DataFrame:
    """Per year and district: arrests against those its mix of crime types would give at city rates."""
    counts = (daily.groupBy("year", "crime_category", "police_district")
              .agg(F.sum("total_incidents").alias("n"), F.sum("arrests").alias("a")))
    city = Window.partitionBy("year", "crime_category")
    expected = F.col("n") * (F.sum("a").over(city) / F.sum("n").over(city))
    return (counts.withColumn("expected", expected).groupBy("year", "police_district")
            .agg(F.sum("n").alias("total_incidents"), F.sum("a").alias("arrests"),
                 F.sum("expected").alias("expected_arrests"))
            .withColumn("arrest_ratio", F.when(F.col("expected_arrests") != 0,
                                               F.col("arrests") / F.col("expected_arrests"))))


def area_week_features(daily: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per police area and whole calendar week: its counts, those of past weeks and the next week's.

    Weeks start on Monday. A value that reaches beyond the calendar's whole weeks is NULL.
    """
    # Mondays from the first one in the calendar to the last whose Sunday is in it.
    first = F.date_trunc("week", F.date_add(dim_date.select(F.min("date")).scalar(), 6)).cast("date")
    last = F.date_sub(F.date_trunc("week", F.date_add(dim_date.select(F.max("date")).scalar(), 1)).cast("date"), 7)
    weeks = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    grid = dim_location.select(*AREA, F.explode(weeks).alias("week_start"))
    counts = ["incidents", "violent_incidents", "arrests"]
    per_week = (daily.groupBy(*AREA, F.date_trunc("week", "date").cast("date").alias("week_start"))
                .agg(F.sum("total_incidents").alias("incidents"),
                     F.sum("violent_incidents").alias("violent_incidents"),
                     F.sum("arrests").alias("arrests")))
    rows = (grid.join(per_week, [*AREA, "week_start"], "left").fillna(0, counts)
            .withColumn("district", F.sum("incidents").over(Window.partitionBy("police_district", "week_start"))))
    order = Window.partitionBy(*AREA).orderBy("week_start")

    def before(column: str, n: int):
        past = order.rowsBetween(-n, -1)
        return F.when(F.count(F.lit(1)).over(past) == n, F.sum(column).over(past))

    return rows.select(*AREA, "week_start", *counts, before("incidents", 4).alias("incidents_prev_4"),
                       before("incidents", 52).alias("incidents_prev_52"),
                       before("district", 4).alias("district_prev_4"),
                       F.lead("incidents").over(order).alias("next_incidents"))


# Lag quantiles by row number, so that no interpolation or rounding enters.
AREA_LAG_SQL = f"""
WITH l AS (
  SELECT CASE WHEN full_area THEN police_district END AS police_district,
         CASE WHEN full_area THEN community_area END AS community_area,
         CASE WHEN full_area THEN ward END AS ward,
         CAST(date_trunc('month', incident_timestamp) AS DATE) AS month,
         date_diff('microsecond', incident_timestamp, updated_on) / 3600000000.0::DOUBLE AS lag
  FROM (SELECT *, police_district IS NOT NULL AND community_area IS NOT NULL AND ward IS NOT NULL AS full_area
        FROM ({STAGED_INCIDENTS_SQL}) WHERE incident_timestamp IS NOT NULL AND updated_on IS NOT NULL)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY police_district, community_area, ward, month ORDER BY lag) AS i,
         count(*) OVER (PARTITION BY police_district, community_area, ward, month) AS n,
         row_number() OVER (PARTITION BY month ORDER BY lag) AS ci, count(*) OVER (PARTITION BY month) AS cn
  FROM l),
city AS (SELECT month, min(lag) FILTER (WHERE ci * 2 >= cn) AS city_median_lag_hours FROM r GROUP BY month)
SELECT police_district, community_area, ward, r.month, count(*) AS rows,
       min(lag) FILTER (WHERE i * 100 >= n * 50) AS median_lag_hours,
       min(lag) FILTER (WHERE i * 100 >= n * 90) AS p90_lag_hours,
       min(lag) FILTER (WHERE i * 100 >= n * 99) AS p99_lag_hours,
       any_value(city_median_lag_hours) AS city_median_lag_hours
FROM r JOIN city ON r.month = city.month GROUP BY 1, 2, 3, 4
"""

EXPECTED_ARRESTS_SQL = f"""
WITH d AS ({DAILY_MART_SQL}),
city AS (SELECT year, crime_category, sum(arrests) / sum(total_incidents) AS rate FROM d GROUP BY ALL),
g AS (SELECT d.year, police_district, CAST(sum(total_incidents) AS BIGINT) AS total_incidents,
             CAST(sum(arrests) AS BIGINT) AS arrests, sum(total_incidents * rate) AS expected_arrests
      FROM d JOIN city ON d.year IS NOT DISTINCT FROM city.year
       AND d.crime_category IS NOT DISTINCT FROM city.crime_category GROUP BY ALL)
SELECT *, CASE WHEN expected_arrests <> 0 THEN arrests / expected_arrests END AS arrest_ratio FROM g
"""

AREA_WEEKS_SQL = f"""
WITH d AS ({DAILY_MART_SQL}), c AS (SELECT date FROM ({CALENDAR_DIMENSION_SQL})),
weeks AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start FROM c GROUP BY 1 HAVING count(*) = 7),
g AS (
  SELECT a.police_district, a.community_area, a.ward, w.week_start,
         CAST(coalesce(sum(d.total_incidents), 0) AS BIGINT) AS incidents,
         CAST(coalesce(sum(violent_incidents), 0) AS BIGINT) AS violent_incidents,
         CAST(coalesce(sum(arrests), 0) AS BIGINT) AS arrests
  FROM ({LOCATION_DIMENSION_SQL}) a CROSS JOIN weeks w
  LEFT JOIN d ON d.police_district = a.police_district AND d.community_area = a.community_area
   AND d.ward = a.ward AND date_trunc('week', d.date) = w.week_start
  GROUP BY 1, 2, 3, 4),
s AS (SELECT police_district, week_start, sum(incidents) AS n FROM g GROUP BY 1, 2),
first AS (SELECT min(week_start) AS at FROM weeks),
p AS (
  SELECT police_district, week_start, CAST(sum(n) OVER (PARTITION BY police_district ORDER BY week_start
         ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS BIGINT) AS district_prev_4 FROM s)
SELECT g.*,
       CASE WHEN g.week_start >= first.at + 28 THEN CAST(sum(incidents) OVER (
         area ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS BIGINT) END AS incidents_prev_4,
       CASE WHEN g.week_start >= first.at + 364 THEN CAST(sum(incidents) OVER (
         area ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS BIGINT) END AS incidents_prev_52,
       CASE WHEN g.week_start >= first.at + 28 THEN district_prev_4 END AS district_prev_4,
       lead(incidents) OVER area AS next_incidents
FROM g JOIN p ON g.police_district = p.police_district AND g.week_start = p.week_start CROSS JOIN first
WINDOW area AS (PARTITION BY g.police_district, community_area, ward ORDER BY g.week_start)
"""
