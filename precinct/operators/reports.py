"""Reports over the marts, the fact and staging: the queries behind the charts.

Every report aggregates first and then ranks, pivots or compares the small
aggregated table. Dense series (every day for every district) are generated
per district with ``sequence`` over the calendar bounds rather than with a
cross join, and comparisons with the previous year or month use windows over
aggregated rows, never over incidents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct import schemas
from precinct.functions.calendar import guarded_rate
from precinct.operators.ordering import with_row_number

AREA = schemas.AREA_COLUMNS


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_if(cond: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint")


# -- reconciliation and calendar coverage --------------------------------------

def stage_reconciliation(raw: DataFrame, stage: DataFrame, fact: DataFrame,
                         daily: DataFrame, yearly: DataFrame) -> DataFrame:
    """One row of totals that must agree from RAW down to both marts."""
    parts = [
        raw.agg(F.count(F.lit(1)).alias("v")).select(F.lit("raw_rows").alias("k"), "v"),
        stage.agg(F.count(F.lit(1)).alias("v")).select(F.lit("stage_rows").alias("k"), "v"),
        fact.agg(F.count(F.lit(1)).alias("v")).select(F.lit("fact_rows").alias("k"), "v"),
        daily.agg(F.sum("total_incidents").alias("v"))
        .select(F.lit("daily_mart_incidents").alias("k"), "v"),
        yearly.agg(F.sum("total_incidents").alias("v"))
        .select(F.lit("yearly_mart_incidents").alias("k"), "v"),
        yearly.agg(F.sum("total_event_rows").alias("v"))
        .select(F.lit("yearly_mart_event_rows").alias("k"), "v"),
    ]
    names = ["raw_rows", "stage_rows", "fact_rows", "daily_mart_incidents",
             "yearly_mart_incidents", "yearly_mart_event_rows"]
    totals = reduce(DataFrame.unionByName, [p.select("k", F.col("v").cast("bigint").alias("v"))
                                            for p in parts])
    row = totals.agg(*[F.coalesce(F.max(F.when(F.col("k") == n, F.col("v"))), F.lit(0))
                       .cast("bigint").alias(n) for n in names])
    balanced = reduce(lambda a, b: a & b, [F.col(n) == F.col(names[0]) for n in names[1:]])
    return row.select(*names, balanced.alias("balanced"))


def calendar_gaps_by_district(fact: DataFrame, dim_date: DataFrame,
                              dim_location: DataFrame) -> DataFrame:
    """Calendar days on which a district recorded no incident.

    Per district, the distinct incident days are sorted and each run of
    missing days between neighbours (and before the first / after the last
    day) is expanded with ``sequence``; no district-by-day grid is built.
    """
    cal_lo = dim_date.select(F.min("date")).scalar()
    cal_hi = dim_date.select(F.max("date")).scalar()
    districts = dim_location.select("police_district").distinct()
    loc = dim_location.select("location_key", "police_district")
    days = dim_date.select("date_key", "date")
    seen = (fact.select("location_key", "date_key")
            .join(loc, "location_key").join(days, "date_key")
            .select("police_district", "date").distinct())
    order = Window.partitionBy("police_district").orderBy("date")
    runs = seen.select("police_district", F.date_add("date", 1).alias("gap_from"),
                       F.coalesce(F.date_sub(F.lead("date").over(order), 1), cal_hi).alias("gap_to"))
    firsts = seen.groupBy("police_district").agg(F.date_sub(F.min("date"), 1).alias("gap_to"))
    leading = firsts.select("police_district", cal_lo.alias("gap_from"), "gap_to")
    empty = (districts.join(seen.select("police_district").distinct(), "police_district",
                            "left_anti")
             .select("police_district", cal_lo.alias("gap_from"), cal_hi.alias("gap_to")))
    gaps = runs.unionByName(leading).unionByName(empty).where(F.col("gap_from") <= F.col("gap_to"))
    return gaps.select("police_district", F.explode(F.sequence("gap_from", "gap_to")).alias("date"))


# -- year-over-year and month-over-month ------------------------------------------

def area_year_over_year(yearly: DataFrame) -> DataFrame:
    """Per area and year, incidents and arrest rate beside the previous year's."""
    rows = yearly.where(F.col("year").isNotNull()).select(*AREA, "year", "total_incidents",
                                                          "arrest_rate")
    order = Window.partitionBy(*AREA).orderBy("year")
    prev = F.lag(F.struct("year", "total_incidents", "arrest_rate")).over(order)
    with_prev = rows.withColumn("__p", prev)
    hit = F.col("__p.year") == F.col("year") - 1
    return with_prev.select(
        *AREA, "year", "total_incidents", "arrest_rate",
        F.when(hit, F.col("__p.total_incidents")).alias("previous_total"),
        F.when(hit, F.col("__p.arrest_rate")).alias("previous_arrest_rate"),
        F.when(hit, F.col("arrest_rate") - F.col("__p.arrest_rate")).alias("arrest_rate_change"))


def month_over_month_district(daily: DataFrame) -> DataFrame:
    totals = (daily.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                          & F.col("police_district").isNotNull())
              .groupBy("police_district", "year", "month")
              .agg(F.sum("total_incidents").alias("total_incidents")))
    index = F.col("year") * 12 + F.col("month")
    order = Window.partitionBy("police_district").orderBy(index)
    prev = F.lag(F.struct(index.alias("i"), F.col("total_incidents").alias("t"))).over(order)
    with_prev = totals.withColumn("__p", prev)
    previous = F.when(F.col("__p.i") == index - 1, F.col("__p.t"))
    return with_prev.select("police_district", "year", "month", "total_incidents",
                            previous.alias("previous_total"),
                            (F.col("total_incidents") - previous).alias("change"))


def category_yoy_change(daily: DataFrame) -> DataFrame:
    totals = (daily.where(F.col("year").isNotNull())
              .groupBy("crime_category", "year")
              .agg(F.sum("total_incidents").alias("total_incidents")))
    order = Window.partitionBy("crime_category").orderBy("year")
    prev = F.lag(F.struct("year", "total_incidents")).over(order)
    with_prev = totals.withColumn("__p", prev)
    previous = F.when(F.col("__p.year") == F.col("year") - 1, F.col("__p.total_incidents"))
    ratio = F.when(previous.isNotNull() & (previous != 0),
                   (F.col("total_incidents") - previous).cast("double") / previous)
    return with_prev.select("crime_category", "year", "total_incidents",
                            previous.alias("previous_total"), ratio.alias("change_ratio"))


# -- shares, ranks and mixes --------------------------------------------------------

def domestic_share_by_place(fact: DataFrame) -> DataFrame:
    counts = (fact.groupBy("location_description")
              .agg(F.sum("incident_count").cast("bigint").alias("incidents"),
                   _sum_if(F.col("is_domestic"), "incident_count").alias("domestic")))
    return counts.select("location_description", "incidents", "domestic",
                         guarded_rate(F.col("domestic"), F.col("incidents")).alias("domestic_share"))


def beat_ranking(stage: DataFrame, top: int = 3) -> DataFrame:
    """The busiest beats of each district; ties share a rank and are all kept."""
    counts = (stage.where(F.col("police_district").isNotNull() & F.col("beat").isNotNull())
              .groupBy("police_district", "beat").agg(F.count(F.lit(1)).alias("incidents")))
    rank = F.rank().over(Window.partitionBy("police_district").orderBy(F.desc("incidents")))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top))


def daily_trend(daily: DataFrame, by: str) -> DataFrame:
    if by not in ("police_district", "crime_category"):
        raise ValueError("by must be 'police_district' or 'crime_category'")
    return (daily.groupBy("date", F.col(by).cast("string").alias("by_value"))
            .agg(F.sum("total_incidents").alias("total_incidents")))


def district_ranking(yearly: DataFrame, k: int = 10) -> DataFrame:
    """Districts by incidents, arrest rate from summed counts, top ``k`` rows.

    The ranking window runs over one row per district.
    """
    totals = (yearly.groupBy("police_district")
              .agg(F.sum("total_incidents").alias("total_incidents"),
                   F.sum("arrests").alias("arrests")))
    order = Window.orderBy(F.desc("total_incidents"), F.asc_nulls_last("police_district"))
    return (totals.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("rank", "police_district", "total_incidents", "arrests",
                    guarded_rate(F.col("arrests"), F.col("total_incidents")).alias("arrest_rate")))


def incident_map_points(fact: DataFrame, year: int, category: str) -> DataFrame:
    return (fact.where((F.col("incident_year") == year) & (F.col("crime_category") == category)
                       & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("id", "incident_date", "latitude", "longitude", "was_arrested", "location_key"))


def arrest_rate_by_category_year(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    days = dim_date.select("date_key", "year")
    rows = fact.select("date_key", "crime_category", "incident_count", "was_arrested").join(
        days, "date_key", "left")
    counts = (rows.groupBy("year", "crime_category")
              .agg(F.sum("incident_count").cast("bigint").alias("incidents"),
                   _sum_if(F.col("was_arrested"), "incident_count").alias("arrests")))
    return counts.select("year", "crime_category", "incidents", "arrests",
                         guarded_rate(F.col("arrests"), F.col("incidents")).alias("arrest_rate"))


def violent_share_monthly(daily: DataFrame) -> DataFrame:
    counts = (daily.groupBy("year", "month")
              .agg(F.sum("total_incidents").alias("total_incidents"),
                   F.sum("violent_incidents").alias("violent_incidents")))
    return counts.select("year", "month", "total_incidents", "violent_incidents",
                         guarded_rate(F.col("violent_incidents"), F.col("total_incidents"))
                         .alias("violent_share"))


def weekday_hour_profile(stage: DataFrame) -> DataFrame:
    ts = F.col("incident_timestamp")
    counts = (stage.where(ts.isNotNull())
              .groupBy(F.dayofweek(ts).alias("day_of_week_us"), F.hour(ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("incidents"),
                   _count_if(F.col("was_arrested")).alias("arrests")))
    return counts.select("day_of_week_us", "hour", "incidents", "arrests",
                         (F.col("arrests") / F.col("incidents")).alias("arrest_rate"))


def rolling_28_day_district(daily: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every (district, calendar day) with its incidents and trailing 28-day sum.

    The dense series is one ``sequence`` over the calendar bounds per
    district; the 28-day window then runs over daily rows, not incidents.
    """
    cal_lo = dim_date.select(F.min("date")).scalar()
    cal_hi = dim_date.select(F.max("date")).scalar()
    per_day = (daily.where(F.col("police_district").isNotNull() & F.col("date").isNotNull())
               .groupBy("police_district", "date")
               .agg(F.sum("total_incidents").alias("daily_incidents")))
    districts = daily.where(F.col("police_district").isNotNull()).select("police_district").distinct()
    dense = districts.select("police_district",
                             F.explode(F.sequence(cal_lo, cal_hi)).alias("date"))
    filled = (dense.join(per_day, ["police_district", "date"], "left")
              .withColumn("daily_incidents", F.coalesce("daily_incidents", F.lit(0)).cast("bigint")))
    trailing = (Window.partitionBy("police_district").orderBy("date").rowsBetween(-27, 0))
    return filled.select("police_district", "date", "daily_incidents",
                         F.sum("daily_incidents").over(trailing).cast("bigint").alias("rolling_28"))


def top_areas_per_year(yearly: DataFrame, k: int = 5) -> DataFrame:
    rows = yearly.where(F.col("year").isNotNull() & F.col("police_district").isNotNull())
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("total_incidents")))
    return (rows.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("year", *AREA, "total_incidents", "arrest_rate", "rank"))


def severity_mix_by_district(daily: DataFrame) -> DataFrame:
    level = F.col("severity_level")
    return (daily.groupBy("police_district")
            .agg(_sum_if(level == "CRITICAL", "total_incidents").alias("critical"),
                 _sum_if(level == "HIGH", "total_incidents").alias("high"),
                 _sum_if(level == "MEDIUM", "total_incidents").alias("medium"),
                 _sum_if(level == "LOW", "total_incidents").alias("low"),
                 _sum_if(level.isNull(), "total_incidents").alias("unclassified"),
                 F.sum("total_incidents").cast("bigint").alias("total")))


def incident_grid_density(stage: DataFrame) -> DataFrame:
    """Incidents and arrests per 0.01-degree cell, outliers included."""
    rows = stage.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (rows.groupBy(F.floor(F.col("latitude") * 100).cast("bigint").alias("cell_lat"),
                         F.floor(F.col("longitude") * 100).cast("bigint").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 _count_if(F.col("was_arrested")).alias("arrests")))


# -- lags and quantiles ---------------------------------------------------------------

def lag_hours(stage: DataFrame) -> DataFrame:
    """Staging rows with both times, plus the update lag in hours (may be negative)."""
    micros = F.timestamp_diff("MICROSECOND", F.col("incident_timestamp"), F.col("updated_on"))
    return (stage.where(F.col("incident_timestamp").isNotNull() & F.col("updated_on").isNotNull())
            .withColumn("lag_hours", micros.cast("double") / F.lit(3_600_000_000.0)))


def exact_quantiles(df: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per group, for each name -> percent: the smallest value with at least that share of rows <= it.

    Rows are numbered over (group, value) with the range-partitioned
    numbering, so a group holding a third of all rows is still spread over
    many tasks; per-group offsets come from a table with one row per group.
    """
    g = F.col(group)
    numbered = with_row_number(df.select(group, value),
                               [g.asc_nulls_last(), F.col(value).asc()], "__place")
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(g.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "__n",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    targets = offsets.select(F.col(group).alias("__g"), "__off", *[
        F.ceil(F.col("__n") * F.lit(p) / F.lit(100)).cast("bigint").alias(f"__t_{name}")
        for name, p in percents.items()])
    joined = numbered.join(targets, F.col(group).eqNullSafe(F.col("__g")))
    rank = F.col("__place") - F.col("__off")
    return joined.groupBy(group).agg(*[
        F.min(F.when(rank == F.col(f"__t_{name}"), F.col(value))).alias(name) for name in percents])


def reporting_lag_profile(stage: DataFrame) -> DataFrame:
    """Per incident year: rows, exact median and 90th percentile lag, late share."""
    lags = lag_hours(stage).select(F.year("incident_timestamp").alias("year"), "lag_hours")
    stats = lags.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        (_count_if(F.col("lag_hours") > 720) / F.count(F.lit(1))).alias("late_share"))
    q = exact_quantiles(lags, "year", "lag_hours",
                        {"median_lag_hours": 50, "p90_lag_hours": 90})
    return stats.join(q, "year").select("year", "rows", "median_lag_hours", "p90_lag_hours",
                                        "late_share")


# -- approximate summaries --------------------------------------------------------------

def approx_distinct_cases(stage: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per district and year: exact rows and a HyperLogLog estimate of distinct cases.

    The sketch counts small groups exactly; its relative error is some 0.8 % beyond.
    """
    return (stage.groupBy("police_district", F.year("incident_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("case_number", log2_buckets)).cast("double").alias("approx_cases")))


def approx_lag_quantiles(stage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per district: rows and approximate 50th, 90th and 99th percentile lag.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches across partitions; its rank error is at most rows / accuracy.
    """
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    return (lag_hours(stage).groupBy("police_district")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("__q"))
            .select("police_district", "rows", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def heavy_hitter_blocks(raw: DataFrame, share: float = 0.005) -> DataFrame:
    """Address blocks holding at least ``share`` of all rows with a block.

    Counting per block is a partial aggregation, so the shuffle carries one
    row per block and partition; the counts reported are exact, which is
    within any approximation bound.
    """
    rows = raw.where(F.col("block").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("block").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= total * F.lit(share))


# -- DuckDB oracles ------------------------------------------------------------------

def _oracle_sources():
    from precinct.operators.dimensions import CALENDAR_DIMENSION_SQL, LOCATION_DIMENSION_SQL
    from precinct.operators.marts import DAILY_MART_SQL, KEYED_FACT_SQL, YEARLY_MART_SQL
    from precinct.operators.staging import STAGED_INCIDENTS_SQL
    return (STAGED_INCIDENTS_SQL, KEYED_FACT_SQL, DAILY_MART_SQL, YEARLY_MART_SQL,
            CALENDAR_DIMENSION_SQL, LOCATION_DIMENSION_SQL)


_STAGE, _FACT, _DAILY, _YEARLY, _DATES, _LOCS = _oracle_sources()

STAGE_RECONCILIATION_SQL = f"""
WITH r AS (SELECT count(*) AS n FROM landed_incidents
           WHERE regexp_full_match(file_path, '.*chicago_crime_.*\\.csv')),
s AS (SELECT count(*) AS n FROM ({_STAGE})),
f AS (SELECT count(*) AS n FROM ({_FACT})),
d AS (SELECT CAST(coalesce(sum(total_incidents), 0) AS BIGINT) AS n FROM ({_DAILY})),
y AS (SELECT CAST(coalesce(sum(total_incidents), 0) AS BIGINT) AS n,
             CAST(coalesce(sum(total_event_rows), 0) AS BIGINT) AS e FROM ({_YEARLY}))
SELECT r.n AS raw_rows, s.n AS stage_rows, f.n AS fact_rows, d.n AS daily_mart_incidents,
       y.n AS yearly_mart_incidents, y.e AS yearly_mart_event_rows,
       r.n = s.n AND s.n = f.n AND f.n = d.n AND d.n = y.n AND y.n = y.e AS balanced
FROM r, s, f, d, y
"""

CALENDAR_GAPS_SQL = f"""
WITH dd AS ({_DATES}), dl AS ({_LOCS}), f AS ({_FACT}),
seen AS (SELECT DISTINCT dl.police_district, dd.date FROM f
         JOIN dl ON f.location_key = dl.location_key JOIN dd ON f.date_key = dd.date_key)
SELECT d.police_district, c.date
FROM (SELECT DISTINCT police_district FROM dl) d, dd c
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.police_district = d.police_district
                  AND s.date = c.date)
"""

AREA_YOY_SQL = f"""
WITH y AS (SELECT * FROM ({_YEARLY}) WHERE year IS NOT NULL)
SELECT a.police_district, a.community_area, a.ward, a.year, a.total_incidents, a.arrest_rate,
       b.total_incidents AS previous_total, b.arrest_rate AS previous_arrest_rate,
       a.arrest_rate - b.arrest_rate AS arrest_rate_change
FROM y a LEFT JOIN y b
  ON a.police_district IS NOT DISTINCT FROM b.police_district
 AND a.community_area IS NOT DISTINCT FROM b.community_area
 AND a.ward IS NOT DISTINCT FROM b.ward AND b.year = a.year - 1
"""

MONTH_OVER_MONTH_SQL = f"""
WITH t AS (SELECT police_district, year, month, CAST(sum(total_incidents) AS BIGINT) AS total_incidents
           FROM ({_DAILY}) WHERE year IS NOT NULL AND month IS NOT NULL AND police_district IS NOT NULL
           GROUP BY ALL)
SELECT a.police_district, a.year, a.month, a.total_incidents, b.total_incidents AS previous_total,
       a.total_incidents - b.total_incidents AS change
FROM t a LEFT JOIN t b ON a.police_district = b.police_district
 AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

CATEGORY_YOY_SQL = f"""
WITH t AS (SELECT crime_category, year, CAST(sum(total_incidents) AS BIGINT) AS total_incidents
           FROM ({_DAILY}) WHERE year IS NOT NULL GROUP BY ALL)
SELECT a.crime_category, a.year, a.total_incidents, b.total_incidents AS previous_total,
       CASE WHEN b.total_incidents IS NULL OR b.total_incidents = 0 THEN NULL
            ELSE (a.total_incidents - b.total_incidents) / b.total_incidents END AS change_ratio
FROM t a LEFT JOIN t b ON a.crime_category IS NOT DISTINCT FROM b.crime_category
 AND b.year = a.year - 1
"""

DOMESTIC_SHARE_SQL = f"""
SELECT location_description, CAST(sum(incident_count) AS BIGINT) AS incidents,
       CAST(sum(CASE WHEN is_domestic THEN incident_count ELSE 0 END) AS BIGINT) AS domestic,
       CASE WHEN sum(incident_count) > 0 THEN
         sum(CASE WHEN is_domestic THEN incident_count ELSE 0 END) / sum(incident_count)
       ELSE 0.0 END AS domestic_share
FROM ({_FACT}) GROUP BY location_description
"""

BEAT_RANKING_SQL = f"""
SELECT * FROM (
  SELECT police_district, beat, count(*) AS incidents,
         CAST(rank() OVER (PARTITION BY police_district ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM ({_STAGE}) WHERE police_district IS NOT NULL AND beat IS NOT NULL
  GROUP BY police_district, beat)
WHERE rank <= 3
"""


def daily_trend_sql(by: str) -> str:
    return f"""
SELECT date, CAST({by} AS VARCHAR) AS by_value, CAST(sum(total_incidents) AS BIGINT) AS total_incidents
FROM ({_DAILY}) GROUP BY ALL
"""


def district_ranking_sql(k: int) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(total_incidents) DESC, police_district ASC NULLS LAST)
              AS INTEGER) AS rank,
         police_district, CAST(sum(total_incidents) AS BIGINT) AS total_incidents,
         CAST(sum(arrests) AS BIGINT) AS arrests,
         CASE WHEN sum(total_incidents) > 0 THEN sum(arrests) / sum(total_incidents) ELSE 0.0 END
           AS arrest_rate
  FROM ({_YEARLY}) GROUP BY police_district)
WHERE rank <= {k}
"""


def incident_map_points_sql(year: int, category: str) -> str:
    return f"""
SELECT id, incident_date, latitude, longitude, was_arrested, location_key FROM ({_FACT})
WHERE incident_year = {year} AND crime_category = '{category}'
  AND latitude IS NOT NULL AND longitude IS NOT NULL
"""


ARREST_RATE_BY_CATEGORY_YEAR_SQL = f"""
SELECT dd.year, f.crime_category, CAST(sum(f.incident_count) AS BIGINT) AS incidents,
       CAST(sum(CASE WHEN f.was_arrested THEN f.incident_count ELSE 0 END) AS BIGINT) AS arrests,
       CASE WHEN sum(f.incident_count) > 0 THEN
         sum(CASE WHEN f.was_arrested THEN f.incident_count ELSE 0 END) / sum(f.incident_count)
       ELSE 0.0 END AS arrest_rate
FROM ({_FACT}) f LEFT JOIN ({_DATES}) dd ON f.date_key = dd.date_key
GROUP BY dd.year, f.crime_category
"""

VIOLENT_SHARE_SQL = f"""
SELECT year, month, CAST(sum(total_incidents) AS BIGINT) AS total_incidents,
       CAST(sum(violent_incidents) AS BIGINT) AS violent_incidents,
       CASE WHEN sum(total_incidents) > 0 THEN sum(violent_incidents) / sum(total_incidents)
       ELSE 0.0 END AS violent_share
FROM ({_DAILY}) GROUP BY year, month
"""

WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek(incident_timestamp) + 1 AS INTEGER) AS day_of_week_us,
       CAST(hour(incident_timestamp) AS INTEGER) AS hour, count(*) AS incidents,
       count(*) FILTER (WHERE was_arrested) AS arrests,
       count(*) FILTER (WHERE was_arrested) / count(*) AS arrest_rate
FROM ({_STAGE}) WHERE incident_timestamp IS NOT NULL GROUP BY 1, 2
"""

ROLLING_28_SQL = f"""
WITH dd AS ({_DATES}), m AS (SELECT * FROM ({_DAILY})),
d AS (SELECT DISTINCT police_district FROM m WHERE police_district IS NOT NULL),
per_day AS (SELECT police_district, date, sum(total_incidents) AS n FROM m
            WHERE police_district IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
dense AS (SELECT d.police_district, dd.date, CAST(coalesce(p.n, 0) AS BIGINT) AS daily_incidents
          FROM d CROSS JOIN dd LEFT JOIN per_day p
          ON p.police_district = d.police_district AND p.date = dd.date)
SELECT police_district, date, daily_incidents,
       CAST(sum(daily_incidents) OVER (PARTITION BY police_district ORDER BY date
            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_28
FROM dense
"""

TOP_AREAS_SQL = f"""
SELECT * FROM (
  SELECT year, police_district, community_area, ward, total_incidents, arrest_rate,
         CAST(rank() OVER (PARTITION BY year ORDER BY total_incidents DESC) AS INTEGER) AS rank
  FROM ({_YEARLY}) WHERE year IS NOT NULL AND police_district IS NOT NULL)
WHERE rank <= 5
"""

SEVERITY_MIX_SQL = f"""
SELECT police_district,
       CAST(coalesce(sum(total_incidents) FILTER (WHERE severity_level = 'CRITICAL'), 0) AS BIGINT) AS critical,
       CAST(coalesce(sum(total_incidents) FILTER (WHERE severity_level = 'HIGH'), 0) AS BIGINT) AS high,
       CAST(coalesce(sum(total_incidents) FILTER (WHERE severity_level = 'MEDIUM'), 0) AS BIGINT) AS medium,
       CAST(coalesce(sum(total_incidents) FILTER (WHERE severity_level = 'LOW'), 0) AS BIGINT) AS low,
       CAST(coalesce(sum(total_incidents) FILTER (WHERE severity_level IS NULL), 0) AS BIGINT) AS unclassified,
       CAST(sum(total_incidents) AS BIGINT) AS total
FROM ({_DAILY}) GROUP BY police_district
"""

GRID_DENSITY_SQL = f"""
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       count(*) AS incidents, count(*) FILTER (WHERE was_arrested) AS arrests
FROM ({_STAGE}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

REPORTING_LAG_SQL = f"""
WITH l AS (
  SELECT CAST(year(incident_timestamp) AS INTEGER) AS year,
         (epoch_us(updated_on) - epoch_us(incident_timestamp)) / 3600000000.0 AS lag_hours
  FROM ({_STAGE}) WHERE incident_timestamp IS NOT NULL AND updated_on IS NOT NULL),
r AS (SELECT year, lag_hours, row_number() OVER (PARTITION BY year ORDER BY lag_hours) AS pos,
             count(*) OVER (PARTITION BY year) AS n FROM l)
SELECT year, any_value(n) AS rows,
       min(lag_hours) FILTER (WHERE pos = greatest(ceil(n * 0.5), 1)) AS median_lag_hours,
       min(lag_hours) FILTER (WHERE pos = greatest(ceil(n * 0.9), 1)) AS p90_lag_hours,
       count(*) FILTER (WHERE lag_hours > 720) / count(*) AS late_share
FROM r GROUP BY year
"""
