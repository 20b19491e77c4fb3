"""Declared data checks over the built models.

Each check returns the violating rows (empty means pass); ``quality_report``
evaluates all thirty declared checks into one table of failure counts.
Relationship checks pre-aggregate the child keys before the anti-join, so the
shuffle carries one row per distinct key instead of one per fact row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.functions.classify import SEVERITY_LEVELS
from precinct.operators.dimensions import (CALENDAR_DIMENSION_SQL, CRIME_TYPE_DIMENSION_SQL,
                                           LOCATION_DIMENSION_SQL)
from precinct.operators.marts import DAILY_MART_SQL, KEYED_FACT_SQL, YEARLY_MART_SQL
from precinct.operators.staging import STAGED_INCIDENTS_SQL

NOT_NULL_STAGE_COLUMNS = ["id", "incident_timestamp", "crime_category"]

# The declared not-null checks, per model.
NOT_NULL_CHECKS = {
    "stg_incidents": ["id", "incident_timestamp", "crime_category"],
    "dim_crime_type": ["crime_type_key", "crime_category", "severity_level"],
    "dim_location": ["location_key", "police_district", "community_area", "ward"],
    "dim_date": ["date_key", "date", "is_weekend"],
    "fct_events": ["crime_event_key", "id", "date_key"],
    "mart_daily_by_area": ["date_key", "total_incidents"],
    "mart_area_yearly": ["year", "police_district"],
}

# The declared unique keys.
UNIQUE_CHECKS = [
    ("dim_crime_type", "crime_type_key"),
    ("dim_location", "location_key"),
    ("dim_date", "date_key"),
    ("fct_events", "crime_event_key"),
]

# The declared foreign keys: (child model, column, parent model, parent column).
RELATIONSHIP_CHECKS = [
    ("fct_events", "date_key", "dim_date", "date_key"),
    ("fct_events", "location_key", "dim_location", "location_key"),
    ("fct_events", "crime_type_key", "dim_crime_type", "crime_type_key"),
    ("mart_daily_by_area", "date_key", "dim_date", "date_key"),
    ("mart_daily_by_area", "crime_type_key", "dim_crime_type", "crime_type_key"),
]

# The declared accepted-values check.
ACCEPTED_VALUES_CHECK = ("dim_crime_type", "severity_level", SEVERITY_LEVELS)


@dataclass
class BuiltModels:
    """The seven built models a check may read."""
    stg_incidents: DataFrame
    dim_crime_type: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    fct_events: DataFrame
    mart_daily_by_area: DataFrame
    mart_area_yearly: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def check_not_null(stage: DataFrame, columns: list[str] = NOT_NULL_STAGE_COLUMNS) -> DataFrame:
    """One row per (checked column, staging row) where the column is NULL."""
    failed = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (stage.select(F.explode(failed).alias("failed_column"), "id", "incident_timestamp",
                         "crime_category", "case_number", "updated_on"))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique(models: BuiltModels) -> DataFrame:
    parts = [repeated_values(models.get(m), c)
             .select(F.lit(m).alias("model_name"), F.lit(c).alias("column_name"), "value",
                     "occurrences")
             for m, c in UNIQUE_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child key values with no parent row, with their child row counts."""
    counted = (child.where(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("__key"))
               .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_column).alias("__key")).distinct()
    return (counted.join(parents, "__key", "left_anti")
            .select(F.col("__key").cast("string").alias("value"), "child_rows"))


def check_relationships(models: BuiltModels) -> DataFrame:
    parts = [orphan_keys(models.get(cm), cc, models.get(pm), pc)
             .select(F.lit(cm).alias("model_name"), F.lit(cc).alias("column_name"), "value",
                     "child_rows")
             for cm, cc, pm, pc in RELATIONSHIP_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_values(dim_crime_type: DataFrame, column: str = "severity_level",
                          accepted: list[str] = SEVERITY_LEVELS) -> DataFrame:
    return (dim_crime_type.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def counted_on_write(model: str) -> dict[tuple[str, str], Column]:
    """Failures of a model's not-null and accepted-value checks, as sums over its rows by (column, check)."""
    checks = {(c, "not_null"): F.count(F.when(F.col(c).isNull(), F.lit(1))) for c in NOT_NULL_CHECKS[model]}
    checked, column, accepted = ACCEPTED_VALUES_CHECK
    if model == checked:
        others = F.collect_set(F.when(~F.col(column).isin(accepted), F.col(column)))
        checks[column, "accepted_values"] = F.size(others).cast("bigint")
    return checks


def quality_report(models: BuiltModels, counted: dict[tuple[str, str, str], int] | None = None) -> DataFrame:
    """One row per declared check: model, column, check, failures and passed.

    ``counted`` holds failures by (model, column, check) that are known already. The other
    not-null checks of one model share a single aggregation pass.
    """
    counted = counted or {}
    parts: list[DataFrame] = []
    if counted:
        parts.append(models.stg_incidents.sparkSession.createDataFrame(
            [(*check, failures) for check, failures in counted.items()],
            "model_name string, column_name string, check_name string, failures bigint"))
    for model, columns in NOT_NULL_CHECKS.items():
        if (model, columns[0], "not_null") in counted:
            continue
        counts = models.get(model).agg(*[
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
            for c in columns])).alias("s"))
        parts.append(stacked.select(F.lit(model).alias("model_name"), "s.column_name",
                                    F.lit("not_null").alias("check_name"), "s.failures"))
    for model, column in UNIQUE_CHECKS:
        parts.append(repeated_values(models.get(model), column)
                     .agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit(model).alias("model_name"), F.lit(column).alias("column_name"),
                             F.lit("unique").alias("check_name"), "failures"))
    model, column, accepted = ACCEPTED_VALUES_CHECK
    if (model, column, "accepted_values") not in counted:
        parts.append(check_accepted_values(models.get(model), column, accepted)
                     .agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit(model).alias("model_name"), F.lit(column).alias("column_name"),
                             F.lit("accepted_values").alias("check_name"), "failures"))
    for cm, cc, pm, pc in RELATIONSHIP_CHECKS:
        parts.append(orphan_keys(models.get(cm), cc, models.get(pm), pc)
                     .agg(F.coalesce(F.sum("child_rows"), F.lit(0)).cast("bigint").alias("failures"))
                     .select(F.lit(cm).alias("model_name"), F.lit(cc).alias("column_name"),
                             F.lit("relationships").alias("check_name"), "failures"))
    report = reduce(DataFrame.unionByName, parts)
    return report.select("model_name", "column_name", "check_name", "failures",
                         (F.col("failures") == 0).alias("passed"))


# -- DuckDB oracles ----------------------------------------------------------

# The fact with its row key; keys of tied rows may differ from Spark's, which
# the checks below do not depend on.
NUMBERED_FACT_SQL = f"""
SELECT row_number() OVER (ORDER BY incident_date NULLS LAST, id NULLS LAST,
                                   crime_category NULLS LAST) AS crime_event_key, *
FROM ({KEYED_FACT_SQL})
"""

MODEL_VIEWS_SQL = f"""
WITH stg_incidents AS ({STAGED_INCIDENTS_SQL}),
dim_crime_type AS ({CRIME_TYPE_DIMENSION_SQL}),
dim_location AS ({LOCATION_DIMENSION_SQL}),
dim_date AS ({CALENDAR_DIMENSION_SQL}),
fct_events AS ({NUMBERED_FACT_SQL}),
mart_daily_by_area AS ({DAILY_MART_SQL}),
mart_area_yearly AS ({YEARLY_MART_SQL})
"""

# DuckDB oracle: staging rows failing the not-null checks.
NOT_NULL_FAILURES_SQL = f"""
WITH s AS ({STAGED_INCIDENTS_SQL})
SELECT 'id' AS failed_column, id, incident_timestamp, crime_category, case_number, updated_on
FROM s WHERE id IS NULL
UNION ALL
SELECT 'incident_timestamp', id, incident_timestamp, crime_category, case_number, updated_on
FROM s WHERE incident_timestamp IS NULL
UNION ALL
SELECT 'crime_category', id, incident_timestamp, crime_category, case_number, updated_on
FROM s WHERE crime_category IS NULL
"""

# DuckDB oracle: repeated values of the declared unique keys.
UNIQUE_FAILURES_SQL = MODEL_VIEWS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_CHECKS)

# DuckDB oracle: child keys without a parent row.
RELATIONSHIP_FAILURES_SQL = MODEL_VIEWS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{cm}' AS model_name, '{cc}' AS column_name, CAST({cc} AS VARCHAR) AS value, "
    f"count(*) AS child_rows FROM {cm} WHERE {cc} IS NOT NULL "
    f"AND {cc} NOT IN (SELECT {pc} FROM {pm} WHERE {pc} IS NOT NULL) GROUP BY {cc}"
    for cm, cc, pm, pc in RELATIONSHIP_CHECKS)

# DuckDB oracle: severity levels outside the accepted list.
ACCEPTED_VALUES_FAILURES_SQL = f"""
WITH d AS ({CRIME_TYPE_DIMENSION_SQL})
SELECT severity_level AS value, count(*) AS occurrences FROM d
WHERE severity_level IS NOT NULL AND severity_level NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
GROUP BY severity_level
"""

# DuckDB oracle: the report of all thirty checks.
QUALITY_REPORT_SQL = MODEL_VIEWS_SQL + ", checks AS (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{m}' AS model_name, '{c}' AS column_name, 'not_null' AS check_name, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {m}"
     for m, cols in NOT_NULL_CHECKS.items() for c in cols]
    + [f"SELECT '{m}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {m} "
       f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
       for m, c in UNIQUE_CHECKS]
    + ["SELECT 'dim_crime_type', 'severity_level', 'accepted_values', (SELECT count(DISTINCT "
       "severity_level) FROM dim_crime_type WHERE severity_level NOT IN "
       "('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'))"]
    + [f"SELECT '{cm}', '{cc}', 'relationships', (SELECT count(*) FROM {cm} WHERE {cc} IS NOT NULL "
       f"AND {cc} NOT IN (SELECT {pc} FROM {pm} WHERE {pc} IS NOT NULL))"
       for cm, cc, pm, pc in RELATIONSHIP_CHECKS]) + """)
SELECT model_name, column_name, check_name, CAST(failures AS BIGINT) AS failures,
       failures = 0 AS passed
FROM checks
"""
