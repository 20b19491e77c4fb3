"""The load ledger: which landing file versions the raw table already holds.

A version is loaded when the ledger has a ``LOADED`` row for its path and
modification time; failed attempts never count and repeated ledger rows
change nothing. All joins here are on file paths, one row per landing file,
so they stay small next to the incident rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.sources.landing import LANDING_FILE_VERSIONS_SQL, VERSION_KEY


def loaded_versions(ledger: DataFrame) -> DataFrame:
    return (ledger.where(F.col("status") == F.lit("LOADED"))
            .select(*VERSION_KEY).distinct())


def pending_versions(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Picked file versions without a LOADED ledger row.

    ``replaces_version`` is true when another version of the same path is
    loaded: the month was extracted again and its earlier rows must go.
    """
    loaded = loaded_versions(ledger)
    loaded_paths = loaded.select("file_path").distinct().withColumn("__loaded", F.lit(True))
    return (versions.join(loaded, VERSION_KEY, "left_anti")
            .join(loaded_paths, "file_path", "left")
            .select("file_path", "file_modified_at", "row_count",
                    F.coalesce(F.col("__loaded"), F.lit(False)).alias("replaces_version")))


def reconcile(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per path: newest landed version against the latest LOADED ledger row."""
    landed = (versions.groupBy("file_path")
              .agg(F.max("file_modified_at").alias("landed_modified_at"),
                   F.max_by("row_count", "file_modified_at").alias("landed_rows")))
    latest = F.max_by(F.struct("file_modified_at", "row_count"), F.struct("loaded_at", "row_count"))
    loaded = (ledger.where(F.col("status") == F.lit("LOADED"))
              .groupBy("file_path").agg(latest.alias("l"))
              .select("file_path", F.col("l.file_modified_at").alias("ledger_modified_at"),
                      F.col("l.row_count").alias("ledger_rows")))
    both = landed.join(loaded, "file_path", "full")
    state = (F.when(F.col("landed_modified_at").isNull(), F.lit("missing_file"))
             .when(F.col("ledger_modified_at").isNull(), F.lit("not_loaded"))
             .when(F.col("ledger_modified_at") != F.col("landed_modified_at"), F.lit("stale"))
             .when(F.col("ledger_rows") != F.col("landed_rows"), F.lit("count_mismatch"))
             .otherwise(F.lit("ok")))
    return both.select("file_path", "landed_modified_at", "landed_rows", "ledger_modified_at",
                       "ledger_rows", state.alias("state"))


def duplicate_loads(ledger: DataFrame) -> DataFrame:
    """File versions the ledger shows as LOADED more than once."""
    return (ledger.where(F.col("status") == F.lit("LOADED"))
            .groupBy(*VERSION_KEY)
            .agg(F.count(F.lit(1)).alias("loads"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.sum("row_count").alias("rows_loaded"))
            .where(F.col("loads") >= 2))


# DuckDB oracle: picked versions not loaded yet.
PENDING_VERSIONS_SQL = f"""
WITH v AS ({LANDING_FILE_VERSIONS_SQL}),
l AS (SELECT DISTINCT file_path, file_modified_at FROM load_ledger WHERE status = 'LOADED')
SELECT v.file_path, v.file_modified_at, v.row_count,
       EXISTS (SELECT 1 FROM l WHERE l.file_path = v.file_path) AS replaces_version
FROM v
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.file_path = v.file_path
                  AND l.file_modified_at = v.file_modified_at)
"""

# DuckDB oracle: landed files against the ledger.
LEDGER_RECONCILIATION_SQL = f"""
WITH v AS ({LANDING_FILE_VERSIONS_SQL}),
landed AS (
  SELECT file_path, file_modified_at AS landed_modified_at, row_count AS landed_rows
  FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_modified_at DESC) AS n
        FROM v) WHERE n = 1),
loaded AS (
  SELECT file_path, file_modified_at AS ledger_modified_at, row_count AS ledger_rows
  FROM (SELECT *, row_number() OVER (PARTITION BY file_path
                                     ORDER BY loaded_at DESC, row_count DESC) AS n
        FROM load_ledger WHERE status = 'LOADED') WHERE n = 1)
SELECT coalesce(a.file_path, b.file_path) AS file_path, a.landed_modified_at, a.landed_rows,
       b.ledger_modified_at, b.ledger_rows,
       CASE WHEN a.landed_modified_at IS NULL THEN 'missing_file'
            WHEN b.ledger_modified_at IS NULL THEN 'not_loaded'
            WHEN b.ledger_modified_at <> a.landed_modified_at THEN 'stale'
            WHEN b.ledger_rows <> a.landed_rows THEN 'count_mismatch'
            ELSE 'ok' END AS state
FROM landed a FULL OUTER JOIN loaded b ON a.file_path = b.file_path
"""

# DuckDB oracle: versions loaded more than once.
DUPLICATE_LOADS_SQL = """
SELECT file_path, file_modified_at, count(*) AS loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, sum(row_count) AS rows_loaded
FROM load_ledger WHERE status = 'LOADED'
GROUP BY file_path, file_modified_at HAVING count(*) >= 2
"""
