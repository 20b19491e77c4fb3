"""What changes in incidents over time: later versions of a report, and merges of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators.profiles import pick_current
from precinct.operators.staging import STAGED_INCIDENTS_SQL, stage_columns
from precinct.sources.landing import LANDING_FILE_VERSIONS_SQL

REVISED_COLUMNS = [
    "case_number", "crime_category", "crime_description", "location_description", "was_arrested",
    "is_domestic", "police_district", "ward", "community_area", "beat", "iucr", "fbi_code",
    "x_coordinate", "y_coordinate",
]


def incident_revisions(raw: DataFrame) -> DataFrame:
    """One row per incident, later version and column whose value differs from the version before.

    Versions are told apart by ``updated_on``, so the same version delivered again adds nothing.
    """
    staged = raw.select(*stage_columns(), "file_path", "file_modified_at").where("updated_on IS NOT NULL")
    versions = pick_current(staged, ["id", "updated_on"])
    texts = F.struct(*[F.col(c).cast("string").alias(c) for c in REVISED_COLUMNS])
    order = Window.partitionBy("id").orderBy("updated_on")
    pairs = (versions.select("id", "updated_on", "source_file", texts.alias("new"))
             .withColumn("old", F.lag("new").over(order)).where("old IS NOT NULL"))
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                                 F.col(f"new.{c}").alias("new_value")) for c in REVISED_COLUMNS])
    return (pairs.select("id", F.col("updated_on").alias("revised_at"), "source_file", F.inline(changes))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("id", "revised_at", "column_name", "old_value", "new_value", "source_file"))


def _both_states(before: DataFrame, after: DataFrame, join: str) -> DataFrame:
    """Current incidents as ``old`` and ``new`` with the names of the columns that differ."""
    columns = sorted([*schemas.STAGE_COLUMNS, "source_file"])
    old = before.select("id", F.struct(*columns).alias("old"))
    new = after.select("id", F.struct(*columns).alias("new"))
    return old.join(new, "id", join).withColumn("changed", F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])))


def withdrawal_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Incidents that vanish with withdrawn files, or fall back to what another file says."""
    left = F.col("new").isNotNull()
    return (_both_states(before, after, "left").where("new IS NULL OR size(changed) > 0")
            .select("id", F.when(left, F.lit("reverted")).otherwise(F.lit("removed")).alias("action"),
                    F.when(left, F.col("changed")).alias("changed_columns"),
                    F.col("old.source_file").alias("withdrawn_file"),
                    F.col("old.updated_on").alias("withdrawn_updated_on"),
                    F.col("new.source_file").alias("source_file"), F.col("new.updated_on").alias("updated_on")))


def merge_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Incidents that a merge inserted or updated, with the columns that changed."""
    known = F.col("old").isNotNull()
    return (_both_states(before, after, "right").where("old IS NULL OR size(changed) > 0")
            .select("id", F.when(known, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
                    F.when(known, F.col("changed")).alias("changed_columns"),
                    F.col("old.updated_on").alias("previous_updated_on"),
                    F.col("new.updated_on").alias("updated_on")))


_STAGED_FILES_SQL = STAGED_INCIDENTS_SQL.replace(
    "SELECT id, case_number,", "SELECT file_path, file_modified_at, id, case_number,", 1)
_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in schemas.STAGE_COLUMNS)

REVISIONS_SQL = f"""
WITH v AS (
  SELECT * FROM ({_STAGED_FILES_SQL}) WHERE id IS NOT NULL AND updated_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, updated_on
                             ORDER BY file_modified_at DESC, file_path DESC, {_TIES}) = 1),
p AS (SELECT *, lag(v) OVER (PARTITION BY id ORDER BY updated_on) AS old FROM v)
{" UNION ALL ".join(
    f"SELECT id, updated_on AS revised_at, '{c}' AS column_name, CAST(old.{c} AS VARCHAR) AS old_value, "
    f"CAST({c} AS VARCHAR) AS new_value, file_path AS source_file "
    f"FROM p WHERE old IS NOT NULL AND old.{c} IS DISTINCT FROM {c}" for c in REVISED_COLUMNS)}
"""


def _current_sql(condition: str) -> str:
    return f"""SELECT {", ".join(schemas.STAGE_COLUMNS)}, file_path AS source_file
  FROM s WHERE id IS NOT NULL AND {condition}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST, file_modified_at DESC,
                             file_path DESC, {_TIES}) = 1"""


_CHANGED_SQL = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END"
                         for c in sorted([*schemas.STAGE_COLUMNS, "source_file"]))

#: The files that landed last.
LAST_LANDED_SQL = f"""
SELECT file_path FROM ({LANDING_FILE_VERSIONS_SQL}) QUALIFY file_modified_at = max(file_modified_at) OVER ()"""


def withdrawal_changes_sql(withdrawn_sql: str = LAST_LANDED_SQL) -> str:
    """The same from two full current-state tables: with the withdrawn files, and without them."""
    return f"""
WITH s AS MATERIALIZED ({_STAGED_FILES_SQL}), withdrawn AS ({withdrawn_sql}),
b AS ({_current_sql("true")}),
a AS ({_current_sql("file_path NOT IN (SELECT file_path FROM withdrawn)")}),
m AS (SELECT b.id, a.id IS NULL AS gone, list_filter([{_CHANGED_SQL}], lambda x: x IS NOT NULL) AS changed,
             b.source_file AS withdrawn_file, b.updated_on AS withdrawn_updated_on, a.source_file, a.updated_on
      FROM b LEFT JOIN a ON a.id = b.id)
SELECT id, CASE WHEN gone THEN 'removed' ELSE 'reverted' END AS action, CASE WHEN NOT gone THEN changed END AS changed_columns,
       withdrawn_file, withdrawn_updated_on, source_file, updated_on
FROM m WHERE gone OR len(changed) > 0
"""


def merge_changes_sql(pending_sql: str) -> str:
    """The same from two full current-state tables: without the pending file versions, and with them."""
    return f"""
WITH s AS MATERIALIZED ({_STAGED_FILES_SQL}), pending AS ({pending_sql}),
b AS ({_current_sql("(file_path, file_modified_at) NOT IN (SELECT (file_path, file_modified_at) FROM pending)")}),
a AS ({_current_sql("true")}),
m AS (SELECT a.id, b.id IS NULL AS fresh, list_filter([{_CHANGED_SQL}], lambda x: x IS NOT NULL) AS changed,
             b.updated_on AS previous_updated_on, a.updated_on FROM a LEFT JOIN b ON a.id = b.id)
SELECT id, CASE WHEN fresh THEN 'insert' ELSE 'update' END AS action,
       CASE WHEN NOT fresh THEN changed END AS changed_columns, previous_updated_on, updated_on
FROM m WHERE fresh OR len(changed) > 0
"""
