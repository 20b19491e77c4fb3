"""Profiles of the raw and staged incident rows: drift, gaps, repeats, conflicts.

Each profile aggregates first (map-side partial aggregation) and only then
reshapes or ranks the small aggregated table, so no profile moves incident
rows through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators.staging import STAGED_INCIDENTS_SQL, stage_columns
from precinct.sources.landing import VERSION_KEY

DATA_COLUMNS = schemas.RAW_DATA_COLUMNS

# Unicode white space (the White_Space property), trimmed around categories.
UNICODE_SPACE_CLASS = (r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
UNICODE_SPACES = ("\t\n\v\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
                  + "\u2028\u2029\u202f\u205f\u3000")


def header_drift(landed: DataFrame) -> DataFrame:
    """Per file version: the sorted names of data columns holding any value."""
    filled = F.array_sort(F.array_compact(F.array(*[
        F.when(F.max(F.col(c).isNotNull().cast("int")) == 1, F.lit(c)) for c in DATA_COLUMNS])))
    return (landed.groupBy(*VERSION_KEY)
            .agg(filled.alias("filled_columns"), F.count(F.lit(1)).alias("rows"))
            .select(*VERSION_KEY, "filled_columns",
                    F.size("filled_columns").cast("int").alias("column_count"), "rows"))


def null_profile_monthly(raw: DataFrame) -> DataFrame:
    """Per incident month and data column: rows, NULL rows and NULL share."""
    month = F.when(F.col("date").rlike("^[0-9]{4}-[0-9]{2}"), F.substring("date", 1, 7))
    counts = raw.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in DATA_COLUMNS])
    long = counts.select("month", "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
        for c in DATA_COLUMNS])).alias("p"))
    return long.select("month", "p.column_name", "rows", "p.null_rows",
                       (F.col("p.null_rows") / F.col("rows")).alias("null_share"))


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids held by two or more RAW rows, with their file and version counts.

    Files and versions are told apart only for ids that repeat, as that takes several rows of memory for each row.
    """
    repeated = raw.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("id IS NOT NULL AND rows >= 2")
    return (raw.select("id", "file_path", "updated_on").join(repeated, "id")
            .groupBy("id")
            .agg(F.first("rows").alias("rows"),
                 F.countDistinct("file_path").alias("files"),
                 F.countDistinct("updated_on").alias("versions")))


def category_case_variants(raw: DataFrame) -> DataFrame:
    """Spellings of categories that only differ by case or surrounding white space."""
    trimmed = F.regexp_replace(
        F.col("primary_type"), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")
    spellings = (raw.where(F.col("primary_type").isNotNull())
                 .groupBy(F.upper(trimmed).alias("normalized_category"),
                          F.col("primary_type").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    per_norm = Window.partitionBy("normalized_category")
    return (spellings.withColumn("__n", F.count(F.lit(1)).over(per_norm))
            .where(F.col("__n") >= 2).drop("__n"))


def iucr_fbi_conflicts(stage: DataFrame) -> DataFrame:
    """Offence codes mapped to several FBI codes, with rows and share per mapping."""
    pairs = (stage.where(F.col("iucr").isNotNull() & F.col("fbi_code").isNotNull())
             .groupBy("iucr", "fbi_code").agg(F.count(F.lit(1)).alias("rows")))
    per_code = Window.partitionBy("iucr")
    return (pairs.withColumn("__codes", F.count(F.lit(1)).over(per_code))
            .withColumn("__total", F.sum("rows").over(per_code))
            .where(F.col("__codes") >= 2)
            .select("iucr", "fbi_code", "rows",
                    (F.col("rows") / F.col("__total")).alias("share")))


def pick_current(staged: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One winning row per id (or ``key``) from staged rows carrying ``file_path`` and ``file_modified_at``.

    Winner: greatest updated_on (NULL lowest), then file_modified_at, then
    file_path; rows still tied come from one file, and the first in
    ascending order of the output columns (NULLs last) wins. Spark keeps the
    best row of each id in every input partition before it shuffles, so each
    row moves once at most and an id repeated in a third of all rows ships one
    row per partition.
    """
    best_first = Window.partitionBy(*(key or ["id"])).orderBy(
        F.desc("updated_on"), F.desc("file_modified_at"), F.desc("file_path"),
        *[F.asc_nulls_last(c) for c in schemas.STAGE_COLUMNS])
    return (staged.where(F.col("id").isNotNull()).withColumn("__place", F.row_number().over(best_first))
            .where("__place = 1")
            .select(*schemas.STAGE_COLUMNS, F.col("file_path").alias("source_file"),
                    F.col("file_modified_at").alias("source_modified_at")))


def current_versions(raw: DataFrame) -> DataFrame:
    """One current row per incident id with its source file and that file's version."""
    return pick_current(raw.select(*stage_columns(), "file_path", "file_modified_at"))


def current_state(raw: DataFrame) -> DataFrame:
    """One current row per incident id across all loaded files, with its source file."""
    return current_versions(raw).drop("source_modified_at")


def as_versions(current: DataFrame) -> DataFrame:
    """Current rows as staged rows of their files, which ``pick_current`` compares with others.

    Its rule is a deterministic total order, so merging files one by one in any order gives
    the same rows as one pass.
    """
    return current.select(*schemas.STAGE_COLUMNS, F.col("source_file").alias("file_path"),
                          F.col("source_modified_at").alias("file_modified_at"))


# -- DuckDB oracles ----------------------------------------------------------

_PICKED = r"regexp_full_match(file_path, '.*chicago_crime_.*\.csv')"

HEADER_DRIFT_SQL = f"""
SELECT file_path, file_modified_at,
       list_sort(list_filter([{", ".join(
           f"CASE WHEN count({c}) > 0 THEN '{c}' END" for c in DATA_COLUMNS)}], lambda x: x IS NOT NULL))
         AS filled_columns,
       CAST(len(list_filter([{", ".join(
           f"CASE WHEN count({c}) > 0 THEN '{c}' END" for c in DATA_COLUMNS)}], lambda x: x IS NOT NULL))
         AS INTEGER) AS column_count,
       count(*) AS rows
FROM landed_incidents GROUP BY file_path, file_modified_at
"""

NULL_PROFILE_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}') THEN substr(date, 1, 7) END AS month
  FROM landed_incidents WHERE {_PICKED})
{" UNION ALL ".join(
    f"SELECT month, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM r GROUP BY month"
    for c in DATA_COLUMNS)}
"""

DUPLICATE_IDS_SQL = f"""
SELECT id, count(*) AS rows, count(DISTINCT file_path) AS files,
       count(DISTINCT updated_on) AS versions
FROM landed_incidents WHERE {_PICKED} AND id IS NOT NULL
GROUP BY id HAVING count(*) >= 2
"""

CATEGORY_VARIANTS_SQL = f"""
WITH s AS (
  SELECT upper(regexp_replace(primary_type,
           '^[\\t\\n\\x0B\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+|[\\t\\n\\x0B\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+$',
           '', 'g')) AS normalized_category,
         primary_type AS spelling, count(*) AS rows
  FROM landed_incidents WHERE {_PICKED} AND primary_type IS NOT NULL
  GROUP BY 1, 2)
SELECT * FROM s
WHERE normalized_category IN (SELECT normalized_category FROM s GROUP BY 1 HAVING count(*) >= 2)
"""

IUCR_FBI_CONFLICTS_SQL = f"""
WITH s AS ({STAGED_INCIDENTS_SQL}),
p AS (SELECT iucr, fbi_code, count(*) AS rows FROM s
      WHERE iucr IS NOT NULL AND fbi_code IS NOT NULL GROUP BY 1, 2)
SELECT iucr, fbi_code, rows, rows / sum(rows) OVER (PARTITION BY iucr) AS share
FROM p QUALIFY count(*) OVER (PARTITION BY iucr) >= 2
"""

CURRENT_STATE_SQL = f"""
WITH s AS ({STAGED_INCIDENTS_SQL.replace("SELECT id, case_number,",
                                          "SELECT file_path, file_modified_at, id, case_number,", 1)})
SELECT {", ".join(schemas.STAGE_COLUMNS)}, file_path AS source_file
FROM s WHERE id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY updated_on DESC NULLS LAST, file_modified_at DESC, file_path DESC,
           {", ".join(f"{c} ASC NULLS LAST" for c in schemas.STAGE_COLUMNS)}) = 1
"""
