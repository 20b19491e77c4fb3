"""The cleaned incident table: one row per incident, spellings and formats unified, bad values emptied.

Staging fails on a value it cannot convert. Cleaning empties such values instead,
after trimming every text and accepting the second date format found in hand-made
exports. Each cleaned row names the columns that lost their value, so the losses are
counted from the cleaned rows without reading the raw ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.functions import casts
from precinct.operators.profiles import UNICODE_SPACES, pick_current
from precinct.operators.staging import stage_columns

#: Dates as exports by hand write them: month first, with a twelve-hour clock.
TWELVE_HOUR_TIME = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)\z"

# Each raw column that is cleaned, and the column it becomes.
CLEANED_COLUMNS = {
    "id": "id", "case_number": "case_number", "date": "incident_timestamp", "primary_type": "crime_category",
    "description": "crime_description", "location_description": "location_description", "arrest": "was_arrested",
    "domestic": "is_domestic", "district": "police_district", "ward": "ward", "community_area": "community_area",
    "latitude": "latitude", "longitude": "longitude", "updated_on": "updated_on", "beat": "beat", "iucr": "iucr",
    "fbi_code": "fbi_code", "x_coordinate": "x_coordinate", "y_coordinate": "y_coordinate",
}
POSITION_COLUMNS = ["x_coordinate", "y_coordinate", "latitude", "longitude"]


def _trimmed(column: str) -> Column:
    """The text without outer white space; NULL if nothing is left."""
    text = F.btrim(F.col(column), F.lit(UNICODE_SPACES))
    return F.when(text != "", text).alias(column)


def _iso_time(column: str) -> Column:
    """A twelve-hour date and time rewritten in ISO form; other texts stay as they are."""
    text = F.col(column)
    hour = F.substring(text, 12, 2).try_cast("int") % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    iso = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 4, 2),
                   F.lit(" "), F.lpad(hour.cast("string"), 2, "0"), F.substring(text, 14, 6))
    return F.when(text.rlike(TWELVE_HOUR_TIME), iso).otherwise(text)


def _holdable(column: str) -> Column:
    """The text where staging can convert it, else NULL."""
    bad = casts.is_violation(column)
    if column in casts.DOUBLE_COLUMNS:
        bad = bad | (F.abs(F.col(column).try_cast("double")) == float("inf"))
    return F.when(~bad, F.col(column))


def clean_rows(landed: DataFrame) -> DataFrame:
    """Every landed row with staging columns, its file version and ``emptied``, the raw columns that lost a value."""
    texts = landed.select("file_path", "file_modified_at", F.struct(*CLEANED_COLUMNS).alias("given"),
                          *[_trimmed(c) for c in [*CLEANED_COLUMNS, "year"]])
    texts = texts.withColumns({c: _iso_time(c) for c in casts.TIMESTAMP_COLUMNS})
    texts = texts.withColumns({c: _holdable(c) for c in casts.CHECKED_COLUMNS})
    rows = texts.select(*stage_columns(), "file_path", "file_modified_at", "given").withColumns({
        "crime_category": F.upper("crime_category"),
        "incident_year": F.year("incident_date").cast("bigint")})
    nowhere = F.coalesce((F.col("x_coordinate") == 0) & (F.col("y_coordinate") == 0), F.lit(False))
    rows = rows.withColumns({c: F.when(~nowhere, F.col(c)) for c in POSITION_COLUMNS})
    emptied = F.array_compact(F.array(*[
        F.when(F.col(f"given.{raw}").isNotNull() & F.col(clean).isNull(), F.lit(raw))
        for raw, clean in CLEANED_COLUMNS.items()]))
    return rows.withColumn("emptied", emptied).drop("given")


def rows_set_aside(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that can't stand for an incident, each with its reason."""
    reason = F.concat_ws(", ", F.when(F.col("id").isNull(), "no id"),
                         F.when(F.col("incident_timestamp").isNull(), "no incident time"))
    return cleaned.where("id IS NULL OR incident_timestamp IS NULL").withColumn("reason", reason)


def emptied_values(cleaned: DataFrame) -> DataFrame:
    """Per raw column: the values that cleaning turned into NULL."""
    return (cleaned.select(F.explode("emptied").alias("column_name"))
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("emptied_values")))


def clean_incidents(cleaned: DataFrame) -> DataFrame:
    """The current row of each incident among cleaned rows that have an id and a time."""
    return pick_current(cleaned.where("id IS NOT NULL AND incident_timestamp IS NOT NULL")).drop("source_modified_at")


# -- DuckDB oracle -------------------------------------------------------------

_SPACE = (r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _sql_text(column: str) -> str:
    return f"nullif(regexp_replace({column}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), '') AS {column}"


def _sql_time(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
            f"THEN CAST(try_strptime({column}, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) "
            f"WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?') "
            f"THEN TRY_CAST({column} AS TIMESTAMP) END")


def _sql_whole(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(TRY_CAST({column} AS DECIMAL(38,0)) AS BIGINT) END")


def _sql_double(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END")


def _sql_boolean(column: str) -> str:
    return f"CASE lower({column}) WHEN 'true' THEN true WHEN 'false' THEN false END"


_ROW_SQL = {
    "id": "id", "case_number": "case_number", "incident_timestamp": _sql_time("date"),
    "incident_date": f"CAST({_sql_time('date')} AS DATE)", "incident_year": f"year({_sql_time('date')})",
    "crime_category": "upper(primary_type)", "crime_description": "description",
    "location_description": "location_description", "was_arrested": _sql_boolean("arrest"),
    "is_domestic": _sql_boolean("domestic"), "police_district": _sql_whole("district"), "ward": _sql_whole("ward"),
    "community_area": _sql_whole("community_area"), "latitude": _sql_double("latitude"),
    "longitude": _sql_double("longitude"), "updated_on": _sql_time("updated_on"), "beat": _sql_whole("beat"),
    "iucr": "iucr", "fbi_code": "fbi_code", "x_coordinate": _sql_whole("x_coordinate"),
    "y_coordinate": _sql_whole("y_coordinate"),
}

CLEAN_INCIDENTS_SQL = f"""
WITH t AS (SELECT file_path, file_modified_at, {", ".join(_sql_text(c) for c in CLEANED_COLUMNS)} FROM landed_incidents),
typed AS (SELECT file_path, file_modified_at, {", ".join(f"{sql} AS {c}" for c, sql in _ROW_SQL.items())} FROM t),
placed AS (SELECT * REPLACE ({", ".join(
    f"CASE WHEN coalesce(x_coordinate = 0 AND y_coordinate = 0, false) THEN NULL ELSE {c} END AS {c}"
    for c in POSITION_COLUMNS)}) FROM typed)
SELECT {", ".join(schemas.STAGE_COLUMNS)}, file_path AS source_file
FROM placed WHERE id IS NOT NULL AND incident_timestamp IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY updated_on DESC NULLS LAST, file_modified_at DESC, file_path DESC,
           {", ".join(f"{c} ASC NULLS LAST" for c in schemas.STAGE_COLUMNS)}) = 1
"""
