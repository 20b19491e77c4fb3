"""API page responses: records, runs, completeness and late reports.

Each logged page request carries the response body. A page is accepted when
its status is 200 and its body is a whole JSON array; every accepted element
becomes one record, a map from key to text. Runs are judged complete when
their pages cover offsets 0, L, 2L, ... without gap or repeat and only the
last page is short.

Bodies are parsed inside tasks by Spark's JSON readers (``from_json`` for the
element text, a ``variant`` parse for value types), so no page passes through
the driver; all run and window summaries are aggregates over pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["fetch_id"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Log rows repeated whole share a fetch_id; keep one of each."""
    return pages.dropDuplicates(PAGE_KEY)


def _elements(body: Column) -> Column:
    """The elements of a body that is one whole JSON array, blanks around it aside; else NULL.

    The parser stops after the first value; inside an object and an array it also
    has to accept what follows.
    """
    field = F.try_parse_json(F.concat(F.lit('{"r":'), body, F.lit("}")))
    items = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.size(F.try_variant_get(items, "$", "array<variant>")) == 1
    return F.when(alone, F.try_variant_get(field, "$.r", "array<variant>"))


def classified_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with ``elements``, ``records`` (their number) and ``rejection``.

    A rejected page has no elements, and rejection says why: no_response, http_error
    or bad_body. A record that repeats a key is valid JSON, so the session is
    told to accept it; the last value counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = distinct_pages(pages).withColumn(
        "elements", F.when(F.col("http_status") == 200, _elements(F.col("body"))))
    rejection = (F.when(F.col("http_status").isNull(), F.lit("no_response"))
                 .when(F.col("http_status") != 200, F.lit("http_error"))
                 .when(F.col("elements").isNull(), F.lit("bad_body")))
    return parsed.select("*", rejection.alias("rejection"),
                         F.when(F.col("elements").isNotNull(), F.size("elements")).alias("records"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """The side output of the scan: each rejected fetch_id with its reason."""
    return (classified_pages(pages).where(F.col("rejection").isNotNull())
            .select("fetch_id", "run_id", "window_start", "page_offset",
                    F.col("rejection").alias("reason")))


def _record_text(text_map: Column, var_map: Column) -> Column:
    """Values as text: strings as decoded, booleans True/False, numbers as written."""
    def value(k, s):
        kind = F.schema_of_variant(F.element_at(var_map, k))
        return (F.when(kind == "BOOLEAN", F.when(s == "true", F.lit("True")).otherwise(F.lit("False")))
                .when(kind.startswith("DECIMAL"), F.element_at(var_map, k).cast("string"))
                .otherwise(s))
    return F.transform_values(text_map, value)


def _last_values(text_map: Column, var_map: Column) -> Column:
    """The text map with one entry for each key, the last one of a repeated key."""
    last = F.transform(F.map_keys(var_map), lambda k: F.element_at(
        F.filter(F.map_entries(text_map), lambda e: e["key"] == k), -1)["value"])
    return (F.when(F.size(text_map) > F.size(var_map), F.map_from_arrays(F.map_keys(var_map), last))
            .otherwise(text_map))


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of each accepted page, with its 0-based position."""
    accepted = classified_pages(pages).where(F.col("rejection").isNull())
    elements = F.arrays_zip(F.from_json("body", "array<string>").alias("t"), F.col("elements").alias("v"))
    exploded = accepted.select("fetch_id", "run_id", "window_start", "page_offset",
                               F.posexplode(elements).alias("record_index", "e"))
    maps = exploded.select("*", F.from_json(F.col("e.t"), "map<string,string>").alias("texts"),
                           F.try_variant_get(F.col("e.v"), "$", "map<string,variant>").alias("values"))
    return maps.select("fetch_id", "run_id", "window_start", "page_offset",
                       F.col("record_index").cast("int").alias("record_index"),
                       _record_text(_last_values(F.col("texts"), F.col("values")), F.col("values")).alias("record"))


def record_keys(records: DataFrame) -> list[str]:
    """The distinct record keys in ascending code-point order.

    Only the key names reach the driver; they form the output schema.
    """
    keys = records.select(F.explode(F.map_keys("record")).alias("k")).distinct().collect()
    return sorted(r.k for r in keys)


def flatten_records(records: DataFrame, keys: list[str] | None = None,
                    leading: list[str] | None = None) -> DataFrame:
    """One column per key (sorted union of all keys), NULL where a record lacks it.

    Without ``keys``, the records name the columns, so a table without any record fails.
    """
    if keys is None:
        keys = record_keys(records)
        if not keys:
            raise ValueError("no records to flatten")
    leading = leading if leading is not None else ["fetch_id", "record_index"]
    return records.select(*leading, *[F.try_element_at("record", F.lit(k)).alias(k) for k in keys])


def run_summary(pages: DataFrame) -> DataFrame:
    """One row per run: pages, records, times, completeness and first failure."""
    # Every page but the last is full, so a complete run has exactly one that isn't.
    p = classified_pages(pages)
    runs = p.groupBy("run_id").agg(
        F.first("window_start").alias("window_start"),
        F.first("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("pages"),
        F.countDistinct("page_offset").alias("__offsets"),
        F.min("page_offset").alias("__min_off"),
        F.max("page_offset").alias("__max_off"),
        F.min("page_limit").alias("__limit"),
        F.max("page_limit").alias("__limit_hi"),
        F.sum(F.coalesce(F.col("records"), F.lit(0))).cast("bigint").alias("records"),
        F.count(F.when(F.col("rejection").isNotNull(), F.lit(1))).alias("__failed"),
        F.count(F.when(F.col("page_offset") % F.col("page_limit") != 0, F.lit(1))).alias("__misaligned"),
        F.count(F.when(F.col("records") != F.col("page_limit"), F.lit(1))).alias("__not_full"),
        F.max_by(F.col("records"), F.col("page_offset")).alias("__last_records"),
        F.min_by(F.col("rejection"), F.when(F.col("rejection").isNotNull(), F.col("page_offset")))
        .alias("__first_failure"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"))
    complete = ((F.col("__failed") == 0) & (F.col("__misaligned") == 0)
                & (F.col("__limit") == F.col("__limit_hi"))
                & (F.col("__offsets") == F.col("pages")) & (F.col("__min_off") == 0)
                & (F.col("__max_off") == (F.col("pages") - 1) * F.col("__limit"))
                & (F.col("__not_full") == 1)
                & (F.col("__last_records") < F.col("__limit")))
    failure = (F.when(complete, F.lit("none"))
               .otherwise(F.coalesce(F.col("__first_failure"), F.lit("incomplete"))))
    return runs.select("run_id", "window_start", "window_end", "pages", "records", "started_at",
                       "ended_at", complete.alias("complete"), failure.alias("failure"))


def latest_complete_runs(pages: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Per window with a complete run: the complete run with the latest last fetch.

    ``runs`` may pass an already computed ``run_summary`` of the same pages.
    """
    runs = runs if runs is not None else run_summary(pages)
    by_window = runs.groupBy("window_start").agg(
        F.max_by(F.struct("run_id", "window_end", "pages", "records", "started_at", "ended_at"),
                 F.when(F.col("complete"), F.struct("ended_at", "run_id"))).alias("r"),
        F.count(F.when(~F.col("complete"), F.lit(1))).alias("failed_runs"),
        F.max(F.col("complete").cast("int")).alias("__any"))
    return (by_window.where(F.col("__any") == 1)
            .select("window_start", F.col("r.window_end").alias("window_end"),
                    F.col("r.run_id").alias("run_id"), F.col("r.pages").alias("pages"),
                    F.col("r.records").alias("records"),
                    F.col("r.started_at").alias("first_fetched_at"),
                    F.col("r.ended_at").alias("last_fetched_at"), "failed_runs"))


def late_records(pages: DataFrame) -> DataFrame:
    """Ids of a window's latest complete run that its earlier runs never returned.

    The run summary (one row per run) is computed once and kept; both the
    choice of the latest complete run and the list of earlier runs read it.
    """
    summary = run_summary(pages).persist()
    latest = latest_complete_runs(pages, summary).select(
        "window_start", F.col("run_id").alias("__latest"), F.col("last_fetched_at").alias("__at"))
    runs = summary.select("run_id", "window_start", F.col("ended_at").alias("__ended"))
    earlier = (runs.join(latest, "window_start")
               .where(F.col("__ended") < F.col("__at"))
               .select("run_id", "window_start"))
    records = page_records(pages).select(
        "run_id", "window_start", "page_offset", "record_index",
        F.col("record")["id"].alias("id"), F.col("record")["date"].alias("date"),
        F.col("record")["updated_on"].alias("updated_on")).where(F.col("id").isNotNull())
    seen_before = (records.join(earlier, ["run_id", "window_start"])
                   .select("window_start", "id").distinct())
    windows_with_earlier = earlier.select("window_start").distinct()
    fresh = (records.join(latest, "window_start")
             .where(F.col("run_id") == F.col("__latest"))
             .join(windows_with_earlier, "window_start", "left_semi")
             .join(seen_before, ["window_start", "id"], "left_anti"))
    first = F.min(F.struct("page_offset", "record_index", "date", "updated_on"))
    return (fresh.groupBy("window_start", "id").agg(first.alias("f"))
            .select("window_start", "id", F.col("f.date").alias("date"),
                    F.col("f.updated_on").alias("updated_on")))


# DuckDB oracle: one line per extract run.
RUN_HEALTH_SQL = """
WITH p AS (SELECT * FROM api_pages QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
c AS (
  SELECT *,
         CASE WHEN http_status IS NULL THEN 'no_response'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'bad_body'
         END AS rejection
  FROM p),
r AS (
  SELECT *, CASE WHEN rejection IS NULL THEN json_array_length(body) END AS records,
         max(page_offset) OVER (PARTITION BY run_id) AS last_offset
  FROM c),
runs AS (
  SELECT run_id, any_value(window_start) AS window_start, count(*) AS pages,
         CAST(coalesce(sum(records), 0) AS BIGINT) AS records,
         min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
         count(*) FILTER (WHERE rejection IS NOT NULL) = 0
           AND count(DISTINCT page_offset) = count(*) AND min(page_offset) = 0
           AND min(page_limit) = max(page_limit)
           AND count(*) FILTER (WHERE page_offset % page_limit <> 0) = 0
           AND max(page_offset) = (count(*) - 1) * min(page_limit)
           AND count(*) FILTER (WHERE page_offset < last_offset
                                AND records IS DISTINCT FROM page_limit) = 0
           AND arg_max(records, page_offset) < min(page_limit) AS complete,
         arg_min(rejection, page_offset) FILTER (WHERE rejection IS NOT NULL) AS first_failure
  FROM r GROUP BY run_id)
SELECT run_id, window_start, pages, records, started_at, ended_at, coalesce(complete, false) AS complete,
       CASE WHEN complete THEN 'none' ELSE coalesce(first_failure, 'incomplete') END AS failure
FROM runs
"""

# DuckDB oracle: the latest complete run of each month window.
LATEST_COMPLETE_SQL = f"""
WITH h AS ({RUN_HEALTH_SQL})
SELECT window_start, arg_max(window_end, (ended_at, run_id)) FILTER (WHERE complete) AS window_end,
       arg_max(run_id, (ended_at, run_id)) FILTER (WHERE complete) AS run_id,
       arg_max(pages, (ended_at, run_id)) FILTER (WHERE complete) AS pages,
       arg_max(records, (ended_at, run_id)) FILTER (WHERE complete) AS records,
       arg_max(started_at, (ended_at, run_id)) FILTER (WHERE complete) AS first_fetched_at,
       max(ended_at) FILTER (WHERE complete) AS last_fetched_at,
       count(*) FILTER (WHERE NOT complete) AS failed_runs
FROM (SELECT h.*, e.window_end FROM h
      JOIN (SELECT run_id AS rid, any_value(window_end) AS window_end FROM api_pages GROUP BY 1) e
        ON h.run_id = e.rid)
GROUP BY window_start
HAVING count(*) FILTER (WHERE complete) > 0
"""
