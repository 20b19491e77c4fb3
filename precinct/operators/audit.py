"""Build audit derived from start and finish events.

Events are ordered by ``event_at`` then ``event_id``; arrival order plays no
part. Each start becomes one audit row, finished by the first later finish of
the same model, so one finish closes every earlier unfinished start (failed
builds included) and a repeated finish changes nothing.

The event log holds a handful of rows per build, so the per-model window is
small at any data scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["start_event_id", "model_name", "run_started_at", "status", "run_finished_at"]


def run_audit(events: DataFrame) -> DataFrame:
    # Newest first, so the window grows row by row instead of being summed anew for each.
    later = (Window.partitionBy("model_name").orderBy(F.desc("event_at"), F.desc("event_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    is_finish = F.col("event_type") == F.lit("finish")
    first_finish = F.min(F.when(is_finish, F.struct("event_at", "event_id"))).over(later)
    marked = events.select("event_id", "model_name", "event_type", "event_at",
                           first_finish.getField("event_at").alias("run_finished_at"))
    return (marked.where(F.col("event_type") == F.lit("start"))
            .select(F.col("event_id").alias("start_event_id"), "model_name",
                    F.col("event_at").alias("run_started_at"),
                    F.when(F.col("run_finished_at").isNotNull(), F.lit("SUCCESS"))
                     .otherwise(F.lit("STARTED")).alias("status"),
                    "run_finished_at"))


def build_durations(audit: DataFrame) -> DataFrame:
    """Per model and start day: builds, finished, unfinished and build seconds."""
    seconds = (F.timestamp_diff("MICROSECOND", F.col("run_started_at"), F.col("run_finished_at"))
               .cast("double") / F.lit(1e6))
    finished = F.col("status") == F.lit("SUCCESS")
    done = F.when(finished, seconds)
    return (audit.groupBy("model_name", F.to_date("run_started_at").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("builds"),
                 F.count(F.when(finished, F.lit(1))).alias("finished"),
                 F.count(F.when(~finished, F.lit(1))).alias("unfinished"),
                 F.min(done).alias("min_seconds"),
                 F.avg(done).alias("avg_seconds"),
                 F.max(done).alias("max_seconds")))


# DuckDB oracle: audit rows from the run events.
RUN_AUDIT_SQL = """
SELECT s.event_id AS start_event_id, s.model_name, s.event_at AS run_started_at,
       CASE WHEN f.finished_at IS NULL THEN 'STARTED' ELSE 'SUCCESS' END AS status,
       f.finished_at AS run_finished_at
FROM model_run_events s
LEFT JOIN LATERAL (
  SELECT min(x.event_at) AS finished_at FROM model_run_events x
  WHERE x.model_name = s.model_name AND x.event_type = 'finish'
    AND (x.event_at > s.event_at OR (x.event_at = s.event_at AND x.event_id > s.event_id))
) f ON true
WHERE s.event_type = 'start'
"""

# DuckDB oracle: build counts and durations per model and day.
BUILD_DURATIONS_SQL = f"""
WITH a AS ({RUN_AUDIT_SQL})
SELECT model_name, CAST(run_started_at AS DATE) AS run_date, count(*) AS builds,
       count(*) FILTER (WHERE status = 'SUCCESS') AS finished,
       count(*) FILTER (WHERE status <> 'SUCCESS') AS unfinished,
       min(epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6 AS min_seconds,
       avg(epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6 AS avg_seconds,
       max(epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6 AS max_seconds
FROM a GROUP BY ALL
"""


def dimension_drift(versions: DataFrame) -> DataFrame:
    """Per stored dimension version: its rows, and the keys added and removed since the one before.

    The builds that hold a key are compared in time order, so versions are never joined with each other.
    """
    build = ["model_name", "stored_at"]
    in_time = Window.partitionBy("model_name").orderBy("stored_at")
    builds = (versions.groupBy(*build).agg(F.count(F.lit(1)).alias("row_count"))
              .withColumn("build", F.row_number().over(in_time))
              .withColumn("previous_row_count", F.lag("row_count").over(in_time)))
    keys = (versions.where(F.col("row_key").isNotNull()).select(*build, "row_key").distinct()
            .join(builds.select(*build, "build"), build))
    of_key = Window.partitionBy("model_name", "row_key").orderBy("build")
    came = ~F.lag("build").over(of_key).eqNullSafe(F.col("build") - 1)
    left = ~F.lead("build").over(of_key).eqNullSafe(F.col("build") + 1)
    moves = keys.select("model_name", "build", came.cast("int").alias("came"), left.cast("int").alias("left"))
    steps = moves.select("model_name", F.inline(F.array(
        F.struct("build", F.col("came").alias("added"), F.lit(0).alias("removed")),
        F.struct((F.col("build") + 1).alias("build"), F.lit(0).alias("added"), F.col("left").alias("removed")))))
    drift = (steps.groupBy("model_name", "build")
             .agg(F.sum("added").alias("added"), F.sum("removed").alias("removed")))
    later = F.col("build") > 1
    return (builds.join(drift, ["model_name", "build"], "left")
            .select(*build, "row_count", "previous_row_count",
                    F.when(later, F.coalesce("added", F.lit(0))).cast("bigint").alias("added_keys"),
                    F.when(later, F.coalesce("removed", F.lit(0))).cast("bigint").alias("removed_keys")))


DIMENSION_DRIFT_SQL = """
WITH b AS (
  SELECT model_name, stored_at, count(*) AS row_count,
         lag(stored_at) OVER (PARTITION BY model_name ORDER BY stored_at) AS previous
  FROM dimension_versions GROUP BY model_name, stored_at),
k AS (SELECT DISTINCT * FROM dimension_versions WHERE row_key IS NOT NULL),
added AS (
  SELECT b.model_name, b.stored_at, count(*) AS n FROM b JOIN k USING (model_name, stored_at)
  WHERE NOT EXISTS (SELECT 1 FROM k o WHERE o.model_name = b.model_name AND o.stored_at = b.previous
                    AND o.row_key = k.row_key) GROUP BY 1, 2),
removed AS (
  SELECT b.model_name, b.stored_at, count(*) AS n
  FROM b JOIN k ON k.model_name = b.model_name AND k.stored_at = b.previous
  WHERE NOT EXISTS (SELECT 1 FROM k o WHERE o.model_name = b.model_name AND o.stored_at = b.stored_at
                    AND o.row_key = k.row_key) GROUP BY 1, 2)
SELECT b.model_name, b.stored_at, b.row_count, p.row_count AS previous_row_count,
       CASE WHEN b.previous IS NOT NULL THEN coalesce(added.n, 0) END AS added_keys,
       CASE WHEN b.previous IS NOT NULL THEN coalesce(removed.n, 0) END AS removed_keys
FROM b LEFT JOIN b p ON p.model_name = b.model_name AND p.stored_at = b.previous
LEFT JOIN added ON added.model_name = b.model_name AND added.stored_at = b.stored_at
LEFT JOIN removed ON removed.model_name = b.model_name AND removed.stored_at = b.stored_at
"""
