"""Gap-free row numbers over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort keys (Spark samples the keys,
so a hot value of the first key is split by the later keys), sorted inside
each partition, and tagged with their partition and position. A tiny table of
per-partition counts, at most one row per partition, gives each partition
its starting offset and is broadcast back.

Range bounds come from sampling, and a second evaluation may sample other
bounds, so the tagged rows are checkpointed to the shared folder once and both
the counts and the numbering read that copy. The checkpoint also cuts the
lineage: a lost executor never re-runs the range shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.functions.calendar import ntz_literal
from precinct.session import shared_dir

_PART = "__part"
_POS = "__pos"
_BASE = "__base"


def with_row_number(df: DataFrame, order_by: list[Column], name: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by``; tied rows take either order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    shared_dir(spark)  # the checkpoint goes to the shared folder
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias(_BASE))
    # ``offsets`` has at most one row per partition, a bound fixed by ``n``.
    keyed = tagged.join(F.broadcast(offsets), _PART)
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (keyed.withColumn(name, (F.col(_BASE) + local + F.lit(1)).cast("bigint"))
            .drop(_PART, _POS, _BASE))


# Columns of a returned page.
PAGE_COLUMNS = ["position", "id", "case_number", "incident_timestamp", "crime_category",
                "police_district", "community_area", "ward", "updated_on"]


def page_order(stage_columns: list[str]) -> list[Column]:
    """Incident time, then id as text, then every other staging column; NULLs last."""
    rest = [c for c in stage_columns if c not in ("incident_timestamp", "id")]
    return [F.col(c).asc_nulls_last() for c in ["incident_timestamp", "id", *rest]]


def ordered_page(stage: DataFrame, window_start, window_end, offset: int,
                 limit: int = 50_000) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of a window in incident-time order.

    Positions come from the gap-free numbering of the whole window, so any
    page is computed without gathering earlier pages on one machine, and
    consecutive pages neither skip nor repeat a row.
    """
    lo = ntz_literal(window_start)
    hi = ntz_literal(window_end)
    rows = stage.where((F.col("incident_timestamp") >= lo) & (F.col("incident_timestamp") < hi))
    numbered = with_row_number(rows, page_order(stage.columns), "position")
    return (numbered.where((F.col("position") > offset) & (F.col("position") <= offset + limit))
            .select(*PAGE_COLUMNS))


def ordered_page_sql(stage_sql: str, stage_columns: list[str], window_start, window_end,
                     offset: int, limit: int) -> str:
    """DuckDB oracle: one page of the window."""
    rest = [c for c in stage_columns if c not in ("incident_timestamp", "id")]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in ["incident_timestamp", "id", *rest])
    return f"""
SELECT {", ".join(PAGE_COLUMNS)} FROM (
  SELECT row_number() OVER (ORDER BY {order}) AS position, *
  FROM ({stage_sql})
  WHERE incident_timestamp >= TIMESTAMP '{window_start:%Y-%m-%d %H:%M:%S}'
    AND incident_timestamp < TIMESTAMP '{window_end:%Y-%m-%d %H:%M:%S}')
WHERE position > {offset} AND position <= {offset + limit}
"""
