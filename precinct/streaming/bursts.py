"""Bursts of incidents on a police beat, found while landing files stream in.

Incidents of a beat belong to one burst when they follow each other within ``GAP``.
A late report still joins its burst, or ties two together, unless it lies ``LATENESS``
or more behind the latest incident of all earlier files. Bursts beyond the reach of
such reports are final: their incidents are counted and they are written once. Of the
others, only start and end are kept as state, since whatever happens in between joins
them. So a batch writes its own incidents and no earlier ones, however long a burst lasts.

Each batch reads the state its predecessor left and writes below its own number: a
batch repeated after a stop replaces its own output and changes nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from precinct.functions.calendar import ntz_literal
from precinct.operators.staging import stage_columns
from precinct.plans.warehouse import Warehouse
from precinct.sources import landing

GAP = dt.timedelta(hours=2)
LATENESS = dt.timedelta(days=60)
#: Distinct incidents that make a burst.
MIN_INCIDENTS = 2

FILES_SCHEMA = ("file_path string, file_modified_at timestamp_ntz, rows bigint, late_rows bigint, "
                "latest timestamp_ntz, batch int")
BURST_SCHEMA = "beat bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, incidents bigint, batch int"
_OPEN_SCHEMA = "beat bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, since int"
_MEMBER_SCHEMA = "beat bigint, slot bigint, id string, batch int"

_FILES, _CLOSED, _OPEN, _MEMBERS = "beat_burst_files", "beat_bursts_closed", "beat_bursts_open", "beat_burst_members"
_SLOTS_A_DAY = dt.timedelta(days=1) // GAP


def _slot(time: Column) -> Column:
    """The two-hour slot of a time. All incidents of a beat within one slot belong together."""
    seconds = F.timestamp_diff("SECOND", ntz_literal(dt.datetime(1970, 1, 1)), time)
    return F.floor(seconds / int(GAP.total_seconds())).cast("bigint")


def joined_spans(spans: DataFrame) -> DataFrame:
    """Join the spans of a beat that lie within ``GAP`` of each other into bursts.

    ``since`` is the first batch that brought a part of the burst.
    """
    order = Window.partitionBy("beat").orderBy("burst_start")
    reached = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached >= F.col("burst_start") - F.lit(GAP), F.lit(None)).otherwise(F.col("burst_start"))
    return (spans.withColumn("starts", starts).withColumn("burst_start", F.max("starts").over(order))
            .groupBy("beat", "burst_start").agg(F.max("burst_end").alias("burst_end"), F.min("since").alias("since")))


def _counted(warehouse: Warehouse, bursts: DataFrame, batch_id: int) -> DataFrame:
    """One row per burst with enough distinct incidents, from the batches up to ``batch_id`` that brought them.

    Incidents find their burst by beat and day, of which a burst has few, then by slot.
    """
    since = bursts.agg(F.min("since")).first()[0]
    day = F.floor(F.col("slot") / _SLOTS_A_DAY)
    members = (warehouse.read_log(_MEMBERS, _MEMBER_SCHEMA)
               .where(F.col("batch").between(F.lit(since), F.lit(batch_id))).withColumn("day", day))
    first, last = _slot(F.col("burst_start")), _slot(F.col("burst_end"))
    days = bursts.select("beat", "burst_start", "burst_end", first.alias("first"), last.alias("last"), F.explode(
        F.sequence(F.floor(first / _SLOTS_A_DAY), F.floor(last / _SLOTS_A_DAY))).alias("day"))
    return (members.join(days, ["beat", "day"]).where(F.col("slot").between(F.col("first"), F.col("last")))
            .groupBy("beat", "burst_start", "burst_end").agg(F.countDistinct("id").alias("incidents"))
            .where(F.col("incidents") >= MIN_INCIDENTS))


def _open_before(warehouse: Warehouse, batch_id: int) -> DataFrame:
    batches = [int(n.removeprefix("batch=")) for n in warehouse.subfolders(warehouse.log_dir(_OPEN))]
    last = max((b for b in batches if b < batch_id), default=-1)
    return warehouse.read_log(f"{_OPEN}/batch={last}", _OPEN_SCHEMA)


def beat_bursts(stream: DataFrame, warehouse: Warehouse, checkpoint_dir: str,
                available_now: bool = True) -> StreamingQuery:
    """Keep the bursts of every beat current as landing files arrive; ``read_beat_bursts`` returns them.

    Incidents without id, beat or time are ignored. Files count in order of (file_modified_at, file_path)
    within a batch. ``read_burst_files`` tells how many rows of each file came too late.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        def write(name: str, rows: DataFrame) -> None:
            rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{warehouse.log_dir(name)}/batch={batch_id}")

        rows = (landing.raw_rows(batch).select(*stage_columns(), *landing.VERSION_KEY)
                .where("id IS NOT NULL AND beat IS NOT NULL AND incident_timestamp IS NOT NULL")
                .select(*landing.VERSION_KEY, "beat", "id", F.col("incident_timestamp").alias("at")).persist())
        seen = warehouse.read_log(_FILES, FILES_SCHEMA).where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        before = F.lit(None).cast("timestamp_ntz") if seen is None else ntz_literal(seen)
        earlier = Window.orderBy("file_modified_at", "file_path").rowsBetween(Window.unboundedPreceding, -1)
        # One row per file of this batch, with the latest incident of all files before it.
        files = rows.groupBy(*landing.VERSION_KEY).agg(F.max("at").alias("latest")).withColumn(
            "known", F.greatest(F.max("latest").over(earlier), before))
        late = F.coalesce(F.col("at") <= F.col("known") - F.lit(LATENESS), F.lit(False))
        marked = rows.join(F.broadcast(files), landing.VERSION_KEY).withColumn("late", late)
        write(_FILES, marked.groupBy(*landing.VERSION_KEY).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"), F.max("latest").alias("latest")))

        fresh = marked.where(~F.col("late")).select("beat", _slot(F.col("at")).alias("slot"), "id", "at")
        write(_MEMBERS, fresh.drop("at"))
        spans = fresh.groupBy("beat", "slot").agg(F.min("at").alias("burst_start"), F.max("at").alias("burst_end"))
        spans = spans.drop("slot").withColumn("since", F.lit(batch_id))
        found = joined_spans(_open_before(warehouse, batch_id).unionByName(spans)).persist()
        now = warehouse.read_log(_FILES, FILES_SCHEMA).where(F.col("batch") <= batch_id).agg(F.max("latest")).first()[0]
        if now is not None:
            final = F.col("burst_end") < ntz_literal(now - LATENESS - GAP)
            write(_CLOSED, _counted(warehouse, found.where(final), batch_id))
            write(_OPEN, found.where(~final))
        found.unpersist()
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_beat_bursts(warehouse: Warehouse) -> DataFrame:
    """All bursts found so far: the final ones and those that late reports may still change."""
    closed = warehouse.read_log(_CLOSED, BURST_SCHEMA).drop("batch")
    last = 2**31 - 1
    return closed.unionByName(_counted(warehouse, _open_before(warehouse, last), last))


def read_burst_files(warehouse: Warehouse) -> DataFrame:
    """Per file version: its rows that have id, beat and time, and how many of them came too late."""
    return warehouse.read_log(_FILES, FILES_SCHEMA).select("file_path", "file_modified_at", "rows", "late_rows")
