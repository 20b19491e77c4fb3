"""The current row of each incident, stored in buckets so that a merge rewrites few of them.

Incidents are dealt to buckets by a hash of their id. A merge reads and writes only the
buckets that hold an id of the new files; the others keep their files. Which folder holds
each bucket is a small table of its own, replaced once the new buckets are complete, so
readers see the table before or after a merge and never between.

Within those buckets only incidents that share an id with the new files are compared.
All others are copied as they are, without a shuffle. Compared rows are dealt to their
bucket first, so they move once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators.profiles import as_versions, pick_current
from precinct.operators.staging import stage_incidents
from precinct.plans.warehouse import Warehouse
from precinct.session import small_reads
from precinct.sources.landing import VERSION_KEY

#: Buckets of a new table, which keeps the number it began with.
BUCKETS = 64
#: Rows compared in one task. Buckets with more are dealt to several tasks.
ROWS_PER_TASK = 500_000
#: Ids are counted in so many groups. A group this far above the others has an id that repeats very often.
ID_GROUPS = 4096
CROWDED_ROWS = 100_000
#: So many ids are looked up in memory by each task; a merge of more compares whole buckets.
LOOKED_UP_IDS = 8_000_000
#: Each merge adds a part file to its buckets. Beyond this average they are joined again.
PARTS_PER_BUCKET = 32

_FOLDERS = ("CORE", "current_incident_buckets")
_MERGED = ("CORE", "current_incident_files")
_IDS = ("CORE", "current_incident_merged_ids")


def _sharing(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """The rows whose id has its hash among ``ids``; all rows where these are None.

    Another id with the same hash only adds a row that is compared in vain.
    """
    return rows if ids is None else rows.join(ids, F.xxhash64("id") == ids["id_hash"], "left_semi")


class CurrentIncidents:
    def __init__(self, warehouse: Warehouse, buckets: int = BUCKETS):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folders: dict[int, str | None] = dict.fromkeys(range(buckets))
        if warehouse.exists(*_FOLDERS):
            self.folders = {r.bucket: r.folder for r in warehouse.read(*_FOLDERS).collect()}

    def bucket(self, id_column: str = "id") -> Column:
        return F.pmod(F.xxhash64(id_column), F.lit(len(self.folders))).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current incidents, or those of some buckets, with source file and its version."""
        wanted = self.folders if buckets is None else buckets
        paths = [self.folders[b] for b in wanted if self.folders[b]]
        if paths:
            return self.spark.read.schema(schemas.CURRENT_SCHEMA).parquet(*paths)
        return self.spark.createDataFrame([], schemas.CURRENT_SCHEMA)

    def new_files(self, raw: DataFrame) -> DataFrame:
        """The rows of ``raw`` from file versions that were never merged."""
        if not self.warehouse.exists(*_MERGED):
            return raw
        return raw.join(F.broadcast(self.warehouse.read(*_MERGED)), VERSION_KEY, "left_anti")

    def touched(self, raw: DataFrame) -> list[int]:
        """The buckets that hold an id of ``raw``."""
        return sorted(r[0] for r in raw.where("id IS NOT NULL").select(self.bucket()).distinct().collect())

    def _hashed_ids(self, raw: DataFrame) -> DataFrame | None:
        """Hashes of the ids in ``raw``, or None if they are too many to be looked up."""
        ids = self.warehouse.replace(*_IDS, raw.where("id IS NOT NULL").select(F.xxhash64("id").alias("id_hash")).distinct())
        return F.broadcast(ids) if ids.count() <= LOOKED_UP_IDS else None

    def merge(self, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge new RAW rows by id; returns the rows that may have changed before and after.

        The result doesn't depend on the order of merges, and merging a file again changes nothing.
        """
        buckets = self.touched(raw)
        ids = self._hashed_ids(raw) if any(self.folders[b] for b in buckets) else None
        before = _sharing(self.read(buckets), ids)
        self._rewrite(buckets, as_versions(before).unionByName(stage_incidents(raw, *VERSION_KEY)), ids)
        files = raw.select(*VERSION_KEY).distinct()
        if self.warehouse.exists(*_MERGED):
            files = files.union(self.warehouse.read(*_MERGED)).distinct()
        self.warehouse.replace(*_MERGED, files)
        return before, _sharing(self.read(buckets), ids)

    def withdraw(self, kept_raw: DataFrame, withdrawn: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Bring incidents of ``withdrawn`` rows back to their state without them.

        ``kept_raw`` holds all other loaded rows; only those of the same incidents are compared.
        """
        buckets = self.touched(withdrawn)
        ids = self._hashed_ids(withdrawn)
        before = _sharing(self.read(buckets), ids)
        kept = _sharing(kept_raw.where("id IS NOT NULL").where(self.bucket().isin(buckets)), ids)
        self._rewrite(buckets, stage_incidents(kept, *VERSION_KEY), ids)
        gone = withdrawn.select(*VERSION_KEY).distinct()
        self.warehouse.replace(*_MERGED, self.warehouse.read(*_MERGED).join(F.broadcast(gone), VERSION_KEY, "left_anti"))
        return before, _sharing(self.read(buckets), ids)

    def _current(self, versions: DataFrame) -> DataFrame:
        """The current row of each id with its bucket; rows are dealt to tasks by bucket.

        Ids that repeat very often are thinned out where they are read, since all rows of an id go to one task.
        """
        versions = versions.where("id IS NOT NULL")
        group = F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS))
        counts = {r.id_group: r["count"] for r in versions.groupBy(group.alias("id_group")).count().collect()}
        total = sum(counts.values())
        crowded = [g for g, n in counts.items() if n > CROWDED_ROWS + 2 * total // ID_GROUPS]
        if crowded:
            versions = versions.where(~group.isin(crowded)).unionByName(
                as_versions(pick_current(versions.where(group.isin(crowded)))))
        tasks = -(-total // (ROWS_PER_TASK * len(self.folders))) or 1
        part = self.bucket() * tasks + F.pmod(F.hash("id"), F.lit(tasks))
        dealt = versions.withColumn("part", part).repartitionById(len(self.folders) * tasks, F.col("part"))
        return pick_current(dealt, ["part", "id"]).withColumn("bucket", self.bucket())

    def _rewrite(self, buckets: list[int], versions: DataFrame, ids: DataFrame | None) -> None:
        """Replace buckets by the current rows of ``versions`` and, where ``ids`` are given, their present rows with other ids."""
        if not buckets:
            return
        written = f"{self.warehouse.table_dir('CORE', 'current_incidents')}/{uuid.uuid4().hex}"
        rows = self._current(versions)
        if ids is not None:
            stored = self.read(buckets)
            others = stored.join(ids, F.xxhash64("id") == ids["id_hash"], "left_anti").withColumn("bucket", self.bucket())
            many = len(stored.inputFiles()) > PARTS_PER_BUCKET * len(buckets)
            rows = rows.unionByName(others.repartition("bucket") if many else others)
        with small_reads(self.spark):
            rows.write.partitionBy("bucket").option("compression", "zstd").parquet(written)
        filled = self.warehouse.subfolders(written)
        self.folders |= {b: f"{written}/bucket={b}" if f"bucket={b}" in filled else None for b in buckets}
        self.warehouse.replace(*_FOLDERS, self.spark.createDataFrame(
            list(self.folders.items()), "bucket int, folder string"))
