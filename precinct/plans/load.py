"""Raw load: pending landing file versions into the raw table, then the ledger.

Steps of one load:

1. Candidates are picked file versions (``precinct.sources.landing``); the
   ledger's LOADED rows mark versions already in the raw table.
2. The pending rows are written into the raw table, which is Parquet
   partitioned by landing file, with dynamic partition overwrite: a file's
   partition is replaced whole, so an earlier version of the same file leaves
   the table and a repeated load of the same version is idempotent. Spark
   commits the write as one job, so a malformed row (the CSV reader runs in
   FAILFAST mode) aborts the load and leaves the raw table unchanged.
3. Only then is one LOADED ledger row per version appended. A stop between
   steps 2 and 3 leaves the versions pending, and the rerun rewrites the same
   partitions before recording them.
"""

from __future__ import annotations

import csv
import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precinct import schemas
from precinct.functions.calendar import ntz_literal
from precinct.plans.extract import CSV_READ_OPTIONS
from precinct.plans.warehouse import Warehouse
from precinct.session import small_reads
from precinct.sources import landing, ledger

RAW_TABLE = "raw_incidents"
LEDGER_LOG = "load_ledger"
PARTITION_COLUMN = "landing_file"


def raw_table_path(warehouse: Warehouse) -> str:
    return warehouse.table_dir("RAW", RAW_TABLE)


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """The load ledger without the entries that a later withdrawal of their file undid."""
    log = warehouse.read_log(LEDGER_LOG, schemas.LEDGER_SCHEMA)
    undone = (log.where("status = 'WITHDRAWN'").groupBy("file_path")
              .agg(F.max("loaded_at").alias("withdrawn_at")))
    return (log.join(undone, "file_path", "left").where("withdrawn_at IS NULL OR loaded_at > withdrawn_at")
            .select(log.columns))


def withdrawn_files(warehouse: Warehouse) -> list[str]:
    """Landing files that were withdrawn and not loaded again."""
    latest = warehouse.read_log(LEDGER_LOG, schemas.LEDGER_SCHEMA).groupBy("file_path").agg(
        *[F.max(F.when(F.col("status") == status.upper(), F.col("loaded_at"))).alias(status)
          for status in ("loaded", "withdrawn")])
    return [r.file_path for r in latest.where("withdrawn IS NOT NULL AND (loaded > withdrawn) IS NOT TRUE").collect()]


def withdraw(warehouse: Warehouse, files: list[str]) -> None:
    """Take landing files out of the raw table; loading them again brings them back.

    Their partitions stay in storage. Readers skip them because the ledger says so.
    """
    loaded = read_ledger(warehouse).where((F.col("status") == "LOADED") & F.col("file_path").isin(files))
    now = ntz_literal(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    entries = loaded.withColumns({"loaded_at": now, "status": F.lit("WITHDRAWN")})
    # Collected first, since the log is written while it would be read; one row per file version.
    warehouse.append(LEDGER_LOG, warehouse.spark.createDataFrame(entries.distinct().collect(), loaded.schema))


def read_raw(warehouse: Warehouse, files: list[str] | None = None) -> DataFrame:
    """The raw table, or only its rows from the landing files named in ``files``."""
    spark = warehouse.spark
    path = raw_table_path(warehouse)
    try:
        rows = spark.read.parquet(path)
        withdrawn = withdrawn_files(warehouse)
        if withdrawn:
            rows = rows.where(~F.col(PARTITION_COLUMN).isin(withdrawn))
        if files is not None:
            rows = rows.where(F.col(PARTITION_COLUMN).isin(files))
        return rows.drop(PARTITION_COLUMN)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ", ".join(
            ["file_path string", "file_modified_at timestamp_ntz"]
            + [f"{c} string" for c in schemas.RAW_DATA_COLUMNS]))


def load_pending(landed: DataFrame, warehouse: Warehouse,
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load every pending picked file version of ``landed`` and return the added rows.

    ``landed`` has ``file_path``, ``file_modified_at`` and the data columns as
    text, as read from the landing area.
    """
    spark = warehouse.spark
    picked = landing.raw_rows(landed)
    versions = landing.file_versions(landed)
    # The pending versions are pinned before anything is written, so the
    # ledger rows appended below cannot change which versions this run loads.
    # They are file-level metadata: one row per landing file version.
    found = ledger.pending_versions(versions, read_ledger(warehouse))
    pending = spark.createDataFrame(found.collect(), found.schema)
    if pending.isEmpty():
        return spark.createDataFrame([], picked.select(
            "file_path", *schemas.RAW_DATA_COLUMNS).schema)
    versions_to_load = F.broadcast(pending.select(*landing.VERSION_KEY))
    rows = picked.join(versions_to_load, landing.VERSION_KEY, "left_semi")
    # Each file's partition ends with its newest version, never one older than what is loaded.
    loaded = (read_ledger(warehouse).where("status = 'LOADED'").groupBy("file_path")
              .agg(F.max("file_modified_at").alias("loaded_version")))
    newest = (pending.groupBy("file_path").agg(F.max("file_modified_at").alias("file_modified_at"))
              .join(loaded, "file_path", "left")
              .where("loaded_version IS NULL OR file_modified_at > loaded_version"))
    newest = F.broadcast(spark.createDataFrame(newest.select(*landing.VERSION_KEY).collect(),
                                               pending.select(*landing.VERSION_KEY).schema))
    with small_reads(spark):
        (rows.join(newest, landing.VERSION_KEY, "left_semi")
         .select("file_path", "file_modified_at", *schemas.RAW_DATA_COLUMNS,
                 F.col("file_path").alias(PARTITION_COLUMN))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(PARTITION_COLUMN).parquet(raw_table_path(warehouse)))
    at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = pending.select("file_path", "file_modified_at",
                             ntz_literal(at).alias("loaded_at"),
                             F.col("row_count").cast("bigint").alias("row_count"),
                             F.lit("LOADED").alias("status"),
                             F.lit(None).cast("string").alias("first_error"))
    warehouse.append(LEDGER_LOG, entries)
    return rows.select("file_path", *schemas.RAW_DATA_COLUMNS)


def seed_ledger(warehouse: Warehouse, entries: DataFrame) -> None:
    """Start a warehouse's ledger from existing ledger rows."""
    warehouse.append(LEDGER_LOG, entries.select(*[c.split()[0] for c in
                                                   schemas.LEDGER_SCHEMA.split(", ")]))


def _csv_files_with_headers(spark: SparkSession, landing_dir: str) -> dict[tuple, list[str]]:
    """CSV files below ``landing_dir`` grouped by their header row.

    Only the first line of one part of each landing file is read here, since all
    parts share its header; the rows themselves are read by Spark.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = root.getFileSystem(conf)
    groups: dict[tuple, list[str]] = {}
    part_headers: dict[str, tuple] = {}
    files = fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        path = status.getPath()
        name = path.getName()
        if not name.lower().endswith(".csv") or name.startswith(("_", ".")):
            continue
        if any(part.startswith(("_", ".")) for part in path.toUri().getPath().split("/")[:-1]
               if part):
            continue
        folder = path.getParent().toString()
        header = part_headers.get(folder) if name.startswith("part-") else None
        if header is None:
            stream = fs.open(path)
            try:
                reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                first = reader.readLine()
            finally:
                stream.close()
            if first is None:
                continue
            header = tuple(next(csv.reader([first])))
            if name.startswith("part-"):
                part_headers[folder] = header
        groups.setdefault(header, []).append(path.toString())
    return groups


def read_landing_area(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of every CSV file below ``landing_dir`` with their file and version.

    A landing file is either a plain CSV file or a dataset folder of part
    files; the folder's path is the file path and its newest part's
    modification time is the version. Columns are bound by header name:
    files are read in groups of equal headers and aligned by name, so a month
    with another header never shifts values into the wrong column.
    """
    parts = []
    for header, paths in _csv_files_with_headers(spark, landing_dir).items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
              .option("enforceSchema", "false").csv(paths)
              .select("*", F.col("_metadata.file_path").alias("__part"),
                      F.col("_metadata.file_modification_time").alias("__mtime")))
        present = set(header)
        parts.append(df.select(
            "__part", "__mtime",
            *[F.col(f"`{c}`") if c in present else F.lit(None).cast("string").alias(c)
              for c in schemas.RAW_DATA_COLUMNS]))
    if not parts:
        return spark.createDataFrame([], ", ".join(
            ["file_path string", "file_modified_at timestamp_ntz"]
            + [f"{c} string" for c in schemas.RAW_DATA_COLUMNS]))
    rows = reduce(DataFrame.unionByName, parts)
    logical = F.regexp_replace(F.regexp_replace("__part", "^file:", ""), "/part-[^/]*$", "")
    rows = rows.withColumn("file_path", logical)
    version = rows.groupBy("file_path").agg(
        F.max("__mtime").cast("timestamp_ntz").alias("file_modified_at"))
    return (rows.join(version, "file_path")
            .select("file_path", "file_modified_at", *schemas.RAW_DATA_COLUMNS))


# DuckDB oracle: the rows a load adds, those of the pending versions.
def pending_rows_sql(pending_sql: str) -> str:
    return f"""
WITH v AS ({pending_sql})
SELECT l.file_path, {", ".join("l." + c for c in schemas.RAW_DATA_COLUMNS)}
FROM landed_incidents l JOIN v ON l.file_path = v.file_path
 AND l.file_modified_at = v.file_modified_at
"""
