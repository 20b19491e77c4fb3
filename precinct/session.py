"""Session helpers: a sensible default session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Bytes of files that a task reads where its rows are sorted. Rows take many times as much memory.
SORTED_READ_BYTES = 16 * 1024 * 1024


def build_session(app_name: str = "precinct", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the warehouse jobs.

    On a cluster the master and sizes come from the submit configuration; the
    arguments only matter for local runs and tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The cluster names a folder every executor can reach; lineage cuts and
    stored tables go there. Only a local session without the setting gets a
    folder of its own, so tests and laptops work without configuration.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if conf_dir:
        root = conf_dir
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        elif spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="precinct-")
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder below the shared folder."""
    return f"{shared_dir(spark)}/precinct/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the jobs in this block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Cut the files read by jobs in this block into small tasks.

    A partitioned write sorts the rows of each task by partition, and a wide shuffle by target. That
    goes through the disk once a task's rows exceed its memory.
    """
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(SORTED_READ_BYTES)):
        yield
