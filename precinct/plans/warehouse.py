"""Layered table storage on Parquet with versioned, atomic replacement.

Each table lives under ``<root>/<layer>/<name>/`` as version folders
``v=<stamp>``. Replacing a table writes a new version next to the old one;
readers take the newest version whose ``_SUCCESS`` marker exists, so the
previous table stays readable until the new one is complete, and a failed
write never becomes current. Event logs are append-only tables.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from precinct.session import fresh_dir, shared_dir


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """The warehouse kept below the cluster's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/precinct/{name}")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """An empty warehouse in a new folder, for one self-contained run."""
        return cls(spark, fresh_dir(spark, "warehouse"))

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def subfolders(self, path: str) -> list[str]:
        """The names of the folders directly below ``path``."""
        p, fs = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []

    def is_complete(self, path: str) -> bool:
        """Whether a write to ``path`` ran to its end."""
        return self._exists(f"{path}/_SUCCESS")

    def move_parts(self, path: str, target: str) -> None:
        """Move the data files of a complete write into the folder ``target``."""
        p, fs = self._fs(path)
        to, _ = self._fs(target)
        fs.mkdirs(to)
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("part-") and not fs.rename(status.getPath(), self._fs(f"{target}/{name}")[0]):
                raise OSError(f"{name} could not be moved to {target}")

    def _complete_versions(self, table_dir: str) -> list[str]:
        return sorted(n for n in self.subfolders(table_dir) if n.startswith("v=")
                      and self.is_complete(f"{table_dir}/{n}"))

    # -- tables ------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer.lower()}/{name}"

    def current_path(self, layer: str, name: str) -> str | None:
        table_dir = self.table_dir(layer, name)
        versions = self._complete_versions(table_dir)
        return f"{table_dir}/{versions[-1]}" if versions else None

    def label(self, layer: str, name: str) -> str:
        """The label given to the current version of a table, empty where there is none."""
        return "-".join((self.current_path(layer, name) or "").rsplit("/", 1)[-1].split("-")[2:])

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no stored table {layer}.{name} in {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, layer: str, name: str, df: DataFrame,
                partition_by: list[str] | None = None, label: str = "") -> DataFrame:
        """Write ``df`` as the new current version of the table and return it read back.

        A ``label`` becomes current together with the version.
        """
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (f"-{label}" if label else "")
        path = f"{self.table_dir(layer, name)}/v={stamp}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    # -- append-only logs ----------------------------------------------------
    def log_dir(self, name: str) -> str:
        return f"{self.root}/log/{name}"

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.log_dir(name))

    def read_log(self, name: str, schema: str) -> DataFrame:
        path = self.log_dir(name)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)
