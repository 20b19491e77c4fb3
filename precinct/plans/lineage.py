"""Parallelism and lineage helpers.

``spread`` evens out an input that arrives in fewer partitions than the
cluster can run at once (a single large row group, a handful of files); an
input already split into at least that many partitions is returned
unchanged, so on large data it costs nothing. ``materialize`` writes a
DataFrame once to the shared checkpoint folder: later stages read that copy
instead of recomputing it, and a lost executor never re-runs the work before
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from precinct.session import shared_dir


def spread(df: DataFrame) -> DataFrame:
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def materialize(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)  # the checkpoint goes to the shared folder
    return df.checkpoint(eager=True)
