"""Connected components of a graph that is far larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.llm.tables import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One step: link larger neighbours, then all smaller ones, to the least neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = (large.join(least, "a").where("b > m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return small.union(least).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (a long, b long) to the least node it reaches.

    Returns (node, component) for every node but the least of each component,
    which stands for itself. Large and small stars alternate until no edge
    changes; each step groups by node with map-side minima and is stored, so a
    node with millions of edges neither fills a task nor repeats earlier work.
    Self-links and repeated edges are ignored; no edges give an empty result.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a != b").distinct(), "components")
    state = None
    while True:
        edges = stored(_stars(edges), "components")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
