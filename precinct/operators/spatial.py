"""Spatial hotspots: k-means clusters of incident coordinates per year.

The points are first summed up in cells of 0.001 degree (some 10 m), so the
table that Lloyd's refinement reads in each round grows with the area covered
and not with the incidents. A round gives each cell, with the weight of its
points, to the year's nearest center and averages the clusters. Only the
centers (k rows per year) return to the driver between rounds.

Centers start at the k densest 0.01-degree cells of each year, so runs are
deterministic. They first settle on those coarse cells, some thousand a year for
a city, within one task for each year; that leaves few rounds over the fine ones.
Every point with a date and coordinates counts, outliers too.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from precinct.plans.lineage import materialize, spread

EARTH_KM_PER_DEGREE = 111.195

CENTER_FIELDS = "cluster_id: int, center_lat: double, center_lon: double"
CENTER_SCHEMA = "year int, cluster_id int, center_lat double, center_lon double"


def cluster_points(stage: DataFrame) -> DataFrame:
    """Every point with a year and both coordinates."""
    return (stage.where(F.col("incident_date").isNotNull() & F.col("latitude").isNotNull()
                        & F.col("longitude").isNotNull())
            .select(F.year("incident_date").alias("year"), F.col("latitude").alias("lat"),
                    F.col("longitude").alias("lon"), "was_arrested"))


def _weighted_center() -> list[Column]:
    return [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"center_{c}") for c in ("lat", "lon")]


def point_cells(points: DataFrame) -> DataFrame:
    """Per year and 0.001-degree cell: number and mean position of its points."""
    return (points.groupBy("year", F.floor(F.col("lat") * 1000).alias("cy"), F.floor(F.col("lon") * 1000).alias("cx"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
            .drop("cy", "cx"))


def initial_centers(cells: DataFrame, k: int) -> DataFrame:
    """Centers that have settled on each year's 0.01-degree cells, from the k densest of them."""
    def settle(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values(["n", "cy", "cx"], ascending=[False, True, True])
        at, n = year[["center_lat", "center_lon"]].to_numpy(), year["n"].to_numpy()
        centers, nearest = at[:k].copy(), None
        while True:
            east = (at[:, None, 1] - centers[:, 1]) * np.cos(np.radians(centers[:, 0]))
            chosen = np.hypot(at[:, None, 0] - centers[:, 0], east).argmin(axis=1)
            if nearest is not None and (chosen == nearest).all():
                break
            nearest = chosen
            for c in np.unique(chosen):
                centers[c] = np.average(at[chosen == c], axis=0, weights=n[chosen == c])
        return pd.DataFrame({"year": year["year"].iloc[0], "cluster_id": np.arange(1, len(centers) + 1),
                             "center_lat": centers[:, 0], "center_lon": centers[:, 1]})

    return (cells.groupBy("year", F.floor(F.col("lat") * 100).alias("cy"), F.floor(F.col("lon") * 100).alias("cx"))
            .agg(*_weighted_center(), F.sum("n").alias("n"))
            .groupBy("year").applyInPandas(settle, CENTER_SCHEMA))


def _distance_deg(lat: Column, lon: Column, clat: Column, clon: Column) -> Column:
    dx = (lon - clon) * F.cos(F.radians(clat))
    dy = lat - clat
    return F.sqrt(dx * dx + dy * dy)


def assign(points: DataFrame, centers: list) -> DataFrame:
    """Each point with the id of its nearest center of the same year, the smaller id on ties.

    ``centers`` are center rows held by the driver (k per year). They enter the
    plan as one constant, so a round needs no join.
    """
    per_year: dict[str, list] = {}
    for c in centers:
        per_year.setdefault(str(c.year), []).append(c.asDict())
    constant = F.from_json(F.lit(json.dumps(per_year)), f"map<string, array<struct<{CENTER_FIELDS}>>>")
    nearest = F.array_min(F.transform(F.element_at(constant, F.col("year").cast("string")), lambda c: F.struct(
        _distance_deg(F.col("lat"), F.col("lon"), c["center_lat"], c["center_lon"]).alias("distance_deg"),
        c["cluster_id"].alias("cluster_id"))))
    return (points.withColumn("__nearest", nearest)
            .select(*points.columns, "__nearest.cluster_id", "__nearest.distance_deg"))


def kmeans_centers(points: DataFrame, k: int = 8, tolerance_deg: float = 1e-4) -> list:
    """Refine the initial centers until none moves by more than ``tolerance_deg`` (some 10 m)."""
    cells = materialize(point_cells(points))
    centers = initial_centers(cells, k).collect()
    while True:
        moved = {(r.year, r.cluster_id): r for r in
                 assign(cells, centers).groupBy("year", "cluster_id").agg(*_weighted_center()).collect()}
        updated, shift = [], 0.0
        for c in centers:
            m = moved.get((c.year, c.cluster_id))
            lat = m.center_lat if m else c.center_lat
            lon = m.center_lon if m else c.center_lon
            shift = max(shift, abs(lat - c.center_lat), abs(lon - c.center_lon))
            updated.append(Row(year=c.year, cluster_id=c.cluster_id, center_lat=lat,
                               center_lon=lon))
        centers = updated
        if shift <= tolerance_deg:
            return centers


def hotspots(stage: DataFrame, k: int = 8) -> DataFrame:
    """Per year and cluster: center, incidents, arrests and mean distance in km.

    The points are checkpointed to the shared folder once, since both the
    cells and the final assignment read them.
    """
    points = materialize(spread(cluster_points(stage)))
    centers = kmeans_centers(points, k)
    assigned = assign(points, centers)
    center_table = points.sparkSession.createDataFrame(centers, CENTER_SCHEMA)
    stats = assigned.groupBy("year", "cluster_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("was_arrested"), F.lit(1))).alias("arrests"),
        (F.avg("distance_deg") * F.lit(EARTH_KM_PER_DEGREE)).alias("mean_distance_km"))
    return (center_table.join(stats, ["year", "cluster_id"], "left")
            .select("year", "cluster_id", "center_lat", "center_lon",
                    F.coalesce("incidents", F.lit(0)).alias("incidents"),
                    F.coalesce("arrests", F.lit(0)).alias("arrests"), "mean_distance_km"))

