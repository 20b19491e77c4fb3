"""Hotspots against a NumPy k-means from the same start; forecast against pandas and held-out days."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from precinct import jobs
from precinct.operators import forecast, reports, spatial


def _lloyd_step(points, centers):
    scale = np.cos(np.radians(centers[:, 0]))
    d = np.sqrt(((points[:, None, 1] - centers[None, :, 1]) * scale[None, :]) ** 2
                + (points[:, None, 0] - centers[None, :, 0]) ** 2)
    label = d.argmin(axis=1)
    return np.array([points[label == j].mean(axis=0) if (label == j).any() else centers[j]
                     for j in range(len(centers))])


def test_kmeans_centers_have_settled(spark, small_dir):
    stage = jobs.model_chain(spark, small_dir).stage
    points = spatial.cluster_points(stage)
    got = pd.DataFrame([r.asDict() for r in spatial.kmeans_centers(points, k=4)])
    for year, group in points.toPandas().groupby("year"):
        have = got[got.year == year].sort_values("cluster_id")[["center_lat", "center_lon"]].to_numpy()
        assert np.abs(_lloyd_step(group[["lat", "lon"]].to_numpy(), have) - have).max() <= 2e-4


def test_hotspots_cover_all_points(spark, small_dir):
    stage = jobs.model_chain(spark, small_dir).stage
    spots = jobs.hotspot_clusters(spark, small_dir).toPandas()
    kept = (stage.where("incident_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
            .groupBy(F.year("incident_date").alias("year")).count().toPandas())
    per_year = spots.groupby("year").incidents.sum()
    for _, r in kept.iterrows():
        assert per_year[r.year] == r["count"]
    assert (spots.groupby("year").cluster_id.nunique() <= jobs.DEFAULT_HOTSPOTS_K).all()


def _pandas_forecast(series: pd.DataFrame, end: dt.date, horizon: int) -> pd.DataFrame:
    s = series[series.date <= end].copy()
    s["dow"] = pd.to_datetime(s.date).dt.dayofweek.map(lambda d: (d + 1) % 7 + 1)
    out = []
    for district, g in s.groupby("police_district"):
        recent = g[g.date > end - dt.timedelta(days=28)].daily_incidents.mean()
        season = g[g.date > end - dt.timedelta(days=364)]
        mean = season.daily_incidents.mean()
        factors = season.groupby("dow").daily_incidents.mean() / mean if mean > 0 else None
        for i in range(1, horizon + 1):
            day = end + dt.timedelta(days=i)
            dow = (day.weekday() + 1) % 7 + 1
            f = factors[dow] if factors is not None else 1.0
            out.append((district, day, recent * f))
    return pd.DataFrame(out, columns=["police_district", "forecast_date", "forecast_incidents"])


def test_forecast_matches_pandas_and_tracks_held_out_days(spark, small_dir):
    chain = jobs.model_chain(spark, small_dir)
    series = reports.rolling_28_day_district(chain.mart_daily, chain.dim_date).cache()
    last = series.select(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=28)
    got = forecast.forecast(series, cut, 28).toPandas()
    want = _pandas_forecast(series.toPandas(), cut, 28)
    merged = got.merge(want, on=["police_district", "forecast_date"], suffixes=("", "_want"))
    assert len(merged) == len(want) == len(got)
    assert np.allclose(merged.forecast_incidents, merged.forecast_incidents_want)
    # Held-out check: the 28-day total per district is closer to the truth than a zero forecast.
    actual = (series.where((F.col("date") > cut)).groupBy("police_district")
              .agg(F.sum("daily_incidents").alias("n")).toPandas())
    total = got.groupby("police_district").forecast_incidents.sum()
    err = sum(abs(total[r.police_district] - r.n) for r in actual.itertuples())
    assert err < actual.n.sum()
