"""Next week's incidents per police area, learned anew for each week from the weeks before it.

The forecast is a linear mix of an area's last week, last four weeks and last year.
Its three weights come from least squares, drawn towards the yearly mean where little
has been seen. Least squares needs only sums of products, so one aggregation per week
and a running total over weeks train the models of all weeks at once. The sums are
whole numbers: a repeated run gives the same weights whatever the order of rows.

An area without incidents so far adds nothing to the sums. Neither later counts nor
areas that appear later can therefore change the forecast of a week.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct import schemas

#: Weeks that are forecast, counted back from the last one.
FORECAST_WEEKS = 53
#: Weight of the yearly mean as the starting point, in squared weekly incidents.
PRIOR_WEIGHT = 100.0

# Weeks in each feature; the sums over them are compared as weekly means.
_WEEKS = {"last_week": 1, "last_month": 4, "last_year": 52}
_FEATURES = list(_WEEKS)
_PRODUCTS = [(a, b) for i, a in enumerate(_FEATURES) for b in [*_FEATURES[i:], "next_incidents"]]


def _weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Solve each week's small system of equations."""
    scale = np.array([1 / weeks for weeks in _WEEKS.values()])
    prior = np.array([0.0, 0.0, 1.0])
    for weeks in batches:
        solved = []
        for row in weeks.to_dict("records"):
            sums = {pair: float(row["_".join(pair)] or 0) for pair in _PRODUCTS}
            squares = np.array([[sums.get((a, b), sums.get((b, a))) for b in _FEATURES] for a in _FEATURES])
            target = np.array([sums[a, "next_incidents"] for a in _FEATURES])
            squares = squares * np.outer(scale, scale) + PRIOR_WEIGHT * np.eye(len(scale))
            solved.append(np.linalg.solve(squares, target * scale + PRIOR_WEIGHT * prior) * scale)
        yield pd.DataFrame(solved, columns=[f"{f}_weight" for f in _FEATURES]).assign(week_start=weeks["week_start"].values)


def area_risk_forecast(features: DataFrame, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Per police area and recent week: the incidents expected in the week after, ranked within the week.

    ``features`` are weekly rows of ``area_week_features``. Where fewer weeks lie behind a row than a
    feature covers, the next shorter one stands in, scaled to its length.
    """
    rows = (features.withColumn("last_week", F.col("incidents"))
            .withColumn("last_month", F.coalesce("incidents_prev_4", F.col("last_week") * 4))
            .withColumn("last_year", F.coalesce("incidents_prev_52", F.col("last_month") * 13)))
    whole = {c: F.col(c).cast("decimal(18,0)") for c in [*_FEATURES, "next_incidents"]}
    per_week = rows.groupBy("week_start").agg(*[F.sum(whole[a] * whole[b]).alias(f"{a}_{b}") for a, b in _PRODUCTS])
    # One row per calendar week. The next week's incidents are known only from the following week on.
    known = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    recent = F.col("week_start") > F.date_sub(features.select(F.max("week_start")).scalar(), 7 * weeks)
    sums = per_week.select("week_start", *[
        F.sum(f"{a}_{b}").over(known).cast("double").alias(f"{a}_{b}") for a, b in _PRODUCTS]).where(recent)
    models = sums.fillna(0.0).mapInPandas(_weights, ", ".join(
        [*[f"{f}_weight double" for f in _FEATURES], "week_start date"]))
    expected = sum((F.col(f) * F.col(f"{f}_weight") for f in _FEATURES[1:]), F.col("last_week") * F.col("last_week_weight"))
    order = Window.partitionBy("week_start").orderBy(F.desc("predicted_incidents"))
    return (rows.where(recent).join(F.broadcast(models), "week_start")
            .withColumn("predicted_incidents", F.greatest(expected, F.lit(0.0)))
            .select(*schemas.AREA_COLUMNS, "week_start", "predicted_incidents", F.rank().over(order).alias("risk_rank"),
                    F.col("next_incidents").alias("actual_incidents"),
                    (F.col("incidents_prev_4") / 4).alias("baseline_incidents")))
