"""When the level of daily incidents in a district lastingly rose or fell."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Shortest segment, in days.
LEAST_DAYS = 28


def best_cuts(counts: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the segments of least total cost begin.

    A segment costs the squared differences from its mean, and a fixed price: 2 ln(n) times
    half the mean squared step between days. Of equal costs, fewest segments count. Each
    day's best cut builds on those of all days before it.
    """
    x, n = counts.astype(float), len(counts)
    price = 2 * math.log(n) * float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    if n < 2 * least:
        return [0]
    cost, parts, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    equal = 1e-9 * (1 + squares[-1])  # rounding, not a difference
    for end in range(least, n + 1):
        total = (cost[:end - least + 1] + price + squares[end] - squares[:end - least + 1]
                 - (sums[end] - sums[:end - least + 1]) ** 2 / np.arange(end, least - 1, -1))
        near = np.flatnonzero(total <= total.min() + equal)
        start = near[np.argmin(parts[near])]
        cost[end], parts[end], begin[end] = total[start], parts[start] + 1, start
    starts, end = [], n
    while end:
        end = int(begin[end])
        starts.append(end)
    return starts[::-1]


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    counts = series["daily_incidents"].to_numpy()
    starts = best_cuts(counts)
    ends = [*starts[1:], len(counts)]
    means = [float(counts[a:b].mean()) for a, b in zip(starts, ends)]
    return pd.DataFrame({
        "police_district": series["police_district"].iloc[0],
        "segment_start": series["date"].iloc[starts].to_numpy(), "segment_end": series["date"].iloc[[b - 1 for b in ends]].to_numpy(),
        "mean_incidents": means, "change": [None, *np.diff(means)]})


def district_change_points(series: DataFrame) -> DataFrame:
    """Segments of even level in each district's dense daily series (police_district, date, daily_incidents).

    A district's series has one row a day, whatever the number of incidents, so it fits one task.
    """
    return series.select("police_district", "date", "daily_incidents").groupBy("police_district").applyInPandas(
        _segments, "police_district bigint, segment_start date, segment_end date, mean_incidents double, change double")
