"""Near repeats: incidents of one category close to each other in space and time.

Incidents at one spot and time are counted first, so a busy address costs as many rows as
it has distinct times. Spots are dealt into cells twice as wide as the largest distance, so
what is near a spot lies in its own cell or in the one that it is closer to: two cells along
each axis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 200 m in feet, the unit of the city's coordinates, and the longest time between two.
FEET, DAYS = 656, 14

_SPOT = ["crime_category", "x_coordinate", "y_coordinate", "incident_timestamp"]


def near_repeats(current: DataFrame) -> DataFrame:
    """Count the near repeats of each current incident that has a category, time and position.

    Both limits are included. earlier_repeats and previous_at look at strictly earlier ones.
    """
    located = (current.select("id", *_SPOT).dropna(subset=_SPOT)
               .where("x_coordinate != 0 OR y_coordinate != 0"))
    cells = [F.expr(f"x_coordinate div {FEET}").alias("cx"), F.expr(f"y_coordinate div {FEET}").alias("cy"),
             F.expr(f"datediff(incident_timestamp, DATE'1970-01-01') div {DAYS}").alias("ct")]
    halves = located.groupBy(*_SPOT).agg(F.count("*").alias("n")).select(*_SPOT, "n", *cells)
    spots = halves.withColumns({cell: F.shiftright(cell, 1) for cell in ("cx", "cy", "ct")})
    others = halves.select("crime_category", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"),
                          F.col("incident_timestamp").alias("t"), F.col("n").alias("others"), "cx", "cy", "ct")
    for cell in ("cx", "cy", "ct"):
        near = F.explode(F.array(*[F.shiftright(F.col(cell) + k, 1) for k in (-1, 1)]))
        others = others.withColumn(cell, near)
    dx, dy = F.col("x") - F.col("x_coordinate"), F.col("y") - F.col("y_coordinate")
    apart = F.expr(f"INTERVAL {DAYS} DAYS")
    at = F.col("incident_timestamp")
    earlier = F.col("t") < at
    counts = (spots.join(others, ["crime_category", "cx", "cy", "ct"])
              .where((dx * dx + dy * dy <= FEET * FEET) & F.col("t").between(at - apart, at + apart))
              .groupBy(*_SPOT).agg((F.sum("others") - 1).alias("near_repeats"),
                                   F.coalesce(F.sum(F.when(earlier, F.col("others"))), F.lit(0)).alias("earlier_repeats"),
                                   F.max(F.when(earlier, F.col("t"))).alias("previous_at")))
    return located.join(counts, _SPOT).select(
        "id", "crime_category", "incident_timestamp", "near_repeats", "earlier_repeats", "previous_at")


def near_repeats_sql(current_sql: str) -> str:
    """The same by comparing all incidents of a category."""
    return f"""
WITH c AS MATERIALIZED (
  SELECT id, crime_category, incident_timestamp AS t, x_coordinate AS x, y_coordinate AS y FROM ({current_sql})
  WHERE incident_timestamp IS NOT NULL AND crime_category IS NOT NULL AND x_coordinate IS NOT NULL
    AND y_coordinate IS NOT NULL AND NOT (x_coordinate = 0 AND y_coordinate = 0))
SELECT a.id, a.crime_category, a.t AS incident_timestamp, count(b.id) AS near_repeats,
       count(b.id) FILTER (WHERE b.t < a.t) AS earlier_repeats, max(b.t) FILTER (WHERE b.t < a.t) AS previous_at
FROM c a LEFT JOIN c b ON a.crime_category = b.crime_category AND a.id != b.id
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= {FEET * FEET}
  AND b.t BETWEEN a.t - INTERVAL {DAYS} DAY AND a.t + INTERVAL {DAYS} DAY
GROUP BY ALL
"""
