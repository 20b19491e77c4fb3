"""Daily incident forecast per police district.

The model is a weekday-seasonal level model learned per district from its
dense daily series (every calendar day, empty days as 0):

* level: the mean daily count over the last ``level_days`` days;
* weekday factor: the mean count on each weekday over the last
  ``season_days`` days divided by the mean of all days in that span
  (1.0 when the span has no incidents);
* forecast for each of the next ``horizon`` days: level x factor of its weekday.

Everything is a grouped aggregate over daily rows, so learning costs one
pass over the daily series whatever the number of incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def fit(daily: DataFrame, end, level_days: int = 28, season_days: int = 364) -> DataFrame:
    """Per district and weekday: level, weekday factor, from days up to ``end`` inclusive.

    ``daily`` is a dense series: police_district, date, daily_incidents.
    """
    end_col = F.lit(end).cast("date") if not hasattr(end, "_jc") else end
    rows = daily.where(F.col("date") <= end_col)
    recent = F.col("date") > F.date_sub(end_col, level_days)
    season = F.col("date") > F.date_sub(end_col, season_days)
    levels = rows.groupBy("police_district").agg(
        F.avg(F.when(recent, F.col("daily_incidents"))).alias("level"),
        F.avg(F.when(season, F.col("daily_incidents"))).alias("season_mean"))
    weekdays = (rows.where(season)
                .groupBy("police_district", F.dayofweek("date").alias("day_of_week_us"))
                .agg(F.avg("daily_incidents").alias("weekday_mean")))
    return (weekdays.join(levels, "police_district")
            .select("police_district", "day_of_week_us", "level",
                    F.when(F.col("season_mean") > 0, F.col("weekday_mean") / F.col("season_mean"))
                    .otherwise(F.lit(1.0)).alias("weekday_factor")))


def forecast(daily: DataFrame, end, horizon: int = 28, level_days: int = 28,
             season_days: int = 364) -> DataFrame:
    """Forecast rows for the ``horizon`` days after ``end`` for every district."""
    model = fit(daily, end, level_days, season_days)
    end_col = F.lit(end).cast("date") if not hasattr(end, "_jc") else end
    days = (daily.select("police_district").distinct()
            .select("police_district", F.explode(F.sequence(
                F.date_add(end_col, 1), F.date_add(end_col, horizon))).alias("forecast_date")))
    return (days.join(model,
                      (days["police_district"] == model["police_district"])
                      & (F.dayofweek(days["forecast_date"]) == model["day_of_week_us"]), "left")
            .select(days["police_district"], "forecast_date",
                    F.dayofweek("forecast_date").alias("day_of_week_us"),
                    (F.coalesce("level", F.lit(0.0)) * F.coalesce("weekday_factor", F.lit(1.0)))
                    .alias("forecast_incidents"),
                    F.coalesce("level", F.lit(0.0)).alias("level"),
                    F.coalesce("weekday_factor", F.lit(1.0)).alias("weekday_factor")))
