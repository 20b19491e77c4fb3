"""Daily summaries that answer any date range: counts, distinct cases and lag quantiles.

Distinct counts and quantiles of a range can't be added up from those of its days, but
sketches can be merged. Each district and day keeps a HyperLogLog sketch of its case
numbers and a KLL sketch of its reporting lags.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard error of distinct counts 0.8 %, and rank error of quantiles about 0.3 %.
CASES_LG_K, LAGS_K = 14, 1000


def lag_hours() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("incident_timestamp"), F.col("updated_on")) / F.lit(3_600_000_000)


def daily_summaries(stage: DataFrame) -> DataFrame:
    """One row for each district and incident day, a NULL district being one of its own."""
    return (stage.where("incident_date IS NOT NULL").withColumn("lag", lag_hours())
            .groupBy("police_district", "incident_date")
            .agg(F.count("*").alias("rows"), F.hll_sketch_agg("case_number", CASES_LG_K).alias("cases"),
                 F.count("lag").alias("lag_rows"), F.kll_sketch_agg_double("lag", LAGS_K).alias("lags")))


def range_summary(summaries: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Per district, both dates included: rows, distinct cases, median and 90th percentile of the lag."""
    merged = (summaries.where(F.col("incident_date").between(F.lit(from_date), F.lit(to_date)))
              .groupBy("police_district")
              .agg(F.sum("rows").alias("rows"), F.hll_union_agg("cases").alias("cases"),
                   F.sum("lag_rows").alias("lag_rows"), F.kll_merge_agg_double("lags").alias("lags")))
    lag = lambda q: F.when(F.col("lag_rows") > 0, F.kll_sketch_get_quantile_double("lags", F.lit(q)))
    return merged.select("police_district", "rows", F.hll_sketch_estimate("cases").cast("double").alias("approx_cases"),
                         lag(0.5).alias("median_lag_hours"), lag(0.9).alias("p90_lag_hours"))
