"""Calendar attributes of a date column and month-window arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_int_key(d: Column) -> Column:
    """The date as the number YYYYMMDD."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def calendar_attributes(d: Column) -> list[Column]:
    """All calendar columns of the date dimension, in table order, for date ``d``."""
    dow = F.dayofweek(d)
    return [
        date_int_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.quarter(d).alias("quarter"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.year(d).alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        dow.alias("day_of_week_us"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
        (d == F.trunc(d, "month")).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
    ]


def previous_month_window(run_date: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start and exclusive end of the calendar month before ``run_date``'s month."""
    end = dt.datetime(run_date.year, run_date.month, 1)
    if run_date.month == 1:
        start = dt.datetime(run_date.year - 1, 12, 1)
    else:
        start = dt.datetime(run_date.year, run_date.month - 1, 1)
    return start, end


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal with exactly this wall-clock time.

    Built from ISO text, so neither the Python process's zone nor the
    session zone can shift it.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def guarded_rate(part: Column, total: Column) -> Column:
    """``part / total`` as a double, 0.0 unless the total is positive."""
    return F.when(total > 0, part.cast("double") / total.cast("double")).otherwise(F.lit(0.0))
