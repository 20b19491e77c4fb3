"""The one-pass history replay equals applying monthly snapshots one by one."""

from __future__ import annotations

import datetime as dt

from precinct import schemas
from precinct.operators import dimensions, history

STAGE_SCHEMA = ("crime_category string, fbi_code string, crime_description string, "
                "incident_date date")

ROWS = [
    ("THEFT", "06", "RETAIL", dt.date(2024, 1, 5)),
    ("THEFT", "06", "POCKET", dt.date(2024, 3, 2)),
    ("THEFT", "06", "ZZZ", dt.date(2024, 4, 2)),
    ("THEFT", "06", "AAA", dt.date(2024, 5, 30)),
    ("Battery", "08B", None, dt.date(2024, 1, 9)),
    ("Battery", "08B", "SIMPLE", dt.date(2024, 4, 9)),
    ("BATTERY", "08B", "SIMPLE", dt.date(2024, 2, 9)),
    ("ROBBERY", None, "ARMED", dt.date(2024, 2, 1)),
    ("ROBBERY", None, "ARMED", dt.date(2024, 2, 1)),
    ("HOMICIDE", "01A", "FIRST", None),
    (None, "26", "NO CATEGORY", dt.date(2024, 3, 3)),
    ("ARSON", "09", "BY FIRE", dt.date(2024, 5, 1)),
]


def _stage(spark):
    return spark.createDataFrame(ROWS, STAGE_SCHEMA)


def _snapshots_one_by_one(spark, stage):
    empty = spark.createDataFrame([], ", ".join(
        f"{c} {t}" for c, t in zip(schemas.HISTORY_COLUMNS, [
            "string", "string", "string", "string", "string", "bigint", "date", "date",
            "boolean", "boolean", "string", "timestamp_ntz", "timestamp_ntz", "timestamp_ntz"])))
    hist = empty
    for month in range(1, 6):
        cutoff = dt.datetime(2024, month + 1, 1)
        current = dimensions.dim_crime_type(stage.where(stage.incident_date < cutoff.date()))
        hist = history.merge_snapshot(hist, current, cutoff)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


def test_replay_equals_monthly_snapshots(spark):
    stage = _stage(spark)
    replayed = history.replay_history(stage)
    expected = _snapshots_one_by_one(spark, stage)
    cols = schemas.HISTORY_COLUMNS
    assert sorted(map(tuple, replayed.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, expected.select(*cols).collect()), key=repr)
    # THEFT gains versions when a smaller description first appears.
    theft = [r for r in replayed.collect() if r.crime_category == "THEFT"]
    assert sorted(r.crime_description for r in theft) == ["AAA", "POCKET", "RETAIL"]
    assert sum(r.valid_to is None for r in theft) == 1
