"""Strict staging conversions on values the test makes up, including malformed ones."""

from __future__ import annotations

import pytest

from precinct.functions import casts

FORMS = [
    ("date", "2024-01-05T10:11:12.000", True), ("date", "2024-01-05 10:11", True),
    ("date", "2024-01-05", True), ("date", "01/05/2024 10:11:12 AM", False),
    ("date", " 2024-01-05", False), ("date", "2024-01-05\n", False), ("date", "2024", False),
    ("district", "018", True), ("district", "-3", True), ("district", "12.5", True),
    ("district", "N/A", False), ("district", "1 8", False), ("district", "18\n", False),
    ("latitude", "41.5", True), ("latitude", "-.5", True), ("latitude", "4e1", False),
    ("arrest", "True", True), ("arrest", "FALSE", True), ("arrest", "yes", False),
    ("arrest", "true ", False),
]


@pytest.mark.parametrize("column,value,ok", FORMS)
def test_accepted_forms(spark, column, value, ok):
    df = spark.createDataFrame([(value,)], f"{column} string")
    assert df.select(casts.is_violation(column)).first()[0] is (not ok)


def test_whole_numbers_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("12.5",), ("-12.5",), ("018",)], "district string")
    got = [r[0] for r in df.select(casts.to_whole_number_strict("district")).collect()]
    assert got == [13, -13, 18]


def test_malformed_value_fails_the_job(spark):
    df = spark.createDataFrame([("2024-01-05",), ("05/01/2024",)], "date string")
    with pytest.raises(Exception):
        df.select(casts.to_timestamp_strict("date")).collect()


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "arrest string")
    assert df.select(casts.to_boolean_strict("arrest")).first()[0] is None
