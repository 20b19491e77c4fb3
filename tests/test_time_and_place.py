"""Versions as of an incident, near repeats, range summaries, change points and spellings, checked exhaustively."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from precinct import jobs
from precinct.operators import as_of, change_points, near_repeats, profiles, staging
from precinct.plans.warehouse import Warehouse
from tests.oracle import assert_same_rows, duck_rows

FOLDERS = pytest.mark.parametrize("which", ["small_dir", "odd_dir"])


@FOLDERS
def test_type_as_of(spark, request, which):
    folder = request.getfixturevalue(which)
    found = jobs.incident_type_as_of(spark, folder)
    assert_same_rows(found, folder, as_of.TYPE_AS_OF_SQL)
    assert found.where("scd_id IS NOT NULL").count() > 0


def test_overlapping_versions(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    key = staging.F.hex(staging.F.md5(staging.F.lit("THEFT|06")))
    versions = spark.createDataFrame(
        [("a", day(1), None), ("b", day(3), day(5)), ("c", day(3), day(5)), ("d", day(8), day(8))],
        "scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz").selectExpr(
        "*", "'LOW' AS severity_level", "true AS is_violent_crime", "false AS is_property_crime").withColumn("crime_type_key", key)
    stage = spark.createDataFrame([(str(d), day(d), "THEFT", "06") for d in range(1, 10)] + [("0", None, "THEFT", "06")],
                                  "id string, incident_timestamp timestamp_ntz, crime_category string, fbi_code string")
    found = {r.id: r.scd_id for r in as_of.type_as_of(stage, versions).collect()}
    assert found == {"0": None, "1": "a", "2": "a", "3": "c", "4": "c", **{str(d): "a" for d in range(5, 10)}}


@FOLDERS
def test_near_repeats(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.near_repeat_incidents(spark, folder), folder,
                     near_repeats.near_repeats_sql(profiles.CURRENT_STATE_SQL))


def test_near_repeats_at_the_limits(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [("a", "T", noon, 0, 656), ("b", "T", noon, 0, 0), ("c", "T", noon + dt.timedelta(14), -656, 656),
            ("d", "T", noon + dt.timedelta(14, 0, 1), 0, 656), ("e", "T", noon, 0, 1313), ("f", "t", noon, 0, 656),
            ("g", "T", noon, 0, 656), ("h", None, noon, 1, 1)]
    found = near_repeats.near_repeats(spark.createDataFrame(
        rows, "id string, crime_category string, incident_timestamp timestamp_ntz, x_coordinate long, y_coordinate long"))
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in found.collect()) == [
        ("a", 2, 0, None), ("c", 3, 2, noon), ("d", 1, 1, noon + dt.timedelta(14)),
        ("e", 0, 0, None), ("f", 0, 0, None), ("g", 2, 0, None)]


@FOLDERS
def test_range_summary_keeps_its_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    warehouse = Warehouse.fresh(spark)
    for first, last in [(dt.date(2019, 1, 1), dt.date(2024, 12, 31)), (dt.date(2023, 3, 4), dt.date(2023, 3, 4))]:
        _, rows = duck_rows(folder, f"""
            SELECT police_district, count(*), count(DISTINCT case_number),
                   list_sort(list(date_diff('microsecond', incident_timestamp, updated_on) / 3600000000.0)
                             FILTER (WHERE updated_on IS NOT NULL))
            FROM ({staging.STAGED_INCIDENTS_SQL}) WHERE incident_date BETWEEN '{first}' AND '{last}' GROUP BY 1""")
        found = {r.police_district: r for r in jobs.date_range_summary(spark, folder, first, last, warehouse).collect()}
        assert found.keys() == {r[0] for r in rows}
        for district, n, cases, lags in rows:
            got = found[district]
            assert got.rows == n and abs(got.approx_cases - cases) <= 0.05 * cases
            for q, lag in ((0.5, got.median_lag_hours), (0.9, got.p90_lag_hours)):
                if not lags:
                    assert lag is None
                    continue
                ranks = [i for i, x in enumerate(lags, 1) if math.isclose(x, lag, rel_tol=1e-12)]
                assert min(abs(i - math.ceil(q * len(lags))) for i in ranks) <= max(1, 0.01 * len(lags))


def all_costs(x, least, price):
    """Cost and starts of every way to cut ``x``."""
    if len(x) == 0:
        return [(0.0, 0, [])]
    found = []
    for k in range(least, len(x) + 1):
        own = float(((x[-k:] - x[-k:].mean()) ** 2).sum()) + price
        found += [(round(c + own, 6), n + 1, starts + [len(x) - k]) for c, n, starts in all_costs(x[:-k], least, price)]
    return found


def test_cuts_match_every_way_to_cut():
    rng = np.random.default_rng(2)
    for n in [*range(1, 15)] * 3:
        x = rng.poisson(3, n) + 8 * (np.arange(n) > n // 2) * rng.integers(0, 2)
        price = math.log(n) * float(np.mean(np.diff(x.astype(float)) ** 2)) if n > 1 else 0.0
        want = min(all_costs(x, 3, price))[2] if n >= 6 else [0]
        assert change_points.best_cuts(x, 3) == want
    assert change_points.best_cuts(np.full(400, 7)) == [0]


def test_change_points_cover_the_calendar(spark, small_dir):
    series = jobs.rolling_28_day_district(spark, small_dir).toPandas()
    found = jobs.district_change_points(spark, small_dir).toPandas().sort_values(["police_district", "segment_start"])
    for district, own in series.groupby("police_district"):
        segments = found[found.police_district == district]
        days = [d for s in segments.itertuples() for d in np.arange(s.segment_start, s.segment_end + dt.timedelta(1), dtype="datetime64[D]")]
        assert days == sorted(own["date"].astype("datetime64[s]").to_numpy().astype("datetime64[D]"))
        assert segments.change.isna().sum() == 1


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@FOLDERS
def test_misspelt_words(spark, request, which):
    folder = request.getfixturevalue(which)
    want = set()
    for column in ("block", "location_description"):
        _, rows = duck_rows(folder, f"SELECT {column} FROM landed_incidents WHERE {column} IS NOT NULL AND "
                                    r"regexp_full_match(file_path, '.*chicago_crime_.*\.csv')")
        counts = Counter(w for (text,) in rows for w in re.findall(r"[^\W\d_]+", text) if len(w) >= 5)
        for a in counts:
            for b in counts:
                if one_edit(a, b) and (counts[a], b) < (counts[b], a):
                    want.add((column, a, b, counts[a], counts[b]))
    found = [tuple(r) for r in jobs.misspelt_place_names(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_near_repeats_across_cell_borders(spark):
    from precinct.operators.near_repeats import near_repeats

    places = [-1969, -1312, -1311, -657, -656, -1, 1, 655, 656, 1311, 1312, 1968]
    rows = [(str(x), "THEFT", x, 5, dt.datetime(2024, 1, 1)) for x in places]
    found = near_repeats(spark.createDataFrame(
        rows, "id string, crime_category string, x_coordinate long, y_coordinate long, incident_timestamp timestamp_ntz"))
    assert {int(r.id): r.near_repeats for r in found.collect()} == {
        x: sum(abs(x - other) <= 656 for other in places) - 1 for x in places}
