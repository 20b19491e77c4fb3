"""Cleaning odd values, forecasting area risk and taking landing files back, on small made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from precinct import jobs, schemas
from precinct.operators import cleaning, profiles, revisions, risk
from precinct.plans import daily_mart, load, withdrawal
from precinct.plans.build import ModelChain
from precinct.plans.current_incidents import CurrentIncidents
from precinct.plans.warehouse import Warehouse
from tests.oracle import assert_same_rows

JANUARY, FEBRUARY, MARCH = (f"/landing/a/chicago_crime_2024{m}01.csv" for m in ("01", "02", "03"))
LANDED_SCHEMA = "file_path string, file_modified_at timestamp_ntz, " + ", ".join(
    f"{c} string" for c in schemas.RAW_DATA_COLUMNS)


def landed(spark, *rows):
    """Made-up landed rows; a file's version is the month in its name."""
    def complete(row):
        values = dict.fromkeys(schemas.LANDED_COLUMNS) | {"file_path": JANUARY} | row
        values["file_modified_at"] = dt.datetime.strptime(values["file_path"][-12:-4], "%Y%m%d")
        return tuple(values[c] for c in schemas.LANDED_COLUMNS)
    return spark.createDataFrame([complete(r) for r in rows], LANDED_SCHEMA)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cleaned_incidents_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.clean_incidents(spark, data_dir), data_dir, cleaning.CLEAN_INCIDENTS_SQL)


def test_bad_values_are_emptied_and_counted(spark):
    noon = "2024-01-05T12:30:00"
    # Deliberately malformed values, made up for this test.
    cleaned = cleaning.clean_rows(landed(
        spark,
        {"id": " 1 ", "date": "01/05/2024 12:30:00 PM", "primary_type": " theft ", "ward": "N/A", "year": "1999"},
        {"id": "2", "date": "01/05/2024 12:30:00 AM", "x_coordinate": "0", "y_coordinate": "0", "latitude": "41.5"},
        {"id": "3", "date": noon, "latitude": "9" * 400, "beat": "9" * 30, "arrest": "yes", "domestic": "TRUE"},
        {"id": "4", "date": "02/30/2024 01:00:00 PM"}, {"id": "5", "date": "13:00"}, {"id": " ", "date": noon}, {}))
    rows = {r.id: r for r in cleaning.clean_incidents(cleaned).collect()}
    assert set(rows) == {"1", "2", "3"}
    assert rows["1"].incident_timestamp == dt.datetime(2024, 1, 5, 12, 30)
    assert (rows["1"].crime_category, rows["1"].ward, rows["1"].incident_year) == ("THEFT", None, 2024)
    assert rows["2"].incident_timestamp == dt.datetime(2024, 1, 5, 0, 30)
    assert rows["2"].latitude is rows["2"].x_coordinate is None
    assert rows["3"].latitude is rows["3"].beat is rows["3"].was_arrested is None and rows["3"].is_domestic
    emptied = {r.column_name: r.emptied_values for r in cleaning.emptied_values(cleaned).collect()}
    assert emptied == {"ward": 1, "x_coordinate": 1, "y_coordinate": 1, "latitude": 2, "beat": 1, "arrest": 1,
                       "date": 2, "id": 1}
    assert sorted(r.reason for r in cleaning.rows_set_aside(cleaned).collect()) == [
        "no id", "no id, no incident time", "no incident time", "no incident time"]


def weekly_features(spark, counts):
    """Feature rows of areas whose weekly counts are the rows of ``counts``."""
    rows, first = [], dt.date(2022, 1, 3)
    for area, series in enumerate(counts.tolist()):
        for week, n in enumerate(series):
            def past(weeks):
                return sum(series[week - weeks:week]) if week >= weeks else None
            rows.append((1, area, 1, first + dt.timedelta(weeks=week), n, past(4), past(52),
                         series[week + 1] if week + 1 < len(series) else None))
    return spark.createDataFrame(rows, "police_district bigint, community_area bigint, ward bigint, week_start date, "
                                       "incidents bigint, incidents_prev_4 bigint, incidents_prev_52 bigint, "
                                       "next_incidents bigint")


def test_risk_is_learned_from_earlier_weeks_only(spark):
    counts = np.random.default_rng(5).poisson([[2.0], [5.0], [9.0], [0.0]], (4, 80))
    counts[3, 70:] = 50  # an area that begins late
    result = risk.area_risk_forecast(weekly_features(spark, counts)).toPandas()
    assert len(result) == 4 * 53 and result.predicted_incidents.ge(0).all()
    changed = counts.copy()
    changed[:, 71:] += 40
    key = ["community_area", "week_start"]
    again = risk.area_risk_forecast(weekly_features(spark, changed)).toPandas()
    both = result.merge(again, on=key)
    early = both.week_start < dt.date(2022, 1, 3) + dt.timedelta(weeks=71)
    assert (both.predicted_incidents_x == both.predicted_incidents_y)[early].all() and not early.all()

    # The weights of one week, by least squares over all earlier rows.
    week, rows, wanted = 60, [], []
    def features(series, w):
        month = series[w - 4:w].sum() / 4 if w >= 4 else series[w]
        return [series[w], month, series[w - 52:w].sum() / 52 if w >= 52 else month]
    for series in counts:
        for w in range(week):
            rows.append(features(series, w))
            wanted.append(series[w + 1])
    x, strength = np.array(rows), risk.PRIOR_WEIGHT
    weights = np.linalg.solve(x.T @ x + strength * np.eye(3), x.T @ np.array(wanted) + strength * np.array([0, 0, 1]))
    got = result[result.week_start == dt.date(2022, 1, 3) + dt.timedelta(weeks=week)].set_index("community_area")
    for area, series in enumerate(counts):
        assert got.predicted_incidents[area] == pytest.approx(max(0.0, np.dot(weights, features(series, week))))
    assert got.risk_rank.tolist() == got.predicted_incidents.rank(ascending=False, method="min").tolist()


def test_risk_beats_the_recent_mean(spark, small_dir):
    rows = jobs.area_risk_forecast(spark, small_dir).toPandas().dropna(subset=["actual_incidents", "baseline_incidents"])
    error = (rows.predicted_incidents - rows.actual_incidents) ** 2
    assert error.sum() < ((rows.baseline_incidents - rows.actual_incidents) ** 2).sum()


def test_withdrawn_files_leave_every_table_and_return(spark):
    area = {"district": "1", "community_area": "2", "ward": "3", "primary_type": "THEFT", "fbi_code": "06"}
    raw = landed(
        spark,
        area | {"id": "1", "date": "2024-01-05T01:00:00", "updated_on": "2024-01-06"},
        area | {"id": "2", "date": "2024-01-07T01:00:00", "updated_on": "2024-01-08"},
        area | {"id": "1", "date": "2024-01-05T01:00:00", "updated_on": "2024-02-06", "arrest": "true", "file_path": FEBRUARY},
        area | {"id": "3", "date": "2024-02-05T01:00:00", "file_path": FEBRUARY},
        area | {"id": "4", "date": "2024-03-05T01:00:00", "file_path": MARCH})
    warehouse = Warehouse.fresh(spark)
    load.load_pending(raw, warehouse)
    daily_mart.refresh_daily_mart(warehouse)

    def check(kept):
        for got, want in [
                (CurrentIncidents(warehouse).read(), profiles.current_versions(kept)),
                (daily_mart.read_daily_mart(warehouse), ModelChain(kept).mart_daily), (load.read_raw(warehouse), kept)]:
            assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))

    changes = {r.id: r for r in withdrawal.withdraw_files(raw, warehouse, [FEBRUARY, "/landing/unknown.csv"]).collect()}
    assert {i: r.action for i, r in changes.items()} == {"1": "reverted", "3": "removed"}
    assert changes["1"].changed_columns == ["source_file", "updated_on", "was_arrested"]
    assert (changes["1"].withdrawn_file, changes["1"].source_file) == (FEBRUARY, JANUARY)
    assert changes["3"].changed_columns is changes["3"].source_file is None
    check(raw.where("file_path != '%s'" % FEBRUARY))

    assert [r.id for r in withdrawal.withdraw_files(raw, warehouse, [MARCH]).collect()] == ["4"]
    check(raw.where("file_path = '%s'" % JANUARY))

    assert load.load_pending(raw, warehouse).count() == 3
    daily_mart.refresh_daily_mart(warehouse)
    current = CurrentIncidents(warehouse)
    current.merge(current.new_files(raw))
    check(raw)


def test_withdrawal_matches_sql(spark, small_dir):
    assert_same_rows(jobs.withdraw_files(spark, small_dir), small_dir, revisions.withdrawal_changes_sql())
