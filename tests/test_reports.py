"""Reports against DuckDB SQL, and the approximate summaries against exact counts."""

from __future__ import annotations

import math

import pytest

from precinct import jobs
from precinct.operators import reports
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (jobs.stage_reconciliation, reports.STAGE_RECONCILIATION_SQL),
    (jobs.calendar_gaps_by_district, reports.CALENDAR_GAPS_SQL),
    (jobs.area_year_over_year, reports.AREA_YOY_SQL),
    (jobs.month_over_month_district, reports.MONTH_OVER_MONTH_SQL),
    (jobs.category_yoy_change, reports.CATEGORY_YOY_SQL),
    (jobs.domestic_share_by_place, reports.DOMESTIC_SHARE_SQL),
    (jobs.beat_ranking, reports.BEAT_RANKING_SQL),
    (jobs.daily_trend, reports.daily_trend_sql(jobs.DEFAULT_TREND_BY)),
    (jobs.district_ranking, reports.district_ranking_sql(jobs.DEFAULT_RANKING_K)),
    (jobs.incident_map_points, reports.incident_map_points_sql(jobs.DEFAULT_MAP_YEAR,
                                                               jobs.DEFAULT_MAP_CATEGORY)),
    (jobs.arrest_rate_by_category_year, reports.ARREST_RATE_BY_CATEGORY_YEAR_SQL),
    (jobs.violent_share_monthly, reports.VIOLENT_SHARE_SQL),
    (jobs.weekday_hour_profile, reports.WEEKDAY_HOUR_SQL),
    (jobs.rolling_28_day_district, reports.ROLLING_28_SQL),
    (jobs.top_areas_per_year, reports.TOP_AREAS_SQL),
    (jobs.severity_mix_by_district, reports.SEVERITY_MIX_SQL),
    (jobs.incident_grid_density, reports.GRID_DENSITY_SQL),
    (jobs.reporting_lag_profile, reports.REPORTING_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_daily_trend_by_category(spark, small_dir):
    assert_same_rows(jobs.daily_trend(spark, small_dir, "crime_category"), small_dir,
                     reports.daily_trend_sql("crime_category"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_distinct_cases_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.police_district, r.year): r for r in jobs.approx_distinct_cases(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, f"""
        SELECT police_district, CAST(year(incident_date) AS INTEGER), count(*),
               count(DISTINCT case_number) FROM ({reports._STAGE}) GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for district, year, rows, distinct in exact:
        r = got[(district, year)]
        assert r.rows == rows
        assert abs(r.approx_cases - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_lag_quantiles_within_rank_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, lags = duck_rows(data_dir, f"""
        SELECT police_district, (epoch_us(updated_on) - epoch_us(incident_timestamp)) / 3600000000.0
        FROM ({reports._STAGE}) WHERE incident_timestamp IS NOT NULL AND updated_on IS NOT NULL""")
    by_district: dict = {}
    for d, v in lags:
        by_district.setdefault(d, []).append(v)
    for r in jobs.approx_lag_quantiles(spark, data_dir).collect():
        values = sorted(by_district[r.police_district])
        assert r.rows == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_blocks_meet_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, counts = duck_rows(data_dir, """
        SELECT block, count(*) FROM landed_incidents
        WHERE regexp_full_match(file_path, '.*chicago_crime_.*\\.csv') AND block IS NOT NULL
        GROUP BY block""")
    n = sum(c for _, c in counts)
    exact = dict(counts)
    got = {r.block: r.approx_rows for r in jobs.approx_top_blocks(spark, data_dir).collect()}
    for block, c in exact.items():
        if c >= 0.005 * n:
            assert block in got
    for block, approx in got.items():
        assert exact[block] >= 0.004 * n
        assert abs(approx - exact[block]) <= 0.001 * n
