"""The models against DuckDB SQL over the same tables, on small and odd data."""

from __future__ import annotations

import pytest

from precinct import jobs
from precinct.operators import dimensions, marts, staging
from precinct.sources import landing
from tests.oracle import assert_same_rows

CASES = [
    (jobs.stg_incidents, staging.STAGED_INCIDENTS_SQL),
    (jobs.dim_crime_type, dimensions.CRIME_TYPE_DIMENSION_SQL),
    (jobs.dim_location, dimensions.LOCATION_DIMENSION_SQL),
    (jobs.dim_date, dimensions.CALENDAR_DIMENSION_SQL),
    (jobs.mart_daily_by_area, marts.DAILY_MART_SQL),
    (jobs.mart_area_yearly, marts.YEARLY_MART_SQL),
    (jobs.landing_file_match, landing.LANDING_FILE_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_model_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_fact_keys_are_gap_free_and_ordered(spark, odd_dir):
    fact = jobs.fct_events(spark, odd_dir)
    stage = jobs.stg_incidents(spark, odd_dir)
    rows = fact.orderBy("crime_event_key").collect()
    assert [r.crime_event_key for r in rows] == list(range(1, stage.count() + 1))

    def sort_key(r):
        return (r.incident_date is None, r.incident_date or 0, r.id is None, r.id or "",
                r.crime_category is None, r.crime_category or "")
    keys = [sort_key(r) for r in rows]
    assert keys == sorted(keys)


def test_fact_keys_match_dimensions(spark, small_dir):
    fact = jobs.fct_events(spark, small_dir)
    assert_same_rows(
        fact.drop("crime_event_key"), small_dir, marts.KEYED_FACT_SQL,
        columns=[c for c in fact.columns if c != "crime_event_key"])
