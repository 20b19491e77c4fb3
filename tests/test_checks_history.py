"""Data checks, type-2 history and the build audit against DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from precinct import jobs
from precinct.operators import audit, dimensions, history, quality
from tests.oracle import assert_same_rows

CASES = [
    (jobs.check_not_null, quality.NOT_NULL_FAILURES_SQL),
    (jobs.check_accepted_values, quality.ACCEPTED_VALUES_FAILURES_SQL),
    (jobs.check_unique, quality.UNIQUE_FAILURES_SQL),
    (jobs.check_relationships, quality.RELATIONSHIP_FAILURES_SQL),
    (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    (jobs.history_as_of, history.history_as_of_sql(jobs.DEFAULT_HISTORY_AS_OF)),
    (jobs.history_changes, history.HISTORY_CHANGES_SQL),
    (jobs.crime_type_snapshot, history.snapshot_merge_sql(
        dimensions.CRIME_TYPE_DIMENSION_SQL, jobs.DEFAULT_SNAPSHOT_AS_OF)),
    (jobs.run_audit, audit.RUN_AUDIT_SQL),
    (jobs.build_durations, audit.BUILD_DURATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_snapshot_is_idempotent(spark, small_dir):
    from precinct.sources import tables
    current = jobs.model_chain(spark, small_dir).dim_crime_type
    at = dt.datetime(2025, 2, 1)
    once = history.merge_snapshot(tables.crime_type_history(spark, small_dir), current, at)
    twice = history.merge_snapshot(once, current, at)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
