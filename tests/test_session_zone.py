"""Zone-less times stay put when the session runs in another time zone."""

from __future__ import annotations

import pytest

from precinct import jobs, schemas
from precinct.operators import dimensions, history, ordering, staging
from precinct.sources import landing
from tests.oracle import assert_same_rows

CASES = [
    (jobs.previous_month_filter, landing.previous_month_rows_sql(jobs.DEFAULT_RUN_DATE)),
    (jobs.history_as_of, history.history_as_of_sql(jobs.DEFAULT_HISTORY_AS_OF)),
    (jobs.crime_type_snapshot, history.snapshot_merge_sql(
        dimensions.CRIME_TYPE_DIMENSION_SQL, jobs.DEFAULT_SNAPSHOT_AS_OF)),
    (jobs.ordered_page, ordering.ordered_page_sql(
        staging.STAGED_INCIDENTS_SQL, schemas.STAGE_COLUMNS, *jobs.DEFAULT_PAGE_WINDOW,
        jobs.DEFAULT_PAGE_OFFSET, jobs.DEFAULT_PAGE_LIMIT)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_session_zone(spark, small_dir, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert_same_rows(job(spark, small_dir), small_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
