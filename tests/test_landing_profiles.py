"""Landing bookkeeping and raw-data profiles against DuckDB SQL."""

from __future__ import annotations

import pytest

from precinct import jobs, schemas
from precinct.operators import ordering, profiles, staging
from precinct.sources import landing, ledger
from tests.oracle import assert_same_rows

CASES = [
    (jobs.pending_file_versions, ledger.PENDING_VERSIONS_SQL),
    (jobs.ledger_reconciliation, ledger.LEDGER_RECONCILIATION_SQL),
    (jobs.ledger_duplicate_loads, ledger.DUPLICATE_LOADS_SQL),
    (jobs.previous_month_filter, landing.previous_month_rows_sql(jobs.DEFAULT_RUN_DATE)),
    (jobs.ordered_page, ordering.ordered_page_sql(
        staging.STAGED_INCIDENTS_SQL, schemas.STAGE_COLUMNS, *jobs.DEFAULT_PAGE_WINDOW,
        jobs.DEFAULT_PAGE_OFFSET, jobs.DEFAULT_PAGE_LIMIT)),
    (jobs.raw_cast_violations, staging.CAST_VIOLATIONS_SQL),
    (jobs.header_drift, profiles.HEADER_DRIFT_SQL),
    (jobs.null_profile_monthly, profiles.NULL_PROFILE_SQL),
    (jobs.duplicate_incident_ids, profiles.DUPLICATE_IDS_SQL),
    (jobs.incident_current_state, profiles.CURRENT_STATE_SQL),
    (jobs.category_case_variants, profiles.CATEGORY_VARIANTS_SQL),
    (jobs.iucr_fbi_conflicts, profiles.IUCR_FBI_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
