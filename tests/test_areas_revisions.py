"""Area comparisons, incident revisions, merges and dimension drift against DuckDB SQL."""

from __future__ import annotations

import pytest

from precinct import jobs
from precinct.operators import areas, audit, revisions
from precinct.plans.warehouse import Warehouse
from precinct.sources import ledger
from precinct.sources.landing import LANDING_FILE_VERSIONS_SQL
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (jobs.dimension_drift_by_run, audit.DIMENSION_DRIFT_SQL),
    (jobs.area_reporting_lag, areas.AREA_LAG_SQL),
    (jobs.arrest_rate_vs_expected, areas.EXPECTED_ARRESTS_SQL),
    (jobs.area_week_features, areas.AREA_WEEKS_SQL),
    (jobs.incident_revisions, revisions.REVISIONS_SQL),
    (jobs.incident_merge, revisions.merge_changes_sql(ledger.PENDING_VERSIONS_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_merging_again_changes_nothing(spark, small_dir):
    warehouse = Warehouse.fresh(spark)
    assert jobs.incident_merge(spark, small_dir, warehouse).count() > 0
    assert jobs.incident_merge(spark, small_dir, warehouse).count() == 0


def test_warehouse_update_replaces_tables_once(spark, small_dir):
    first = {r.table_name: r for r in jobs.warehouse_update(spark, small_dir).collect()}
    assert first["raw_incidents"].rows_after > first["raw_incidents"].rows_before > 0
    # The newest version of each picked file, whatever the order of loading.
    _, [(want,)] = duck_rows(small_dir, f"""
        SELECT count(*) FROM landed_incidents JOIN (
          SELECT file_path, max(file_modified_at) AS file_modified_at FROM ({LANDING_FILE_VERSIONS_SQL}) GROUP BY 1)
        USING (file_path, file_modified_at)""")
    assert first["raw_incidents"].rows_after == first["fct_events"].rows_after == want

    warehouse = Warehouse.fresh(spark)
    jobs.warehouse_update(spark, small_dir, warehouse)
    again = jobs.warehouse_update(spark, small_dir, warehouse).collect()
    assert all(r.rows_before == r.rows_after == first[r.table_name].rows_after for r in again)
    audited = warehouse.read("AUDIT", "run_audit")
    assert audited.count() == 14 and audited.where("status != 'SUCCESS'").isEmpty()
