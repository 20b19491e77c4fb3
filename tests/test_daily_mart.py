"""The incremental daily mart against full builds."""

from __future__ import annotations

import pytest

from precinct import jobs
from precinct.plans import daily_mart, load
from precinct.plans.build import ModelChain
from precinct.plans.warehouse import Warehouse
from precinct.sources import ledger
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_changes_match_two_full_builds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.daily_mart_refresh(spark, data_dir), data_dir,
                     daily_mart.mart_changes_sql(ledger.PENDING_VERSIONS_SQL))


def test_refreshed_mart_equals_a_rebuild_and_keeps_other_days(spark, small_dir):
    warehouse = Warehouse.fresh(spark)
    load.load_pending(jobs.loaded_rows(spark, small_dir), warehouse)
    daily_mart.refresh_daily_mart(warehouse)
    first = {r.day: r.batch for r in warehouse.read(*daily_mart.BATCHES).collect()}

    changes = jobs.daily_mart_refresh(spark, small_dir, warehouse)
    changed_days = {r.date_key or 0 for r in changes.collect()}
    second = {r.day: r.batch for r in warehouse.read(*daily_mart.BATCHES).collect()}
    replaced = {day for day, batch in second.items() if first.get(day) != batch}
    assert changed_days and changed_days <= replaced < set(second)

    rebuilt = ModelChain(load.read_raw(warehouse)).mart_daily
    refreshed = daily_mart.read_daily_mart(warehouse)
    assert refreshed.count() == rebuilt.count()
    assert refreshed.exceptAll(rebuilt).isEmpty()

    assert jobs.daily_mart_refresh(spark, small_dir, warehouse).isEmpty()


def test_incidents_stay_in_place_while_the_mart_looks_up_dimensions(spark, small_dir):
    warehouse = Warehouse.fresh(spark)
    load.load_pending(jobs.loaded_rows(spark, small_dir), warehouse)
    daily_mart.refresh_daily_mart(warehouse)
    assert all(warehouse.exists("MART", f"daily_mart_{d}") for d in ("dim_crime_type", "dim_location", "dim_date"))
