"""Merging current incidents by bucket, checks counted while models are written, and the mart's audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.readwriter import DataFrameWriter

from precinct import jobs, steps
from precinct.operators import cleaning, profiles, quality
from precinct.plans import load
from precinct.plans.build import recorded_checks, rebuild_models
from precinct.plans.current_incidents import CurrentIncidents
from precinct.plans.warehouse import Warehouse
from precinct.sources import tables
from precinct.sources.landing import VERSION_KEY
from tests.oracle import assert_same_rows


def test_a_merge_leaves_other_buckets_alone(spark, small_dir):
    raw = jobs.raw_incidents(spark, small_dir)
    smallest = raw.groupBy(*VERSION_KEY).count().orderBy("count", *VERSION_KEY).limit(1).cache()
    current = CurrentIncidents(Warehouse.fresh(spark), buckets=200)
    current.merge(raw.join(smallest, VERSION_KEY, "left_anti"))
    folders = dict(current.folders)
    late = raw.join(smallest, VERSION_KEY, "left_semi")
    current.merge(current.new_files(late))
    changed = {b for b in folders if current.folders[b] != folders[b]}
    assert changed == set(current.touched(late)) and 0 < len(changed) < 200
    assert_same_rows(current.read().drop("source_modified_at"), small_dir, profiles.CURRENT_STATE_SQL)
    assert current.new_files(raw).isEmpty()

    before, after = current.withdraw(raw.join(smallest, VERSION_KEY, "left_anti"), late)
    want = profiles.current_versions(raw.join(smallest, VERSION_KEY, "left_anti"))
    assert current.read().exceptAll(want).isEmpty() and want.exceptAll(current.read()).isEmpty()
    assert current.new_files(raw).count() == late.count()


def test_current_state_grows_with_its_warehouse(spark, odd_dir):
    warehouse = Warehouse.fresh(spark)
    for _ in range(2):
        assert_same_rows(jobs.incident_current_state(spark, odd_dir, warehouse), odd_dir, profiles.CURRENT_STATE_SQL)


def test_checks_counted_on_write_equal_a_scan(spark, odd_dir):
    warehouse = Warehouse.fresh(spark)
    rebuild_models(spark, jobs.raw_incidents(spark, odd_dir), warehouse)
    counted = recorded_checks(warehouse)
    assert len(counted) == sum(map(len, quality.NOT_NULL_CHECKS.values())) + 1
    models = jobs.built_models(spark, odd_dir, warehouse)
    fast, full = quality.quality_report(models, counted), quality.quality_report(models)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, full.collect()))
    warehouse.replace("STAGE", "stg_incidents", models.stg_incidents.limit(0))
    assert not any(model == "stg_incidents" for model, *_ in recorded_checks(warehouse))


def test_daily_mart_leaves_a_finished_audit_row(spark, small_dir, monkeypatch):
    warehouse = Warehouse.fresh(spark)
    monkeypatch.setattr(Warehouse, "fresh", lambda spark: warehouse)
    jobs.mart_daily_by_area(spark, small_dir)
    (row,) = warehouse.read("AUDIT", "run_audit").collect()
    assert (row.model_name, row.status) == ("mart_daily_by_area", "SUCCESS")


def test_export_writes_months_with_rows_only(spark, small_dir, tmp_path):
    assert steps.monthly_csv_export(spark, small_dir, dt.date(2031, 5, 1), str(tmp_path)).isEmpty()
    assert not any(tmp_path.iterdir())
    assert steps.monthly_csv_export(spark, small_dir, dt.date(2024, 5, 1), str(tmp_path)).count() > 0
    assert [f.name for f in tmp_path.iterdir()] == ["chicago_crime_20240401.csv"]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_choosing_current_rows_moves_each_row_once(spark, small_dir):
    assert _shuffles(profiles.current_versions(jobs.raw_incidents(spark, small_dir))) == 1


def test_a_merge_compares_only_incidents_of_the_new_files(spark, small_dir):
    raw = jobs.raw_incidents(spark, small_dir).where("id IS NOT NULL")
    smallest = raw.groupBy(*VERSION_KEY).count().orderBy("count", *VERSION_KEY).limit(1).cache()
    late = raw.join(smallest, VERSION_KEY, "left_semi")
    current = CurrentIncidents(Warehouse.fresh(spark), buckets=2)
    current.merge(raw.join(smallest, VERSION_KEY, "left_anti"))
    _, after = current.merge(late)
    assert after.count() == late.select("id").distinct().count() < current.read().count()


def test_pending_rows_are_loaded_where_they_lie(spark, small_dir):
    assert _shuffles(jobs.raw_file_load(spark, small_dir)) == 0


def test_cleaning_moves_each_row_once(spark, small_dir):
    cleaned = cleaning.clean_rows(tables.landed_incidents(spark, small_dir))
    assert _shuffles(cleaning.clean_incidents(cleaned)) == 1


def test_a_withdrawal_compares_only_incidents_of_its_files(spark, small_dir):
    raw = jobs.raw_incidents(spark, small_dir).where("id IS NOT NULL")
    smallest = raw.groupBy(*VERSION_KEY).count().orderBy("count", *VERSION_KEY).limit(1).cache()
    late = raw.join(smallest, VERSION_KEY, "left_semi")
    current = CurrentIncidents(Warehouse.fresh(spark), buckets=2)
    current.merge(raw)
    before, _ = current.withdraw(raw.join(smallest, VERSION_KEY, "left_anti"), late)
    assert before.count() == late.select("id").distinct().count() < current.read().count()


def test_merged_rows_move_to_their_bucket_once(spark, small_dir, monkeypatch):
    plans = []
    write = DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *columns: (
        plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, *columns))[1])
    CurrentIncidents(Warehouse.fresh(spark)).merge(jobs.raw_incidents(spark, small_dir))
    assert [p.count("Exchange ") for p in plans] == [1]
