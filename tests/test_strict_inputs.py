"""Input that must be refused, set aside or kept, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from precinct import jobs, schemas
from precinct.operators import history, profiles, staging
from precinct.plans import extract, load
from precinct.plans.warehouse import Warehouse
from precinct.sources import api, landing


@pytest.mark.parametrize("body, accepted", [
    ('[{"a": "1"}]', True), ('\n[{"a": "1"}]\r\n', True), ("[]", True), ('[{"a":"1"}] x]', False),
    ('[{"a":"1"}][]', False), ('[{"a":"1"}', False), ('{"a": [1]}', False), ("[1], [2]", False), ("", False),
    ('[{"a":"1", "a":"2"}]', True), (None, False),
])
def test_page_bodies(spark, body, accepted):
    assert api.rejected_pages(_page(spark, body)).isEmpty() == accepted


def _page(spark, body):
    """The only page of a run over January 2024."""
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(1, 1, start, end, 0, 100, end, 200, body)],
        "fetch_id long, run_id long, window_start timestamp_ntz, window_end timestamp_ntz, page_offset long, "
        "page_limit long, fetched_at timestamp_ntz, http_status int, body string")


def test_the_last_of_repeated_keys_counts(spark):
    rows = api.page_records(_page(spark, '[{"a":"1","b":true,"a":"2"},{"b":[1, {"z":1,"a":2}]}]'))
    assert [r.record for r in rows.orderBy("record_index").collect()] == [
        {"a": "2", "b": "True"}, {"b": '[1,{"z":1,"a":2}]'}]


def test_an_empty_month_is_complete_and_writes_no_file(spark, tmp_path):
    folder = tmp_path / "landing"
    assert extract.extract_month(spark, _page(spark, "[]"), dt.date(2024, 2, 3), str(folder)).isEmpty()
    assert not folder.exists()


def test_without_a_date_the_first_complete_month_is_extracted(spark, tmp_path):
    pages = _page(spark, '[{"id":"1"}]')
    failed = pages.withColumns({"run_id": F.lit(2), "fetch_id": F.lit(2), "http_status": F.lit(500),
                                "window_start": F.lit(dt.datetime(2023, 12, 1)).cast("timestamp_ntz")})
    pages.union(failed.select(pages.columns)).write.parquet(str(tmp_path / "api_pages.parquet"))
    rows = jobs.monthly_extract(spark, str(tmp_path), landing_dir=str(tmp_path / "landing"))
    assert [r.id for r in rows.collect()] == ["1"]
    assert (tmp_path / "landing" / "chicago_crime_20240101.csv").exists()


def test_a_refresh_without_a_date_takes_the_first_complete_month(spark, tmp_path, monkeypatch):
    _page(spark, '[{"id":"1"}]').write.parquet(str(tmp_path / "api_pages.parquet"))
    _landed(spark, [{}]).write.parquet(str(tmp_path / "landed_incidents.parquet"))
    spark.createDataFrame([], ", ".join(f"{c} string" for c in schemas.HISTORY_COLUMNS)).write.parquet(
        str(tmp_path / "crime_type_history.parquet"))
    monkeypatch.setattr(jobs.refresh, "monthly_refresh", lambda spark, run_date, **others: run_date)
    assert jobs.monthly_refresh(spark, str(tmp_path), warehouse=Warehouse(spark, str(tmp_path))) == dt.date(2024, 2, 10)


def test_pages_without_records_cannot_be_flattened(spark):
    with pytest.raises(ValueError, match="no records"):
        api.flatten_records(api.page_records(_page(spark, "[]")))


def _landed(spark, rows):
    columns = ["file_path", "file_modified_at", *schemas.RAW_DATA_COLUMNS]
    kinds = ["timestamp_ntz" if c == "file_modified_at" else "string" for c in columns]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                                 ", ".join(f"`{c}` {k}" for c, k in zip(columns, kinds)))


def test_impossible_values_are_set_aside(spark):
    landed = _landed(spark, [
        {"id": "1", "date": "2024-06-31T10:00:00.000"}, {"id": "2", "date": "2024-06-30T10:00:00.000", "beat": "9" * 20},
        {"id": "3", "date": "2024-06-30T10:00:00.000", "beat": "0111"}])
    assert {r.id for r in staging.cast_violations(landed).collect()} == {"1", "2"}
    assert [r.id for r in staging.stage_incidents(staging.clean_rows(landed)).collect()] == ["3"]
    assert landing.previous_month_rows(landed, dt.date(2024, 7, 5)).count() == 2


@pytest.mark.parametrize("first, then", [([2], [1, 2]), ([], [1, 2]), ([1], [1, 2])])
def test_raw_table_ends_with_the_newest_version(spark, first, then):
    warehouse = Warehouse.fresh(spark)
    path = "/landing/feed/chicago_crime_20240101.csv"

    def versions(days):
        return _landed(spark, [{"file_path": path, "file_modified_at": dt.datetime(2024, 2, d), "id": str(d)}
                               for d in days])

    if first:
        load.load_pending(versions(first), warehouse)
    load.load_pending(versions(then), warehouse)
    assert [r.id for r in load.read_raw(warehouse).collect()] == ["2"]


def test_repeated_type_key_fails_the_snapshot(spark):
    row = [None] * len(schemas.DIM_CRIME_TYPE_COLUMNS)
    row[schemas.DIM_CRIME_TYPE_COLUMNS.index("crime_type_key")] = "k"
    current = spark.createDataFrame([tuple(row)] * 2, ", ".join(f"{c} string" for c in schemas.DIM_CRIME_TYPE_COLUMNS))
    with pytest.raises(Exception, match="more than once"):
        history.current_rows(current).collect()


def test_only_repeated_ids_are_compared_by_file_and_version(spark):
    found = profiles.duplicate_ids(_landed(spark, [
        {"id": "1", "file_path": "a", "updated_on": "x"}, {"id": "1", "file_path": "b", "updated_on": "x"},
        {"id": "2", "file_path": "a"}, {"file_path": "a"}, {"file_path": "b"}]))
    assert [tuple(r) for r in found.collect()] == [("1", 2, 2, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Join")  # the join comes first; the plan shows the last step on top
