"""Extract and load jobs: CSV round trips, reruns and pending-version semantics."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from precinct import jobs, schemas
from precinct.plans import extract, load
from precinct.plans.warehouse import Warehouse
from precinct.sources import ledger, tables
from tests.oracle import assert_same_rows, duck_rows


def _landed_row(path, modified, **values):
    row = {c: None for c in schemas.LANDED_COLUMNS}
    row.update(file_path=path, file_modified_at=modified, **values)
    return tuple(row[c] for c in schemas.LANDED_COLUMNS)


LANDED_SCHEMA = ", ".join(["file_path string", "file_modified_at timestamp_ntz"]
                          + [f"{c} string" for c in schemas.RAW_DATA_COLUMNS])


def test_raw_load_adds_pending_rows_once(spark, small_dir):
    warehouse = Warehouse.fresh(spark)
    load.seed_ledger(warehouse, tables.load_ledger(spark, small_dir))
    landed = tables.landed_incidents(spark, small_dir)
    added = load.load_pending(landed, warehouse)
    assert_same_rows(added, small_dir, f"""
        WITH v AS ({ledger.PENDING_VERSIONS_SQL})
        SELECT l.file_path, {", ".join("l." + c for c in schemas.RAW_DATA_COLUMNS)}
        FROM landed_incidents l JOIN v ON l.file_path = v.file_path
         AND l.file_modified_at = v.file_modified_at""")
    again = load.load_pending(landed, warehouse)
    assert again.count() == 0


def test_new_version_replaces_earlier_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    path = "/landing/feed-01/chicago_crime_20240101.csv"
    first = spark.createDataFrame([
        _landed_row(path, dt.datetime(2024, 2, 1), id="1", date="2024-01-05T10:00:00.000"),
        _landed_row(path, dt.datetime(2024, 2, 1), id="2", date="2024-01-06T10:00:00.000"),
        _landed_row("/landing/feed-01/chicago_crime_20240101.csv.partial", dt.datetime(2024, 2, 1),
                    id="9"),
    ], LANDED_SCHEMA)
    assert load.load_pending(first, warehouse).count() == 2
    second = spark.createDataFrame([
        _landed_row(path, dt.datetime(2024, 3, 1), id="1", date="2024-01-05T10:00:00.000"),
        _landed_row(path, dt.datetime(2024, 3, 1), id="3", date="2024-01-20T10:00:00.000"),
        _landed_row(path, dt.datetime(2024, 3, 1), id="3", date="2024-01-20T10:00:00.000"),
    ], LANDED_SCHEMA)
    pending = ledger.pending_versions(
        __import__("precinct.sources.landing", fromlist=["x"]).file_versions(second),
        load.read_ledger(warehouse)).collect()
    assert [r.replaces_version for r in pending] == [True]
    assert load.load_pending(second, warehouse).count() == 3
    raw = load.read_raw(warehouse)
    assert sorted(r.id for r in raw.collect()) == ["1", "3", "3"]
    assert load.read_ledger(warehouse).where(F.col("status") == "LOADED").count() == 2


# Values made up for the test: commas, quotes, line breaks, outer spaces, non-ASCII.
TRICKY = ['a,b', 'say "hi"', 'two\nlines', '  padded  ', 'MÜLLER ÑANDÚ', ' ', '"', ',']


def test_landing_csv_round_trip_keeps_values(spark, tmp_path):
    rows = [(str(i), v, None if i % 2 else "x") for i, v in enumerate(TRICKY)]
    df = spark.createDataFrame(rows, "id string, block string, ward string")
    path = str(tmp_path / "landing" / "chicago_crime_20240101.csv")
    extract.write_landing_csv(df, path)
    back = extract.read_landing_csv(spark, path, ["id", "block", "ward"])
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_empty_text_and_null_survive_a_read_back(spark, tmp_path):
    path = str(tmp_path / "landing" / "chicago_crime_20240101.csv")
    extract.write_landing_csv(spark.createDataFrame([("1", ""), ("2", None)], "id string, block string"), path)
    assert {r.id: r.block for r in extract.read_landing_csv(spark, path, ["id", "block"]).collect()} == {
        "1": "", "2": None}


def test_landing_area_aligns_headers_by_name(spark, tmp_path):
    root = tmp_path / "landing"
    a = spark.createDataFrame([("1", "True", "2024-01-01T00:00:00.000")], "id string, arrest string, date string")
    b = spark.createDataFrame([("x", "2", "2024-02-01T00:00:00.000")], "block string, id string, date string")
    extract.write_landing_csv(a, str(root / "chicago_crime_20240101.csv"))
    extract.write_landing_csv(b, str(root / "chicago_crime_20240201.csv"))
    (root / "manual").mkdir()
    (root / "manual" / "chicago_crime_20240301.CSV").write_text("id\n7\n")
    rows = {r.id: r for r in load.read_landing_area(spark, str(root)).collect()}
    assert rows["1"].arrest == "True" and rows["1"].block is None
    assert rows["2"].block == "x" and rows["2"].arrest is None
    assert rows["1"].file_path.endswith("chicago_crime_20240101.csv")
    picked = load.load_pending(load.read_landing_area(spark, str(root)),
                               Warehouse(spark, str(tmp_path / "wh")))
    assert sorted(r.id for r in picked.collect()) == ["1", "2"]


def test_malformed_row_aborts_load(spark, tmp_path):
    root = tmp_path / "landing"
    good = root / "chicago_crime_20240101.csv"
    good.parent.mkdir(parents=True)
    # A made-up file whose second data row has one field too many.
    good.write_text('id,date\n1,2024-01-01T00:00:00.000\n2,2024-01-02T00:00:00.000,extra\n')
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(Exception):
        load.load_pending(load.read_landing_area(spark, str(root)), warehouse)
    assert load.read_raw(warehouse).count() == 0
    assert load.read_ledger(warehouse).count() == 0


def test_monthly_extract_round_trip(spark, small_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    rows = jobs.monthly_extract(spark, small_dir, dt.date(2020, 2, 10), landing_dir)
    flat = jobs.union_key_flatten(spark, small_dir)
    latest = jobs.latest_complete_extract(spark, small_dir).collect()
    run = [r.run_id for r in latest if r.window_start == dt.datetime(2020, 1, 1)][0]
    scan = jobs.json_page_scan(spark, small_dir).where(F.col("run_id") == run)
    expected = flat.join(scan.select("fetch_id", "record_index"), ["fetch_id", "record_index"],
                         "left_semi").drop("fetch_id", "record_index")
    cols = [c for c in rows.columns]
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(
        map(tuple, expected.select(*cols).collect()), key=repr)
    assert os.path.isdir(os.path.join(landing_dir, "chicago_crime_20200101.csv"))
    written = rows.count()
    again = jobs.monthly_extract(spark, small_dir, dt.date(2020, 2, 10), landing_dir)
    assert again.count() == written


def test_monthly_refresh_replaces_the_extracted_month(spark, small_dir):
    month = jobs.monthly_extract(spark, small_dir, dt.date(2020, 2, 10)).count()
    _, [(others,)] = duck_rows(small_dir, """
        SELECT count(*) FROM (
          SELECT file_path FROM landed_incidents WHERE regexp_full_match(file_path, '.*chicago_crime_.*\\.csv')
          QUALIFY file_modified_at = max(file_modified_at) OVER (PARTITION BY file_path))
        WHERE file_path <> '/landing/feed-00/chicago_crime_20200101.csv'""")
    steps = {r.step: r for r in jobs.monthly_refresh(spark, small_dir, dt.date(2020, 2, 10)).collect()}
    assert steps["extract"].row_count == month
    for model in ("stg_incidents", "fct_events"):
        assert steps[f"build {model}"].row_count == others + month
    assert steps["checks"].detail.endswith("of 30 checks failed")


def test_monthly_extract_fails_without_complete_run(spark, small_dir, tmp_path):
    with pytest.raises(RuntimeError):
        jobs.monthly_extract(spark, small_dir, dt.date(2019, 3, 1), str(tmp_path / "landing"))


def test_model_rebuild_counts_match_sql(spark, odd_dir):
    from precinct.operators import dimensions, marts, staging
    from precinct.plans import build
    sql = build.rebuild_counts_sql({
        "stg_incidents": staging.STAGED_INCIDENTS_SQL,
        "dim_crime_type": dimensions.CRIME_TYPE_DIMENSION_SQL,
        "dim_location": dimensions.LOCATION_DIMENSION_SQL,
        "dim_date": dimensions.CALENDAR_DIMENSION_SQL,
        "fct_events": marts.KEYED_FACT_SQL,
        "mart_daily_by_area": marts.DAILY_MART_SQL,
        "mart_area_yearly": marts.YEARLY_MART_SQL,
    })
    assert_same_rows(jobs.model_rebuild(spark, odd_dir), odd_dir, sql)


def test_failed_model_stops_dependents_and_keeps_previous_tables(spark, small_dir, tmp_path):
    from precinct.plans import build
    from precinct.sources import landing
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    raw = landing.raw_rows(tables.landed_incidents(spark, small_dir))
    build.rebuild_models(spark, raw, warehouse)
    before = warehouse.current_path("MART", "fct_events")
    # A made-up malformed timestamp makes staging fail.
    broken = raw.withColumn("date", F.lit("not a time"))
    with pytest.raises(RuntimeError):
        build.rebuild_models(spark, broken, warehouse)
    assert warehouse.current_path("MART", "fct_events") == before
    assert warehouse.read("STAGE", "stg_incidents").count() == raw.count()
