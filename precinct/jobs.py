"""Runnable jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler or a notebook calls. Each reads the
source tables it needs from ``data_dir`` (one ``<table>.parquet`` dataset
per table), runs the library operators and returns the result DataFrame.
Jobs with stored outputs write them to a fresh warehouse below the session's
shared folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.operators import (areas, as_of, audit, change_points, cleaning, forecast, history, near_repeats as repeats,
                                ordering, profiles, quality, reports, revisions, risk, spatial, spelling, staging,
                                summaries)
from precinct.plans.build import MODEL_LAYERS, ModelChain, audited_replace, rebuild_models, recorded_checks, store_audit
from precinct.plans import daily_mart, extract, load, refresh, withdrawal
from precinct.plans.current_incidents import CurrentIncidents
from precinct.plans.lineage import spread
from precinct.plans.warehouse import Warehouse
from precinct.session import fresh_dir
from precinct.sources import api, landing, ledger, tables


def model_chain(spark: SparkSession, data_dir: str) -> ModelChain:
    """The seven models over the picked landed rows of ``data_dir``, composed lazily."""
    return ModelChain(landing.raw_rows(tables.landed_incidents(spark, data_dir)))


def stored_chain(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> ModelChain:
    """The models over a stored STAGE table, which is written first where ``warehouse`` has none.

    Marts that it holds are read as they are. For results that read staging rows several times, such as marts with their dimensions.
    """
    chain = model_chain(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    table = ("STAGE", "stg_incidents")
    chain.stage = warehouse.read(*table) if warehouse.exists(*table) else warehouse.replace(*table, spread(chain.stage))
    for name, stored in (("mart_daily", "mart_daily_by_area"), ("mart_yearly", "mart_area_yearly")):
        if warehouse.exists("MART", stored):
            setattr(chain, name, warehouse.read("MART", stored))
    return chain


# -- models ------------------------------------------------------------------

def stg_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staging rows, one per RAW row, stored as the STAGE table."""
    stage = spread(staging.stage_incidents(raw_incidents(spark, data_dir)))
    return Warehouse.fresh(spark).replace("STAGE", "stg_incidents", stage)


def dim_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exact (category, FBI code): hash key, profile and classes."""
    return model_chain(spark, data_dir).dim_crime_type


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per complete police area: hash key, smallest place type, mean coordinates and counts."""
    return model_chain(spark, data_dir).dim_location


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap-free calendar from the first to the last incident date."""
    return model_chain(spark, data_dir).dim_date


def fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row with date, location and crime-type keys and a gap-free row key."""
    return model_chain(spark, data_dir).fact


def mart_daily_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart, built between audit events and stored as a MART table."""
    warehouse = Warehouse.fresh(spark)
    chain = stored_chain(spark, data_dir, warehouse)
    mart = audited_replace(warehouse, "MART", "mart_daily_by_area", lambda: chain.mart_daily)
    store_audit(warehouse)
    return mart


def mart_area_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly incidents, arrests and domestic counts and rates per police area, stored as a MART table."""
    warehouse = Warehouse.fresh(spark)
    chain = stored_chain(spark, data_dir, warehouse)
    return warehouse.replace("MART", "mart_area_yearly", chain.mart_yearly)


# -- landing -----------------------------------------------------------------

def landing_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picked landing file versions with their row counts and date range."""
    return landing.file_versions(tables.landed_incidents(spark, data_dir))



# -- data checks ---------------------------------------------------------------

def built_models(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                 names: list[str] | None = None) -> quality.BuiltModels:
    """The stored models of ``warehouse``; without one, those in ``names`` (or all) are built first."""
    if warehouse is None:
        warehouse = Warehouse.fresh(spark)
        rebuild_models(spark, landing.raw_rows(tables.landed_incidents(spark, data_dir)), warehouse, names)
    return quality.BuiltModels(**{name: warehouse.read(layer, name) if warehouse.exists(layer, name) else None
                                  for name, layer, _ in MODEL_LAYERS})


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows breaking the not-null checks on id, timestamp and category, one row per failed column."""
    return quality.check_not_null(model_chain(spark, data_dir).stage)


def check_unique(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Repeated values of the dimensions' keys and the fact's row key."""
    checked = [model for model, _ in quality.UNIQUE_CHECKS]
    return quality.check_unique(built_models(spark, data_dir, warehouse, checked))


def check_relationships(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fact and daily-mart key values without a parent row in their dimension."""
    checked = [model for model, *_ in quality.RELATIONSHIP_CHECKS]
    return quality.check_relationships(built_models(spark, data_dir, warehouse, checked))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime-type severity levels outside LOW, MEDIUM, HIGH and CRITICAL."""
    return quality.check_accepted_values(model_chain(spark, data_dir).dim_crime_type)


def quality_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """All thirty declared checks with their failure counts.

    Missing and unaccepted values were counted while the models were written.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    if not warehouse.exists("MART", "mart_area_yearly"):
        rebuild_models(spark, raw_incidents(spark, data_dir), warehouse)
    return quality.quality_report(built_models(spark, data_dir, warehouse), recorded_checks(warehouse))


# -- history and audit -----------------------------------------------------------

# The snapshot time used when none is given: just after the newest incidents.
DEFAULT_SNAPSHOT_AS_OF = dt.datetime(2025, 1, 6, 6, 0, 0)
# The point in time used by the history lookup when none is given.
DEFAULT_HISTORY_AS_OF = dt.datetime(2023, 1, 1, 0, 0, 0)


def crime_type_snapshot(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """Merge today's crime-type dimension into the stored history and store the result."""
    current = model_chain(spark, data_dir).dim_crime_type
    stored = tables.crime_type_history(spark, data_dir)
    merged = history.merge_snapshot(stored, current, as_of)
    return Warehouse.fresh(spark).replace("CORE_HISTORY", "crime_type_history", merged)


def snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 history monthly snapshots would have built from nothing."""
    return history.replay_history(model_chain(spark, data_dir).stage)


def history_as_of(spark: SparkSession, data_dir: str,
                  t: dt.datetime = DEFAULT_HISTORY_AS_OF) -> DataFrame:
    """The crime-type versions valid at time ``t``."""
    return history.as_of(tables.crime_type_history(spark, data_dir), t)


def history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked change between consecutive versions of a crime type."""
    return history.changes(tables.crime_type_history(spark, data_dir))


def incident_type_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with the crime-type version valid when it happened."""
    return as_of.type_as_of(model_chain(spark, data_dir).stage, tables.crime_type_history(spark, data_dir))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per build start, SUCCESS once a later finish of its model exists."""
    return audit.run_audit(tables.model_run_events(spark, data_dir))


def build_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds, finished builds and build seconds per model and start day."""
    return audit.build_durations(audit.run_audit(tables.model_run_events(spark, data_dir)))


def dimension_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored dimension version: its rows and the keys added and removed since the one before."""
    return audit.dimension_drift(tables.dimension_versions(spark, data_dir))


# -- landing files and the load ledger ---------------------------------------------

# Run date of the monthly jobs when none is given.
DEFAULT_RUN_DATE = dt.date(2024, 7, 18)
# The month window and page of the paging job when none is given.
DEFAULT_PAGE_WINDOW = (dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1))
DEFAULT_PAGE_OFFSET = 100
DEFAULT_PAGE_LIMIT = 50_000


def pending_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picked file versions without a LOADED ledger row, flagged when they replace a loaded version."""
    versions = landing.file_versions(tables.landed_incidents(spark, data_dir))
    return ledger.pending_versions(versions, tables.load_ledger(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing path: newest landed version against the latest LOADED ledger row."""
    versions = landing.file_versions(tables.landed_incidents(spark, data_dir))
    return ledger.reconcile(versions, tables.load_ledger(spark, data_dir))


def ledger_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """File versions the ledger shows as LOADED more than once."""
    return ledger.duplicate_loads(tables.load_ledger(spark, data_dir))


def previous_month_filter(spark: SparkSession, data_dir: str,
                          run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Landed rows whose incident time lies in the month before ``run_date``."""
    return landing.previous_month_rows(tables.landed_incidents(spark, data_dir), run_date)


def ordered_page(spark: SparkSession, data_dir: str,
                 window: tuple[dt.datetime, dt.datetime] = DEFAULT_PAGE_WINDOW,
                 offset: int = DEFAULT_PAGE_OFFSET, limit: int = DEFAULT_PAGE_LIMIT) -> DataFrame:
    """One page of a window's staging rows in incident-time order, with positions."""
    return ordering.ordered_page(model_chain(spark, data_dir).stage, window[0], window[1], offset, limit)


def raw_cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw values, stored in a quarantine apart from the clean rows."""
    landed = tables.landed_incidents(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.replace("RAW", "landed_clean", staging.clean_rows(landed))
    return warehouse.replace("QUARANTINE", "raw_cast_violations", staging.cast_violations(landed))


# -- raw-data profiles -------------------------------------------------------------

def raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RAW rows: landed rows of files picked by the landing name pattern."""
    return landing.raw_rows(tables.landed_incidents(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file version: the data columns that hold any value."""
    return profiles.header_drift(tables.landed_incidents(spark, data_dir))


def null_profile_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULLs per raw data column and incident month."""
    return profiles.null_profile_monthly(raw_incidents(spark, data_dir))


def duplicate_incident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by several RAW rows, with file and version counts."""
    return profiles.duplicate_ids(raw_incidents(spark, data_dir))


def incident_current_state(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Current row per incident id, after merging the files that the stored table doesn't reflect yet."""
    current = CurrentIncidents(warehouse or Warehouse.fresh(spark))
    current.merge(current.new_files(raw_incidents(spark, data_dir)))
    return current.read().drop("source_modified_at")


def incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value of an incident that a later version of its report changed."""
    return revisions.incident_revisions(raw_incidents(spark, data_dir))


def incident_merge(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the pending landing files into the stored current incidents; one row per incident changed.

    A warehouse without that table starts with the incidents of the files already loaded.
    """
    current = CurrentIncidents(warehouse or Warehouse.fresh(spark))
    pending = F.broadcast(pending_file_versions(spark, data_dir).select(*landing.VERSION_KEY))
    raw = raw_incidents(spark, data_dir)
    current.merge(current.new_files(raw.join(pending, landing.VERSION_KEY, "left_anti")))
    return revisions.merge_changes(
        *current.merge(current.new_files(raw.join(pending, landing.VERSION_KEY, "left_semi"))))


def withdraw_files(spark: SparkSession, data_dir: str, paths: list[str] | None = None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Take landing files back out of the warehouse; one row per incident that vanishes or falls back.

    Without ``paths``, those that landed last are withdrawn. Without ``warehouse``, a new one is
    first given all landed files.
    """
    landed = tables.landed_incidents(spark, data_dir)
    if paths is None:
        versions = landing.file_versions(landed)
        last = versions.select(F.max("file_modified_at")).scalar()
        paths = [r.file_path for r in versions.where(F.col("file_modified_at") == last).collect()]
    if warehouse is None:
        warehouse = Warehouse.fresh(spark)
        load.load_pending(landed, warehouse)
        daily_mart.refresh_daily_mart(warehouse)
    return withdrawal.withdraw_files(landed, warehouse, paths)


def clean_incidents(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per incident from all landed files, with spellings and formats unified and bad values emptied.

    The rows set aside and the number of values emptied per column are stored beside it.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    landed = spread(tables.landed_incidents(spark, data_dir))
    cleaned = warehouse.replace("STAGE", "cleaned_rows", cleaning.clean_rows(landed))
    warehouse.replace("QUARANTINE", "rows_set_aside", cleaning.rows_set_aside(cleaned))
    warehouse.replace("QUARANTINE", "emptied_values", cleaning.emptied_values(cleaned))
    return warehouse.replace("CORE", "clean_incidents", cleaning.clean_incidents(cleaned))


def category_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only by case or surrounding white space."""
    return profiles.category_case_variants(raw_incidents(spark, data_dir))


def iucr_fbi_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence codes mapped to several FBI codes, with rows and shares."""
    return profiles.iucr_fbi_conflicts(model_chain(spark, data_dir).stage)


def misspelt_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of blocks and place types that differ by one letter from a more common one."""
    return spelling.misspelt_words(raw_incidents(spark, data_dir))


# -- reports -----------------------------------------------------------------------

# Parameters of the parameterised reports when none are given.
DEFAULT_TREND_BY = "police_district"
DEFAULT_RANKING_K = 10
DEFAULT_TOP_AREAS_K = 5
DEFAULT_MAP_YEAR = 2023
DEFAULT_MAP_CATEGORY = "THEFT"


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of totals from RAW down to both marts, and whether they balance."""
    models = built_models(spark, data_dir)
    return reports.stage_reconciliation(raw_incidents(spark, data_dir), models.stg_incidents,
                                        models.fct_events, models.mart_daily_by_area,
                                        models.mart_area_yearly)


def calendar_gaps_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days on which a police district recorded no incident."""
    chain = stored_chain(spark, data_dir)
    return reports.calendar_gaps_by_district(chain.keyed, chain.dim_date, chain.dim_location)


def area_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year: incidents and arrest rate beside the previous year's."""
    return reports.area_year_over_year(stored_chain(spark, data_dir).mart_yearly)


def month_over_month_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents per district with the change from the month before."""
    return reports.month_over_month_district(stored_chain(spark, data_dir).mart_daily)


def category_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly incidents per category with the change ratio from the year before."""
    return reports.category_yoy_change(stored_chain(spark, data_dir).mart_daily)


def domestic_share_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and domestic share per place type."""
    return reports.domestic_share_by_place(stored_chain(spark, data_dir).keyed)


def beat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest beats of each district, ties kept."""
    return reports.beat_ranking(model_chain(spark, data_dir).stage)


def daily_trend(spark: SparkSession, data_dir: str, by: str = DEFAULT_TREND_BY,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Daily incident totals per district or per category."""
    return reports.daily_trend(stored_chain(spark, data_dir, warehouse).mart_daily, by)


def district_ranking(spark: SparkSession, data_dir: str, k: int = DEFAULT_RANKING_K,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """The top ``k`` districts by incidents with the arrest rate from summed counts."""
    return reports.district_ranking(stored_chain(spark, data_dir, warehouse).mart_yearly, k)


def incident_map_points(spark: SparkSession, data_dir: str, year: int = DEFAULT_MAP_YEAR,
                        category: str = DEFAULT_MAP_CATEGORY,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Coordinates of the incidents of one year and category."""
    return reports.incident_map_points(stored_chain(spark, data_dir, warehouse).keyed, year, category)


def arrest_rate_by_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, arrests and arrest rate per year and category."""
    chain = stored_chain(spark, data_dir)
    return reports.arrest_rate_by_category_year(chain.keyed, chain.dim_date)


def violent_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly city-wide totals with the violent share."""
    return reports.violent_share_monthly(stored_chain(spark, data_dir).mart_daily)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrest rate per day of week and hour."""
    return reports.weekday_hour_profile(model_chain(spark, data_dir).stage)


def rolling_28_day_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily series per district with a trailing 28-day sum."""
    chain = stored_chain(spark, data_dir)
    return reports.rolling_28_day_district(chain.mart_daily, chain.dim_date)


def top_areas_per_year(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_AREAS_K) -> DataFrame:
    """The ``k`` busiest police areas of each year, ties kept."""
    return reports.top_areas_per_year(stored_chain(spark, data_dir).mart_yearly, k)


def severity_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district split by severity level."""
    return reports.severity_mix_by_district(stored_chain(spark, data_dir).mart_daily)


def incident_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests per 0.01-degree grid cell."""
    return reports.incident_grid_density(model_chain(spark, data_dir).stage)


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident year: exact median and 90th percentile update lag, and the late share."""
    return reports.reporting_lag_profile(model_chain(spark, data_dir).stage)


def area_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per police area and month: exact update lag quantiles beside the city's median."""
    return areas.area_reporting_lag(model_chain(spark, data_dir).stage)


def arrest_rate_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and district: arrests against those expected from its mix of crime types."""
    return areas.arrest_rate_vs_expected(stored_chain(spark, data_dir).mart_daily)


def area_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts per police area with past weeks' sums and the next week's incidents."""
    chain = stored_chain(spark, data_dir)
    return areas.area_week_features(chain.mart_daily, chain.dim_date, chain.dim_location)


def area_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Police areas ranked by the incidents expected in the next week, for each week of the last year."""
    features = Warehouse.fresh(spark).replace("MART", "area_week_features", area_week_features(spark, data_dir))
    return risk.area_risk_forecast(features)


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and year: rows and a HyperLogLog++ estimate of distinct case numbers."""
    return reports.approx_distinct_cases(model_chain(spark, data_dir).stage)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: approximate 50th, 90th and 99th percentile update lag."""
    return reports.approx_lag_quantiles(model_chain(spark, data_dir).stage)


def approx_top_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address blocks holding at least half a percent of all incidents."""
    return reports.heavy_hitter_blocks(raw_incidents(spark, data_dir))


# -- API pages ------------------------------------------------------------------------

def json_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted pages; rejected pages are stored with their reason."""
    pages = tables.api_pages(spark, data_dir)
    Warehouse.fresh(spark).replace("RAW", "rejected_pages", api.rejected_pages(pages))
    return api.page_records(pages).select(
        "fetch_id", "run_id", "window_start", "page_offset", "record_index", "record")


def union_key_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records as columns; the parsed records are kept between the key scan and the flattening."""
    records = api.page_records(tables.api_pages(spark, data_dir)).persist()
    return api.flatten_records(records)


def latest_complete_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month window: the latest complete extract run and its counts."""
    return api.latest_complete_runs(tables.api_pages(spark, data_dir))


def extract_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract run: pages, records, completeness and the first failure."""
    return api.run_summary(tables.api_pages(spark, data_dir)).select(
        "run_id", "window_start", "pages", "records", "started_at", "ended_at", "complete",
        "failure")


def extract_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of a window's latest complete run that earlier runs did not return."""
    return api.late_records(tables.api_pages(spark, data_dir))


# -- extract, load, build and refresh -----------------------------------------------------

# The folder of the landing area whose months the refresh extracts.
DEFAULT_FEED = "/landing/feed-00"


def monthly_extract(spark: SparkSession, data_dir: str,
                    run_date: dt.date | None = None,
                    landing_dir: str | None = None) -> DataFrame:
    """Write last month's landing file from the API pages; return its rows as read back.

    Without ``run_date``, it is the first month that has a complete extract run.
    """
    landing_dir = landing_dir or fresh_dir(spark, "landing")
    pages = tables.api_pages(spark, data_dir)
    return extract.extract_month(spark, pages, run_date or extract.first_run_date(pages), landing_dir)


def backfill_extract(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Write every month with a complete run; windows without one are stored aside."""
    landing_dir = landing_dir or fresh_dir(spark, "landing")
    written, missing = extract.backfill(spark, tables.api_pages(spark, data_dir), landing_dir)
    Warehouse.fresh(spark).replace("RAW", "windows_without_complete_run", missing)
    return written


def raw_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending landed file versions, starting from the given ledger."""
    warehouse = Warehouse.fresh(spark)
    load.seed_ledger(warehouse, tables.load_ledger(spark, data_dir))
    return load.load_pending(tables.landed_incidents(spark, data_dir), warehouse)


def model_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven models into a fresh warehouse; one row per written model."""
    return rebuild_models(spark, raw_incidents(spark, data_dir), Warehouse.fresh(spark))


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of the file versions that the load ledger does not leave pending."""
    pending = F.broadcast(pending_file_versions(spark, data_dir).select(*landing.VERSION_KEY))
    return tables.landed_incidents(spark, data_dir).join(pending, landing.VERSION_KEY, "left_anti")


def warehouse_update(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load pending landing files into a lasting warehouse and replace its models; rows before and after.

    Without ``warehouse``, a new one is first brought to the state that the load ledger describes.
    """
    landed = tables.landed_incidents(spark, data_dir)
    if warehouse is None:
        warehouse = Warehouse.fresh(spark)
        refresh.bring_up_to_date(loaded_rows(spark, data_dir), warehouse)
    return refresh.bring_up_to_date(landed, warehouse)


def daily_mart_refresh(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load pending landing files and rebuild only the days of the daily mart they touch; one row per change.

    Without ``warehouse``, a new one is first brought to the state that the load ledger describes.
    """
    landed = tables.landed_incidents(spark, data_dir)
    if warehouse is None:
        warehouse = Warehouse.fresh(spark)
        load.load_pending(loaded_rows(spark, data_dir), warehouse)
        daily_mart.refresh_daily_mart(warehouse)
    load.load_pending(landed, warehouse)
    return daily_mart.refresh_daily_mart(warehouse)


def monthly_refresh(spark: SparkSession, data_dir: str, run_date: dt.date | None = None,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Extract, land, load, rebuild, check and snapshot in one run; one row per step.

    Without ``run_date``, the first month that has a complete extract run is taken. Without
    ``warehouse``, a new one is first given the files that the load ledger lists.
    """
    pages = tables.api_pages(spark, data_dir)
    run_date = run_date or extract.first_run_date(pages)
    if warehouse is None:
        warehouse = Warehouse.fresh(spark)
        load.load_pending(loaded_rows(spark, data_dir), warehouse)
    return refresh.monthly_refresh(
        spark, pages=pages,
        landed=tables.landed_incidents(spark, data_dir),
        history=tables.crime_type_history(spark, data_dir), run_date=run_date,
        warehouse=warehouse, landing_dir=fresh_dir(spark, "landing"), feed=DEFAULT_FEED)


# -- hotspots and forecast -------------------------------------------------------------------

DEFAULT_HOTSPOTS_K = 8


def hotspot_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_HOTSPOTS_K) -> DataFrame:
    """Yearly k-means hotspots of incident coordinates."""
    return spatial.hotspots(model_chain(spark, data_dir).stage, k)


def daily_count_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Next ``horizon`` days per district, learned up to the last calendar day."""
    chain = stored_chain(spark, data_dir)
    series = reports.rolling_28_day_district(chain.mart_daily, chain.dim_date)
    end = chain.dim_date.select(F.max("date")).scalar()
    return forecast.forecast(series, end, horizon)


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current incident: others of its category within 200 m and 14 days."""
    return repeats.near_repeats(profiles.current_state(raw_incidents(spark, data_dir)))


def district_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of even incident level per district, with the change at each."""
    return change_points.district_change_points(rolling_28_day_district(spark, data_dir))


# The range summarised when none is given.
DEFAULT_RANGE = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def date_range_summary(spark: SparkSession, data_dir: str, from_date: dt.date = DEFAULT_RANGE[0],
                       to_date: dt.date = DEFAULT_RANGE[1], warehouse: Warehouse | None = None) -> DataFrame:
    """Incidents, distinct cases and reporting lag per district over a date range, both ends included.

    The answer is merged from daily summaries. A warehouse that holds them is all it reads.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    table = ("MART", "daily_summaries")
    if not warehouse.exists(*table):
        warehouse.replace(*table, summaries.daily_summaries(model_chain(spark, data_dir).stage))
    return summaries.range_summary(warehouse.read(*table), from_date, to_date)
