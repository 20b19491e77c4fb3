"""The monthly end-to-end run.

Steps, each a Spark job over the previous step's stored output:

1. extract the month before the run date from the API pages into a landing
   file (fails when that month has no complete extract run);
2. read the landing area (the existing landed rows plus the new file) and
   load every pending file version into the raw table, recording the ledger;
3. rebuild all models from the raw table, with the audit around the daily mart;
4. evaluate the declared data checks over the stored models;
5. merge the new crime-type dimension into the type-2 history and store it.

The result has one row per step with what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct import schemas
from precinct.operators import history as type_history
from precinct.operators import quality
from precinct.plans import extract, load
from precinct.plans.build import MODEL_LAYERS, rebuild_models, stored_row_counts
from precinct.plans.warehouse import Warehouse
from precinct.sources import landing

STEP_SCHEMA = "step string, detail string, row_count bigint"


def table_rows(warehouse: Warehouse) -> dict[str, int]:
    """Row counts of the raw table and of every stored model."""
    stored = {r.model_name: r.row_count for r in stored_row_counts(warehouse).collect()}
    return {load.RAW_TABLE: load.read_raw(warehouse).count(), **{name: stored.get(name, 0) for name, _, _ in MODEL_LAYERS}}


def bring_up_to_date(landed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the pending landing files and replace every model; one row per table with its rows before and after."""
    before = table_rows(warehouse)
    load.load_pending(landed, warehouse)
    rebuild_models(warehouse.spark, load.read_raw(warehouse), warehouse)
    after = table_rows(warehouse)
    return warehouse.spark.createDataFrame([(name, before[name], after[name]) for name in after],
                                           "table_name string, rows_before bigint, rows_after bigint")


def monthly_refresh(spark: SparkSession, pages: DataFrame, landed: DataFrame,
                    history: DataFrame, run_date: dt.date, warehouse: Warehouse,
                    landing_dir: str, feed: str) -> DataFrame:
    """Run all steps; the month extracted to ``landing_dir`` is a new version of its file in ``feed``."""
    steps: list[tuple[str, str, int]] = []

    extracted = extract.extract_month(spark, pages, run_date, landing_dir)
    steps.append(("extract", landing_dir, extracted.count()))

    name = F.regexp_extract("file_path", "[^/]+$", 0)
    new_files = load.read_landing_area(spark, landing_dir).withColumn("file_path", F.concat(F.lit(f"{feed}/"), name))
    area = landed.select("file_path", "file_modified_at", *schemas.RAW_DATA_COLUMNS) \
        .unionByName(new_files)
    added = load.load_pending(area, warehouse)
    steps.append(("load", load.raw_table_path(warehouse), added.count()))

    raw = landing.raw_rows(load.read_raw(warehouse))
    built = rebuild_models(spark, raw, warehouse)
    for r in built.collect():
        steps.append((f"build {r.model_name}", r.layer, r.row_count))

    models = quality.BuiltModels(**{name: warehouse.read(layer, name)
                                    for name, layer, _ in MODEL_LAYERS})
    report = warehouse.replace("AUDIT", "quality_report", quality.quality_report(models))
    failed = report.where(~F.col("passed")).count()
    steps.append(("checks", f"{failed} of {report.count()} checks failed", failed))

    as_of = dt.datetime(run_date.year, run_date.month, run_date.day)
    merged = type_history.merge_snapshot(history, models.dim_crime_type, as_of)
    stored = warehouse.replace("CORE_HISTORY", "crime_type_history", merged)
    steps.append(("snapshot", f"as of {as_of:%Y-%m-%d %H:%M}", stored.count()))
    return spark.createDataFrame(steps, STEP_SCHEMA)
