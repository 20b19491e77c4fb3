"""Building the models from RAW rows, in memory or into a warehouse.

``ModelChain`` composes the seven models lazily for one RAW DataFrame. The
dimensions are cached: they are small (bounded by the number of crime types,
police areas and days, not by incidents) and every later model joins them.

``rebuild_models`` stores each model in its layer in dependency order. Each
stored table cuts the lineage for the next model, so a lost executor only
repeats work since the last written table, and a failed model leaves its
previous version current and stops the models that depend on it.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from precinct import schemas
from precinct.operators import audit, dimensions, facts, marts, quality, staging
from precinct.plans.lineage import spread
from precinct.plans.warehouse import Warehouse

MODEL_LAYERS = [
    ("stg_incidents", "STAGE", []),
    ("dim_crime_type", "CORE", ["stg_incidents"]),
    ("dim_location", "CORE", ["stg_incidents"]),
    ("dim_date", "CORE", ["stg_incidents"]),
    ("fct_events", "MART", ["stg_incidents", "dim_crime_type", "dim_location", "dim_date"]),
    ("mart_daily_by_area", "MART", ["fct_events", "dim_crime_type", "dim_location", "dim_date"]),
    ("mart_area_yearly", "MART", ["fct_events", "dim_location", "dim_date"]),
]

RUN_EVENT_LOG = "model_run_events"


class ModelChain:
    """The models over one RAW DataFrame, composed lazily."""

    def __init__(self, raw: DataFrame):
        self.raw = raw

    @cached_property
    def stage(self) -> DataFrame:
        """Staging rows as a plain projection, so readers scan only the columns they use.

        The stored build (``rebuild_models``) writes them once for all models.
        """
        return staging.stage_incidents(self.raw)

    @cached_property
    def dim_crime_type(self) -> DataFrame:
        return dimensions.dim_crime_type(self.stage)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.stage)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.stage)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.fct_events(self.stage, self.dim_date, self.dim_location, self.dim_crime_type)

    @cached_property
    def keyed(self) -> DataFrame:
        """Incidents with their dimension keys, for everything that needs no row key."""
        return facts.keyed_incidents(self.stage, self.dim_date, self.dim_location, self.dim_crime_type)

    @cached_property
    def mart_daily(self) -> DataFrame:
        return marts.mart_daily_by_area(self.keyed, self.dim_date, self.dim_location,
                                        self.dim_crime_type)

    @cached_property
    def mart_yearly(self) -> DataFrame:
        return marts.mart_area_yearly(self.keyed, self.dim_date, self.dim_location)


def record_run_event(warehouse: Warehouse, model_name: str, event_type: str,
                     at: dt.datetime | None = None) -> None:
    """Append one start or finish event of a model build to the run log."""
    spark = warehouse.spark
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    event_id = int(at.timestamp() * 1_000_000)
    row = spark.createDataFrame([(event_id, model_name, event_type, at)], schemas.RUN_EVENT_SCHEMA)
    warehouse.append(RUN_EVENT_LOG, row.coalesce(1))


def store_audit(warehouse: Warehouse) -> DataFrame:
    """Derive the audit table from the recorded starts and finishes."""
    events = warehouse.read_log(RUN_EVENT_LOG, schemas.RUN_EVENT_SCHEMA)
    return warehouse.replace("AUDIT", "run_audit", audit.run_audit(events))


def recorded_checks(warehouse: Warehouse) -> dict[tuple[str, str, str], int]:
    """Failures by (model, column, check), counted while the current versions of the models were written."""
    if not warehouse.exists("AUDIT", "model_checks"):
        return {}
    current = {name: warehouse.current_path(layer, name) for name, layer, _ in MODEL_LAYERS}
    return {(r.model_name, r.column_name, r.check_name): r.failures
            for r in warehouse.read("AUDIT", "model_checks").collect()
            if (current[r.model_name] or "").endswith(f"/{r.version}")}


def _observed_replace(warehouse: Warehouse, layer: str, name: str, build,
                      failures: list[tuple[str, str, str, str, int]]) -> DataFrame:
    """``audited_replace``, adding to ``failures`` what the model's checks count on the way."""
    seen = Observation()
    checks = quality.counted_on_write(name)
    stored = audited_replace(warehouse, layer, name, lambda: build().observe(
        seen, *[count.alias(f"{check}:{column}") for (column, check), count in checks.items()]))
    version = warehouse.current_path(layer, name).rsplit("/", 1)[1]
    failures += [(name, version, column, check, seen.get[f"{check}:{column}"]) for column, check in checks]
    return stored


def audited_replace(warehouse: Warehouse, layer: str, name: str, build) -> DataFrame:
    """Replace a table between a start and a finish event in the run log.

    A build that fails leaves only its start event; the next successful
    build's finish closes it, as the audit rules say.
    """
    record_run_event(warehouse, name, "start")
    stored = warehouse.replace(layer, name, build())
    record_run_event(warehouse, name, "finish")
    return stored


def _builders(stored: dict[str, DataFrame]):
    return {
        "stg_incidents": lambda raw: spread(staging.stage_incidents(raw)),
        "dim_crime_type": lambda raw: dimensions.dim_crime_type(stored["stg_incidents"]),
        "dim_location": lambda raw: dimensions.dim_location(stored["stg_incidents"]),
        "dim_date": lambda raw: dimensions.dim_date(stored["stg_incidents"]),
        "fct_events": lambda raw: facts.fct_events(
            stored["stg_incidents"], stored["dim_date"], stored["dim_location"],
            stored["dim_crime_type"]),
        "mart_daily_by_area": lambda raw: marts.mart_daily_by_area(
            stored["fct_events"], stored["dim_date"], stored["dim_location"],
            stored["dim_crime_type"]),
        "mart_area_yearly": lambda raw: marts.mart_area_yearly(
            stored["fct_events"], stored["dim_date"], stored["dim_location"]),
    }


def rebuild_models(spark: SparkSession, raw: DataFrame, warehouse: Warehouse,
                   only: list[str] | None = None) -> DataFrame:
    """Rebuild the models (all, or ``only`` and what they need) into ``warehouse``.

    Every build records its start and finish; the stored audit is derived from
    these events. Returns one row per written model: model_name, layer and row_count.
    """
    wanted = set(only) if only else {m for m, _, _ in MODEL_LAYERS}
    needed = set(wanted)
    for name, _, deps in reversed(MODEL_LAYERS):
        if name in needed:
            needed.update(deps)
    stored: dict[str, DataFrame] = {}
    builders = _builders(stored)
    failed: set[str] = set()
    cause: Exception | None = None
    written: list[tuple[str, str, int]] = []
    failures: list[tuple[str, str, str, str, int]] = []
    for name, layer, deps in MODEL_LAYERS:
        if name not in needed:
            continue
        if failed.intersection(deps):
            failed.add(name)
            continue
        try:
            def build(name=name):
                return builders[name](raw)
            table = _observed_replace(warehouse, layer, name, build, failures)
        except Exception as error:
            failed.add(name)
            cause = cause or error
            continue
        stored[name] = table
        if name in wanted:
            written.append((name, layer, table.count()))
    if failed.intersection(wanted):
        raise RuntimeError(f"models not rebuilt: {sorted(failed.intersection(wanted))}") from cause
    store_audit(warehouse)
    warehouse.replace("AUDIT", "model_checks", spark.createDataFrame(failures, schemas.MODEL_CHECK_SCHEMA).coalesce(1))
    return spark.createDataFrame(written, "model_name string, layer string, row_count bigint")


def stored_row_counts(warehouse: Warehouse) -> DataFrame:
    """Row counts of the stored models, read from the warehouse."""
    spark = warehouse.spark
    rows = [(name, layer, warehouse.read(layer, name).count())
            for name, layer, _ in MODEL_LAYERS if warehouse.exists(layer, name)]
    return spark.createDataFrame(rows, "model_name string, layer string, row_count bigint")


def rebuild_counts_sql(model_sql: dict[str, str]) -> str:
    """DuckDB oracle: written row counts per model, from each model's own SQL."""
    layers = {name: layer for name, layer, _ in MODEL_LAYERS}
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS model_name, '{layers[name]}' AS layer, count(*) AS row_count "
        f"FROM ({sql})" for name, sql in model_sql.items())
