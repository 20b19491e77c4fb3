"""Taking wrongly landed files back out of the raw table, the current incidents and the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.operators.revisions import withdrawal_changes
from precinct.plans import load
from precinct.plans.current_incidents import CurrentIncidents
from precinct.plans.daily_mart import refresh_daily_mart
from precinct.plans.warehouse import Warehouse
from precinct.sources.landing import raw_rows


def withdraw_files(landed: DataFrame, warehouse: Warehouse, paths: list[str]) -> DataFrame:
    """Withdraw every version of the files at ``paths``; one row per incident that vanishes or falls back.

    Only buckets with an incident of these files and days with one are rebuilt. A path that was never
    loaded changes nothing. Loading the files again restores the tables.
    """
    raw = raw_rows(landed)
    current = CurrentIncidents(warehouse)
    current.merge(current.new_files(raw.where(~F.col("file_path").isin(load.withdrawn_files(warehouse)))))
    load.withdraw(warehouse, paths)
    out = F.col("file_path").isin([*load.withdrawn_files(warehouse), *paths])
    before, after = current.withdraw(raw.where(~out), raw.where(F.col("file_path").isin(paths)))
    changes = warehouse.replace("CORE", "withdrawal_changes", withdrawal_changes(before, after))
    refresh_daily_mart(warehouse)
    return changes
