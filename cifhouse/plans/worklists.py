"""Jobs that decide what the next refresh should load."""

from dataclasses import replace

from pyspark.sql import DataFrame

from cifhouse.plans.deploy import evolve_schema
from cifhouse.plans.refresh import DEFAULT_OPTIONS, RefreshOptions, refresh
from cifhouse.quality.archive import drift
from cifhouse.runtime.scratch import materialize
from cifhouse.sources.archive import Archive
from cifhouse.sources.id_file import read_id_file
from cifhouse.warehouse import Warehouse
from cifhouse.warehouse.schemas import REGISTRY, WORKLIST, get_control_schemas


def replace_worklist(warehouse: Warehouse, worklist_df: DataFrame) -> DataFrame:
    """Overwrite the stored worklist with the given rows, unmodified, and read it back."""
    warehouse.define(get_control_schemas(WORKLIST))
    warehouse.overwrite({WORKLIST: worklist_df})
    return warehouse.read(WORKLIST)


def seed_from_id_file(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the worklist with one forced request per line of a text file."""
    return replace_worklist(warehouse, read_id_file(warehouse.spark, path))


def seed_from_drift(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Overwrite the worklist with the archive's unregistered and changed entries, and return the full drift report.

    Entries removed from the archive are reported, but their rows are not deleted.
    """
    drift_df = materialize(drift(files_df, warehouse.read(REGISTRY)), "drift")
    loadable_df = drift_df.filter("drift IN ('unregistered', 'changed')")
    replace_worklist(
        warehouse, loadable_df.selectExpr("experiment_id", "false AS is_forced")
    )
    return drift_df


def backfill(
    warehouse: Warehouse,
    archive: Archive | DataFrame | str,
    options: RefreshOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Add the spec's new columns and backfill them by forcing a reload of every registered entry."""
    evolve_schema(warehouse, options.filled)
    worklist_df = warehouse.read(REGISTRY).selectExpr(
        "experiment_id", "true AS is_forced"
    )
    return refresh(warehouse, worklist_df, archive, replace(options, limit=None))
