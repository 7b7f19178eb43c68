"""Drills: stop a load at its most awkward moment, start it again, and report what is stored."""

from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cifhouse.operators.registry import get_latest_loads
from cifhouse.plans.refresh import refresh
from cifhouse.queries.readback import with_old_seq_id, with_total_row_count
from cifhouse.queries.refreshes import ARCHIVE_REFRESH_OPTIONS, LOADED_TABLES
from cifhouse.queries.shared_sql import PARSED_CTE
from cifhouse.runtime.scratch import Scratch
from cifhouse.sources.dataset import Dataset
from cifhouse.streaming.feeds import Schedule, replay
from cifhouse.streaming.loads import load_fetches
from cifhouse.warehouse import Warehouse
from cifhouse.warehouse.schemas import CHANGE_LOG, REGISTRY
from cifhouse.warehouse.tables import DataFramesByTable


class PlannedStop(RuntimeError):
    """Ends a job on purpose, as a crash would."""


class FaultInjectingWarehouse(Warehouse):
    """Lets some loads pass, then stops its job right after a write of bronze rows, before the registry has it."""

    def __init__(self, spark: SparkSession, location: str, passing_loads: int = 0):
        super().__init__(spark, location)
        self._passing_loads = passing_loads

    def replace(self, entries: DataFrame, rows: DataFramesByTable) -> None:
        super().replace(entries, rows)
        if REGISTRY not in rows:
            if not self._passing_loads:
                raise PlannedStop("Stopped for a recovery drill")
            self._passing_loads -= 1


def refresh_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh between its table writes and its registry merge, and run it again."""
    data = Dataset(spark, data_dir)
    location = data.sandbox(CHANGE_LOG, *LOADED_TABLES).location
    with suppress(PlannedStop):
        refresh(
            FaultInjectingWarehouse(spark, location),
            data.table("worklist"),
            data.archive(),
            ARCHIVE_REFRESH_OPTIONS,
        )

    warehouse = Warehouse(spark, location)
    refresh(warehouse, data.table("worklist"), data.archive(), ARCHIVE_REFRESH_OPTIONS)
    return with_total_row_count(
        get_latest_loads(warehouse.read(REGISTRY)), warehouse, how="full"
    )


def stream_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a streaming load between its second batch's write and the record of its progress, and resume it."""
    data = Dataset(spark, data_dir)
    warehouse = data.sandbox("bronze_exptl")
    last_seq_id = warehouse.last_seq_id
    fetches = replay(data.fetches())
    schedule = Schedule(Scratch(spark, "progress").location)

    def run(target: Warehouse) -> None:
        load_fetches(
            fetches, target, schedule, tables=("bronze_exptl",)
        ).awaitTermination()

    try:
        run(FaultInjectingWarehouse(spark, warehouse.location, passing_loads=1))
    except StreamingQueryException as stopped:
        if PlannedStop.__name__ not in str(stopped):
            raise
    run(warehouse)
    return with_old_seq_id(warehouse.read("bronze_exptl"), last_seq_id)


STREAM_REFRESH_RESTART_SQL = f"""
WITH {PARSED_CTE}
SELECT experiment_id, seq_id AS old_seq_id, entry_id, method
FROM bronze_exptl ANTI JOIN winners USING (experiment_id)
UNION ALL
SELECT experiment_id, NULL, entry_id, method FROM typed_bronze_exptl SEMI JOIN winners USING (fetch_id)"""
