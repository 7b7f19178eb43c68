"""Streaming jobs run to completion over a dataset's tables, replayed as several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from cifhouse.operators.changes import IS_RELOADED
from cifhouse.operators.grouping import aggregate
from cifhouse.queries.readback import (
    COUNT_COLUMNS,
    with_latest_load,
    with_table_row_counts,
    with_total_row_count,
)
from cifhouse.queries.refreshes import ARCHIVE_REFRESH_OPTIONS, LOADED_TABLES
from cifhouse.queries.shared_sql import PARSED_CTE, VERSIONS_CTE
from cifhouse.queries.timings import VALID_TIMINGS_CTE
from cifhouse.runtime.scratch import Scratch
from cifhouse.sources.dataset import Dataset
from cifhouse.streaming import loads, monitors
from cifhouse.streaming.feeds import Schedule, replay
from cifhouse.warehouse.schemas import CHANGE_LOG, OUTCOMES, REGISTRY, WORKLIST


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetched files into an empty warehouse and return row counts per loaded entry."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox()
    loads.load_fetches(
        replay(dataset.fetches()), warehouse, _create_run_once_schedule(spark)
    ).awaitTermination()
    return with_table_row_counts(warehouse.read(REGISTRY), warehouse)


_ROW_COUNT_COLUMNS_SQL = ", ".join(
    f"coalesce(sum(max_length) FILTER (table_name = '{table}'), 0)::BIGINT AS {column}"
    for table, column in COUNT_COLUMNS.items()
)

STREAM_REFRESH_SQL = f"""
WITH {PARSED_CTE}
SELECT experiment_id, fetched_ts AS run_ts, hash_sum, {_ROW_COUNT_COLUMNS_SQL}
FROM winners LEFT JOIN extents USING (fetch_id) GROUP BY 1, 2, 3"""


def stream_worklist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a stream of load requests and return each entry's request count and final stored state."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*LOADED_TABLES)
    requests = replay(dataset.table(WORKLIST))
    loads.serve_requests(
        requests,
        warehouse,
        dataset.archive(),
        _create_run_once_schedule(spark),
        ARCHIVE_REFRESH_OPTIONS,
    ).awaitTermination()
    request_stats = aggregate(
        warehouse.read(OUTCOMES).filter("experiment_id IS NOT NULL"),
        ["experiment_id"],
        "sum(worklist_rows) AS requests",
        f"bool_or({IS_RELOADED}) AS reloaded",
    )
    return with_total_row_count(
        with_latest_load(request_stats, warehouse).drop("hash_sum"), warehouse
    )


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of change log rows into the registry and return the final registry."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(REGISTRY)
    loads.merge_load_records(
        replay(dataset.table(CHANGE_LOG)), warehouse, _create_run_once_schedule(spark)
    ).awaitTermination()
    return warehouse.read(REGISTRY)


STREAM_REGISTRY_UPSERT_SQL = """
SELECT * FROM (SELECT * FROM registry UNION ALL SELECT * FROM change_log)
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY run_ts DESC, hash_sum DESC) = 1"""


def stream_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entry versions in the feed that are not in the registry."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox()
    fetches = replay(dataset.table("fetched_files"))
    monitors.watch_versions(
        fetches, dataset.table(REGISTRY), warehouse, _create_run_once_schedule(spark)
    ).awaitTermination()
    return monitors.read_new_versions(warehouse)


STREAM_NEW_VERSIONS_SQL = f"""
WITH {VERSIONS_CTE}
SELECT experiment_id, hash_sum, min(fetched_ts) AS first_ts, max(fetched_ts) AS last_ts, count(*) AS fetches
FROM versions ANTI JOIN registry USING (experiment_id, hash_sum) WHERE hash_sum IS NOT NULL GROUP BY ALL"""


def stream_fault_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid files as they arrive and return daily counts by validation status."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox()
    monitors.watch_faults(
        replay(dataset.fetches()), warehouse, _create_run_once_schedule(spark)
    ).awaitTermination()
    return monitors.read_daily_fault_counts(warehouse)


STREAM_FAULT_MONITOR_SQL = f"""
WITH {PARSED_CTE}
SELECT timezone('UTC', fetched_ts)::DATE AS fetch_day, count(*) AS fetches,
       count(*) FILTER (verdict = 'failed') AS failed, count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'ragged') AS ragged, count(*) FILTER (verdict = 'sound') AS sound
FROM verdicts GROUP BY 1"""


def stream_stage_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of timings into hourly mean and maximum durations per stage."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox()
    monitors.watch_stages(
        replay(dataset.table("stage_timings")),
        warehouse,
        _create_run_once_schedule(spark),
    ).awaitTermination()
    return monitors.read_hourly_stage_stats(warehouse)


STREAM_STAGE_MEANS_SQL = f"""
WITH {VALID_TIMINGS_CTE}
SELECT to_timestamp(floor(epoch(started_ts) / 3600) * 3600) AS window_start, stage, count(*) AS measurements,
       avg(elapsed_s) AS mean_seconds, max(elapsed_s) AS max_seconds
FROM measured GROUP BY 1, 2"""


def _create_run_once_schedule(spark: SparkSession) -> Schedule:
    return Schedule(Scratch(spark, "progress").location)
