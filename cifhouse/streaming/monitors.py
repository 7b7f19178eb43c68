"""Streaming monitors for the fetch feed and load stages, each paired with a reader for its current results.

No watermark is set by default, so late data is always counted and state grows with the number of
keys. Use Spark's RocksDB state store if the state outgrows the executor heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField

from cifhouse.functions.ids import normalize_id
from cifhouse.functions.texts import content_hash
from cifhouse.functions.values import is_finite, utc_date
from cifhouse.operators import extract
from cifhouse.operators.grouping import aggregate, get_latest_per_key
from cifhouse.operators.registry import VERSION_KEY
from cifhouse.runtime.scratch import Scratch
from cifhouse.spec import DEFAULT_SPEC, Spec
from cifhouse.streaming.feeds import Schedule
from cifhouse.warehouse import StreamBatch, Warehouse

VERSION_UPDATES = "version_updates"
STAGE_HOUR_UPDATES = "stage_hour_updates"
VERDICT_COUNTS = "verdict_counts"
QUARANTINE = "quarantine"


def watch_versions(
    fetches: DataFrame, registry: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Track entry versions that are not in the registry. Only these versions are kept in streaming state."""
    versions = fetches.filter("cif_text IS NOT NULL").selectExpr(
        f"{normalize_id('experiment_id')} AS experiment_id",
        f"{content_hash('cif_text')} AS hash_sum",
        "fetched_ts",
    )
    new_versions = versions.join(
        registry.select(*VERSION_KEY).distinct(), VERSION_KEY, "left_anti"
    )
    version_stats = aggregate(
        new_versions,
        VERSION_KEY,
        "min(fetched_ts) AS first_ts",
        "max(fetched_ts) AS last_ts",
        "count(*) AS fetches",
    )
    return _log_updates(version_stats, warehouse, VERSION_UPDATES, schedule)


def read_new_versions(warehouse: Warehouse) -> DataFrame:
    """Return the versions found by `watch_versions`, with their first and last fetch times and fetch counts."""
    return _read_latest_updates(warehouse, VERSION_UPDATES, VERSION_KEY)


def watch_stages(
    timings: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Track the mean and maximum duration of each stage per UTC hour, after deduplicating timings.

    A `watermark_delay` such as `30 days` bounds the state, at the cost of dropping rows that arrive later than that.
    """
    valid_timings = timings.filter(is_finite("elapsed_s")).select(
        "timing_id", "started_ts", "stage", "elapsed_s"
    )
    if watermark_delay:
        valid_timings = valid_timings.withWatermark("started_ts", watermark_delay)
    hourly_stats = aggregate(
        valid_timings.dropDuplicates(["timing_id", "started_ts"]),
        ["window(started_ts, '1 hour') AS hour", "stage"],
        "count(*) AS measurements",
        "avg(elapsed_s) AS mean_seconds",
        "max(elapsed_s) AS max_seconds",
    )
    flattened_stats = hourly_stats.selectExpr(
        "hour.start AS window_start", "* EXCEPT (hour)"
    )
    return _log_updates(flattened_stats, warehouse, STAGE_HOUR_UPDATES, schedule)


def read_hourly_stage_stats(warehouse: Warehouse) -> DataFrame:
    """Return the latest statistics from `watch_stages` for each hour and stage."""
    return _read_latest_updates(
        warehouse, STAGE_HOUR_UPDATES, ["window_start", "stage"]
    )


def watch_faults(
    fetches: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    spec: Spec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Validate each fetch once, write invalid fetches to `quarantine` and count verdicts per UTC day."""
    parsed_df = extract.parse(fetches, spec).selectExpr(
        "fetch_id",
        f"{normalize_id('experiment_id')} AS experiment_id",
        "fetched_ts",
        "verdict",
        "reason",
    )

    def build_outputs(df: DataFrame) -> dict[str, DataFrame]:
        group_keys = [f"{utc_date('fetched_ts')} AS fetch_day", "verdict"]
        return {
            QUARANTINE: df.filter(f"NOT {extract.IS_VALID}"),
            VERDICT_COUNTS: aggregate(df, group_keys, "count(*) AS fetches"),
        }

    def write_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with Scratch(warehouse.spark, "verdicts") as scratch:
            warehouse.append(build_outputs(scratch.store(batch_df)), batch)

    warehouse.define(
        {name: df.schema.fields for name, df in build_outputs(parsed_df).items()}
    )
    return schedule.start(parsed_df, write_batch)


def read_daily_fault_counts(warehouse: Warehouse) -> DataFrame:
    """Return the daily fetch counts recorded by `watch_faults`, in total and per verdict."""
    verdicts = ("failed", "malformed", "ragged", "sound")
    return aggregate(
        warehouse.read(VERDICT_COUNTS),
        ["fetch_day"],
        "sum(fetches) AS fetches",
        *(
            f"sum(if(verdict = '{verdict}', fetches, 0)) AS {verdict}"
            for verdict in verdicts
        ),
    )


def _log_updates(
    aggregates: DataFrame, warehouse: Warehouse, table_name: str, schedule: Schedule
) -> StreamingQuery:
    """Append each micro-batch's updated groups. Replays write duplicates, which `_read_latest_updates` drops."""
    warehouse.define(
        {table_name: [*aggregates.schema.fields, StructField("batch_id", LongType())]}
    )

    def write_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        # A stream with no checkpoint starts with empty state, so batch 0 overwrites any earlier stream's output.
        write = warehouse.append if batch.batch_id else warehouse.overwrite
        write({table_name: batch_df.selectExpr("*", f"{batch.batch_id} AS batch_id")})

    return schedule.start(aggregates, write_batch, "update")


def _read_latest_updates(
    warehouse: Warehouse, table_name: str, keys: list[str]
) -> DataFrame:
    return get_latest_per_key(warehouse.read(table_name), keys, ["batch_id"]).drop(
        "batch_id"
    )
