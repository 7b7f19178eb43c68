"""Streaming jobs that keep the bronze tables and the registry up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cifhouse.functions.ids import normalize_id
from cifhouse.functions.texts import content_hash
from cifhouse.operators import extract
from cifhouse.operators.grouping import get_latest_per_key
from cifhouse.operators.registry import get_latest_loads
from cifhouse.plans.deploy import validate_spec, evolve_schema
from cifhouse.plans.fill import table_rows
from cifhouse.plans.refresh import DEFAULT_OPTIONS, RefreshOptions, refresh
from cifhouse.runtime.concurrency import run_concurrently
from cifhouse.runtime.scratch import Scratch
from cifhouse.sources.archive import Archive, open_archive
from cifhouse.spec import DEFAULT_SPEC, Spec
from cifhouse.streaming.feeds import Schedule
from cifhouse.warehouse import StreamBatch, Warehouse
from cifhouse.warehouse.schemas import (
    LOADED_FETCHES,
    REGISTRY,
    REJECTS,
    get_control_schemas,
)


def load_fetches(
    fetches: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    spec: Spec = DEFAULT_SPEC,
    tables: tuple[str, ...] = (),
) -> StreamingQuery:
    """Upsert each entry's rows from its latest valid fetch, regardless of arrival order.

    The fetch time is registered as the load time. Invalid fetches are written only to `rejects`.
    Each text is validated against the full spec, even if `tables` selects only a subset to load.
    """
    target_spec = spec.only(*tables) if tables else spec
    validate_spec(warehouse, spec, target_spec)
    warehouse.define(get_control_schemas(REGISTRY, REJECTS, LOADED_FETCHES))
    evolve_schema(warehouse, target_spec)

    def load_batch(parsed_df: DataFrame, batch: StreamBatch) -> None:
        with Scratch(warehouse.spark, "fetches") as scratch:
            staged_df = scratch.store(parsed_df)
            rejected_df = staged_df.filter(f"NOT {extract.IS_VALID}").selectExpr(
                "experiment_id",
                "fetched_ts AS run_ts",
                "fetch_id",
                "verdict AS status",
                "reason",
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.append({REJECTS: rejected_df}, batch),
                lambda: _load_newer_fetches(
                    warehouse, scratch, staged_df.filter(extract.IS_VALID), target_spec
                ),
            )

    texts = fetches.selectExpr(
        f"{normalize_id('experiment_id')} AS experiment_id",
        f"{content_hash('cif_text')} AS hash_sum",
        *extract.FETCH_ORDER,
        "cif_text",
    )
    return schedule.start(extract.parse(texts, spec, target_spec.names), load_batch)


def _load_newer_fetches(
    warehouse: Warehouse, scratch: Scratch, valid_df: DataFrame, spec: Spec
) -> None:
    """Load and register each entry's latest fetch in the batch if it is newer than the stored version.

    Stored rows are versioned by the fetch that produced their registered load, or by the load time if they were
    loaded from an archive.
    """
    loads = get_latest_loads(warehouse.read_entries(REGISTRY, valid_df))
    stored_versions = loads.join(
        warehouse.read_entries(LOADED_FETCHES, valid_df), loads.columns, "left"
    ).selectExpr(
        "experiment_id",
        "struct(coalesce(fetched_ts, run_ts) AS fetched_ts, fetch_id) AS loaded",
    )
    updates, metrics = scratch.store_measured(
        get_latest_per_key(valid_df, ["experiment_id"], extract.FETCH_ORDER)
        .join(stored_versions, "experiment_id", "left")
        .filter("loaded IS NULL OR loaded < struct(fetched_ts, fetch_id)"),
        "count(*) AS entries",
    )
    if metrics["entries"]:
        warehouse.replace(updates, table_rows(updates, spec))
        records = updates.selectExpr(
            "experiment_id", "fetched_ts AS run_ts", "hash_sum", *extract.FETCH_ORDER
        )
        warehouse.replace(
            updates,
            {LOADED_FETCHES: records, REGISTRY: records.drop(*extract.FETCH_ORDER)},
        )


def serve_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    archive: Archive | DataFrame | str,
    schedule: Schedule,
    options: RefreshOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Run a refresh for each micro-batch of worklist rows. `outcomes` and `rejects` accumulate across batches."""
    if options.limit is not None:
        raise ValueError(
            "A stream takes no limit, as the requests beyond it would never come again"
        )
    source_archive = open_archive(warehouse.spark, archive)
    return schedule.start(
        requests,
        lambda df, batch: refresh(warehouse, df, source_archive, options, batch),
    )


def merge_load_records(
    records: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest registry row for each id. Taking the maximum handles late and duplicate records."""
    warehouse.define(get_control_schemas(REGISTRY))

    def merge_batch(df: DataFrame, batch: StreamBatch) -> None:
        if batch.batch_id == 0:
            # Only the first batch rewrites the whole registry, to deduplicate existing ids.
            warehouse.overwrite(
                {REGISTRY: get_latest_loads(warehouse.read(REGISTRY).unionByName(df))}
            )
        else:
            warehouse.replace(
                df,
                {
                    REGISTRY: get_latest_loads(
                        warehouse.read_entries(REGISTRY, df).unionByName(df)
                    )
                },
            )

    return schedule.start(records, merge_batch)
