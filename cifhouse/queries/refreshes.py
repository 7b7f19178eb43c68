"""End-to-end refresh runs, each returning the resulting state."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cifhouse.analytics.entries import count_rows_per_entry
from cifhouse.operators.changes import IS_RELOADED
from cifhouse.operators.extract import IS_VALID
from cifhouse.operators.grouping import aggregate, union_tables
from cifhouse.plans.deploy import deploy
from cifhouse.plans.refresh import (
    RefreshAborted,
    RefreshOptions,
    download_and_refresh,
    refresh,
    refresh_from_fetches,
)
from cifhouse.plans.worklists import backfill, replace_worklist, seed_from_id_file
from cifhouse.queries import ARCHIVE_RUN_TS, BATCH_SIZE, FEED_RUN_TS
from cifhouse.queries.readback import (
    with_latest_load,
    with_old_seq_id,
    with_table_row_counts,
    with_total_row_count,
)
from cifhouse.queries.shared_sql import PARSED_CTE, STORED_ROWS_CTE
from cifhouse.runtime.scratch import materialize
from cifhouse.sources.archive import FolderArchive, TableArchive
from cifhouse.sources.dataset import Dataset
from cifhouse.spec import DEFAULT_SPEC
from cifhouse.warehouse import Warehouse
from cifhouse.warehouse.schemas import CHANGE_LOG, REGISTRY, REJECTS

LOADED_TABLES = (REGISTRY, *DEFAULT_SPEC.names)
ARCHIVE_REFRESH_OPTIONS = RefreshOptions(run_ts=ARCHIVE_RUN_TS)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy an empty warehouse, load the worklist from a directory tree, and return row counts per loaded entry."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox()
    deploy(warehouse)
    refresh(
        warehouse,
        dataset.table("worklist"),
        dataset.archive_tree(),
        ARCHIVE_REFRESH_OPTIONS,
    )
    return with_table_row_counts(warehouse.read(REGISTRY), warehouse)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main refresh job and return each worklist entry's resulting status, registry row and row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*LOADED_TABLES)
    outcomes = refresh(
        warehouse, dataset.table("worklist"), dataset.archive(), ARCHIVE_REFRESH_OPTIONS
    )
    entries = outcomes.filter("experiment_id IS NOT NULL").select(
        "experiment_id", "status"
    )
    return with_table_row_counts(with_latest_load(entries, warehouse), warehouse)


def fetch_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from download to registry update, and return each entry's warehouse and mirror state."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*LOADED_TABLES)
    mirror = dataset.archive_tree()
    worklist = replace_worklist(warehouse, dataset.table("worklist"))
    outcomes = download_and_refresh(
        warehouse, worklist, dataset.remote_url(), mirror, ARCHIVE_REFRESH_OPTIONS
    )
    entries = outcomes.filter("experiment_id IS NOT NULL").select(
        "experiment_id", "status"
    )
    mirror_hashes = (
        FolderArchive(spark, mirror)
        .opened(entries)
        .selectExpr("experiment_id", "hash_sum AS mirror_hash")
    )
    return with_total_row_count(with_latest_load(entries, warehouse), warehouse).join(
        mirror_hashes, "experiment_id"
    )


def stage_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and return the change log, which is overwritten with this run's loads."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(CHANGE_LOG, *LOADED_TABLES)
    refresh(
        warehouse, dataset.table("worklist"), dataset.archive(), ARCHIVE_REFRESH_OPTIONS
    )
    return warehouse.read(CHANGE_LOG)


def refresh_abort_on_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict refresh and return every entry that caused it to abort before writing anything."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*LOADED_TABLES)
    try:
        refresh(
            warehouse,
            dataset.table("worklist"),
            dataset.archive(),
            replace(ARCHIVE_REFRESH_OPTIONS, abort_on_fault=True),
        )
        rejected_entries = warehouse.read(REJECTS)
    except RefreshAborted as exc:
        rejected_entries = exc.offenders
    return rejected_entries.selectExpr(
        "experiment_id", "status AS fault", "worklist_rows"
    )


def refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the same input twice to show, per valid file, that the second run reloads only forced entries."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*LOADED_TABLES)
    archive = TableArchive(dataset.archive())
    outcomes = materialize(
        refresh(warehouse, dataset.table("worklist"), archive, ARCHIVE_REFRESH_OPTIONS),
        "outcomes",
    )
    last_seq_id = warehouse.last_seq_id
    next_day_options = RefreshOptions(run_ts=ARCHIVE_RUN_TS + timedelta(days=1))
    refresh(
        Warehouse(spark, warehouse.location),
        dataset.table("worklist"),
        archive,
        next_day_options,
    )

    skipped_entries = outcomes.filter("status = 'skipped'").select("experiment_id")
    valid_entry_groups = {
        "first": outcomes.filter(IS_RELOADED),
        "second": warehouse.read(CHANGE_LOG),
        "skipped": archive.opened(
            skipped_entries, ARCHIVE_REFRESH_OPTIONS.parse_files
        ).filter(IS_VALID),
    }
    entries = aggregate(
        union_tables(valid_entry_groups, "experiment_id"),
        ["experiment_id"],
        "bool_or(table_name = 'first') AS first_reloaded",
        "bool_or(table_name = 'second') AS second_reloaded",
    )
    row_counts = aggregate(
        union_tables(warehouse.read_all(DEFAULT_SPEC.names), "experiment_id", "seq_id"),
        ["experiment_id"],
        "count(*) AS total_rows",
        f"count_if(seq_id > {last_seq_id}L) AS renumbered_rows",
    )
    return (
        with_latest_load(entries, warehouse)
        .drop("hash_sum")
        .join(row_counts, "experiment_id", "left")
        .fillna(0)
    )


def bulk_forced_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force-reload every entry in the ID file and return the change log with deleted and inserted row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*LOADED_TABLES)
    refresh(
        warehouse,
        seed_from_id_file(warehouse, dataset.id_file()),
        dataset.archive(),
        ARCHIVE_REFRESH_OPTIONS,
    )
    previous_counts = count_rows_per_entry(dataset.bronze()).selectExpr(
        "experiment_id", "total_rows AS deleted_rows"
    )
    reloaded_entries = (
        warehouse.read(CHANGE_LOG)
        .join(previous_counts, "experiment_id", "left")
        .fillna({"deleted_rows": 0})
    )
    return with_total_row_count(reloaded_entries, warehouse).withColumnRenamed(
        "total_rows", "inserted_rows"
    )


def refresh_capped_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh limited to the first `BATCH_SIZE` entries, whether or not they have changed."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*LOADED_TABLES)
    outcomes = refresh(
        warehouse,
        dataset.table("worklist"),
        dataset.archive(),
        replace(ARCHIVE_REFRESH_OPTIONS, limit=BATCH_SIZE),
    )
    batch = outcomes.filter("status NOT IN ('null_id', 'missing')").selectExpr(
        "experiment_id",
        "row_number() OVER (PARTITION BY run_ts ORDER BY experiment_id) AS batch_position",
        f"{IS_RELOADED} AS reloaded",
    )
    bronze_rows = union_tables(
        warehouse.read_all(DEFAULT_SPEC.names), "experiment_id"
    ).join(outcomes, "experiment_id", "left_semi")
    return batch.join(
        aggregate(bronze_rows, ["experiment_id"], "count(*) AS total_rows"),
        "experiment_id",
        "left",
    ).fillna(0)


def refresh_from_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from each entry's latest fetched text instead of the archive."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*LOADED_TABLES)
    outcomes = refresh_from_fetches(
        warehouse, dataset.fetches(), RefreshOptions(run_ts=FEED_RUN_TS)
    )
    entries = outcomes.select("experiment_id", "fetch_id", "status")
    return with_total_row_count(with_latest_load(entries, warehouse), warehouse)


REFRESH_FROM_TEXTS_SQL = f"""
WITH {PARSED_CTE}, {STORED_ROWS_CTE},
judged AS (
    SELECT *, CASE WHEN (experiment_id, hash_sum) IN (SELECT (experiment_id, hash_sum) FROM registry)
                       THEN 'skipped'
                   WHEN verdict != 'sound' THEN verdict
                   WHEN experiment_id IN (SELECT experiment_id FROM registry) THEN 'changed'
                   ELSE 'new' END AS status
    FROM verdicts WHERE verdict != 'failed'
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY fetched_ts DESC, fetch_id DESC) = 1),
registered AS (
    SELECT * FROM registry
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY run_ts DESC, hash_sum DESC) = 1)
SELECT experiment_id, fetch_id, status, TIMESTAMPTZ '{FEED_RUN_TS}' AS run_ts, hash_sum,
       (SELECT coalesce(sum(max_length), 0)::BIGINT FROM extents WHERE fetch_id = judged.fetch_id) AS total_rows
FROM judged WHERE status IN ('new', 'changed')
UNION ALL
SELECT experiment_id, fetch_id, status, run_ts, registered.hash_sum,
       (SELECT count(*) FROM stored WHERE experiment_id = judged.experiment_id)
FROM judged LEFT JOIN registered USING (experiment_id) WHERE status NOT IN ('new', 'changed')"""


def backfill_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a crystal count column to `bronze_exptl` and backfill it by reloading all registered entries."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(REGISTRY, "bronze_exptl")
    last_seq_id = warehouse.last_seq_id
    spec = DEFAULT_SPEC.widened({"bronze_exptl": {"_exptl.crystals_number": "int"}})
    backfill(
        warehouse,
        dataset.archive(),
        replace(ARCHIVE_REFRESH_OPTIONS, spec=spec, tables=("bronze_exptl",)),
    )
    return with_old_seq_id(warehouse.read("bronze_exptl"), last_seq_id)


def refresh_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full entity (molecule) table after a refresh."""
    return _refresh_and_read_table(Dataset(spark, data_dir), "bronze_entity")


def refresh_obs_spr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full supersession table after a refresh."""
    return _refresh_and_read_table(Dataset(spark, data_dir), "bronze_obs_spr")


def refresh_entity_poly_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full polymer sequence table after a refresh."""
    return _refresh_and_read_table(Dataset(spark, data_dir), "bronze_entity_poly_seq")


def refresh_chem_comp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full chemical component table after a refresh."""
    return _refresh_and_read_table(Dataset(spark, data_dir), "bronze_chem_comp")


def refresh_exptl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full experimental method table after a refresh."""
    return _refresh_and_read_table(Dataset(spark, data_dir), "bronze_exptl")


def _refresh_and_read_table(dataset: Dataset, table_name: str) -> DataFrame:
    warehouse = dataset.sandbox(REGISTRY, table_name)
    last_seq_id = warehouse.last_seq_id
    refresh(
        warehouse,
        dataset.table("worklist"),
        dataset.archive(),
        replace(ARCHIVE_REFRESH_OPTIONS, tables=(table_name,)),
    )
    spec_columns = [column.name for column in DEFAULT_SPEC[table_name].columns]
    return with_old_seq_id(
        warehouse.read(table_name).select("seq_id", "experiment_id", *spec_columns),
        last_seq_id,
    )
