"""Incrementally refresh the bronze tables and the registry for a set of entries.

Each file is hashed and, unless skipped, parsed by a task that reads it, and the result is staged. All outputs
derive from the staged data, so the registered hash always matches the stored rows. File contents and text are
never shuffled, and the number of Spark jobs is independent of the number of entries.

The registry is written last. If a run fails before then, its entries are not recorded as loaded, and the next
run replaces their rows again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from cifhouse.functions.ids import normalize_id
from cifhouse.functions.quoting import timestamp_literal, literal
from cifhouse.functions.texts import content_hash
from cifhouse.operators import extract, worklist
from cifhouse.operators.changes import (
    IS_REJECTED,
    IS_RELOADED,
    change_status,
    parse_unskipped_requests,
    with_registered_hashes,
)
from cifhouse.operators.grouping import get_latest_per_key
from cifhouse.operators.joins import prefilter_by_key_hash
from cifhouse.operators.registry import build_change_log_rows, build_upserted_rows
from cifhouse.plans.deploy import validate_spec, evolve_schema
from cifhouse.plans.fill import table_rows
from cifhouse.plans.timing import StageTimer
from cifhouse.runtime.concurrency import run_concurrently
from cifhouse.runtime.scratch import Scratch, materialize
from cifhouse.sources.archive import Archive, FolderArchive, open_archive
from cifhouse.sources.remote import DEFAULT_CONNECTIONS, mirror_entries
from cifhouse.spec import DEFAULT_SPEC, Spec
from cifhouse.warehouse import StreamBatch, Warehouse
from cifhouse.warehouse.schemas import (
    CHANGE_LOG,
    LOADED_FETCHES,
    OUTCOMES,
    REGISTRY,
    REJECTS,
    get_control_schemas,
)

MAX_OFFENDERS_IN_MESSAGE = 10


@dataclass(frozen=True)
class RefreshOptions:
    """Configuration for a refresh run.

    Attributes:
        spec: The table definitions that each file is validated against.
        tables: The subset of the spec's tables to load into this warehouse. Defaults to all.
        run_ts: The load timestamp to record in the registry. Defaults to the start of the run.
        limit: Process only the first N entries, by id, that have a file. Requests without a file that are
            encountered before the limit is reached are rejected.
        abort_on_fault: Fail on a null id or a bad file, instead of recording it as a reject.
        strict_casts: Fail on a value that cannot be cast, instead of loading null.
        record_timings: Append the run's stage durations to the `stage_timings` table.
    """

    spec: Spec = DEFAULT_SPEC
    tables: tuple[str, ...] = ()
    run_ts: datetime | None = None
    limit: int | None = None
    abort_on_fault: bool = False
    strict_casts: bool = False
    record_timings: bool = False

    @property
    def filled(self) -> Spec:
        return self.spec.only(*self.tables) if self.tables else self.spec

    def parse_files(self, files_df: DataFrame) -> DataFrame:
        return extract.parse_files(files_df, self.spec, self.filled.names)


DEFAULT_OPTIONS = RefreshOptions()


class RefreshAborted(RuntimeError):
    """Raised when a strict refresh aborts before writing any data. `offenders` contains all violations."""

    def __init__(self, description: str, violations_df: DataFrame):
        sample = "; ".join(
            " ".join(map(str, row))
            for row in violations_df.take(MAX_OFFENDERS_IN_MESSAGE)
        )
        super().__init__(
            f"Nothing was written because of {violations_df.count()} {description}, among them: {sample}"
        )
        self.offenders = violations_df


def refresh(
    warehouse: Warehouse,
    worklist_df: DataFrame,
    archive: Archive | DataFrame | str,
    options: RefreshOptions = DEFAULT_OPTIONS,
    batch: StreamBatch | None = None,
) -> DataFrame:
    """Reload the new, changed and forced entries of a worklist, and return the `outcomes` table.

    Args:
        warehouse: The target warehouse. Missing tables are created.
        worklist_df: Worklist rows with `experiment_id` and `is_forced`.
        archive: An `Archive`, its root directory, or a DataFrame with `file_path` and `file_bytes`.
        options: The refresh configuration.
        batch: The micro-batch, when called from a stream. Micro-batches append to `outcomes` and `rejects`;
            other runs overwrite them.
    """
    source = open_archive(warehouse.spark, archive)
    requests_df = worklist.requests(worklist_df)
    if options.limit is not None:
        selected_df = worklist.limit_entries(source.present(requests_df), options.limit)
        requests_df, source = _get_requests_within_limit(
            selected_df, requests_df, options.limit
        ), source.only(selected_df)

    def parse_requests(pending_df: DataFrame, scratch: Scratch) -> DataFrame:
        return source.parsed(pending_df, options.parse_files, scratch)

    return _run_refresh(
        warehouse,
        requests_df.selectExpr("*", "bigint(NULL) AS fetch_id"),
        parse_requests,
        options,
        batch,
    )


def download_and_refresh(
    warehouse: Warehouse,
    worklist_df: DataFrame,
    remote_url: str,
    mirror_dir: str,
    options: RefreshOptions = DEFAULT_OPTIONS,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Download the worklist's files into the mirror, and then `refresh` from it.

    An entry whose download fails is rejected, even if the mirror has an older copy. `limit` selects the first
    entries by id, since file availability is unknown before downloading.
    """
    validate_spec(warehouse, options.spec, options.filled)
    requests_df = worklist.requests(worklist_df)
    if options.limit is not None:
        requests_df = _get_requests_within_limit(
            worklist.limit_entries(worklist.entries(worklist_df), options.limit),
            requests_df,
            options.limit,
        )
    downloads = mirror_entries(
        requests_df.select("experiment_id").dropna(),
        remote_url,
        mirror_dir,
        connections,
    )
    failures_df = downloads.failures.selectExpr(
        "experiment_id", "fetch_state AS file_state", "reason"
    )

    def parse_requests(pending_df: DataFrame, scratch: Scratch) -> DataFrame:
        downloaded_df = pending_df.join(failures_df, "experiment_id", "left_anti")
        parsed_df = FolderArchive(warehouse.spark, mirror_dir).parsed(
            downloaded_df, options.parse_files, scratch
        )
        return parsed_df.unionByName(
            pending_df.join(failures_df, "experiment_id"), allowMissingColumns=True
        )

    return _run_refresh(
        warehouse,
        requests_df.selectExpr("*", "bigint(NULL) AS fetch_id"),
        parse_requests,
        options,
        None,
    )


def refresh_from_fetches(
    warehouse: Warehouse,
    fetches_df: DataFrame,
    options: RefreshOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run an unforced `refresh` from each entry's latest fetched document. `fetch_id` must be unique.

    The latest fetch is selected using only ids and timestamps, so older documents are never parsed.
    """
    documents_df = fetches_df.filter("cif_text IS NOT NULL")
    keys_df = documents_df.selectExpr(
        f"{normalize_id('experiment_id')} AS experiment_id", *extract.FETCH_ORDER
    )
    requests_df = get_latest_per_key(
        keys_df, ["experiment_id"], extract.FETCH_ORDER
    ).selectExpr("*", "false AS is_forced", "bigint(NULL) AS worklist_rows")
    if options.limit is not None:
        requests_df = worklist.limit_entries(requests_df, options.limit)

    def parse_requests(pending_df: DataFrame, scratch: Scratch) -> DataFrame:
        contents_df = documents_df.select("fetch_id", "cif_text")
        hashes_df = prefilter_by_key_hash(
            contents_df, pending_df, "fetch_id"
        ).selectExpr(
            "fetch_id", "'ok' AS file_state", f"{content_hash('cif_text')} AS hash_sum"
        )
        parser = partial(extract.parse, spec=options.spec, kept=options.filled.names)
        return parse_unskipped_requests(
            scratch.store(pending_df.join(hashes_df, "fetch_id")),
            contents_df,
            "fetch_id",
            parser,
        )

    warehouse.define(get_control_schemas(LOADED_FETCHES))
    return _run_refresh(warehouse, requests_df, parse_requests, options, None)


def merge_change_log(warehouse: Warehouse) -> None:
    """Upsert the stored change log into the stored registry. A failure leaves the registry unchanged."""
    change_log_df = warehouse.read(CHANGE_LOG)
    upserted_df = build_upserted_rows(warehouse.read(REGISTRY), change_log_df)
    warehouse.replace(change_log_df, {REGISTRY: upserted_df.drop("merge_action")})


def _get_requests_within_limit(
    selected_df: DataFrame, requests_df: DataFrame, limit: int
) -> DataFrame:
    """Return requests up to the last selected id, including the null id, or all of them if the limit is not reached."""
    selected_count, max_id = selected_df.selectExpr(
        "count(*)", "max(experiment_id)"
    ).first()
    if selected_count < limit:
        return requests_df
    return requests_df.filter(
        f"experiment_id IS NULL OR experiment_id <= {literal(max_id)}"
        if selected_count
        else "false"
    )


def _run_refresh(
    warehouse: Warehouse,
    requests_df: DataFrame,
    parse_requests: Callable[[DataFrame, Scratch], DataFrame],
    options: RefreshOptions,
    batch: StreamBatch | None,
) -> DataFrame:
    """Run the shared refresh steps. `parse_requests` adds `file_state`, `hash_sum` and the parsed content."""
    run_ts = options.run_ts or datetime.now(UTC)
    timer = StageTimer()
    validate_spec(warehouse, options.spec, options.filled)
    warehouse.define(get_control_schemas(REGISTRY, CHANGE_LOG, OUTCOMES, REJECTS))

    with Scratch(warehouse.spark, "refresh") as scratch:
        with timer.stage("read_and_parse"):
            staged_df, reload_count = _stage(
                scratch, requests_df, parse_requests, warehouse.read(REGISTRY), options
            )
        _enforce_strictness(staged_df, options)
        evolve_schema(warehouse, options.filled)
        warehouse.truncate(CHANGE_LOG)

        write_jobs = [lambda: _write_reports(warehouse, staged_df, run_ts, batch)]
        if reload_count:
            write_jobs.append(
                lambda: _load_entries(
                    warehouse, staged_df.filter(IS_RELOADED), options.filled, run_ts
                )
            )
        with timer.stage("write_tables"):
            run_concurrently(warehouse.spark, *write_jobs)

    if reload_count:
        with timer.stage("merge_registry"):
            merge_change_log(warehouse)
    if options.record_timings:
        timer.save(warehouse)
    return warehouse.read(OUTCOMES)


def _stage(
    scratch: Scratch,
    requests_df: DataFrame,
    parse_requests: Callable[[DataFrame, Scratch], DataFrame],
    registry_df: DataFrame,
    options: RefreshOptions,
) -> tuple[DataFrame, int]:
    """Stage one row per request with its `status`, `reason` and parsed data. Return the rows and the reload count."""
    parsed_df = parse_requests(
        scratch.store(with_registered_hashes(requests_df, registry_df)), scratch
    ).selectExpr(
        "* EXCEPT (registered_hashes)",
        f"{change_status('array_contains(registered_hashes, hash_sum)')} AS status",
    )
    staged_df, metrics = scratch.store_measured(
        parsed_df, f"count_if({extract.IS_VALID}) AS sound"
    )
    classified_df = staged_df.selectExpr(
        "* EXCEPT (status, reason)",
        f"if({IS_RELOADED} AND NOT {extract.IS_VALID}, verdict, status) AS status",
        """CASE status WHEN 'null_id' THEN 'no id'
                       WHEN 'missing' THEN 'no such file'
                       WHEN 'unreadable' THEN 'not a complete gzip file of UTF-8 text'
                       ELSE reason END AS reason""",
    )
    return classified_df, metrics["sound"]


def _enforce_strictness(staged_df: DataFrame, options: RefreshOptions) -> None:
    if options.abort_on_fault:
        rejected_df = staged_df.filter(IS_REJECTED).select(
            "experiment_id", "status", "reason", "worklist_rows"
        )
        _abort_on_violations("faulty entries", rejected_df)
    if options.strict_casts:
        cast_failures_df = extract.find_cast_failures(
            staged_df.filter(IS_RELOADED), options.filled, "experiment_id"
        )
        _abort_on_violations("values that do not convert", cast_failures_df)


def _abort_on_violations(description: str, violations_df: DataFrame) -> None:
    if not violations_df.isEmpty():
        raise RefreshAborted(description, materialize(violations_df, "offenders"))


def _load_entries(
    warehouse: Warehouse, reloaded_df: DataFrame, spec: Spec, run_ts: datetime
) -> None:
    control_tables = {CHANGE_LOG: build_change_log_rows(reloaded_df, run_ts)}
    if "fetched_ts" in reloaded_df.columns:
        control_tables[LOADED_FETCHES] = build_change_log_rows(
            reloaded_df, run_ts, *extract.FETCH_ORDER
        )
    warehouse.replace(reloaded_df, table_rows(reloaded_df, spec) | control_tables)


def _write_reports(
    warehouse: Warehouse,
    staged_df: DataFrame,
    run_ts: datetime,
    batch: StreamBatch | None,
) -> None:
    common_cols = [
        "experiment_id",
        f"{timestamp_literal(run_ts)} AS run_ts",
        "worklist_rows",
        "fetch_id",
        "status",
    ]
    reports = {
        OUTCOMES: staged_df.selectExpr(*common_cols, "hash_sum"),
        REJECTS: staged_df.filter(IS_REJECTED).selectExpr(*common_cols, "reason"),
    }
    if batch:
        warehouse.append(reports, batch)
    else:
        warehouse.overwrite(reports)
