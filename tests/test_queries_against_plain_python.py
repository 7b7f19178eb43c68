"""Test queries that read gzip files against a pure-Python reference that loads one entry at a time."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest

from cifhouse.queries import ARCHIVE_RUN_TS, BATCH_SIZE
from cifhouse.spec import DEFAULT_SPEC
from tests.support import plain
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plain import RELOAD_STATUSES, PlainWarehouse


def simulate_refresh(
    data_dir: str, empty: bool = False
) -> tuple[PlainWarehouse, dict[str, str]]:
    model = PlainWarehouse(data_dir, empty)
    return model, model.refresh(model.forced, ARCHIVE_RUN_TS)


def initial_load(data_dir):
    model, _ = simulate_refresh(data_dir, empty=True)
    return [
        (entry, *model.last_load(entry), *model.counts(entry))
        for entry in model.registry
    ]


def incremental_refresh(data_dir):
    model, statuses = simulate_refresh(data_dir)
    return [
        (entry, status, *model.last_load(entry), *model.counts(entry))
        for entry, status in statuses.items()
    ]


def simulate_download(data_dir: str) -> tuple[PlainWarehouse, dict[str, tuple]]:
    """Return a model backed by the remote files, and each entry's mirrored file size and hash after the download."""
    model, mirror_stats = PlainWarehouse(data_dir), {}
    mirror_files, remote_files = (
        {row["file_path"]: row["file_bytes"] for row in plain.table(data_dir, name)}
        for name in ("archive_files", "remote_files")
    )
    model.files = {
        path: plain.decompress_text(content) for path, content in remote_files.items()
    }
    for entry in model.forced:
        content = (
            remote_files if model.file_state(entry) == "ok" else mirror_files
        ).get(plain.get_archive_path(entry))
        mirror_stats[entry] = (
            None if content is None else len(content)
        ), plain.hash_text(plain.decompress_text(content))
    return model, mirror_stats


def remote_archive_fetch(data_dir):
    model, mirror_stats = simulate_download(data_dir)
    reasons = {
        "missing": "no such file",
        "unreadable": "not a complete gzip file of UTF-8 text",
    }
    for entry, size_and_hash in mirror_stats.items():
        state = model.file_state(entry).replace("ok", "fetched")
        yield entry, plain.get_archive_path(entry), state, *size_and_hash, reasons.get(
            state
        )


def fetch_and_refresh(data_dir):
    model, mirror_stats = simulate_download(data_dir)
    for entry, status in model.refresh(model.forced, ARCHIVE_RUN_TS).items():
        yield entry, status, *model.last_load(entry), sum(
            model.counts(entry)
        ), mirror_stats[entry][1]


def stage_updates(data_dir):
    model, statuses = simulate_refresh(data_dir)
    return [
        (entry, *model.last_load(entry))
        for entry, status in statuses.items()
        if status in RELOAD_STATUSES
    ]


def refresh_abort_on_fault(data_dir):
    model, statuses = simulate_refresh(data_dir)
    outcomes = {entry: statuses.get(entry, "null_id") for entry in model.requests}
    return [
        (e, status, model.requests[e])
        for e, status in outcomes.items()
        if status not in (*RELOAD_STATUSES, "skipped")
    ]


def refresh_rerun(data_dir):
    model, first_run = simulate_refresh(data_dir)
    second_run = model.refresh(model.forced, ARCHIVE_RUN_TS + timedelta(days=1))
    for entry in filter(model.is_sound, first_run):
        reloaded = second_run[entry] in RELOAD_STATUSES
        num_rows = sum(model.counts(entry))
        yield entry, first_run[entry] in RELOAD_STATUSES, reloaded, model.last_load(
            entry
        )[0], num_rows, num_rows * reloaded


def refresh_resume_after_stop(data_dir):
    model, _ = simulate_refresh(data_dir)
    entries = {
        *model.registry,
        *(entry for rows_by_entry in model.rows.values() for entry in rows_by_entry),
    }
    return [
        (entry, *model.last_load(entry), sum(model.counts(entry))) for entry in entries
    ]


def bulk_forced_reload(data_dir):
    baseline = PlainWarehouse(data_dir)
    model = PlainWarehouse(data_dir)
    lines = re.split(
        "[\r\n]",
        "\n".join(row["line_text"] for row in plain.table(data_dir, "id_lines")),
    )
    statuses = model.refresh(
        {line.rstrip().upper(): True for line in lines if line.strip()}, ARCHIVE_RUN_TS
    )
    return [
        (
            entry,
            *model.last_load(entry),
            sum(baseline.counts(entry)),
            sum(model.counts(entry)),
        )
        for entry, status in statuses.items()
        if status in RELOAD_STATUSES
    ]


def refresh_capped_batch(data_dir):
    model = PlainWarehouse(data_dir)
    batch = sorted(
        entry for entry in model.forced if model.file_state(entry) != "missing"
    )[:BATCH_SIZE]
    statuses = model.refresh(
        {entry: model.forced[entry] for entry in batch}, ARCHIVE_RUN_TS
    )
    return [
        (e, position, statuses[e] in RELOAD_STATUSES, sum(model.counts(e)))
        for position, e in enumerate(batch, 1)
    ]


def backfill_new_column(data_dir):
    model = PlainWarehouse(data_dir)
    spec = DEFAULT_SPEC.widened({"bronze_exptl": {"_exptl.crystals_number": "int"}})
    model.refresh(dict.fromkeys(model.registry, True), ARCHIVE_RUN_TS, spec)
    return model.listing(spec["bronze_exptl"])


def refreshed_table(name, data_dir):
    return simulate_refresh(data_dir)[0].listing(DEFAULT_SPEC[name])


def stream_worklist_refresh(data_dir):
    model, statuses = simulate_refresh(data_dir)
    return [
        (
            entry,
            model.requests[entry],
            status in RELOAD_STATUSES,
            model.last_load(entry)[0],
            sum(model.counts(entry)),
        )
        for entry, status in statuses.items()
    ]


def archive_scan(data_dir):
    model = PlainWarehouse(data_dir)
    for entry, forced in model.forced.items():
        size = None if model.text(entry) is None else len(model.text(entry).encode())
        yield entry, forced, plain.get_archive_path(entry), model.file_state(
            entry
        ), size, model.hash(entry)


def change_detect(data_dir):
    model = PlainWarehouse(data_dir)
    return [
        (e, forced, model.hash(e), model.change(e, forced))
        for e, forced in model.forced.items()
    ]


def match_count(data_dir):
    model = PlainWarehouse(data_dir)
    return [(entry, model.hash(entry), model.matches(entry)) for entry in model.forced]


def entry_of(path: str) -> str | None:
    entry = path.rpartition("/")[2].removesuffix(".cif.gz").upper()
    return entry if plain.get_archive_path(entry) == path else None


def archive_inventory(data_dir):
    files_by_folder = defaultdict(list)
    for row in plain.table(data_dir, "archive_files"):
        files_by_folder[row["folder"]].append(row)
    for folder, files in files_by_folder.items():
        texts = [
            plain.decompress_text(row["file_bytes"])
            for row in files
            if entry_of(row["file_path"])
        ]
        sizes = [len(text.encode()) for text in texts if text is not None]
        num_bytes = sum(len(row["file_bytes"]) for row in files)
        max_ts = max(row["modified_ts"] for row in files)
        yield folder, len(files), num_bytes, max_ts, len(files) - len(
            texts
        ), texts.count(None), len(sizes), sum(sizes)


def worklist_from_archive_drift(data_dir):
    model = PlainWarehouse(data_dir)
    drift_by_status = {
        "missing": "withdrawn",
        "unreadable": "unreadable",
        "new": "unregistered",
        "changed": "changed",
    }
    for entry in {*model.registry, *filter(None, map(entry_of, model.files))}:
        if drift := drift_by_status.get(model.change(entry, forced=False)):
            yield entry, drift, model.hash(entry), model.last_load(entry)[0]


def reconcile_stored_rows(data_dir):
    model = PlainWarehouse(data_dir)
    for table in DEFAULT_SPEC:
        columns = run_sql(data_dir, f"FROM {table.name} LIMIT 0")[0][2:]
        for entry in filter(model.is_sound, filter(model.matches, model.registry)):
            parsed = Counter(
                tuple(map(row.get, columns))
                for row in plain.extract_typed_rows(model.text(entry), table)
            )
            stored = Counter(
                tuple(map(row.get, columns)) for row in model.rows[table.name][entry]
            )
            if parsed != stored:
                yield entry, table.name, (parsed - stored).total(), (
                    stored - parsed
                ).total()


REFERENCE_QUERIES = {
    reference_fn.__name__: reference_fn
    for reference_fn in (
        stream_worklist_refresh,
        initial_load,
        incremental_refresh,
        remote_archive_fetch,
        fetch_and_refresh,
        stage_updates,
        refresh_abort_on_fault,
        refresh_rerun,
        refresh_resume_after_stop,
        bulk_forced_reload,
        refresh_capped_batch,
        backfill_new_column,
        archive_scan,
        change_detect,
        match_count,
        archive_inventory,
        worklist_from_archive_drift,
        reconcile_stored_rows,
    )
} | {
    name.replace("bronze", "refresh"): partial(refreshed_table, name)
    for name in DEFAULT_SPEC.names
}


@pytest.mark.parametrize("dataset", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_query_matches_python_reference(query, result):
    assert_same_rows(result.rows, REFERENCE_QUERIES[query](result.data_dir))
