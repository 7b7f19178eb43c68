"""Streaming tests that write input files incrementally and restart the queries from their checkpoints."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cifhouse.plans.refresh import RefreshOptions, refresh, refresh_from_fetches
from cifhouse.queries.recovery import FaultInjectingWarehouse
from cifhouse.sources.dataset import SCHEMAS
from cifhouse.streaming import loads, monitors
from cifhouse.streaming.feeds import Schedule, replay, watch_folder
from cifhouse.warehouse import Warehouse
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.samples import (
    DOCUMENT,
    EDITED,
    MALFORMED,
    RAGGED,
    timestamp_at_day,
    gzip_text,
)


@dataclass
class FileStreamSource:
    spark: SparkSession
    folder: Path

    @property
    def schedule(self) -> Schedule:
        return Schedule(str(self.folder / "progress"))

    def deliver(self, table: str, *rows: tuple) -> DataFrame:
        """Append the rows as one Parquet file and return a streaming DataFrame over the input directory."""
        path = str(self.folder / "inbox")
        self.spark.createDataFrame(rows, SCHEMAS[table]).repartition(1).write.parquet(
            path, mode="append"
        )
        return watch_folder(self.spark, path, SCHEMAS[table], files_per_batch=1)


class FailAfterWriteWarehouse(Warehouse):
    def append(self, *args) -> None:
        super().append(*args)
        raise OSError("lost before the batch was recorded")

    def replace(self, *args) -> None:
        super().replace(*args)
        raise OSError("lost before the batch was recorded")

    def overwrite(self, table_dfs) -> None:
        super().overwrite(table_dfs)
        if table_dfs:
            raise OSError("lost before the batch was recorded")


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def failing(spark, warehouse) -> Warehouse:
    return FailAfterWriteWarehouse(spark, warehouse.location)


def test_late_or_invalid_fetch_does_not_overwrite_latest_version(inbox, warehouse):
    def load_batch(*fetches: tuple) -> tuple:
        loads.load_fetches(
            inbox.deliver("fetched_files", *fetches), warehouse, inbox.schedule
        ).awaitTermination()
        [registry_row] = warehouse.read("registry").collect()
        return registry_row.hash_sum, warehouse.read("bronze_entity_poly_seq").count()

    assert load_batch((5, "9zz1", timestamp_at_day(2), DOCUMENT)) == (
        plain.hash_text(DOCUMENT),
        2,
    )
    late_or_invalid = [
        (9, "9ZZ1", timestamp_at_day(1), EDITED),
        (4, "9ZZ1", timestamp_at_day(2), EDITED),
        (7, "9ZZ1", timestamp_at_day(3), RAGGED),
    ]
    assert load_batch(*late_or_invalid) == (plain.hash_text(DOCUMENT), 2)
    assert load_batch((6, "9ZZ1", timestamp_at_day(2), EDITED)) == (
        plain.hash_text(EDITED),
        4,
    )
    assert [
        (row.fetch_id, row.status) for row in warehouse.read("rejects").collect()
    ] == [(7, "ragged")]


@pytest.mark.parametrize("source", ["fetches", "archive"])
def test_stream_preserves_newer_rows_from_batch_refresh(
    spark, inbox, warehouse, source
):
    def load_and_count(day: int) -> int:
        fetch_stream = inbox.deliver(
            "fetched_files", (day, "9zz1", timestamp_at_day(day), EDITED)
        )
        loads.load_fetches(fetch_stream, warehouse, inbox.schedule).awaitTermination()
        return warehouse.read("bronze_entity_poly_seq").count()

    if source == "fetches":
        fetches_df = spark.createDataFrame(
            [(1, "9zz1", timestamp_at_day(60), DOCUMENT)], SCHEMAS["fetched_files"]
        )
        refresh_from_fetches(
            warehouse, fetches_df, RefreshOptions(run_ts=timestamp_at_day(90))
        )
    else:
        archive_df = spark.createDataFrame(
            [("zz/9zz1.cif.gz", gzip_text(DOCUMENT))],
            "file_path string, file_bytes binary",
        )
        worklist_df = spark.createDataFrame([("9zz1", False)], SCHEMAS["worklist"])
        refresh(
            warehouse,
            worklist_df,
            archive_df,
            RefreshOptions(run_ts=timestamp_at_day(60)),
        )
    assert [load_and_count(30), load_and_count(70)] == [2, 4]


def test_serve_requests_rejects_limit_option(inbox, warehouse):
    with pytest.raises(ValueError, match="limit"):
        loads.serve_requests(
            inbox.deliver("worklist"),
            warehouse,
            "unused",
            inbox.schedule,
            RefreshOptions(limit=5),
        )


def test_merge_load_records_is_idempotent_on_batch_replay(
    spark, inbox, warehouse, failing
):
    warehouse.adopt(
        {
            "registry": spark.createDataFrame(
                [("A", timestamp_at_day(1), "x"), ("A", timestamp_at_day(2), "y")],
                SCHEMAS["registry"],
            )
        }
    )
    expected = [("A", timestamp_at_day(2), "y")]
    for record in ("B", timestamp_at_day(3), "z"), ("C", timestamp_at_day(4), "z"):
        change_stream = inbox.deliver(
            "change_log", record, ("A", timestamp_at_day(0), "late")
        )
        expected.append(record)
        with pytest.raises(StreamingQueryException):
            loads.merge_load_records(
                change_stream, failing, inbox.schedule
            ).awaitTermination()
        assert_same_rows(warehouse.read("registry").collect(), expected)
        loads.merge_load_records(
            change_stream, warehouse, inbox.schedule
        ).awaitTermination()
        assert_same_rows(warehouse.read("registry").collect(), expected)


def test_state_store_excludes_registered_versions_and_uses_session_shuffle_partitions(
    spark, inbox, warehouse
):
    registry_df = spark.createDataFrame(
        [("9ZZ1", timestamp_at_day(0), plain.hash_text(EDITED))], SCHEMAS["registry"]
    )
    fetch_stream = inbox.deliver(
        "fetched_files",
        (1, "9zz1", timestamp_at_day(1), DOCUMENT),
        (2, "9zz1", timestamp_at_day(2), EDITED),
    )
    query = monitors.watch_versions(
        fetch_stream, registry_df, warehouse, inbox.schedule
    )
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, str(state.numShufflePartitions)) == (
        1,
        spark.conf.get("spark.sql.shuffle.partitions"),
    )


def test_restarted_load_reprocesses_only_failed_batch(spark, inbox, warehouse):
    def get_row_ids() -> list[tuple[str, int]]:
        return sorted(
            (row.experiment_id, row.seq_id)
            for row in warehouse.read("bronze_exptl").collect()
        )

    inbox.deliver("fetched_files", (1, "1aaa", timestamp_at_day(1), DOCUMENT))
    fetch_stream = inbox.deliver(
        "fetched_files", (2, "2aaa", timestamp_at_day(2), DOCUMENT)
    )
    failing_warehouse = FaultInjectingWarehouse(
        spark, warehouse.location, passing_loads=1
    )
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        loads.load_fetches(
            fetch_stream, failing_warehouse, inbox.schedule, tables=("bronze_exptl",)
        ).awaitTermination()
    committed, uncommitted = get_row_ids()
    assert warehouse.read("registry").count() == 1

    loads.load_fetches(
        fetch_stream, warehouse, inbox.schedule, tables=("bronze_exptl",)
    ).awaitTermination()
    unchanged, reprocessed = get_row_ids()
    assert (
        unchanged == committed
        and reprocessed > uncommitted
        and warehouse.read("registry").count() == 2
    )


def test_replayed_request_batch_records_outcomes_once(spark, inbox, warehouse, failing):
    archive_df = spark.createDataFrame(
        [("zz/9zz1.cif.gz", gzip_text(DOCUMENT))], "file_path string, file_bytes binary"
    )
    request_stream = inbox.deliver("worklist", ("9zz1", False), (None, True))
    with pytest.raises(StreamingQueryException):
        loads.serve_requests(
            request_stream, failing, archive_df, inbox.schedule
        ).awaitTermination()
    loads.serve_requests(
        request_stream, warehouse, archive_df, inbox.schedule
    ).awaitTermination()
    assert sorted(row.status for row in warehouse.read("outcomes").collect()) == [
        "new",
        "null_id",
    ]
    assert [
        warehouse.read(name).count()
        for name in ("rejects", "registry", "bronze_entity")
    ] == [1, 1, 2]


def test_replayed_batch_is_quarantined_and_counted_once(inbox, warehouse, failing):
    texts = [DOCUMENT, MALFORMED, RAGGED, None]
    fetch_stream = inbox.deliver(
        "fetched_files",
        *(
            (fetch_id, "9zz1", timestamp_at_day(0.01), text)
            for fetch_id, text in enumerate(texts)
        )
    )
    with pytest.raises(StreamingQueryException):
        monitors.watch_faults(fetch_stream, failing, inbox.schedule).awaitTermination()
    fetch_stream = inbox.deliver(
        "fetched_files", (4, "9zz1", timestamp_at_day(0.99), "")
    )
    monitors.watch_faults(fetch_stream, warehouse, inbox.schedule).awaitTermination()
    assert monitors.read_daily_fault_counts(warehouse).collect() == [
        (timestamp_at_day(0).date(), 5, 1, 2, 1, 1)
    ]
    assert sorted(
        (row.fetch_id, row.reason) for row in warehouse.read("quarantine").collect()
    ) == [
        (1, "open_quote"),
        (2, "uneven lists for bronze_entity_poly_seq"),
        (3, "no text"),
        (4, "no_header"),
    ]


def test_version_state_is_restored_after_failure(spark, inbox, warehouse, failing):
    registry_df = spark.createDataFrame(
        [("9ZZ1", timestamp_at_day(0), plain.hash_text(EDITED))], SCHEMAS["registry"]
    )
    first_batch = [
        (1, "9zz1", timestamp_at_day(50), DOCUMENT),
        (2, "9zz1", timestamp_at_day(51), EDITED),
    ]
    for rows in first_batch, [
        (3, "9ZZ1", timestamp_at_day(1), DOCUMENT.replace("\n", "\r"))
    ]:
        fetch_stream = inbox.deliver("fetched_files", *rows)
        with pytest.raises(StreamingQueryException):
            monitors.watch_versions(
                fetch_stream, registry_df, failing, inbox.schedule
            ).awaitTermination()
        monitors.watch_versions(
            fetch_stream, registry_df, warehouse, inbox.schedule
        ).awaitTermination()
    expected = [
        (
            "9ZZ1",
            plain.hash_text(DOCUMENT),
            timestamp_at_day(1),
            timestamp_at_day(50),
            2,
        )
    ]
    assert_same_rows(monitors.read_new_versions(warehouse).collect(), expected)


@pytest.mark.parametrize(
    ("lateness", "first_hour"), [(None, (2, 2.0, 3.0)), ("1 day", (1, 1.0, 1.0))]
)
def test_late_timings_are_dropped_only_with_watermark(
    inbox, warehouse, lateness, first_hour
):
    def make_timing(timing_id: int, day: int, seconds: float) -> tuple:
        return timing_id, 1, None, "deleting", None, timestamp_at_day(day), seconds

    for rows in [make_timing(1, 0, 1.0), make_timing(2, 30, 5.0)], [
        make_timing(2, 30, 5.0),
        make_timing(3, 0, 3.0),
    ]:
        timing_stream = inbox.deliver("stage_timings", *rows)
        monitors.watch_stages(
            timing_stream, warehouse, inbox.schedule, lateness
        ).awaitTermination()
    expected = [
        (timestamp_at_day(0), "deleting", *first_hour),
        (timestamp_at_day(30), "deleting", 1, 5.0, 5.0),
    ]
    assert_same_rows(monitors.read_hourly_stage_stats(warehouse).collect(), expected)


def test_replay_emits_all_rows_across_multiple_micro_batches(spark, inbox):
    batches = []
    stream = replay(spark.range(1000, numPartitions=2))
    inbox.schedule.start(
        stream, lambda batch_df, _: batches.append(batch_df.collect())
    ).awaitTermination()
    assert len(batches) == 3 and sorted(
        row.id for batch in batches for row in batch
    ) == list(range(1000))
