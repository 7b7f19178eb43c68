import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from cifhouse.plans.deploy import deploy, evolve_schema
from cifhouse.plans.listings import export
from cifhouse.plans.publish import publish_current
from cifhouse.plans.refresh import merge_change_log
from cifhouse.plans.worklists import replace_worklist
from cifhouse.queries import tables as table_queries
from cifhouse.sources.dataset import SCHEMAS, Dataset
from cifhouse.spec import DEFAULT_SPEC, Spec, SpecError
from cifhouse.warehouse import StreamBatch, Warehouse
from cifhouse.warehouse.schemas import (
    CONTROL_FIELDS,
    get_control_schemas,
    find_null_violations,
    read_existing_parquet,
)
from tests.support import plain
from tests.support.plans import get_executed_plan, sum_scan_metric
from tests.support.samples import timestamp_at_day

SPEC = Spec.of({"things": {"_thing.name": "string", "_thing.size": "int"}})


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        pairs, "experiment_id string, name string"
    )


@pytest.fixture
def things(warehouse, rows) -> Warehouse:
    evolve_schema(warehouse, SPEC)
    warehouse.append({"things": rows(("100D", "a"), ("100D", "a"), ("7E004001", "b"))})
    return warehouse


def read_verified_rows(warehouse: Warehouse) -> list[tuple]:
    """Return the sorted rows of `things`, asserting that a warehouse read matches a direct Parquet read."""
    dfs = warehouse.read("things"), warehouse.spark.read.parquet(
        warehouse.path("things")
    )
    warehouse_rows, parquet_rows = (
        sorted(map(tuple, df.select("experiment_id", "name").collect())) for df in dfs
    )
    assert warehouse_rows == parquet_rows
    return warehouse_rows


def files(directory: Path) -> set[tuple[Path, int]]:
    return {(path, path.stat().st_mtime_ns) for path in directory.rglob("*.parquet")}


def ids(warehouse: Warehouse) -> set[int]:
    return {row.seq_id for row in warehouse.read("things").collect()}


def test_append_matches_columns_by_name_and_fills_missing_with_null(spark, things):
    things.append(
        {
            "things": spark.createDataFrame(
                [("3", "1NEW")], "size string, experiment_id string"
            )
        }
    )
    assert things.read_entry("things", "1NEW").first()[1:] == ("1NEW", None, 3)


@pytest.mark.parametrize("column", ["colour", "seq_id"])
def test_append_rejects_unknown_and_generated_columns(things, rows, column):
    with pytest.raises(ValueError, match=column):
        things.append({"things": rows(("1NEW", "c")).selectExpr("*", f"1 AS {column}")})


def test_replace_and_delete_can_remove_all_rows_of_an_entry(things, rows):
    things.replace(
        rows(("100D", ""), ("7E004001", ""), ("NONE", ""), (None, "")),
        {"things": rows(("100D", "c"))},
    )
    assert read_verified_rows(things) == [("100D", "c")]
    things.delete(rows(("100D", "")), ["things"])
    assert read_verified_rows(things) == []


def test_seq_ids_are_not_reused_across_sessions(spark, things, rows):
    deleted_ids = ids(things)
    things.delete(things.read("things"), ["things"])
    reopened = Warehouse(spark.newSession(), things.location)
    reopened.append({"things": rows(("100D", "a"), ("100D", "a"))})
    assert len(deleted_ids) == 3 and min(deleted_ids) > 0
    assert len(ids(things)) == 2 and min(ids(things)) > max(deleted_ids)


def test_seq_ids_follow_source_row_order(spark, things):
    numbered_df = spark.range(50).selectExpr(
        "'1ORD' AS experiment_id", "50 - id AS size", "size AS row_no"
    )
    things.append({"things": numbered_df.repartition(5)})
    stored_rows = things.read_entry("things", "1ORD").orderBy("seq_id").collect()
    assert [row.size for row in stored_rows] == list(range(1, 51))


def test_random_write_sequence_matches_in_memory_model(things, rows):
    rng, expected = random.Random(2), read_verified_rows(things)
    for step, operation in enumerate(
        rng.sample(["append", "replace", "delete", "rebucket", "overwrite"] * 3, 15)
    ):
        entry_ids = rng.sample(["100D", "7E004001", "1AAA", "2AAA"], 2)
        entries_df = rows(*((entry_id, "") for entry_id in entry_ids))
        new_rows = [(entry_ids[0], f"step {step}")] * 2
        unaffected_rows = [row for row in expected if row[0] not in entry_ids]
        args, expected = {
            "append": ([{"things": rows(*new_rows)}], expected + new_rows),
            "replace": (
                [entries_df, {"things": rows(*new_rows)}],
                unaffected_rows + new_rows,
            ),
            "delete": ([entries_df, ["things"]], unaffected_rows),
            "rebucket": ([step % 3 + 1, "things"], expected),
            "overwrite": ([{"things": rows(*new_rows)}], new_rows),
        }[operation]
        getattr(things, operation)(*args)
        assert read_verified_rows(things) == sorted(expected)


def test_replace_rewrites_only_affected_buckets_and_read_needs_no_join(
    things, rows, tmp_path
):
    before = files(tmp_path)
    things.replace(rows(("100D", "")), {"things": rows(("100D", "c"))})
    assert (
        len(before) == len(files(tmp_path)) == 2 and len(before & files(tmp_path)) == 1
    )
    assert "Join" not in get_executed_plan(things.read("things"))


def test_rebucket_preserves_rows_and_seq_ids(things, tmp_path):
    before = sorted(things.read("things").collect())
    things.rebucket(1, "things")
    assert (
        sorted(things.read("things").collect()) == before and len(files(tmp_path)) == 1
    )
    assert things.read_entry("things", "100D").count() == 2


def test_replace_rejects_rows_outside_target_buckets(things, rows):
    before = read_verified_rows(things)
    with pytest.raises(ValueError, match="must belong"):
        things.replace(rows(("100D", "")), {"things": rows(("7E004001", "stray"))})
    assert read_verified_rows(things) == before


def test_next_job_completes_interrupted_publish(spark, things, rows, monkeypatch):
    def truncate_bucket_and_fail(table, *_, **__):
        rows().write.parquet(f"{things.path(table)}/entry_bucket=0", "overwrite")
        raise OSError("lost between the old files and the new ones")

    things.rebucket(1, "things")
    monkeypatch.setattr(things, "_copy_in", truncate_bucket_and_fail)
    with pytest.raises(OSError):
        things.replace(rows(("100D", "")), {"things": rows(("100D", "c"))})
    restarted = Warehouse(spark, things.location)
    evolve_schema(restarted, SPEC)
    assert read_verified_rows(restarted) == [("100D", "c"), ("7E004001", "b")]


def test_entry_lookup_avoids_full_scan(spark, things, rows):
    things.append(
        {
            "things": spark.range(300_000).selectExpr(
                "hex(id % 3000) AS experiment_id", "id AS size"
            )
        }
    )
    for entry_df in things.read_entry("things", "1E3"), things.read_entries(
        "things", rows(("1E3", ""), ("1E3", ""))
    ):
        assert len(entry_df.collect()) == 100
        assert sum_scan_metric(entry_df, "numOutputRows") < 50_000
    assert things.read_entries("things", rows()).isEmpty()


def test_adopt_copies_source_data_and_new_seq_ids_exceed_imported_ids(
    spark, warehouse, rows, tmp_path
):
    legacy_df = spark.sql(
        "SELECT 9000L AS seq_id, '100D' AS experiment_id, 'a' AS name"
    )
    legacy_df.write.parquet(str(tmp_path / "old"), partitionBy="experiment_id")
    source_dfs = {
        "things": read_existing_parquet(spark, "things", str(tmp_path / "old"))
    }
    before = files(tmp_path / "old")
    warehouse.adopt(source_dfs)
    assert warehouse.read("things").collect() == [(9000, "100D", "a")]
    warehouse.replace(rows(("100D", "")), {"things": rows(("100D", "b"))})
    assert (
        read_verified_rows(warehouse) == [("100D", "b")] and min(ids(warehouse)) > 9000
    )
    with pytest.raises(ValueError, match="already has"):
        warehouse.adopt(source_dfs)
    deploy(warehouse, reset=True)
    assert files(tmp_path / "old") == before


def test_control_tables_support_read_and_delete_by_entry(spark, warehouse, rows):
    replace_worklist(
        warehouse,
        spark.createDataFrame(
            [("A", True), ("B", None), (None, True)], SCHEMAS["worklist"]
        ),
    )
    assert warehouse.read_entry("worklist", "A").collect() == [("A", True)]
    warehouse.delete(rows(("A", "")), ["worklist"])
    assert set(warehouse.read("worklist").collect()) == {("B", None), (None, True)}


def test_rejects_invalid_table_name_and_delete_without_key_column(
    spark, warehouse, rows
):
    fields = spark.range(0).schema.fields
    with pytest.raises(SpecError, match="table name"):
        warehouse.define({"../elsewhere": fields})
    warehouse.define({"numbers": fields})
    with pytest.raises(ValueError, match="experiment_id"):
        warehouse.delete(rows(("A", "")), ["numbers"])


def test_stream_batch_append_is_idempotent(warehouse, rows):
    warehouse.define({"things": rows().schema.fields})
    for batch in (
        StreamBatch("one", 0),
        StreamBatch("one", 0),
        StreamBatch("other", 0),
        StreamBatch("one", 1),
    ):
        warehouse.append(
            {"things": rows(("1NEW", f"{batch.stream_id} {batch.batch_id}"))}, batch
        )
    assert [name for _, name in read_verified_rows(warehouse)] == [
        "one 0",
        "one 1",
        "other 0",
    ]


def test_not_null_violation_leaves_all_target_tables_unchanged(spark, warehouse):
    warehouse.define(get_control_schemas("registry", "change_log"))
    input_df = spark.createDataFrame(
        [("", timestamp_at_day(0), ""), (None, timestamp_at_day(0), None)],
        SCHEMAS["registry"],
    )
    with pytest.raises(SparkRuntimeException, match="registry.experiment_id"):
        warehouse.overwrite({"change_log": input_df.dropna(), "registry": input_df})
    assert (
        warehouse.read("registry").isEmpty() and warehouse.read("change_log").isEmpty()
    )
    violations = find_null_violations(input_df, CONTROL_FIELDS["registry"]).collect()
    assert [row.null_columns for row in violations] == [["experiment_id", "hash_sum"]]


def test_failed_merge_leaves_registry_unchanged(spark, warehouse):
    warehouse.define(get_control_schemas("change_log"))
    invalid_df = spark.createDataFrame(
        [("1AAA", timestamp_at_day(1), None)], SCHEMAS["change_log"]
    )
    invalid_df.write.parquet(warehouse.path("change_log/write_id=0"))
    deploy(warehouse)
    warehouse.append(
        {
            "registry": spark.createDataFrame(
                [("1AAA", timestamp_at_day(0), "old")], SCHEMAS["registry"]
            )
        }
    )
    with pytest.raises(SparkRuntimeException):
        merge_change_log(warehouse)
    assert [row.hash_sum for row in warehouse.read("registry").collect()] == ["old"]


def test_deploy_drops_tables_only_on_reset(spark, things):
    replace_worklist(things, spark.createDataFrame([(None, None)], SCHEMAS["worklist"]))
    assert "things" in deploy(things) and things.read("worklist").count() == 1
    assert deploy(things, reset=True) == sorted(
        ["worklist", "registry", *DEFAULT_SPEC.names]
    )
    assert things.read("worklist").isEmpty()


def test_reset_deletes_all_rows_and_preserves_unmanaged_files(things, rows, tmp_path):
    unmanaged_file = tmp_path / "warehouse" / "notes" / "mine.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("kept")
    deploy(things, reset=True)
    assert sum(pq.read_metadata(path).num_rows for path, _ in files(tmp_path)) == 0
    with pytest.raises(FileExistsError):
        things.define({"notes": rows().schema.fields})
    evolve_schema(things, SPEC)
    assert read_verified_rows(things) == [] and unmanaged_file.read_text() == "kept"


def test_registry_and_chem_comp_exports_are_globally_sorted(
    spark, settings, datasets, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table_names = ["registry", "bronze_chem_comp"]
    export(
        Dataset(spark, datasets["small"]).sandbox(*table_names),
        table_names,
        str(tmp_path),
    )

    def read_exported_column(table: str, column: str) -> list:
        paths = sorted((tmp_path / f"{table}.parquet").glob("part-*"))
        return [
            value
            for path in paths
            for value in pq.read_table(path)[column].drop_null().to_pylist()
        ]

    timestamps = read_exported_column("registry", "run_ts")
    comp_ids = read_exported_column("bronze_chem_comp", "id")
    assert (
        timestamps == sorted(timestamps, reverse=True)
        and comp_ids == sorted(comp_ids)
        and len(set(timestamps)) > 1
    )


def test_republish_overwrites_published_and_quarantine_tables(
    spark, things, rows, tmp_path
):
    target = Warehouse(spark, str(tmp_path / "published"))
    for registered_id, expected_reasons in ("7E004001", ["unregistered"] * 2), (
        "100D",
        ["doubled", "unregistered"],
    ):
        publish_current(rows((registered_id, "")), things.read_all(["things"]), target)
        assert target.read("things").collect() == [
            min(things.read_entry("things", registered_id).collect())
        ]
        assert (
            sorted(
                row.set_aside_reason
                for row in target.read("things_set_aside").collect()
            )
            == expected_reasons
        )


def test_deploy_tables_lists_only_base_columns_after_reset(spark, datasets):
    columns = {
        tuple(row)
        for row in table_queries.deploy_tables(spark, datasets["small"]).collect()
    }
    assert columns == {
        ("worklist", 1, "experiment_id", "string", False, 0),
        ("worklist", 2, "is_forced", "boolean", False, 0),
        ("registry", 1, "experiment_id", "string", True, 0),
        ("registry", 2, "run_ts", "timestamp", True, 0),
        ("registry", 3, "hash_sum", "string", True, 0),
        *((name, 1, "seq_id", "bigint", False, 0) for name in DEFAULT_SPEC.names),
        *(
            (name, 2, "experiment_id", "string", False, 0)
            for name in DEFAULT_SPEC.names
        ),
    }


def test_schema_evolution_preserves_values_and_reads_new_columns_as_null(
    spark, datasets
):
    columns = table_queries.schema_evolve(spark, datasets["odd"]).collect()
    assert {tuple(row[:4]) for row in columns if row.was_added} == {
        ("bronze_entity", "pdbx_fragment", 11, "string"),
        ("bronze_entity", "pdbx_mutation", 12, "string"),
        ("bronze_chem_comp", "pdbx_synonyms", 9, "string"),
        ("bronze_cell", "seq_id", 1, "bigint"),
        ("bronze_cell", "experiment_id", 2, "string"),
        ("bronze_cell", "length_a", 3, "decimal(9,3)"),
    }
    rows_by_table = {
        name: plain.table(datasets["odd"], name) for name in DEFAULT_SPEC.names
    }
    for column in columns:
        values = [
            row.get(column.column_name)
            for row in rows_by_table.get(column.table_name, ())
        ]
        assert (column.row_count, column.filled_rows) == (
            len(values),
            len(values) - values.count(None),
        )
