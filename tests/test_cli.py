"""End-to-end CLI tests, from an empty directory to an exported warehouse."""

import json

import pytest

from cifhouse.cli import main
from cifhouse.sources.dataset import SCHEMAS
from cifhouse.sources.tree import FileTree
from cifhouse.warehouse import Warehouse
from tests.support.samples import DOCUMENT, EDITED, timestamp_at_day, gzip_text


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code: int = 0) -> str:
        assert main(list(map(str, args))) == exit_code
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_warehouse_lifecycle(spark, run, tmp_path):
    root = tmp_path / "warehouse"
    mirror = tmp_path / "mirror"
    remote = (tmp_path / "remote").as_uri()
    FileTree(remote).write("00/100d.cif.gz", gzip_text(DOCUMENT))
    FileTree(remote).write("02/402d.cif.gz", gzip_text(EDITED))
    (tmp_path / "ids.txt").write_text("100d\n402d \n\n1gon\n")
    (tmp_path / "spec.json").write_text(
        json.dumps({"atoms": {"_atom_site.label_atom_id": "string"}})
    )

    run("sql", root, exit_code=2)
    assert "bronze_exptl" in run("deploy", root)
    run("seed", root, "--id-file", tmp_path / "ids.txt")
    assert "|1GON|go/1gon.cif.gz|missing|" in run(
        "fetch", root, "--remote", remote, "--mirror", mirror, exit_code=1
    )
    assert "|1GON|missing|" in run(
        "refresh", root, "--archive", mirror, "--abort-on-fault", exit_code=1
    )
    assert "|new|1|" in run(
        "refresh", root, "--archive", mirror, "--limit", 1, "--run-ts", "2024-02-01"
    )
    assert "|402D|unregistered|" in run("drift", root, "--archive", mirror)
    run("seed", root, "--ids", "100d", "402d")
    assert "|new|1|" in run("refresh", root, "--archive", mirror, "--batch", 2, 1)
    assert "|skipped|2|" in run("refresh", root, "--archive", mirror)
    assert "|merge_registry|2|" in run("timings", root)
    assert "|forced|2|" in run(
        "backfill", root, "--archive", mirror, "--spec", tmp_path / "spec.json"
    )
    run("rebucket", root, 2, "atoms")
    assert "|402D|O5'|" in run("sql", root, "SELECT * FROM atoms")
    assert "100D" not in run("audit", root)

    assert "|atoms|3|2|2|" in run("publish", root, tmp_path / "published")
    run("publish", root, root, exit_code=2)

    run("export", root, tmp_path / "export")
    run(
        "query",
        "polymer_sequences",
        tmp_path / "export",
        "--output",
        tmp_path / "sequences",
    )
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert sorted(row.monomers for row in sequences) == ["DC-DA-DT", "DC-DG"]

    run("adopt", tmp_path / "second", f"registry={tmp_path}/export/registry.parquet")
    assert "|registry|3|hash_sum|string|true|2|2|" in run("sql", tmp_path / "second")


def test_remote_refresh_skips_unchanged_reloads_forced_and_rejects_failed_downloads(
    run, tmp_path
):
    root = tmp_path / "warehouse"
    remote = FileTree((tmp_path / "remote").as_uri())
    refresh_args = (
        "refresh",
        root,
        "--remote",
        (tmp_path / "remote").as_uri(),
        "--archive",
        tmp_path / "mirror",
    )
    remote.write("00/100d.cif.gz", gzip_text(DOCUMENT))
    remote.write("02/402d.cif.gz", gzip_text(EDITED))
    run("seed", root, "--ids", "100d", "--forced-ids", "402d")
    assert "|new|2|" in run(*refresh_args)
    output = run(*refresh_args)
    assert "|skipped|1|" in output and "|forced|1|" in output

    remote.write("00/100d.cif.gz", b"a broken transfer, made up for the test")
    assert "|100D|unreadable|" in run(*refresh_args, "--abort-on-fault", exit_code=1)
    assert "skipped" not in run(*refresh_args)
    assert "|100D|unreadable|" in run(
        "sql", root, "SELECT experiment_id, status FROM rejects"
    )


def test_exports_table_without_entry_id_column(spark, run, tmp_path):
    Warehouse(spark, str(tmp_path / "warehouse")).adopt({"numbers": spark.range(3)})
    assert "|numbers|1|3|0|0|0|" in run(
        "export", tmp_path / "warehouse", tmp_path / "export"
    )


def test_loads_fetched_texts_in_streaming_or_batch_mode(spark, run, tmp_path):
    root = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    spark.createDataFrame(
        [(1, "9zz1", timestamp_at_day(0), DOCUMENT)], SCHEMAS["fetched_files"]
    ).write.parquet(str(inbox))
    run("stream", root, "--inbox", inbox, "--progress", tmp_path / "progress")
    assert "|skipped|1|" in run("refresh", root, "--fetches", inbox)
