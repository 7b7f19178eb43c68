"""Test decompression, file trees and downloads. Corrupt files are synthetic, and no network connection is opened."""

import ftplib
import gzip
import io
import random
from unittest.mock import Mock
from urllib.error import HTTPError, URLError

import pytest

from cifhouse.functions.texts import gunzip_text
from cifhouse.operators import batches
from cifhouse.operators.files import decompress_files
from cifhouse.sources import remote
from cifhouse.sources.archive import FolderArchive
from cifhouse.sources.tree import FileTree, read_tree, write_tree

VALID_GZIP = gzip.compress("data_é".encode())
LARGE_TEXT = random.Random(1).randbytes(400_000).hex().encode()


@pytest.mark.parametrize(
    ("content", "text"),
    [
        pytest.param(VALID_GZIP, "data_é".encode(), id="whole"),
        pytest.param(gzip.compress(b""), b"", id="empty text"),
        pytest.param(
            gzip.compress(b"\xc3") + gzip.compress(b"\xa9"),
            "é".encode(),
            id="two members",
        ),
        pytest.param(gzip.compress(LARGE_TEXT) * 2, LARGE_TEXT * 2, id="large members"),
        pytest.param(b"", None, id="empty file"),
        pytest.param(b"<html>", None, id="not gzip"),
        pytest.param(VALID_GZIP[:-1], None, id="cut"),
        pytest.param(VALID_GZIP + VALID_GZIP[:12], None, id="second member cut"),
        pytest.param(VALID_GZIP + b"\0", None, id="padded"),
        pytest.param(
            VALID_GZIP[:-8] + bytes(4) + VALID_GZIP[-4:], None, id="wrong checksum"
        ),
        pytest.param(gzip.compress(b"\xe9"), None, id="not UTF-8"),
    ],
)
def test_gunzip_text_returns_complete_text_or_none(content, text):
    assert gunzip_text(content) == text


def test_rows_stay_aligned_when_output_is_split_into_batches(spark, monkeypatch):
    monkeypatch.setattr(batches, "MAX_OUTPUT_BYTES", 25)
    rows = [*((n, gzip.compress(b"x" * n)) for n in range(30)), (30, None)]
    files_df = spark.createDataFrame(rows, "n int, file_bytes binary").coalesce(1)
    decompressed_rows = sorted(
        decompress_files(files_df).select("n", "file_state", "cif_text").collect()
    )
    assert decompressed_rows == [
        *((n, "ok", "x" * n) for n in range(30)),
        (30, "missing", None),
    ]


@pytest.mark.parametrize(
    "path",
    ["../outside", "/absolute", "a//b", "a/./b", "nul\0", "x" * 300, "x/" * 3000 + "x"],
    ids=range(7),
)
def test_file_tree_rejects_path_traversal_and_invalid_paths(tmp_path, path):
    (tmp_path / "outside").write_text("private")
    (tmp_path / "tree").mkdir()
    tree = FileTree((tmp_path / "tree").as_uri())
    assert not tree.holds(path)
    with pytest.raises(ValueError, match="inside the tree"):
        tree.write(path, b"")


def test_file_tree_write_read_round_trip(spark, tmp_path):
    files = [
        ("ab/1abc.cif.gz", "ab", VALID_GZIP),
        ("é d/[x] 100%.txt", "é d", b"stray"),
    ]
    files += [("top", "", b"x"), ("a/b/empty", "a/b", b"")]
    root = str(tmp_path / "a tree")
    write_tree(
        spark.createDataFrame(
            files, "file_path string, folder string, file_bytes binary"
        ),
        root,
    )
    assert sorted(read_tree(spark, root).drop("modified_ts").collect()) == sorted(files)


def test_landing_area_contains_text_of_requested_entries(spark, tmp_path):
    tree = FileTree((tmp_path / "archive").as_uri())
    for path in "ab/1abc.cif.gz", "ab/2abc.cif.gz", "ab/3abc.cif.gz/in a folder":
        tree.write(path, VALID_GZIP)
    entries_df = spark.createDataFrame(
        [("1ABC",), ("3ABC",), ("1GON",)], "experiment_id string"
    )
    FolderArchive(spark, str(tmp_path / "archive")).land(
        entries_df, str(tmp_path / "landing")
    )
    landed_df = spark.read.parquet(str(tmp_path / "landing")).select(
        "experiment_id", "cif_text"
    )
    assert dict(landed_df.collect()) == {"1ABC": "data_é", "3ABC": None, "1GON": None}


def test_corrupt_download_does_not_overwrite_valid_mirror_file(spark, tmp_path):
    source = FileTree((tmp_path / "remote").as_uri())
    mirror = FileTree((tmp_path / "mirror").as_uri())
    updated_gzip = gzip.compress(b"data_newer")
    for name, content in {
        "1same": VALID_GZIP,
        "1sub": updated_gzip,
        "1spoilt": updated_gzip[:-3],
    }.items():
        source.write(f"{name[1:3]}/{name}.cif.gz", content)
        mirror.write(f"{name[1:3]}/{name}.cif.gz", VALID_GZIP)
    entries_df = spark.createDataFrame(
        [("1SAME",), ("1SUB",), ("1SPOILT",), ("1GONE",)], "experiment_id string"
    )
    downloads = remote.mirror_entries(
        entries_df, (tmp_path / "remote").as_uri(), str(tmp_path / "mirror"), 2
    )
    states = {row.experiment_id: row.fetch_state for row in downloads.report.collect()}
    assert states == {
        "1SAME": "fetched",
        "1SUB": "fetched",
        "1SPOILT": "unreadable",
        "1GONE": "missing",
    }
    assert downloads.failed == 2
    assert (mirror.read("su/1sub.cif.gz"), mirror.read("sp/1spoilt.cif.gz")) == (
        updated_gzip,
        VALID_GZIP,
    )


def test_ftp_session_is_reused_for_files_in_same_directory(tmp_path, monkeypatch):
    def fake_transfer(command: str):
        if command not in ("RETR 1abc.cif.gz", "RETR 2abc.cif.gz"):
            raise ftplib.error_perm("550 No such file")
        return Mock(makefile=lambda mode: io.BytesIO(VALID_GZIP)), len(VALID_GZIP)

    session = Mock(ntransfercmd=fake_transfer)
    monkeypatch.setattr(ftplib, "FTP", lambda: session)
    monkeypatch.setenv("no_proxy", "*")
    downloader = remote.Downloader("ftp://192.0.2.1/files", tmp_path.as_uri())
    states = [downloader.fetch(f"ab/{number}abc.cif.gz")[0] for number in (1, 2, 3)]
    assert states == ["fetched", "fetched", "missing"] and session.login.call_count == 1


def make_url_error(cause: Exception) -> URLError:
    error = URLError(f"ftp error: {cause}")
    error.__cause__ = cause
    return error


@pytest.mark.parametrize(
    ("errors", "state", "requests"),
    [
        ([TimeoutError(), HTTPError("", 503, "busy", None, None)], "fetched", 3),
        ([ConnectionResetError()] * 3, "failed", 3),
        ([make_url_error(ftplib.error_perm("530 Not logged in"))] * 3, "failed", 3),
        ([make_url_error(ftplib.error_perm("550 No such file"))], "missing", 1),
        ([HTTPError("", 404, "not found", None, None)], "missing", 1),
    ],
)
def test_only_transient_errors_are_retried(
    tmp_path, monkeypatch, errors, state, requests
):
    requested_urls = []

    class FakeOpener:
        def open(self, url, timeout):
            requested_urls.append(url)
            if len(requested_urls) <= len(errors):
                raise errors[len(requested_urls) - 1]
            return io.BytesIO(VALID_GZIP)

    monkeypatch.setattr(remote, "build_opener", lambda *handlers: FakeOpener())
    monkeypatch.setattr(remote, "FIRST_PAUSE_SECONDS", 0)
    downloader = remote.Downloader("ftp://archive.invalid/files/", tmp_path.as_uri())
    assert downloader.fetch("a?/1a?.cif.gz")[0] == state
    assert (
        requested_urls == ["ftp://archive.invalid/files/a%3F/1a%3F.cif.gz"] * requests
    )
