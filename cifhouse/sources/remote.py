"""Download entry files from a remote archive to a mirror on shared storage."""

from __future__ import annotations

import ftplib
import http.client
import time
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import CacheFTPHandler, OpenerDirector, build_opener

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from cifhouse.operators.batches import map_values
from cifhouse.operators.files import open_file
from cifhouse.runtime.folder import Folder
from cifhouse.runtime.scratch import Scratch
from cifhouse.sources.archive import with_file_path
from cifhouse.sources.tree import FileTree

DEFAULT_CONNECTIONS = 8
ATTEMPTS = 3
TIMEOUT_SECONDS = 60
FIRST_PAUSE_SECONDS = 0.5

_TRANSFER_ERRORS = (*ftplib.all_errors, http.client.HTTPException)
_RESULT_FIELDS = [
    StructField("fetch_state", StringType()),
    StructField("stored_bytes", LongType()),
    StructField("hash_sum", StringType()),
    StructField("reason", StringType()),
]


class Downloads(NamedTuple):
    """A `report` with one row per entry, and the number of `failed` downloads."""

    report: DataFrame
    failed: int

    @property
    def failures(self) -> DataFrame:
        return self.report.filter("reason IS NOT NULL")


def mirror_entries(
    entries: DataFrame,
    remote_url: str,
    mirror: str,
    connections: int = DEFAULT_CONNECTIONS,
) -> Downloads:
    """Download each entry's file to the mirror.

    The report lists each `file_path` with its `fetch_state`: `fetched`, `missing`, `unreadable`, or `failed` if
    retries were exhausted. Every state except `fetched` has a `reason`. Only files that fully decompress are
    written, so a corrupt download never overwrites a valid copy and task retries are idempotent. `stored_bytes`
    and `hash_sum` describe the mirror's copy after the attempt.

    Args:
        entries: Distinct values of `experiment_id`.
        remote_url: The root of the remote archive, as an `ftp`, `http`, `https` or `file` URL.
        mirror: The root of the local archive.
        connections: The number of concurrent download tasks. Each reuses one FTP connection per directory.
    """
    root = Folder(entries.sparkSession, mirror)
    root.create()
    mirror_uri = root.uri
    paths_df = (
        with_file_path(entries)
        .repartition(connections, "file_path")
        .sortWithinPartitions("file_path")
    )
    report = map_values(
        paths_df,
        ["file_path"],
        lambda: Downloader(remote_url, mirror_uri).fetch,
        _RESULT_FIELDS,
        keep_inputs=True,
    )
    stored_df, metrics = Scratch(entries.sparkSession, "downloads").store_measured(
        report, "count(reason) AS failed"
    )
    return Downloads(stored_df, metrics["failed"])


class Downloader:
    """A per-task client for the remote archive."""

    def __init__(self, remote_url: str, mirror_uri: str):
        self._remote_url = remote_url.rstrip("/")
        self._mirror = FileTree(mirror_uri)
        self._opener = _create_url_opener()

    def fetch(self, path: str) -> tuple[str, int | None, str | None, str | None]:
        existing = self._mirror.read(path)
        try:
            if not (FileTree.can_hold(path) and path.isprintable()):
                raise FileNotFoundError(path)
            content = self._download(f"{self._remote_url}/{quote(path)}")
        except _TRANSFER_ERRORS as error:
            state, reason = (
                ("missing", "no such file")
                if _is_not_found_error(error)
                else ("failed", repr(error))
            )
        else:
            if hash_sum := _compute_content_hash(content):
                if content != existing:
                    self._mirror.write(path, content)
                return "fetched", len(content), hash_sum, None
            state, reason = "unreadable", "not a complete gzip file of UTF-8 text"
        return (
            state,
            None if existing is None else len(existing),
            _compute_content_hash(existing),
            reason,
        )

    def _download(self, url: str, attempt: int = 1) -> bytes:
        try:
            with self._opener.open(url, timeout=TIMEOUT_SECONDS) as response:
                return response.read()
        except _TRANSFER_ERRORS as error:
            if attempt == ATTEMPTS or _is_not_found_error(error):
                raise
        time.sleep(FIRST_PAUSE_SECONDS * 2 ** (attempt - 1))
        self._opener = _create_url_opener()
        return self._download(url, attempt + 1)


def _compute_content_hash(content: bytes | None) -> str | None:
    _, _, hash_sum, _ = open_file(content)
    return hash_sum


def _create_url_opener() -> OpenerDirector:
    ftp_handler = CacheFTPHandler()
    # The cache evicts its oldest connection on reaching this size, so only the current one stays open.
    ftp_handler.setMaxConns(2)
    return build_opener(ftp_handler)


def _is_not_found_error(error: BaseException | None) -> bool:
    """Return whether the error or its cause means that the file does not exist, which is not retryable."""
    if isinstance(error, HTTPError):
        return error.code in (404, 410)
    if isinstance(error, ftplib.error_perm):
        return str(error).startswith("550")
    if isinstance(error, FileNotFoundError | NotADirectoryError | IsADirectoryError):
        return True
    return error is not None and _is_not_found_error(
        error.__cause__ or error.__context__
    )
