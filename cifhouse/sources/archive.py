"""An archive of gzipped structure files, backed by a directory tree or a table with one row per file.

In both cases a file is processed by the task that reads it, so only derived data is shuffled, never the raw bytes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField

from cifhouse.functions.ids import archive_path
from cifhouse.functions.quoting import string_literals
from cifhouse.operators.changes import parse_unskipped_requests
from cifhouse.operators.files import decompress_files, describe_files
from cifhouse.operators.joins import prefilter_by_key_hash
from cifhouse.runtime.scratch import Scratch
from cifhouse.sources.tree import (
    FILE_BYTES_FIELD,
    FileTree,
    resolve_existing_root,
    map_files,
)

# A transform that replaces the `file_bytes` column with `file_state` and any other derived columns.
Opener = Callable[[DataFrame], DataFrame]


class Archive(ABC):
    """Base class for archives. Methods expect entries unique on `experiment_id` and preserve their other columns."""

    @abstractmethod
    def present(self, entries: DataFrame) -> DataFrame:
        """Return the entries whose file exists, without opening any files."""

    @abstractmethod
    def opened(self, entries: DataFrame, opener: Opener = describe_files) -> DataFrame:
        """Add each entry's `file_path` and the columns that `opener` derives from the file."""

    @abstractmethod
    def parsed(
        self, requests: DataFrame, parser: Opener, scratch: Scratch
    ) -> DataFrame:
        """Like `opened`, but skip parsing any file whose hash is in its request's `skipped_hashes`."""

    def only(self, entries: DataFrame) -> Archive:
        """Return an archive that may be pruned to the files of `entries`, which must be bounded in size."""
        return self

    def land(self, entries: DataFrame, path: str) -> DataFrame:
        """Write each entry's decompressed text, state, size and hash as Parquet to a new directory."""
        texts = self.opened(entries, decompress_files)
        texts.write.parquet(path)
        return entries.sparkSession.read.schema(texts.schema).parquet(path)


class TableArchive(Archive):
    """An archive backed by a table of `file_bytes` with a unique `file_path` key."""

    def __init__(self, table: DataFrame):
        self._table = table.select("file_path", "file_bytes")

    def present(self, entries: DataFrame) -> DataFrame:
        return (
            with_file_path(entries)
            .join(self._table, "file_path", "left_semi")
            .drop("file_path")
        )

    def opened(self, entries: DataFrame, opener: Opener = describe_files) -> DataFrame:
        paths_df = with_file_path(entries)
        joined_df = paths_df.join(
            opener(prefilter_by_key_hash(self._table, paths_df, "file_path")),
            "file_path",
            "left",
        )
        added_columns = [
            column for column in joined_df.columns if column not in paths_df.columns
        ]
        return joined_df.select(*paths_df.columns, *added_columns).fillna(
            {"file_state": "missing"}
        )

    def parsed(
        self, requests: DataFrame, parser: Opener, scratch: Scratch
    ) -> DataFrame:
        return parse_unskipped_requests(
            scratch.store(self.opened(requests)), self._table, "file_path", parser
        )

    def only(self, entries: DataFrame) -> Archive:
        # Predicate pushdown lets the scan skip row groups that contain none of these paths.
        paths = string_literals(
            row.file_path for row in with_file_path(entries).collect()
        )
        return TableArchive(self._table.filter(f"file_path IN ({paths or 'NULL'})"))


class FolderArchive(Archive):
    """An archive backed by a directory tree. Tasks open only the requested paths, so the tree is never listed."""

    def __init__(self, spark: SparkSession, root: str):
        self._root_uri = resolve_existing_root(spark, root)

    def present(self, entries: DataFrame) -> DataFrame:
        is_present_field = StructField("is_present", BooleanType())
        checked_df = map_files(
            with_file_path(entries), self._root_uri, FileTree.holds, is_present_field
        )
        return checked_df.filter("is_present").drop("file_path", "is_present")

    def opened(self, entries: DataFrame, opener: Opener = describe_files) -> DataFrame:
        return opener(
            map_files(
                with_file_path(entries), self._root_uri, FileTree.read, FILE_BYTES_FIELD
            )
        )

    def parsed(
        self, requests: DataFrame, parser: Opener, scratch: Scratch
    ) -> DataFrame:
        # A file may change at any time, so hash and parse it from a single read.
        return self.opened(requests, parser)


def open_archive(spark: SparkSession, archive: Archive | DataFrame | str) -> Archive:
    """Return an `Archive` for a table of files or the root of a directory tree."""
    if isinstance(archive, Archive):
        return archive
    return (
        TableArchive(archive)
        if isinstance(archive, DataFrame)
        else FolderArchive(spark, archive)
    )


def with_file_path(entries: DataFrame) -> DataFrame:
    """Add a `file_path` column with each entry's expected path in the archive."""
    return entries.selectExpr("*", f"{archive_path('experiment_id')} AS file_path")
