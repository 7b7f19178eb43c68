"""Distributed reads and writes for a directory tree of small files on shared storage."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField

from cifhouse.operators.batches import map_values
from cifhouse.operators.joins import union_all
from cifhouse.runtime.folder import Folder
from cifhouse.runtime.scratch import Scratch

# No file system or object store is expected to support longer names or paths.
MAX_NAME_BYTES = 255
MAX_PATH_BYTES = 1024
# Size partitions by file count, since the byte size of the paths does not reflect the cost of opening the files.
FILES_PER_TASK = 5_000

FILE_BYTES_FIELD = StructField("file_bytes", BinaryType())
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_file": pa.bool_(),
        "modified_ts": pa.timestamp("us", "UTC"),
    }
)


class FileTree:
    """File access relative to a root. Paths come from input data, so they are validated to prevent path traversal."""

    def __init__(self, root_uri: str):
        self._files, self._root = fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", root_uri)
        )

    @staticmethod
    def can_hold(path: str | None) -> bool:
        if path is None or len(path.encode()) > MAX_PATH_BYTES:
            return False
        return all(
            segment not in ("", ".", "..")
            and "\0" not in segment
            and len(segment.encode()) <= MAX_NAME_BYTES
            for segment in path.split("/")
        )

    def holds(self, path: str | None) -> bool:
        return (
            self.can_hold(path)
            and self._files.get_file_info(f"{self._root}/{path}").is_file
        )

    def read(self, path: str | None) -> bytes | None:
        """Return a file's content, or None if it does not exist. Other errors propagate so that the task is retried."""
        if not self.can_hold(path):
            return None
        try:
            with self._files.open_input_file(f"{self._root}/{path}") as source:
                return source.read()
        except OSError as error:
            if isinstance(error, FileNotFoundError) or not self.holds(path):
                return None
            raise

    def children(self, folder: str) -> Iterator[dict]:
        """Yield a row for each file and subdirectory directly under `folder`. Pass an empty path for the root."""
        for file_info in self._files.get_file_info(
            fs.FileSelector(posixpath.join(self._root, folder))
        ):
            if file_info.type in (fs.FileType.File, fs.FileType.Directory):
                path = posixpath.join(folder, file_info.base_name)
                yield {
                    "file_path": path,
                    "is_file": file_info.is_file,
                    "modified_ts": file_info.mtime,
                }

    def write(self, path: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so that a failed task leaves no partial file at `path`."""
        if not self.can_hold(path):
            raise ValueError(f"{path!r} is not a path inside the tree")
        target_path = f"{self._root}/{path}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        self._files.create_dir(parent_dir)
        with self._files.open_output_stream(temp_path, compression=None) as sink:
            sink.write(content)
        self._files.move(temp_path, target_path)


def resolve_existing_root(spark: SparkSession, root: str) -> str:
    """Return the root's URI. Raise if it does not exist, so that a mistyped path is not treated as an empty tree."""
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"There is no folder {folder.location}")
    return folder.uri


def map_files(
    paths: DataFrame,
    root_uri: str,
    file_fn: Callable[[FileTree, str], object],
    result_field: StructField,
) -> DataFrame:
    """Add a column with the result of `file_fn` for each `file_path`. Repartition by path to avoid directory skew."""

    def create_mapper() -> Callable[[str], tuple]:
        tree = FileTree(root_uri)
        return lambda path: (file_fn(tree, path),)

    return map_values(
        _repartition_by_path(paths),
        ["file_path"],
        create_mapper,
        [result_field],
        keep_inputs=True,
    )


def write_tree(files: DataFrame, root: str) -> None:
    """Write each row's `file_bytes` to its `file_path` under `root`."""
    root_uri = Folder(files.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(root_uri)
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                tree.write(path.as_py(), content.as_py())
            yield batch.select(["file_path"])

    written_paths = files.select("file_path", "file_bytes").mapInArrow(
        write_partition, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under `root` into a row of `file_path`, `folder`, `modified_ts` and `file_bytes`.

    Tasks list the tree breadth-first. Spark's built-in file source would collect the whole listing on the driver,
    and it skips empty files, which must be reported as errors here.
    """
    root_uri = resolve_existing_root(spark, root)
    scratch = Scratch(spark, "listing")

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = FileTree(root_uri)
        children = (
            row
            for batch in batches
            for folder in batch["file_path"]
            for row in tree.children(folder.as_py())
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), _LISTING_SCHEMA)
            for rows in batched(children, FILES_PER_TASK)
        )

    folders = spark.sql("SELECT '' AS file_path")
    levels = []
    while not folders.isEmpty():
        levels.append(
            scratch.store(
                _repartition_by_path(folders).mapInArrow(
                    list_children, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        folders = levels[-1].where("NOT is_file")
    folder_expr = "regexp_replace(file_path, '/?[^/]*$', '') AS folder"
    files = (
        union_all(levels)
        .where("is_file")
        .selectExpr("file_path", folder_expr, "modified_ts")
    )
    return map_files(files, root_uri, FileTree.read, FILE_BYTES_FIELD)


def _repartition_by_path(paths: DataFrame) -> DataFrame:
    num_partitions = max(
        paths.sparkSession.sparkContext.defaultParallelism,
        paths.count() // FILES_PER_TASK,
    )
    return paths.repartition(num_partitions, "file_path")
