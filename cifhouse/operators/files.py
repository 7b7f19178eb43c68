"""Decompress gzipped files stored as table rows. A null `file_bytes` means the file is missing."""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from cifhouse.functions.texts import gunzip_text, hash_in_task
from cifhouse.operators.batches import map_values

FILE_FIELDS = [
    StructField("file_state", StringType()),
    StructField("text_bytes", LongType()),
    StructField("hash_sum", StringType()),
]


def describe_files(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `file_state` (missing, unreadable or ok) and, if ok, `text_bytes` and `hash_sum`."""
    return map_values(files, ["file_bytes"], lambda: _describe_file, FILE_FIELDS)


def decompress_files(files: DataFrame) -> DataFrame:
    """Return the same columns as `describe_files`, plus the decompressed text as `cif_text`."""
    return map_values(
        files,
        ["file_bytes"],
        lambda: open_file,
        [*FILE_FIELDS, StructField("cif_text", StringType())],
    )


def open_file(
    content: bytes | None,
) -> tuple[str, int | None, str | None, bytes | None]:
    """Decompress a file and return its `FILE_FIELDS` values followed by its text."""
    if content is None:
        return "missing", None, None, None
    if (text := gunzip_text(content)) is None:
        return "unreadable", None, None, None
    return "ok", len(text), hash_in_task(text), text


def _describe_file(content: bytes | None) -> tuple:
    return open_file(content)[:-1]
