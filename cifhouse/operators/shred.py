"""Extract tag values from a DataFrame of mmCIF documents or files, without a shuffle.

Each tag's values are returned from Python as one string, delimited by a character that no value can contain.
This is several times smaller to transfer, store and shuffle than an array of short strings, and Spark splits
only the lists that a job actually uses.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from cifhouse.functions.mmcif import MalformedTextError, parse_tag_values
from cifhouse.operators.batches import map_values
from cifhouse.operators.files import FILE_FIELDS, open_file

NO_TEXT = "no text"

_SEPARATOR = b"\r"
_TAG_GROUP_SCHEMA = (
    StructType()
    .add("lengths", ArrayType(IntegerType()))
    .add("lists", ArrayType(StringType()))
)
_TAG_LENGTH_SCHEMA = (
    StructType().add("tag", StringType()).add("list_length", IntegerType())
)
_TAG_LIST_SCHEMA = StructType([*_TAG_LENGTH_SCHEMA, StructField("list", StringType())])

TagGroups = Mapping[str, Sequence[str]]


def shred(documents_df: DataFrame, groups: TagGroups) -> DataFrame:
    """Parse `cif_text`, replacing it with `fault` and one struct column per tag group.

    Each struct has two arrays with one element per tag: `lengths` (null for a missing tag) and `lists`
    (delimited values for `split_list`). The whole document is validated regardless of `groups`. `fault` is
    `NO_TEXT` for null text, or the first parse error for malformed text; neither case yields any tags.
    """
    parser = _make_group_parser(groups)
    return map_values(
        _cast_text_to_binary(documents_df),
        ["cif_text"],
        lambda: parser,
        _build_group_fields(groups),
    )


def shred_files(files_df: DataFrame, groups: TagGroups) -> DataFrame:
    """Combine `describe_files` and `shred` in one step, so decompressed text never passes through Spark.

    A file whose hash is in its `skipped_hashes` array is not parsed and is treated as having no text.
    """
    parser = _make_group_parser(groups)

    def parse_file(content: bytes | None, skipped_hashes: list[str] | None) -> tuple:
        state, size, hash_sum, text = open_file(content)
        return (
            state,
            size,
            hash_sum,
            *parser(None if hash_sum in (skipped_hashes or ()) else text),
        )

    return map_values(
        files_df,
        ["file_bytes", "skipped_hashes"],
        lambda: parse_file,
        FILE_FIELDS + _build_group_fields(groups),
    )


def extract_tag_lists(documents_df: DataFrame) -> DataFrame:
    """Explode each well-formed document into one row per tag.

    Replaces `cif_text` with `tag`, `list_length` and `tag_values`, and preserves the other columns.
    """

    def parse_document(text: bytes | None) -> tuple:
        _, values_by_tag = _try_parse_tag_values(text, None)
        return (
            [
                (tag, len(values), _join_values(values))
                for tag, values in values_by_tag.items()
            ],
        )

    return (
        map_values(
            _cast_text_to_binary(documents_df),
            ["cif_text"],
            lambda: parse_document,
            [StructField("found", ArrayType(_TAG_LIST_SCHEMA))],
        )
        .selectExpr("*", "inline(found)")
        .selectExpr("* EXCEPT (found, list)", f"{split_list('list')} AS tag_values")
    )


def extract_tag_lengths(documents_df: DataFrame) -> DataFrame:
    """Like `extract_tag_lists`, but omit `tag_values` to avoid serializing them back to Spark."""

    def parse_document(text: bytes | None) -> tuple:
        _, values_by_tag = _try_parse_tag_values(text, None)
        return ([(tag, len(values)) for tag, values in values_by_tag.items()],)

    parsed_df = map_values(
        _cast_text_to_binary(documents_df),
        ["cif_text"],
        lambda: parse_document,
        [StructField("found", ArrayType(_TAG_LENGTH_SCHEMA))],
    )
    return parsed_df.selectExpr("* EXCEPT (found)", "inline(found)")


def split_list(list_expr: str) -> str:
    """Return a SQL expression that splits delimited tag values into an array, which is empty for a missing tag."""
    return rf"coalesce(split({list_expr}, '\r'), array())"


def _build_group_fields(groups: TagGroups) -> list[StructField]:
    return [
        StructField("fault", StringType()),
        *(StructField(name, _TAG_GROUP_SCHEMA) for name in groups),
    ]


def _make_group_parser(groups: TagGroups) -> Callable[[bytes | None], tuple]:
    encoded_groups = [[tag.encode() for tag in tags] for tags in groups.values()]
    selected_tags = frozenset(tag for tags in encoded_groups for tag in tags)

    def parse_document(text: bytes | None) -> tuple:
        error, values_by_tag = _try_parse_tag_values(text, selected_tags)
        lengths = {tag: len(values) for tag, values in values_by_tag.items()}
        return error, *(
            (
                list(map(lengths.get, tags)),
                [_join_values(values_by_tag.get(tag)) for tag in tags],
            )
            for tags in encoded_groups
        )

    return parse_document


def _try_parse_tag_values(
    text: bytes | None, selected_tags: frozenset[bytes] | None
) -> tuple[str | None, dict]:
    try:
        return (
            (NO_TEXT, {})
            if text is None
            else (None, parse_tag_values(text, selected_tags))
        )
    except MalformedTextError as error:
        return str(error), {}


def _join_values(values: list[bytes] | None) -> bytes | None:
    return _SEPARATOR.join(values) if values else None


def _cast_text_to_binary(documents_df: DataFrame) -> DataFrame:
    return documents_df.selectExpr(
        "* EXCEPT (cif_text)", "binary(cif_text) AS cif_text"
    )
