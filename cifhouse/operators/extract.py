"""Extract rows for the spec's tables from CIF text.

`parse` reads each text once and returns one row per document, with each table's values packed into a separate
column. When the result is stored as Parquet, each table can be loaded by reading only its own column.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cifhouse.functions.quoting import identifier, literal
from cifhouse.functions.values import is_cast_failure, cast_value
from cifhouse.operators.grouping import get_latest_per_key
from cifhouse.operators.shred import NO_TEXT, TagGroups, shred, shred_files, split_list
from cifhouse.spec import Spec, TableSpec

IS_VALID = "verdict = 'sound'"

# Sorting by these columns orders an entry's fetches from oldest to latest.
FETCH_ORDER = ["fetched_ts", "fetch_id"]


def packed(table: TableSpec) -> str:
    """Return the name of the column that holds a table's packed values in a parsed document."""
    return f"values_for_{table.name}"


def get_tag_groups(spec: Spec) -> TagGroups:
    return {packed(table): table.tags for table in spec}


def parse(
    documents: DataFrame, spec: Spec, kept: Iterable[str] | None = None
) -> DataFrame:
    """Replace `cif_text` with `verdict`, `reason` and one packed column per table (only those in `kept`, if given).

    The verdict is `failed` (null text), `malformed`, `ragged` (uneven lists in any table of the spec) or `sound`.
    """
    return _with_validation_status(shred(documents, get_tag_groups(spec)), spec, kept)


def parse_files(
    files: DataFrame, spec: Spec, kept: Iterable[str] | None = None
) -> DataFrame:
    """Parse gzipped `file_bytes` like `parse`, also adding each file's `file_state`, `text_bytes` and `hash_sum`.

    A file whose hash is in the optional `skipped_hashes` column is left unparsed, like a file with no text.
    """
    if "skipped_hashes" not in files.columns:
        files = files.selectExpr("*", "CAST(NULL AS array<string>) AS skipped_hashes")
    return _with_validation_status(shred_files(files, get_tag_groups(spec)), spec, kept)


def _with_validation_status(
    shredded: DataFrame, spec: Spec, kept: Iterable[str] | None
) -> DataFrame:
    ragged_exprs = ", ".join(
        f"if({is_ragged(packed(table))}, {literal(table.name)}, NULL)" for table in spec
    )
    dropped_cols = [
        packed(table) for table in spec if kept is not None and table.name not in kept
    ]
    return shredded.selectExpr(
        "*", f"concat_ws(', ', {ragged_exprs}) AS ragged_tables"
    ).selectExpr(
        f"* EXCEPT ({', '.join(['fault', 'ragged_tables', *dropped_cols])})",
        f"""CASE WHEN fault = '{NO_TEXT}' THEN 'failed'
                 WHEN fault IS NOT NULL THEN 'malformed'
                 WHEN ragged_tables != '' THEN 'ragged'
                 ELSE 'sound' END AS verdict""",
        "coalesce(fault, 'uneven lists for ' || nullif(ragged_tables, '')) AS reason",
    )


def is_ragged(packed_col: str) -> str:
    """Return a SQL predicate for whether the tags present in a packed column have different numbers of values."""
    return f"(array_min({packed_col}.lengths) != array_max({packed_col}.lengths))"


def get_latest_valid_fetches(parsed: DataFrame) -> DataFrame:
    """Return the latest valid parsed fetch for each entry."""
    return get_latest_per_key(
        parsed.filter(IS_VALID).drop("verdict", "reason"),
        ["experiment_id"],
        FETCH_ORDER,
    )


def extract_raw_rows(parsed: DataFrame, table: TableSpec, *keys: str) -> DataFrame:
    """Return a table's rows as raw strings, preceded by the document's `keys` and a 1-based `row_no`.

    Row n has the nth value of each tag. `arrays_zip` pads the empty list of a missing tag with nulls.
    """
    list_exprs = ", ".join(
        split_list(f"{packed(table)}.lists[{index}]")
        for index in range(len(table.columns))
    )
    value_exprs = (
        f"raw.`{index}` AS {identifier(column.name)}"
        for index, column in enumerate(table.columns)
    )
    exploded = parsed.selectExpr(
        *keys, f"posexplode(arrays_zip({list_exprs})) AS (position, raw)"
    )
    return exploded.selectExpr(*keys, "position + 1 AS row_no", *value_exprs)


def extract_typed_rows(parsed: DataFrame, table: TableSpec, *keys: str) -> DataFrame:
    """Cast `extract_raw_rows` to the spec's types. CIF null markers, missing tags and failed casts become null."""
    column_types = {
        identifier(column.name): column.data_type for column in table.columns
    }
    cast_exprs = (
        f"{cast_value(name, data_type)} AS {name}"
        for name, data_type in column_types.items()
    )
    return extract_raw_rows(parsed, table, *keys).selectExpr(
        *keys, "row_no", *cast_exprs
    )


def extract_column_values(parsed: DataFrame, spec: Spec, *keys: str) -> DataFrame:
    """Return one row per document and column, with `table_name`, `column_name`, `column_type`, `raw_values` and
    `table_rows`, the document's row count for that table."""
    column_structs = ", ".join(
        f"""struct({literal(table.name)} AS table_name, {literal(column.name)} AS column_name,
                   {literal(column.data_type.simpleString())} AS column_type,
                   {packed(table)}.lengths AS lengths, {packed(table)}.lists[{index}] AS list)"""
        for table in spec
        for index, column in enumerate(table.columns)
    )
    return parsed.selectExpr(*keys, f"inline(array({column_structs}))").selectExpr(
        "* EXCEPT (lengths, list)",
        f"{split_list('list')} AS raw_values",
        "coalesce(array_max(lengths), 0) AS table_rows",
    )


def is_column_cast_failure(value_expr: str, spec: Spec) -> str:
    """Return a SQL predicate for an `extract_column_values` value that is present but fails its `column_type` cast."""
    cases = (
        f"WHEN {literal(data_type.simpleString())} THEN {is_cast_failure(value_expr, data_type)}"
        for data_type in dict.fromkeys(
            column.data_type for table in spec for column in table.columns
        )
    )
    return f"CASE column_type {' '.join(cases)} END"


def find_cast_failures(parsed: DataFrame, spec: Spec, *keys: str) -> DataFrame:
    """Return one row per value that fails to cast, with `table_name`, `column_name`, `row_no` and `raw_value`."""
    return (
        extract_column_values(parsed, spec, *keys)
        .filter("column_type != 'string'")
        .selectExpr("*", "posexplode_outer(raw_values) AS (position, raw_value)")
        .filter(is_column_cast_failure("raw_value", spec))
        .selectExpr(
            *keys, "table_name", "column_name", "position + 1 AS row_no", "raw_value"
        )
    )
