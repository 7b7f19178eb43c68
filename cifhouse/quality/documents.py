"""Profiling and data quality checks for fetched mmCIF documents.

Every function takes a fetches DataFrame with `fetch_id`, a normalized `experiment_id`, `fetched_ts` and `cif_text`.
"""

from pyspark.sql import DataFrame

from cifhouse.functions.quoting import literal, string_literals
from cifhouse.functions.tags import tag_category, tag_column
from cifhouse.functions.texts import content_hash
from cifhouse.functions.values import INAPPLICABLE, UNKNOWN
from cifhouse.operators import extract
from cifhouse.operators.differences import diff_rows
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.ordering import with_previous_values
from cifhouse.operators.shred import (
    NO_TEXT,
    shred,
    extract_tag_lengths,
    extract_tag_lists,
)
from cifhouse.runtime.scratch import Scratch
from cifhouse.spec import Spec

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def find_syntax_errors(fetches: DataFrame) -> DataFrame:
    """Return the malformed documents, each with its first syntax error in `fault`."""
    shredded = shred(fetches.select("fetch_id", "experiment_id", "cif_text"), groups={})
    return shredded.filter(f"fault != '{NO_TEXT}'")


def ragged_tables(fetches: DataFrame, spec: Spec) -> DataFrame:
    """Return each document and table whose value lists differ in length, with the length range and shorter tags."""
    stack_args = ", ".join(
        f"{literal(t.name)}, array({string_literals(t.tags)}), {extract.packed(t)}"
        for t in spec
    )
    return (
        shred(fetches, extract.get_tag_groups(spec))
        .selectExpr(
            "fetch_id",
            "experiment_id",
            f"stack({len(spec.tables)}, {stack_args}) AS (table_name, tags, found)",
        )
        .filter(extract.is_ragged("found"))
        .selectExpr(
            "fetch_id",
            "table_name",
            "experiment_id",
            "array_min(found.lengths) AS min_length",
            "array_max(found.lengths) AS max_length",
            "sort_array(filter(tags, (tag, place) -> found.lengths[place] < max_length)) AS short_tags",
        )
    )


def summarize_tag_usage(fetches: DataFrame, spec: Spec) -> DataFrame:
    """Return the target column name and usage statistics for every tag in the well-formed documents."""
    return aggregate(
        extract_tag_lengths(fetches.select("experiment_id", "cif_text")),
        ["tag"],
        f"{tag_category('tag')} AS category",
        f"{tag_column('tag')} AS column_name",
        f"tag IN ({string_literals(spec.tags)}) AS in_spec",
        "count(*) AS fetches",
        "count(DISTINCT experiment_id) AS entries",
        "sum(list_length) AS value_count",
        "max(list_length) AS longest_list",
    )


def estimate_tag_cardinalities(fetches: DataFrame) -> DataFrame:
    """Count each tag's non-placeholder values and estimate their cardinality. Only HLL sketches are shuffled."""
    values_expr = (
        f"array_remove(array_remove(tag_values, '{UNKNOWN}'), '{INAPPLICABLE}')"
    )
    value_hashes = (
        extract_tag_lists(fetches.select("cif_text"))
        .selectExpr(
            "tag", f"{values_expr} AS given", "array_size(given) AS given_count"
        )
        .selectExpr(
            "tag", "given_count", "posexplode(array_distinct(given)) AS (place, value)"
        )
        .selectExpr(
            "tag",
            "if(place = 0, given_count, 0) AS counted_once",
            "xxhash64(value) AS hashed",
        )
    )
    return aggregate(
        value_hashes,
        ["tag"],
        "sum(counted_once) AS value_count",
        f"hll_sketch_estimate(hll_sketch_agg(hashed, {SKETCH_BITS})) AS distinct_values",
    )


def summarize_null_causes(fetches: DataFrame, spec: Spec) -> DataFrame:
    """Count nulls by cause for each spec column, using each entry's latest valid document."""
    column_tuples = ", ".join(
        f"({literal(table.name)}, {literal(c.name)})"
        for table in spec
        for c in table.columns
    )
    spec_columns = fetches.sparkSession.sql(
        f"VALUES {column_tuples} AS spec(table_name, column_name)"
    )
    failures_expr = (
        f"filter(raw_values, value -> {extract.is_column_cast_failure('value', spec)})"
    )
    count_exprs = {
        "row_count": "table_rows",
        "absent_count": "table_rows - array_size(raw_values)",
        "unknown_count": f"array_size(raw_values) - array_size(array_remove(raw_values, '{UNKNOWN}'))",
        "inapplicable_count": f"array_size(raw_values) - array_size(array_remove(raw_values, '{INAPPLICABLE}'))",
        "failed_count": f"if(column_type = 'string', 0, array_size({failures_expr}))",
    }
    column_values = extract.extract_column_values(
        extract.get_latest_valid_fetches(extract.parse(fetches, spec)), spec
    )
    totals = aggregate(
        column_values.unionByName(spec_columns, allowMissingColumns=True),
        ["table_name", "column_name"],
        *(
            f"coalesce(sum({expression}), 0) AS {name}"
            for name, expression in count_exprs.items()
        ),
    )
    return totals.selectExpr("*", f"{' - '.join(count_exprs)} AS filled_count")


def diff_revisions(fetches: DataFrame, spec: Spec) -> DataFrame:
    """Count the typed rows added and removed by each valid fetch whose hash differs from the entry's previous one.

    Most revisions leave most tables unchanged, so rows are extracted only where the packed values differ.
    """
    scratch = Scratch(fetches.sparkSession, "revisions")
    hashed = fetches.selectExpr("*", f"{content_hash('cif_text')} AS hash_sum")
    valid_fetches = scratch.store(extract.parse(hashed, spec).filter(extract.IS_VALID))
    history = valid_fetches.select("experiment_id", *extract.FETCH_ORDER, "hash_sum")
    lagged = with_previous_values(
        history, "experiment_id", extract.FETCH_ORDER, ["fetch_id", "hash_sum"]
    )

    keys = ["fetch_id", "previous_fetch_id", "experiment_id"]
    columns = list(map(extract.packed, spec))
    current = valid_fetches.select("fetch_id", *columns)
    previous = current.toDF(*(f"previous_{column}" for column in current.columns))
    revisions = scratch.store(
        lagged.filter("hash_sum != previous_hash_sum")
        .join(current, "fetch_id")
        .join(previous, "previous_fetch_id")
        .selectExpr(
            *keys,
            *(
                f"if({c} = previous_{c}, NULL, map(1, {c}, -1, previous_{c})) AS {c}"
                for c in columns
            ),
        )
    )

    signed_rows = {}
    for table, column in zip(spec, columns, strict=True):
        versions = revisions.selectExpr(
            "fetch_id", f"explode({column}) AS (row_sign, {column})"
        )
        signed_rows[table.name] = extract.extract_typed_rows(
            versions, table, "fetch_id", "row_sign"
        ).drop("row_no")
    changes = aggregate(
        diff_rows(signed_rows, ["fetch_id"]),
        ["fetch_id"],
        "sum(rows_added) AS rows_added",
        "sum(rows_removed) AS rows_removed",
        "sort_array(collect_list(table_name)) AS changed_tables",
    )
    return revisions.join(changes, "fetch_id", "left").selectExpr(
        *keys,
        "coalesce(rows_added, 0) AS rows_added",
        "coalesce(rows_removed, 0) AS rows_removed",
        "coalesce(changed_tables, array()) AS changed_tables",
    )
