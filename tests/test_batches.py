"""Tests that tasks buffer a bounded number of results without data loss.

All texts, valid and malformed, are synthetic.
"""

from weakref import WeakValueDictionary

import pytest
from pyspark.sql.types import StructType

from cifhouse.operators.batches import map_values
from cifhouse.operators.shred import extract_tag_lists
from cifhouse.quality.documents import estimate_tag_cardinalities


@pytest.mark.parametrize(
    ("rows", "tags", "value_length", "most_held"),
    [
        pytest.param(40, 1, 1 << 20, 16, id="long nested values"),
        pytest.param(40, 10_000, 2, 16, id="many short nested values"),
        pytest.param(3000, 1, 2, 256, id="many rows"),
    ],
)
def test_map_values_limits_buffered_results(spark, rows, tags, value_length, most_held):
    def make_mapper():
        class WeakrefableList(list):
            """A list subclass that supports weak references."""

        live_results = WeakValueDictionary()

        def map_row(row_id: int) -> tuple:
            live_results[row_id] = result = WeakrefableList(
                (f"_a.{tag}", b"x" * value_length) for tag in range(tags)
            )
            return result, len(live_results)

        return map_row

    output_fields = StructType.fromDDL(
        "found array<struct<tag string, list string>>, held int"
    ).fields
    result_df = map_values(
        spark.range(rows, numPartitions=1), ["id"], make_mapper, output_fields
    )
    totals = result_df.selectExpr(
        "sum(array_size(found)) AS tags", "max(held) AS held"
    ).first()
    assert totals.tags == rows * tags and totals.held <= most_held


def test_tags_stay_aligned_with_rows_across_output_batches(spark):
    def make_text(row_id: int) -> str | None:
        return [f"data_a loop_ _a.b {row_id % 7} ? x", "no header", None][row_id % 3]

    rows = [(n, f"id{n}" if n % 5 else None, make_text(n)) for n in range(900)]
    texts_df = spark.createDataFrame(
        rows, "n int, name string, cif_text string"
    ).coalesce(1)
    actual = sorted(
        extract_tag_lists(texts_df).select("n", "name", "tag", "tag_values").collect()
    )
    assert actual == [
        (n, name, "_a.b", [str(n % 7), "?", "x"]) for n, name, _ in rows[::3]
    ]
    assert estimate_tag_cardinalities(texts_df).collect() == [("_a.b", 600, 8)]
