"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from cifhouse.runtime.scratch import checkpoint

# `monotonically_increasing_id` stores the row offset in this many low bits and the partition id above them.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    split_ties: bool = False,
) -> DataFrame:
    """Sort rows and prepend a column of consecutive, 1-based row numbers.

    Each range partition is sorted and counted independently, and only the counts are collected to the driver.
    `split_ties` distributes tied rows across partitions by input position. This is safe only for a plain file
    scan, where a retried task reads rows in the same order.
    """
    if split_ties:
        indexed_df = df.selectExpr("*", "monotonically_increasing_id() AS input_place")
        df = indexed_df.repartitionByRange(*order_by, "input_place").drop("input_place")
    else:
        df = df.repartitionByRange(*order_by)
    sorted_df = checkpoint(
        df.sortWithinPartitions(*order_by).selectExpr(
            "*", "monotonically_increasing_id() AS slot"
        )
    )
    partition_id = f"int(shiftright(slot, {_ROW_OFFSET_BITS}))"
    row_offset = f"slot % {1 << _ROW_OFFSET_BITS}"
    row_counts = dict(
        sorted_df.selectExpr(f"{partition_id} AS range_no")
        .groupBy("range_no")
        .count()
        .collect()
    )
    partition_starts = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    row_number = f"array({', '.join(f'{start}L' for start in partition_starts)})[{partition_id}] + {row_offset}"
    return sorted_df.selectExpr(f"{row_number} AS {output_col}", "*").drop("slot")


def with_previous_values(
    df: DataFrame, key: str, order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add the previous row's `lag_cols` within each key as `previous_<name>`, dropping each key's first row.

    Unlike `lag` over a window, this distributes the history of a hot key across many tasks.
    """
    numbered_df = number_rows(df, [key, *order_by], "position")
    previous_df = numbered_df.selectExpr(
        "position + 1 AS position",
        key,
        *(f"{column} AS previous_{column}" for column in lag_cols),
    )
    return numbered_df.join(previous_df, ["position", key]).drop("position")
