"""Running totals over arbitrarily large groups, and stable row ids for tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cifhouse.operators.grouping import aggregate
from cifhouse.runtime.scratch import Scratch


def with_row_ids(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a unique `row_id`. The result is materialized so that ids stay stable across task retries."""
    return scratch.store(
        df.selectExpr("*", "monotonically_increasing_id() AS row_id"),
        compression="zstd",
    )


def with_range_partitions(
    df: DataFrame, order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add an ascending range partition id as `part`, for `with_running_totals` on data with no natural partitions."""
    return scratch.store(
        df.repartitionByRange(*order_by).selectExpr("*", "spark_partition_id() AS part")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **totals: str
) -> DataFrame:
    """Add a column per named expression with its sum over the preceding rows that have the same keys.

    Requires a `part` column that is non-decreasing in sort order. Each part is summed separately and only the
    subtotals are combined, so a group is spread over as many tasks as it has parts. Keys and `part` must not be null.
    """

    def preceding_sum_sql(
        expr: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"nvl(sum({expr}) OVER ({partition_clause} ORDER BY {', '.join(order_cols)} {frame}), 0)"

    part_keys = [*keys, "part"]
    subtotals = aggregate(
        df, part_keys, *(f"sum({expr}) AS {name}" for name, expr in totals.items())
    )
    part_offsets = subtotals.selectExpr(
        *part_keys,
        *(f"{preceding_sum_sql(name, keys, ['part'])} AS {name}" for name in totals),
    )
    return df.join(part_offsets, part_keys).selectExpr(
        *df.columns,
        *(
            f"{name} + {preceding_sum_sql(expr, part_keys, order_by)} AS {name}"
            for name, expr in totals.items()
        ),
    )
