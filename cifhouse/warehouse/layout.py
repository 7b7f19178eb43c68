"""Bucketing by entry, sort order and `seq_id` generation for warehouse tables."""

from pyspark.sql import DataFrame


def build_bucket_expr(entry_id_expr: str, num_buckets: int) -> str:
    return f"pmod(hash({entry_id_expr}), {num_buckets})"


def collect_entry_buckets(
    entries: DataFrame, bucket_counts: set[int]
) -> dict[int, list[int]]:
    """Map each bucket count to the ids of the buckets that the entries hash to."""
    if not bucket_counts:
        return {}
    bucket_ids = entries.selectExpr(
        *(
            f"collect_set({build_bucket_expr('experiment_id', count)})"
            for count in bucket_counts
        )
    ).first()
    return dict(zip(bucket_counts, bucket_ids, strict=True))


def get_sort_columns(df: DataFrame) -> list[str]:
    """Return the sort columns for a table's files, so that Parquet statistics allow page skipping by entry."""
    return [
        column
        for column in ("entry_bucket", "experiment_id", "seq_id", "row_no")
        if column in df.columns
    ]


def partition_by_entry(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add `entry_bucket` and sort globally. Range partitioning splits very large entries across tasks to avoid skew."""
    bucketed_df = df.selectExpr(
        "*", f"{build_bucket_expr('experiment_id', num_buckets)} AS entry_bucket"
    )
    return bucketed_df.orderBy(*get_sort_columns(bucketed_df))


def assign_seq_ids(sorted_df: DataFrame, first_id: int) -> DataFrame:
    """Fill null `seq_id` values in the output of `partition_by_entry` with ids that increase in sort order.

    Each write task generates ids from its own range, so they stay unique even if a lost task
    is retried with its rows in a different order.
    """
    seq_id_expr = (
        f"coalesce(seq_id, {first_id}L + monotonically_increasing_id()) AS seq_id"
    )
    return sorted_df.selectExpr(seq_id_expr, "* EXCEPT (seq_id)")
