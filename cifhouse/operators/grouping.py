"""Aggregations written as SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifhouse.functions.quoting import identifier, literal
from cifhouse.operators.joins import union_all


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by `keys` and compute `aggregates`. Both are SQL expressions with optional aliases."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of how many it reads.
    """
    value_cols = ", ".join(
        identifier(column) for column in df.columns if column not in keys
    )
    latest = aggregate(
        df,
        keys,
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS winner",
    )
    return latest.select(*keys, "winner.*")


def union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several tables, with a leading `table_name` column."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", *columns)
        for name, df in tables.items()
    )
