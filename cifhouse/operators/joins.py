"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the number of integers `prefilter_by_key_hash` broadcasts, regardless of key cardinality.
KEY_HASH_BUCKETS = 1 << 22


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution splits a hot key across tasks only if both join inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Grouping by the key before or after the
    join prevents this. Adding the key's hash to the join keys forces dedicated shuffles. The result is
    unchanged, and Spark can still broadcast a table that turns out to be small.
    """
    key_hash = f"xxhash64({', '.join(on)}) AS key_hash"
    joined_df = skewed_df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), [*on, "key_hash"], how
    )
    return joined_df.drop("key_hash")


def prefilter_by_key_hash(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key shares a hash bucket with a key in `keys_df`, without shuffling `df`.

    This avoids expensive processing of rows that cannot match. Hash collisions allow false positives, so the
    caller must still join the processed rows on the key itself.
    """
    bucket_expr = f"pmod(hash({key}), {KEY_HASH_BUCKETS})"
    buckets_df = keys_df.selectExpr(f"{bucket_expr} AS wanted_hash").distinct()
    return df.join(
        F.broadcast(buckets_df), F.expr(f"{bucket_expr} = wanted_hash"), "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
