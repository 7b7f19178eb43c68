"""Shard assignment using a weighted hierarchy of regions, racks and shards.

Each level uses straw selection (Weil et al., "CRUSH", 2006): every child is scored by a hash of its name and the
row's key, scaled so that it is selected in proportion to its weight. A child's score is independent of its
siblings' weights. When weights change, rows therefore only move into a subtree that grew or out of one that
shrank, never between two unchanged subtrees. Adding a shard in its own region only moves rows to that shard.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifhouse.functions.quoting import identifier, literal
from cifhouse.llm.columns import flatten_struct
from cifhouse.llm.totals import with_range_partitions, with_running_totals, with_row_ids
from cifhouse.runtime.scratch import Scratch


class Shard(NamedTuple):
    """A leaf of the hierarchy. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions sequentially."""
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(number, f"region{rack // racks_per_region}", f"rack{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for the `key` column, hashed as a string. All null keys map to the same shard."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Two shards have the same number")
    if any(shard.weight < 0 for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError("No weight can be negative, and one must be positive")
    leaves = {
        (shard.region, shard.rack, str(shard.number)): shard
        for shard in layout
        if shard.weight
    }
    uniform_sql = f"(shiftrightunsigned(xxhash64(child.name, string({identifier(key)})), 12) + 0.5D) / {2**52}"
    selected_sql, parent_ids = "0", {(): 0}
    for depth in (1, 2, 3):
        weights = Counter()
        for path, shard in leaves.items():
            weights[path[:depth]] += shard.weight
        node_ids = {
            path: leaves[path].number if path in leaves else index
            for index, path in enumerate(weights)
        }
        children = [[] for _ in parent_ids]
        for path, weight in weights.items():
            child = f"struct({literal('/'.join(path))} AS name, {float(weight)}D AS weight, {node_ids[path]} AS number)"
            children[parent_ids[path[:-1]]].append(child)
        children_sql = f"array({', '.join(f'array({", ".join(siblings)})' for siblings in children)})"
        scores_sql = f"transform({children_sql}[{selected_sql}], child -> struct(ln({uniform_sql}) / child.weight, child.number))"
        selected_sql, parent_ids = f"array_max({scores_sql}).number", node_ids
    return F.expr(selected_sql)


def assign_shards(
    documents: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive 0-based row number within the shard, ordered by key with nulls first.

    Assignment depends only on the key, not on the text. Rows with equal keys go to the same shard and are numbered
    in read order. Other columns are preserved, but existing `shard` or `slot` columns are overwritten. Slots are
    computed over range partitions, so neither a shard nor the rows of one key have to fit in a single task.
    """
    scratch = Scratch(documents.sparkSession, "shards")
    shard_cols = F.col(identifier(key)).alias("key"), shard_for_key(key, layout).alias(
        "shard"
    )
    indexed_df = with_row_ids(
        documents.select(F.struct("*").alias("document"), *shard_cols), scratch
    )
    partitioned_df = with_range_partitions(
        indexed_df.drop("document"), ["shard", "key", "row_id"], scratch
    )
    slots_df = with_running_totals(
        partitioned_df, ["shard"], ["key", "row_id"], slot="1"
    ).select("row_id", "slot")
    return flatten_struct(
        indexed_df.join(slots_df, "row_id"), "document", "shard", "slot"
    )


def write_shards(
    documents: DataFrame, layout: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write Parquet to a new path, partitioned as `shard=<number>`. Large shards are written by multiple tasks."""
    sharded_df = documents.withColumn("shard", shard_for_key(key, layout))
    sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", identifier(key)
    ).write.parquet(path, partitionBy="shard")


def count_shard_movements(
    documents: DataFrame,
    old_layout: Sequence[Shard],
    new_layout: Sequence[Shard],
    key: str = "doc_id",
) -> DataFrame:
    """Count the rows that a layout change moves, grouped by `old_shard` and `new_shard`."""
    assignments_df = documents.select(
        shard_for_key(key, old_layout).alias("old_shard"),
        shard_for_key(key, new_layout).alias("new_shard"),
    )
    return (
        assignments_df.filter("old_shard != new_shard")
        .groupBy("old_shard", "new_shard")
        .count()
    )
