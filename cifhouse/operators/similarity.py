"""Find pairs of sets with high Jaccard similarity without an all-pairs comparison.

MinHash LSH banding (Broder, 1997) generates candidate pairs. When a bucket is oversized, for example because
many sets share a large common subset, its members are instead matched on their rarest tokens, which adds no
false negatives (prefix filtering; Chaudhuri et al., 2006). Every candidate is then verified exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join
from cifhouse.runtime.scratch import Scratch

HASHES_PER_BAND = 5
# False negative probability for a pair exactly at the threshold. It drops sharply at higher similarity.
MISS_RATE = 0.002
CROWDED_BUCKET = 32
# Sets that share a token are joined in blocks of roughly this size.
BLOCK_SIZE = 256


def find_similar_sets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of sets whose Jaccard similarity is at least `threshold`.

    Each input row needs a unique `key` and `tokens`, a non-empty array of distinct 64-bit hashes.
    Returns `key_a`, `key_b` and `similarity`, with `key_a` < `key_b`.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    scratch = Scratch(sets_df.sparkSession, "similar")
    num_bands = math.ceil(
        math.log(MISS_RATE) / math.log(1 - threshold**HASHES_PER_BAND)
    )
    indexed_df = sets_df.selectExpr(
        "monotonically_increasing_id() AS id", "array_size(tokens) AS size", "*"
    )
    sets_df = scratch.store(
        indexed_df.withColumn("buckets", _lsh_band_buckets("tokens", num_bands))
    )

    members_df = sets_df.selectExpr("id", "size", "explode(buckets) AS bucket")
    shared_buckets_df = aggregate(members_df, ["bucket"], "count(*) AS members").filter(
        "members > 1"
    )
    members_df, metrics = scratch.store_measured(
        skew_join(members_df, shared_buckets_df, ["bucket"], "inner"),
        f"count_if(members > {CROWDED_BUCKET}) AS crowded",
    )
    small_bucket_members_df = members_df.filter(f"members <= {CROWDED_BUCKET}")
    candidates_df = _join_candidate_pairs(
        small_bucket_members_df, small_bucket_members_df, ["bucket"], threshold
    )
    if metrics["crowded"]:
        large_bucket_sets_df = sets_df.join(
            members_df.filter(f"members > {CROWDED_BUCKET}"), "id", "left_semi"
        )
        candidates_df = candidates_df.unionByName(
            _find_pairs_by_prefix_filter(scratch, large_bucket_sets_df, threshold)
        )

    pairs_df = candidates_df.distinct()
    for side in "ab":
        side_df = sets_df.selectExpr(
            f"id AS id_{side}", f"key AS key_{side}", f"tokens AS tokens_{side}"
        )
        pairs_df = skew_join(pairs_df, side_df, [f"id_{side}"], "inner")
    return (
        pairs_df.selectExpr(
            "least(key_a, key_b) AS key_a",
            "greatest(key_a, key_b) AS key_b",
            "array_size(array_intersect(tokens_a, tokens_b)) AS common",
            "common / (array_size(tokens_a) + array_size(tokens_b) - common) AS similarity",
        )
        .filter(f"similarity >= {threshold}D")
        .drop("common")
    )


def _lsh_band_buckets(tokens_col: str, num_bands: int) -> Column:
    """Compute one LSH bucket per band by summing the set's MinHash values for that band."""
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, HASHES_PER_BAND), np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def compute_band_buckets(token_sets: pa.Array) -> pa.Array:
        tokens = token_sets.flatten().to_numpy().view(np.uint64)
        set_starts = token_sets.offsets.to_numpy()[:-1] - token_sets.offsets[0].as_py()
        buckets = np.zeros((len(token_sets), num_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            buckets[:, band] += np.minimum.reduceat(tokens * multiplier, set_starts)
        offsets = np.arange(len(token_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel())

    return compute_band_buckets(tokens_col)


def _join_candidate_pairs(
    left_df: DataFrame, right_df: DataFrame, on: list[str], threshold: float
) -> DataFrame:
    """Return id pairs that share a join key, pruning those whose size ratio is below the threshold."""
    a_df = left_df.selectExpr(*on, "id AS id_a", "size AS size_a")
    b_df = right_df.selectExpr(*on, "id AS id_b", "size AS size_b")
    is_candidate = f"id_a < id_b AND least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}D"
    return a_df.join(b_df, on).filter(is_candidate).select("id_a", "id_b")


def _find_pairs_by_prefix_filter(
    scratch: Scratch, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Find candidate pairs by joining on each set's rarest tokens (its prefix). Prefixes of similar sets overlap."""
    tokens_df = sets_df.selectExpr("id", "size", "explode(tokens) AS token")
    frequencies_df = skew_join(
        tokens_df, aggregate(tokens_df, ["token"], "count(*) AS frequency"), ["token"]
    )
    prefix_length = f"size - int(ceil(size * {threshold}D - 1e-9)) + 1"
    prefix_expr = f"slice(sort_array(collect_list(struct(frequency, token))), 1, {prefix_length}) AS rarest"
    prefixes_df = scratch.store(
        aggregate(frequencies_df, ["id", "size"], prefix_expr)
        .selectExpr("id", "size", "inline(rarest)")
        .filter("frequency > 1")
        .selectExpr("id", "size", "token", f"ceil(frequency / {BLOCK_SIZE}) AS blocks")
    )
    salted_df = prefixes_df.selectExpr("*", "pmod(xxhash64(id), blocks) AS block")
    replicated_df = prefixes_df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    )
    # This join has high fan-out, so input size must not determine its partition count or trigger a broadcast.
    num_partitions = sets_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = replicated_df.repartition(num_partitions, "token", "block").hint(
        "merge"
    )
    return _join_candidate_pairs(
        salted_df, repartitioned_df, ["token", "block"], threshold
    )
