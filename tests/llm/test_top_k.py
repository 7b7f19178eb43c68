import random
from collections import Counter

import numpy as np
import pytest

from cifhouse.llm.top_k import TopKAccumulator, build_index, quantize, search
from tests.llm.corpus import to_multiset, with_conflicting_columns


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> Counter:
    def filter_valid(records):
        return [
            (i, tuple(vector))
            for i, vector in records
            if vector is not None and None not in (i, *vector)
        ]

    result = Counter()
    for query_id, query in set(filter_valid(queries)):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in filter_valid(rows)
            if i != query_id
        ]
        result.update(
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )
    return result


@pytest.mark.parametrize("magnitude", [1, 40, 10**9])
def test_results_are_exact_across_blocks_shards_and_batches(spark, magnitude):
    rng = random.Random(magnitude)
    rows = [
        (i, [rng.randint(-magnitude, magnitude) for _ in range(4)])
        for i in rng.sample(range(-500, 500), 600)
    ]
    index = build_index(vectors(spark, rows), block_vectors=4, shard_vectors=70)
    assert to_multiset(
        search(index, vectors(spark, rows[:40]), 7, batch_queries=16)
    ) == brute_force_top_k(rows, rows[:40], 7)


def test_prunes_blocks_with_upper_bound_below_kth_score():
    matrix = np.repeat(np.eye(50, dtype=np.int64), 10, axis=0)
    block_offsets = np.arange(0, 501, 10)
    shard = {
        "ids": np.arange(500),
        "vectors": matrix,
        "firsts": block_offsets,
        "maxima": matrix[::10],
        "minima": matrix[::10],
    }
    accumulator = TopKAccumulator(np.array([-1]), matrix[[123]], k=3, skip_own_id=True)
    assert accumulator.scan(shard) == 1
    assert accumulator.ids.tolist() == [120, 121, 122]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [-1, 0]),
        (2, None),
        (None, [5, 5]),
        (3, [1, None]),
        (4, []),
        (5, [1, 1, 9]),
    ]
    vectors_df = with_conflicting_columns(vectors(spark, rows))
    assert to_multiset(
        search(build_index(vectors_df), vectors_df, 20)
    ) == brute_force_top_k(rows, rows, 20)


def test_overflowing_score_is_clamped_to_int64(spark):
    vectors_df = vectors(spark, [(1, [2**40]), (2, [2**40]), (3, [3])])
    neighbors_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 1"), 2)
    assert to_multiset(neighbors_df, "vec_id", "score") == {
        (2, 2**63 - 1): 1,
        (3, 3 * 2**40): 1,
    }


def test_handles_empty_index_or_queries(spark):
    vectors_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        search(build_index(empty_df), vectors_df, 3).collect()
        == search(build_index(vectors_df), empty_df, 3).collect()
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [float("nan")], [float("-inf")]]
    embeddings_df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    assert [
        row[0] for row in embeddings_df.select(quantize("embedding", 64)).collect()
    ] == [[32, -1], None, None, None, None]
