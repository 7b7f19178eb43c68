"""Exact top-k search by integer inner product, with block-max pruning (after Mallia, Suel and Tonellotto, 2024).

The index is a table of **shards**. Each shard's vectors are sorted by id and split into **blocks** that store the
maximum and minimum of every component, which give an upper bound on a query's score in that block. A query visits
blocks in descending order of bound, scores their vectors exactly, and stops once the bound falls below its kth best
score. Query batches are cross joined with the shards directly from storage, so only the results are shuffled.

Bounds are tight when vectors are sparse or nearby ids have similar vectors. Otherwise most blocks are scored, using
matrix multiplication over a whole query batch.
"""

import io
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifhouse.llm.arrays import is_run_start, concat_ranges
from cifhouse.llm.blocks import LARGE_VALUE_WRITE_OPTIONS
from cifhouse.runtime.scratch import Scratch

BLOCK_VECTORS = 64
SHARD_VECTORS = 8192
BATCH_QUERIES = 1024

_LONG = np.iinfo(np.int64)


def quantize(vector_col: str, scale: int) -> Column:
    """Return `floor(scale * x)` per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame,
    block_vectors: int = BLOCK_VECTORS,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Build an index from `vec_id` and integer `vector` columns without a shuffle. It can be saved as Parquet.

    Rows with a null id, vector or component are dropped. Duplicate rows are all indexed, shorter vectors are
    zero-padded, and other columns are ignored.
    """

    def build_shard(ids: np.ndarray, matrix: np.ndarray) -> bytes:
        starts = np.arange(0, len(ids), block_vectors)
        maxima = np.maximum.reduceat(matrix, starts)
        minima = np.minimum.reduceat(matrix, starts)
        return _pack(
            ids=ids,
            vectors=matrix,
            firsts=np.append(starts, len(ids)),
            maxima=maxima,
            minima=minima,
        )

    return _pack_vector_batches(
        _filter_valid_vectors(vectors).sortWithinPartitions("vec_id"),
        shard_vectors,
        build_shard,
        "shard",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return up to `k` top-scoring hits per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries follow the same schema and rules as the input to `build_index`. Ties go to the smaller `vec_id`. Queries
    are deduplicated, and different vectors that share an id are ranked separately. Scores are clamped to int64.
    """
    if k < 1:
        raise ValueError("k is at least 1")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["batch"], batch["shard"], strict=True)
        )
        for packed, batch_pairs in groupby(pairs, lambda pair: pair[0].as_py()):
            query_batch = _unpack(packed)
            top_k = TopKAccumulator(
                query_batch["ids"], query_batch["vectors"], k, skip_own_id
            )
            for _, shard in batch_pairs:
                top_k.scan(_unpack(shard.as_py()))
            query_keys = np.array(
                [zlib.crc32(vector.tobytes().rstrip(b"\0")) for vector in top_k.queries]
            )
            columns = [
                top_k.query_ids[top_k.rows],
                query_keys[top_k.rows],
                top_k.ids,
                top_k.scores,
            ]
            yield pa.record_batch(columns, ["query_id", "query_key", "vec_id", "score"])

    scratch = Scratch(index.sparkSession, "search")
    distinct_queries = _filter_valid_vectors(queries).distinct()
    batches = _pack_vector_batches(
        distinct_queries,
        batch_queries,
        lambda ids, matrix: _pack(ids=ids, vectors=matrix),
        "batch",
    )
    batches, shards = (
        scratch.store(df, **LARGE_VALUE_WRITE_OPTIONS) for df in (batches, index)
    )
    hits = (
        batches.hint("shuffle_replicate_nl")
        .join(shards)
        .mapInArrow(
            search_partition, "query_id long, query_key long, vec_id long, score long"
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id, query_key ORDER BY score DESC, vec_id) AS rank"
    return hits.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


class TopKAccumulator:
    """Running top-k hits for a query batch, stored as parallel arrays of query row, vector id and score."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.rows = self.ids = self.scores = np.empty(0, np.int64)
        self.kth_scores = np.full(len(queries), _LONG.min)
        self.kth_ids = np.full(len(queries), _LONG.max)

    def scan(self, shard: dict[str, np.ndarray]) -> int:
        """Merge a shard's hits into the top k and return the number of (query, block) pairs scored."""
        dim = min(self.queries.shape[1], shard["vectors"].shape[1])
        dtype = _choose_exact_dtype(self.queries, shard["vectors"])
        queries = self.queries[:, :dim].astype(dtype)
        vectors, maxima, minima = (
            shard[name][:, :dim].astype(dtype)
            for name in ("vectors", "maxima", "minima")
        )
        bounds = _as_long(
            np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
        )
        block_order = np.argsort(bounds, axis=1)[:, ::-1]
        num_scored = 0
        num_visited = 0
        # Each query follows its own block order in rounds of doubling size. Queries on the same block share a matmul.
        while num_visited < block_order.shape[1]:
            candidates = block_order[:, num_visited : 2 * num_visited + 1]
            rows, cols = np.nonzero(
                np.take_along_axis(bounds, candidates, axis=1)
                >= self.kth_scores[:, None]
            )
            if not len(rows):
                break
            by_block = np.argsort(candidates[rows, cols], kind="stable")
            block_ids = candidates[rows, cols][by_block]
            hits = []
            starts = np.flatnonzero(is_run_start(block_ids))
            for block, query_rows in zip(
                block_ids[starts], np.split(rows[by_block], starts[1:]), strict=True
            ):
                span = slice(*shard["firsts"][block : block + 2])
                hits.append(
                    self._better(
                        query_rows,
                        shard["ids"][span],
                        _as_long(queries[query_rows] @ vectors[span].T),
                    )
                )
            self._merge(hits)
            num_scored = num_scored + len(rows)
            num_visited = 2 * num_visited + 1
        return num_scored

    def _better(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the hits in a block that rank at least as high as their query's current kth hit."""
        query_idx, vector_idx = np.nonzero(scores >= self.kth_scores[rows, None])
        rows = rows[query_idx]
        ids = ids[vector_idx]
        scores = scores[query_idx, vector_idx]
        mask = (scores > self.kth_scores[rows]) | (ids <= self.kth_ids[rows])
        if self.skip_own_id:
            mask &= ids != self.query_ids[rows]
        return rows[mask], ids[mask], scores[mask]

    def _merge(self, hits: list[tuple[np.ndarray, ...]]) -> None:
        rows, ids, scores = map(
            np.concatenate, zip((self.rows, self.ids, self.scores), *hits, strict=True)
        )
        order = np.lexsort((ids, ~scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self.rows, self.ids, self.scores = rows[top_idx], ids[top_idx], scores[top_idx]
        self.kth_scores[rows[kth_idx]], self.kth_ids[rows[kth_idx]] = (
            scores[kth_idx],
            ids[kth_idx],
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _pack_vector_batches(
    vectors: DataFrame,
    batch_size: int,
    pack: Callable[[np.ndarray, np.ndarray], bytes],
    output_col: str,
) -> DataFrame:
    """Serialize each batch of up to `batch_size` rows into one binary value using `pack(ids, matrix)`."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                rows = batch[start : start + batch_size]
                lengths = rows["vector"].value_lengths().to_numpy().astype(np.int64)
                matrix = np.zeros((len(rows), lengths.max()), np.int64)
                np.put(
                    matrix,
                    concat_ranges(np.arange(len(rows)) * lengths.max(), lengths),
                    rows["vector"].flatten(),
                )
                yield pa.record_batch(
                    {output_col: [pack(rows["vec_id"].to_numpy(), matrix)]}
                )

    return vectors.mapInArrow(pack_partition, f"{output_col} binary")


def _pack(**arrays: np.ndarray) -> bytes:
    """Serialize integer arrays in NumPy's `.npz` format, downcasting each to the smallest dtype that fits."""

    def downcast(values: np.ndarray) -> np.ndarray:
        return values.astype(
            np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0)))
        )

    buffer = io.BytesIO()
    np.savez(buffer, **{name: downcast(values) for name, values in arrays.items()})
    return buffer.getvalue()


def _unpack(packed: bytes) -> dict[str, np.ndarray]:
    return {
        name: values.astype(np.int64)
        for name, values in np.load(io.BytesIO(packed)).items()
    }


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that computes these inner products without rounding or overflow."""
    score_bound = np.abs(queries.astype(float)).sum(axis=1).max() * np.abs(
        vectors.astype(float)
    ).max(initial=0)
    return (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)
