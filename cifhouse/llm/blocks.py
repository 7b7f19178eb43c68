"""Corpus-wide word and phrase lookups that avoid shuffling document text or one row per word.

Documents are written once to a bucketed table, in **blocks** of bounded size. Each block pre-aggregates its
requests, so even a hot key is sent only once per block, and emits one packed row per hash **bucket** of the keys.
The responses are cogrouped with the stored block, which is not shuffled. The number of blocks and buckets grows
with the corpus, so task memory depends on the block size and the longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cifhouse.llm.arrays import sizes_to_offsets, is_run_start, to_binary
from cifhouse.llm.columns import pack_non_text_columns
from cifhouse.runtime.scratch import Scratch

BLOCK_BYTES = 16 << 20
# Bytes of text that NumPy processes at a time, limited to keep its temporary arrays small.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so empty documents also count toward the block size.
ROW_BYTES = 64
BUCKETS_PER_BLOCK = 4
# Parquet options for tables with large values, which are read one row group at a time.
LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

# An address encodes a row's partition ID, its block index within that partition, and its offset within the block.
_BLOCK_BITS = _PLACE_BITS = 20
BLOCK_FROM_ADDRESS_EXPR = f"shiftright(address, {_PLACE_BITS}) AS block"


def iter_slices(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a column into row slices of at most `max_bytes`. An oversized value gets its own slice."""
    offsets, start = _byte_offsets(column), 0
    while start < len(column):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def _byte_offsets(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return sizes_to_offsets(
        pc.binary_length(column).fill_null(0).to_numpy() + ROW_BYTES
    )


def iter_block_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slice a partition by `text` size and yield `(block_id, batch)` pairs. Block IDs are unique across partitions."""
    block_id = TaskContext.get().partitionId() << _BLOCK_BITS
    used_bytes = 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], min(SLICE_BYTES, block_bytes)):
            slice_bytes = _byte_offsets(batch["text"][row_slice])[-1]
            if used_bytes and used_bytes + slice_bytes > block_bytes:
                block_id, used_bytes = block_id + 1, 0
            used_bytes += slice_bytes
            yield block_id, batch[row_slice]


def estimate_bucket_count(documents: DataFrame, block_bytes: int) -> int:
    """Estimate the number of buckets needed to keep each bucket well below the block size."""
    total_bytes = (
        documents.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES}L)"
        ).first()[0]
        or 0
    )
    return BUCKETS_PER_BLOCK * (total_bytes // block_bytes + 1)


def requests(block_id: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack values into one request row per bucket. The values must already be sorted by bucket."""
    starts = np.flatnonzero(is_run_start(buckets))
    packed = {
        name: to_binary(values, np.append(starts, len(buckets)))
        for name, values in columns.items()
    }
    return pa.table(
        {
            "block": np.full(len(starts), block_id),
            "bucket": buckets[starts].astype(np.int64),
            **packed,
        }
    )


def pack_responses(
    request_rows: pa.Table, offsets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack values into one response row per request, omitting empty responses."""
    packed = {name: to_binary(values, offsets) for name, values in columns.items()}
    return pa.table(
        {"block": request_rows["block"], "bucket": request_rows["bucket"], **packed}
    ).filter(np.diff(offsets) > 0)


def packed_schema(*columns: str) -> str:
    return ", ".join(
        ["block long", "bucket long", *(f"{name} binary" for name in columns)]
    )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so sorting by hash also sorts by bucket."""
    return (hashes >> 32) * np.uint64(num_buckets) >> 32


def get_block_number(block: pa.Table) -> int:
    return block["block"][0].as_py()


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents materialized in blocks, each with a unique `address` that is independent of its `doc_id`.

    Attributes:
        rows: DataFrame with the columns `block`, `address`, `doc_id`, `text` and `others`.
        buckets: Number of hash buckets that block requests are partitioned into.
        columns: Column names of the input documents.
    """

    rows: DataFrame
    buckets: int
    columns: list[str]

    @classmethod
    def store(
        cls, documents: DataFrame, scratch: Scratch, block_bytes: int
    ) -> BlockedCorpus:
        """Assign addresses and materialize the documents, so addresses stay stable if a task is rerun later."""

        def assign_addresses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_address = 0
            for block_id, batch in iter_block_batches(batches, block_bytes):
                first_address = max(next_address, block_id << _PLACE_BITS)
                next_address = first_address + len(batch)
                yield batch.append_column(
                    "address", pa.array(np.arange(first_address, next_address))
                )

        packed = pack_non_text_columns(documents)
        num_buckets = estimate_bucket_count(documents, block_bytes)
        addressed = packed.mapInArrow(
            assign_addresses, StructType([*packed.schema]).add("address", "long")
        )
        df = addressed.selectExpr(
            BLOCK_FROM_ADDRESS_EXPR,
            "address",
            "bigint(others.doc_id) AS doc_id",
            "text",
            "others",
        )
        return cls(
            scratch.store_bucketed(
                df, "block", num_buckets, **LARGE_VALUE_WRITE_OPTIONS
            ),
            num_buckets,
            documents.columns,
        )

    def each_block(
        self, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return self.rows.drop("others").groupBy("block").applyInArrow(func, schema)

    def with_facts(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and the rows of `side_df` that have the same `block` key."""
        return cogroup_blocks(self.rows.drop("others"), side_df, func, schema)

    def rewrite(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        *extra_columns: str,
    ) -> DataFrame:
        """Like `with_facts`, but `func` returns documents with `text`, `others` and the `extra_columns`.

        The result has the original document columns. An extra column replaces any original column of the same name.
        """
        extra_schema = (
            StructType.fromDDL(", ".join(extra_columns))
            if extra_columns
            else StructType()
        )
        schema = StructType(
            [self.rows.schema["text"], self.rows.schema["others"], *extra_schema]
        )
        original_columns = [
            (F.col("text") if name.lower() == "text" else F.col("others")[name]).alias(
                name
            )
            for name in self.columns
            if name.lower() not in extra_schema.names
        ]
        return cogroup_blocks(self.rows, side_df, func, schema).select(
            *original_columns, *extra_schema.names
        )


def cogroup_blocks(
    blocks_df: DataFrame,
    side_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup the stored blocks with `side_df` by `block` and apply `func`. Only `side_df` is shuffled."""
    # `side_df` shares lineage with `blocks_df`, so re-alias its columns to avoid ambiguous column references.
    aliased_df = side_df.toDF(*side_df.columns)
    return (
        blocks_df.groupBy("block")
        .cogroup(aliased_df.groupBy("block"))
        .applyInArrow(func, schema)
    )


def join_by_address(
    blocks_df: DataFrame, side_df: DataFrame, *columns: str
) -> DataFrame:
    """Join `columns` from `blocks_df`, a table bucketed by block, onto `side_df` using `address` as the join key."""

    def join_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
        matches = block.select(columns).take(
            pc.index_in(side_rows["address"], block["address"].combine_chunks())
        )
        return pa.table(
            [*side_rows.drop_columns("block").columns, *matches.columns], schema.names
        )

    schema = StructType(
        [*side_df.schema, *(blocks_df.schema[name] for name in columns)]
    )
    keyed_df = side_df.selectExpr("*", BLOCK_FROM_ADDRESS_EXPR)
    return cogroup_blocks(
        blocks_df.select("block", "address", *columns), keyed_df, join_block, schema
    )
