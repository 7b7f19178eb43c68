"""Apply Python functions to large values, such as files, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

# A task flushes its buffered results once they reach either the memory limit or the row limit.
MAX_OUTPUT_BYTES = 16 << 20
MAX_OUTPUT_ROWS = 256


def map_values(
    rows: DataFrame,
    input_cols: list[str],
    start: Callable[[], Callable[..., tuple]],
    output_fields: list[StructField],
    keep_inputs: bool = False,
) -> DataFrame:
    """Replace `input_cols` with the `output_fields` that a Python function computes from them for each row.

    `start` is a factory for that function. It is called once per task, so the function can reuse a connection.
    """
    passthrough_fields = [
        field
        for field in rows.schema.fields
        if keep_inputs or field.name not in input_cols
    ]
    schema = StructType(passthrough_fields + output_fields)
    passthrough_cols = [field.name for field in passthrough_fields]
    all_cols = schema.names
    output_types = to_arrow_schema(StructType(output_fields)).types

    def build_output_batch(
        source: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        arrays = map(pa.array, zip(*results, strict=True), output_types)
        return pa.record_batch(
            [*source.select(passthrough_cols).columns, *arrays], all_cols
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        map_row = start()
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, values in enumerate(
                zip(*batch.select(input_cols).columns, strict=True), 1
            ):
                results.append(map_row(*(value.as_py() for value in values)))
                buffered_bytes += _estimate_memory_bytes(results[-1])
                if (
                    buffered_bytes >= MAX_OUTPUT_BYTES
                    or len(results) >= MAX_OUTPUT_ROWS
                    or end == batch.num_rows
                ):
                    yield build_output_batch(batch[end - len(results) : end], results)
                    results, buffered_bytes = [], 0

    return rows.mapInArrow(map_partition, schema)


def _estimate_memory_bytes(values: list | tuple) -> int:
    """Estimate a result's memory usage, including nested values. Object overhead dominates for short values."""
    size = getsizeof(values)
    for value in values:
        size += (
            _estimate_memory_bytes(value)
            if isinstance(value, (list, tuple))
            else getsizeof(value)
        )
    return size
