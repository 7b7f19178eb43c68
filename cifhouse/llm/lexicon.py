"""Build a table of a corpus's distinct terms and join per-term values back to every occurrence.

Each block (see `blocks`) is dictionary-encoded: it stores its own term dictionary, and its texts as indices into
that dictionary. Only the dictionaries are shuffled. A binary payload is computed once per distinct term, in the
term's hash bucket. Payloads are sent back to each block in dictionary order and looked up by the stored indices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cifhouse.llm import blocks
from cifhouse.llm.arrays import from_binary, is_run_start, to_binary
from cifhouse.llm.columns import pack_non_text_columns, flatten_struct
from cifhouse.llm.words import hash_slices
from cifhouse.runtime.scratch import Scratch

# Dictionary size grows sublinearly with text size, so larger blocks reduce shuffle volume.
BLOCK_BYTES = 40 << 20

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_STORED_SCHEMA = "block long, bucket long, codes binary, terms binary, counts binary"

# Tokenizes a batch of texts into a flat binary array of terms and per-text offsets.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
# Builds the output columns for a batch of texts from their terms' dictionary indices and per-text offsets.
Assembler = Callable[[np.ndarray, np.ndarray], list[pa.Array]]


@dataclass(frozen=True)
class EncodedCorpus:
    """A materialized table with one row per document (`others`, `codes`) and per bucket of each block's dictionary."""

    rows: DataFrame

    @classmethod
    def store(
        cls,
        documents: DataFrame,
        tokenize: Splitter,
        scratch: Scratch,
        block_bytes: int,
        uncounted: str | None = None,
    ) -> EncodedCorpus:
        """Dictionary-encode the documents and write them to scratch storage.

        Terms are counted only if `uncounted` names a column, and only in rows where that column is false.
        """
        packed_docs = pack_non_text_columns(documents)
        num_buckets = blocks.estimate_bucket_count(documents, block_bytes)
        schema = StructType(
            [packed_docs.schema["others"], *StructType.fromDDL(_STORED_SCHEMA)]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block_batches in groupby(
                blocks.iter_block_batches(batches, block_bytes), itemgetter(0)
            ):
                for columns in _encode_block(
                    map(itemgetter(1), block_batches), tokenize, num_buckets, uncounted
                ):
                    num_rows = len(next(iter(columns.values())))
                    columns["block"] = pa.array(np.full(num_rows, block_id))
                    arrays = [
                        columns.get(field.name, pa.nulls(num_rows, field.type))
                        for field in arrow_schema
                    ]
                    yield pa.record_batch(arrays, arrow_schema.names).cast(arrow_schema)

        return cls(
            scratch.store_bucketed(
                packed_docs.mapInArrow(encode_partition, schema),
                "block",
                num_buckets,
                **blocks.LARGE_VALUE_WRITE_OPTIONS,
            )
        )

    def distinct_terms(
        self, build_rows: Callable[[pa.Array, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `build_rows` to the distinct terms and their counts. Each term is passed exactly once."""

        def process_bucket(dictionaries: pa.Table) -> pa.Table:
            terms, counts, _ = _merge(dictionaries)
            return build_rows(terms.dictionary, counts)

        return (
            self._dictionaries().groupBy("bucket").applyInArrow(process_bucket, schema)
        )

    def join_back(
        self,
        build_payloads: Callable[[pa.Array, np.ndarray], pa.Array],
        make_assembler: Callable[[np.ndarray], Assembler],
        added_schema: str,
    ) -> DataFrame:
        """Return the documents with `text` replaced by the `added_schema` columns, overwriting same-named columns.

        Args:
            build_payloads: Returns one binary payload per term, given a batch of distinct terms and their counts.
            make_assembler: Creates an `Assembler` from the concatenated payloads of a block's dictionary.
            added_schema: DDL schema of the columns that the assembler returns.
        """
        added_fields = StructType.fromDDL(added_schema)
        column_names = ["others", *added_fields.names]

        def build_responses(requests: pa.Table) -> pa.Table:
            terms, counts, block_offsets = _merge(requests)
            data, payload_offsets = from_binary(
                build_payloads(terms.dictionary, counts).take(terms.indices)
            )
            return blocks.pack_responses(
                requests, payload_offsets[block_offsets], descriptions=data
            )

        def assemble_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            assembler = make_assembler(
                from_binary(responses.sort_by("bucket")["descriptions"])[0]
            )
            return pa.concat_tables(
                pa.table(
                    [
                        block["others"][row_slice],
                        *assembler(*from_binary(block["codes"][row_slice], np.int32)),
                    ],
                    column_names,
                )
                for row_slice in blocks.iter_slices(block["codes"])
            )

        responses = (
            self._dictionaries()
            .groupBy("bucket")
            .applyInArrow(build_responses, blocks.packed_schema("descriptions"))
        )
        documents = self.rows.where("bucket IS NULL").select("block", "others", "codes")
        schema = StructType([documents.schema["others"], *added_fields])
        return flatten_struct(
            blocks.cogroup_blocks(documents, responses, assemble_block, schema),
            "others",
            *added_fields.names,
        )

    def _dictionaries(self) -> DataFrame:
        return self.rows.where("bucket IS NOT NULL").select(
            "block", "bucket", "terms", "counts"
        )


def _encode_block(
    batches: Iterable[pa.RecordBatch],
    tokenize: Splitter,
    num_buckets: int,
    uncounted: str | None,
) -> Iterator[dict[str, pa.Array]]:
    """Dictionary-encode one block, yielding the document columns for each batch and then the dictionary columns."""
    encoded_batches = []
    for batch in batches:
        terms, offsets = tokenize(batch["text"])
        encoded_batches.append((batch["others"], terms.dictionary_encode(), offsets))
    merged = pa.concat_arrays(
        [terms.dictionary for _, terms, _ in encoded_batches]
    ).dictionary_encode()
    data, term_offsets = from_binary(merged.dictionary)
    bucket_ids = blocks.hash_to_bucket(
        hash_slices(data, term_offsets[:-1], term_offsets[1:]), num_buckets
    ).astype(np.int64)
    # Sorted terms share prefixes, as do their payloads, so both compress better in the shuffle.
    entries = pa.table({"bucket": bucket_ids, "term": merged.dictionary})
    order = pc.sort_indices(
        entries, [("bucket", "ascending"), ("term", "ascending")]
    ).to_numpy()
    block_codes = np.argsort(order).astype(np.int32)[merged.indices.to_numpy()]

    counts = np.zeros(len(order), np.int32)
    batch_start = 0
    for passthrough, terms, offsets in encoded_batches:
        codes = block_codes[batch_start:][terms.indices.to_numpy()]
        batch_start += len(terms.dictionary)
        if uncounted:
            is_counted = ~passthrough.field(uncounted).to_numpy(zero_copy_only=False)
            np.add.at(
                counts, codes[np.repeat(is_counted, np.diff(offsets))], np.int32(1)
            )
        yield {"others": passthrough, "codes": to_binary(codes, offsets)}

    offsets = np.append(np.flatnonzero(is_run_start(bucket_ids[order])), len(order))
    terms_by_bucket = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), merged.dictionary.take(order)
    )
    dictionary = {
        "bucket": pa.array(bucket_ids[order][offsets[:-1]]),
        "terms": pc.binary_join(terms_by_bucket, _SEPARATOR),
    }
    yield dictionary | ({"counts": to_binary(counts, offsets)} if uncounted else {})


def _merge(dictionaries: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Merge one bucket's block dictionaries into encoded terms, total counts per distinct term, and block offsets."""
    term_lists = pc.split_pattern(dictionaries["terms"].combine_chunks(), _SEPARATOR)
    terms = term_lists.flatten().dictionary_encode()
    total_counts = np.zeros(len(terms.dictionary), np.int64)
    if not dictionaries["counts"].null_count:
        np.add.at(
            total_counts,
            terms.indices.to_numpy(),
            from_binary(dictionaries["counts"], np.int32)[0].astype(np.int64),
        )
    return terms, total_counts, term_lists.offsets.to_numpy()
