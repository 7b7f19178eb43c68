"""Per-document word shingle sets, sorted by ascending document frequency for adaptive prefix filtering.

Two sets with Jaccard similarity of at least `t` share at least `ceil(t * size)` shingles, where `size` is the size
of either set. If each set's **prefix** omits only its last `ceil(t * size) - level` shingles, the prefix overlap of
two similar sets is therefore at least the smaller of their **levels**. A higher level scans longer posting lists
but leaves fewer candidates to verify. Each set uses the level with the lowest estimated cost (Wang, Li and Feng,
"Can We Beat the Prefix Filtering?", 2012).
"""

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cifhouse.llm import blocks
from cifhouse.llm.arrays import (
    find,
    from_binary,
    list_sums,
    sizes_to_offsets,
    is_run_start,
)
from cifhouse.llm.blocks import BlockedCorpus, packed_schema
from cifhouse.llm.words import hash_ngrams, split_words

_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "level": pa.int64(),
        "family": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "suffix": pa.binary(),
    }
)
_PROFILE_SCHEMA = pa.schema(
    [
        ("address", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        *_SET_SCHEMA,
    ]
)


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and the per-text offsets.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    starts, offsets = words.run_starts(width)
    is_short = (lengths > 0) & (lengths < width)
    short_rows = np.flatnonzero(is_short)
    short_shingles = [
        hash_ngrams(hashes[words.offsets[row] : words.offsets[row + 1]], lengths[row])[
            0
        ]
        for row in short_rows
    ]
    shingles = np.insert(
        hash_ngrams(hashes, width)[starts],
        offsets[short_rows],
        np.array(short_shingles, np.uint64),
    )
    offsets = offsets + sizes_to_offsets(is_short)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[offsets[:-1][lengths > 0]] = True
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def choose_prefix_level(frequencies: np.ndarray, overlap: int) -> int:
    """Return the level with the lowest estimated cost, given a set's ascending frequencies and required overlap.

    The probe cost is the number of other entries in the prefix's posting lists. A candidate must account for
    `level` of those entries, which bounds the candidate count. Verifying each candidate costs the size of the set.
    """
    probe_costs = np.cumsum(frequencies - 1.0)[len(frequencies) - overlap :]
    max_candidates = probe_costs / np.arange(1, overlap + 1)
    return int(np.argmin(probe_costs + max_candidates * len(frequencies))) + 1


def build_profiles(corpus: BlockedCorpus, width: int, threshold: Fraction) -> DataFrame:
    """Return each document's `address`, `doc_id` and `n_shingles`, plus prefix filter fields if it may have a match.

    A document cannot match if no other document contains any shingle of its shortest prefix. Otherwise it gets a
    `digest` of its set, its `level`, and its shared shingles split into `prefix` and `suffix`. Sets whose prefixes
    end in the same long posting lists tend to get the same `family`.
    """
    num_buckets = corpus.buckets

    def profile_block(block: pa.Table, doc_freqs: pa.Table) -> pa.Table:
        doc_freqs = doc_freqs.sort_by("bucket")
        (keys, key_offsets), (counts, _) = from_binary(
            doc_freqs["keys"], np.uint32
        ), from_binary(doc_freqs["counts"], "f4")
        shared_keys = (
            np.repeat(
                doc_freqs["bucket"].to_numpy().astype(np.uint64) << 32,
                np.diff(key_offsets),
            )
            | keys
        )
        tables = []
        for rows in blocks.iter_slices(block["text"]):
            shingles, offsets = compute_shingle_sets(block["text"][rows], width)
            matched, key_indices = find(
                _get_counter_keys(shingles, num_buckets), shared_keys
            )
            frequencies = np.ones(len(shingles))
            frequencies[matched] = counts[key_indices]
            spans = zip(
                pairwise(offsets.tolist()),
                list_sums(frequencies > 1, offsets).tolist(),
                strict=True,
            )
            profiles = [
                (
                    _build_profile(
                        shingles[start:end], frequencies[start:end], threshold
                    )
                    if n_shared
                    and n_shared * threshold.denominator
                    >= threshold.numerator * (end - start)
                    else {}
                )
                for (start, end), n_shared in spans
            ]
            base_cols = block["address"][rows], block["doc_id"][rows], np.diff(offsets)
            tables.append(
                pa.table(
                    [*base_cols, *pa.Table.from_pylist(profiles, _SET_SCHEMA).columns],
                    schema=_PROFILE_SCHEMA,
                )
            )
        return pa.concat_tables(tables)

    return corpus.with_facts(
        _count_document_frequencies(corpus, width),
        profile_block,
        from_arrow_schema(_PROFILE_SCHEMA).toDDL(),
    )


def _build_profile(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    order = np.argsort(frequencies, kind="stable")
    sorted_shingles = shingles[order].view(np.int64)
    frequencies = frequencies[order]
    min_overlap = math.ceil(threshold * len(shingles))
    level = choose_prefix_level(frequencies, min_overlap)
    prefix_size = len(shingles) - min_overlap + level
    max_prefix_frequency = frequencies[prefix_size - 1]
    has_similar_frequency = (frequencies > max_prefix_frequency / 2) & (
        frequencies <= max_prefix_frequency * 2
    )
    return {
        "digest": hashlib.blake2b(shingles, digest_size=16).digest(),
        "level": level,
        "family": sorted_shingles[has_similar_frequency].min(),
        "prefix": sorted_shingles[np.count_nonzero(frequencies == 1) : prefix_size],
        "suffix": sorted_shingles[prefix_size:].tobytes(),
    }


def _get_counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: its bucket plus a 32-bit key within it, which halves the shuffle size.

    Collisions overestimate a shingle's frequency, but do so equally for all sets, so no similar pair is missed.
    """
    return blocks.hash_to_bucket(shingles, num_buckets) << 32 | shingles.astype(
        np.uint32
    )


def _count_document_frequencies(corpus: BlockedCorpus, width: int) -> DataFrame:
    """Return the corpus-wide document frequencies of each block's shingles, keeping only those greater than 1."""
    num_buckets = corpus.buckets
    schema = packed_schema("keys", "counts")

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingle_sets = (
            compute_shingle_sets(block["text"][rows], width)
            for rows in blocks.iter_slices(block["text"])
        )
        keys = np.concatenate(
            [_get_counter_keys(shingles, num_buckets) for shingles, _ in shingle_sets]
        )
        keys.sort()
        run_starts = np.flatnonzero(is_run_start(keys))
        counts = np.diff(run_starts, append=len(keys)).astype(np.uint32)
        keys = keys[run_starts]
        return blocks.requests(
            blocks.get_block_number(block),
            keys >> 32,
            keys=keys.astype(np.uint32),
            counts=counts,
        )

    def sum_bucket_counts(requests: pa.Table) -> pa.Table:
        keys, offsets = from_binary(requests["keys"], np.uint32)
        _, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(
            inverse, from_binary(requests["counts"], np.uint32)[0]
        ).astype("f4")[inverse]
        is_shared = totals > 1
        return blocks.pack_responses(
            requests,
            sizes_to_offsets(is_shared)[offsets],
            keys=keys[is_shared],
            counts=totals[is_shared],
        )

    return (
        corpus.each_block(count_block_shingles, schema)
        .groupBy("bucket")
        .applyInArrow(sum_bucket_counts, schema)
    )
