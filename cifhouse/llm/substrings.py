"""Substring deduplication: remove passages that also occur in an earlier document, using seed-and-extend.

1. **Seed.** For each window of `min_words` words, select the shorter n-gram with the minimum hash as its anchor
   (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same anchor, so no duplicate is
   missed. Documents are joined on their anchors, and anchors that occur only once (the vast majority) are dropped.
2. **Extend.** Compare every occurrence of a shared anchor with its earliest occurrence, word by word in both
   directions. The number of comparisons is therefore linear in the number of occurrences, not quadratic.
3. **Resolve.** Two later documents may still match each other past the end of an extension. The few windows not
   covered by an extension are matched against each other, which makes the result exact.
4. **Remove.** Merge matches of at least `min_words` words into maximal duplicate spans and remove them.

Anchors and windows are compared by 64-bit hashes, and an anchor's context words by 32-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cifhouse.llm import blocks
from cifhouse.llm.arrays import (
    find,
    from_binary,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    to_binary,
    to_struct_lists,
)
from cifhouse.llm.blocks import BLOCK_BYTES, BlockedCorpus, packed_schema
from cifhouse.llm.words import hash_ngrams, split_words
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join
from cifhouse.runtime.scratch import Scratch

_MATCHES_SCHEMA = (
    "address long, start long, end long, source_id long, doc_id long, window_hash long"
)


def remove_duplicate_substrings(
    documents: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that also occurs in a document with a lower `doc_id`.

    Words are compared without normalization, always against the original texts. Each duplicate span is removed
    with its trailing whitespace; the rest of the text is unchanged. Adds `n_words`, `n_removed` and `repeats`,
    which holds each span's `start` and `end` as word offsets into the original text, and the `source_id` of the
    earliest document it was found in.

    Returns one row per input row, and long text is searched in full. Null text stays null and has zero words.
    Rows with the same `doc_id` are not deduplicated against each other, and rows with a null `doc_id` are excluded
    from matching. Other columns are preserved unless they share a name with an added column.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    spark = documents.sparkSession
    scratch = Scratch(spark, "repeats")
    corpus = BlockedCorpus.store(documents, scratch, block_bytes)
    shape = _WindowShape(min_words, anchor_words=min_words // 2 + 1)
    earliest_df = _find_earliest_occurrences(
        corpus, _find_shared_anchors(corpus, shape), shape
    )
    extended_df = scratch.store(_extend_anchors(corpus, earliest_df, shape)).selectExpr(
        blocks.BLOCK_FROM_ADDRESS_EXPR, "*"
    )
    facts_df = extended_df.unionByName(
        _find_window_sources(extended_df), allowMissingColumns=True
    )
    added_fields = (
        "n_words long",
        "n_removed long",
        "repeats array<struct<start: long, end: long, source_id: long>>",
    )
    return corpus.rewrite(facts_df, _remove_block_duplicates, *added_fields)


@dataclass(frozen=True)
class _WindowShape:
    window_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend past its anchor on either side."""
        return self.window_words - self.anchor_words

    @property
    def occurrence(self) -> np.dtype:
        """The record dtype for an anchor hash, its `doc_id`, and its left and right context words, nearest first."""
        return np.dtype(
            [("anchor", "u8"), ("doc_id", "i8"), ("sides", "u4", (2, self.reach))]
        )


class _Anchors:
    """The anchors of a batch of documents. Positions are word offsets into the whole batch."""

    def __init__(self, documents: pa.Table, shape: _WindowShape):
        self.documents, self.shape = documents, shape
        words = split_words(documents["text"])
        self.offsets = words.offsets
        self.word_hashes = words.hashes()
        ngram_hashes = hash_ngrams(self.word_hashes, shape.anchor_words)
        # Pack each n-gram's offset in the window into the low bits of its hash, so the minimum also gives the argmin.
        offset_mask = np.uint64((1 << shape.reach.bit_length()) - 1)
        ranks = ngram_hashes & ~offset_mask
        min_ranks = ranks[: max(len(ranks) - shape.reach, 0)].copy()
        for offset in range(1, shape.reach + 1):
            np.minimum(
                min_ranks,
                ranks[offset : offset + len(min_ranks)] | np.uint64(offset),
                out=min_ranks,
            )
        window_starts, _ = words.run_starts(shape.window_words)
        anchor_starts = window_starts + (min_ranks[window_starts] & offset_mask).astype(
            np.int64
        )
        first_indices = np.flatnonzero(is_run_start(anchor_starts))
        self.positions = anchor_starts[first_indices]
        self.hashes = ngram_hashes[anchor_starts[first_indices]]
        self.first_windows = window_starts[first_indices]
        self.window_counts = np.diff(first_indices, append=len(window_starts))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def occurrences(self, indices: np.ndarray) -> np.ndarray:
        """Return the anchors at `indices` with their context words, zero-padded past document boundaries."""
        positions = self.positions[indices]
        steps = np.arange(self.shape.reach)
        rows = self.rows_at(positions)
        context_pos = positions[:, None, None] + np.stack(
            (-1 - steps, self.shape.anchor_words + steps)
        )
        in_bounds = (context_pos >= self.offsets[rows, None, None]) & (
            context_pos < self.offsets[rows + 1, None, None]
        )
        records = np.empty(len(indices), self.shape.occurrence)
        records["anchor"], records["doc_id"] = (
            self.hashes[indices],
            self.documents["doc_id"].to_numpy()[rows],
        )
        records["sides"] = (
            self.word_hashes.take(context_pos, mode="clip")
            .astype(np.uint32)
            .clip(min=1)
            * in_bounds
        )
        return records


def _iter_anchors_by_slice(block: pa.Table, shape: _WindowShape) -> Iterator[_Anchors]:
    for rows in blocks.iter_slices(block["text"]):
        yield _Anchors(block[rows].filter(block["doc_id"][rows].is_valid()), shape)


def _find_shared_anchors(corpus: BlockedCorpus, shape: _WindowShape) -> DataFrame:
    """Return the anchors in each block that occur more than once in the corpus."""
    num_buckets = corpus.buckets

    def emit_distinct_anchors(block: pa.Table) -> pa.Table:
        hashes = np.concatenate(
            [anchors.hashes for anchors in _iter_anchors_by_slice(block, shape)]
        )
        distinct_hashes, counts = np.unique(hashes, return_counts=True)
        bucket_ids = blocks.hash_to_bucket(distinct_hashes, num_buckets)
        return blocks.requests(
            blocks.get_block_number(block),
            bucket_ids,
            anchors=distinct_hashes,
            repeated=counts > 1,
        )

    def filter_shared_anchors(requests: pa.Table) -> pa.Table:
        anchors, offsets = from_binary(requests["anchors"], np.uint64)
        _, inverse, block_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        is_shared = (block_counts[inverse] > 1) | from_binary(
            requests["repeated"], bool
        )[0]
        return blocks.pack_responses(
            requests, sizes_to_offsets(is_shared)[offsets], anchors=anchors[is_shared]
        )

    requests_df = corpus.each_block(
        emit_distinct_anchors, packed_schema("anchors", "repeated")
    )
    return requests_df.groupBy("bucket").applyInArrow(
        filter_shared_anchors, packed_schema("anchors")
    )


def _find_earliest_occurrences(
    corpus: BlockedCorpus, shared_anchors_df: DataFrame, shape: _WindowShape
) -> DataFrame:
    """For each shared anchor in each block, return the occurrence with the lowest `doc_id` in the corpus."""
    num_buckets = corpus.buckets

    def keep_earliest(occurrences: np.ndarray) -> np.ndarray:
        order = np.lexsort((occurrences["doc_id"], occurrences["anchor"]))
        return occurrences[order[is_run_start(occurrences["anchor"][order])]]

    def emit_candidates(block: pa.Table, facts: pa.Table) -> pa.Table:
        shared_hashes, _ = from_binary(facts.sort_by("bucket")["anchors"], np.uint64)
        per_slice = [
            keep_earliest(anchors.occurrences(find(anchors.hashes, shared_hashes)[0]))
            for anchors in _iter_anchors_by_slice(block, shape)
        ]
        candidates = keep_earliest(np.concatenate(per_slice))
        return blocks.requests(
            blocks.get_block_number(block),
            blocks.hash_to_bucket(candidates["anchor"], num_buckets),
            occurrences=candidates,
        )

    def reduce_candidates(requests: pa.Table) -> pa.Table:
        # Rows may share a doc_id. Break ties by lowest block number so that a retried task picks the same occurrence.
        requests = requests.sort_by("block")
        candidates, offsets = from_binary(requests["occurrences"], shape.occurrence)
        earliest = keep_earliest(candidates)
        return blocks.pack_responses(
            requests,
            offsets,
            occurrences=earliest[
                find(candidates["anchor"], earliest["anchor"].copy())[1]
            ],
        )

    candidates_df = corpus.with_facts(
        shared_anchors_df, emit_candidates, packed_schema("occurrences")
    )
    return candidates_df.groupBy("bucket").applyInArrow(
        reduce_candidates, packed_schema("occurrences")
    )


def _extend_anchors(
    corpus: BlockedCorpus, earliest_df: DataFrame, shape: _WindowShape
) -> DataFrame:
    """Extend shared anchors, returning matches (with a `source_id`) and unresolved windows (with a `window_hash`)."""

    def extend_block(block: pa.Table, facts: pa.Table) -> pa.Table:
        earliest, _ = from_binary(
            facts.sort_by("bucket")["occurrences"], shape.occurrence
        )
        shared_hashes = earliest["anchor"].copy()
        tables = []
        for anchors in _iter_anchors_by_slice(block, shape):
            seeds, earliest_indices = find(anchors.hashes, shared_hashes)
            tables += _extend_seeds(anchors, seeds, earliest[earliest_indices])
        return pa.concat_tables(tables, promote_options="default")

    return corpus.with_facts(earliest_df, extend_block, _MATCHES_SCHEMA)


def _extend_seeds(
    anchors: _Anchors, seeds: np.ndarray, earliest: np.ndarray
) -> list[pa.Table]:
    """Extend each seed in both directions while its context matches that of the anchor's earliest occurrence."""
    shape = anchors.shape
    occurrences = anchors.occurrences(seeds)
    is_word_match = (occurrences["sides"] == earliest["sides"]) & (
        occurrences["sides"] != 0
    )
    n_left, n_right = np.logical_and.accumulate(is_word_match, axis=2).sum(axis=2).T
    starts = anchors.positions[seeds] - n_left
    ends = anchors.positions[seeds] + shape.anchor_words + n_right

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, **extra_cols: np.ndarray
    ) -> pa.Table:
        rows = anchors.rows_at(starts)
        address = anchors.documents["address"].to_numpy()[rows]
        doc_starts = anchors.offsets[rows]
        return pa.table(
            {
                "address": address,
                "start": starts - doc_starts,
                "end": ends - doc_starts,
                **extra_cols,
            }
        )

    is_duplicate = (ends - starts >= shape.window_words) & (
        earliest["doc_id"] < occurrences["doc_id"]
    )
    matches = _merge_overlapping_matches(
        build_spans(
            starts[is_duplicate],
            ends[is_duplicate],
            source_id=earliest["doc_id"][is_duplicate],
        )
    )

    window_starts = concat_ranges(
        anchors.first_windows[seeds], anchors.window_counts[seeds]
    )
    seed_indices = np.repeat(np.arange(len(seeds)), anchors.window_counts[seeds])
    is_unresolved = (window_starts < starts[seed_indices]) | (
        window_starts + shape.window_words > ends[seed_indices]
    )
    window_starts = window_starts[is_unresolved]
    doc_ids = occurrences["doc_id"][seed_indices[is_unresolved]]
    hashes = hash_ngrams(anchors.word_hashes, shape.window_words)[window_starts].view(
        np.int64
    )
    return [
        matches,
        build_spans(
            window_starts,
            window_starts + shape.window_words,
            doc_id=doc_ids,
            window_hash=hashes,
        ),
    ]


def _find_window_sources(extended_df: DataFrame) -> DataFrame:
    """Return each unresolved window's earliest document, for every block where the window occurs in a later one.

    A window that differs from its anchor's earliest occurrence can only match windows that also differ from it.
    Each window is looked up once per block, regardless of how many of the block's documents contain it.
    """
    unresolved_df = extended_df.filter("window_hash IS NOT NULL")
    requests_df = aggregate(
        unresolved_df,
        ["block", "window_hash"],
        "min(doc_id) AS first_id",
        "max(doc_id) AS last_id",
    )
    sources_df = aggregate(
        requests_df,
        ["window_hash"],
        "min(first_id) AS source_id",
        "max(last_id) AS last_id",
    )
    joined_df = skew_join(
        requests_df,
        sources_df.filter("source_id < last_id").drop("last_id"),
        ["window_hash"],
        "inner",
    )
    return joined_df.filter("source_id < last_id").select(
        "block", "window_hash", "source_id"
    )


def _resolve_matches(facts: pa.Table) -> pa.Table:
    """Return all matches in a block, from its seed extensions and its window sources (rows with a null address)."""
    spans = facts.filter(facts["address"].is_valid())
    sources = facts.filter(facts["address"].is_null())
    earliest_id = sources["source_id"].take(
        pc.index_in(spans["window_hash"], sources["window_hash"].combine_chunks())
    )
    source_id = pc.coalesce(
        spans["source_id"],
        pc.if_else(pc.less(earliest_id, spans["doc_id"]), earliest_id, None),
    )
    return (
        spans.select(["address", "start", "end"])
        .append_column("source_id", source_id)
        .drop_null()
    )


def _merge_overlapping_matches(matches: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent matches within each document. The result is sorted by address and start."""
    matches = matches.sort_by([("address", "ascending"), ("start", "ascending")])
    address, start, end, source_id = (
        matches[name].to_numpy() for name in ("address", "start", "end", "source_id")
    )
    doc_offset = np.cumsum(is_run_start(address)) * (end.max(initial=0) + 1)
    prev_max_end = np.maximum.accumulate(np.append(-1, end + doc_offset))[:-1]
    first_indices = np.flatnonzero(start + doc_offset > prev_max_end)
    ends = np.maximum.reduceat(end, first_indices)
    sources = np.minimum.reduceat(source_id, first_indices)
    return pa.table(
        {
            "address": address[first_indices],
            "start": start[first_indices],
            "end": ends,
            "source_id": sources,
        }
    )


def _remove_block_duplicates(block: pa.Table, facts: pa.Table) -> pa.Table:
    duplicates = _merge_overlapping_matches(_resolve_matches(facts))
    return pa.concat_tables(
        _remove_duplicate_spans(block[rows], duplicates)
        for rows in blocks.iter_slices(block["text"])
    )


def _remove_duplicate_spans(documents: pa.Table, duplicates: pa.Table) -> pa.Table:
    """Look up each document's duplicate spans by address and remove them from its text."""
    lo, hi = (
        np.searchsorted(duplicates["address"], documents["address"], side)
        for side in ("left", "right")
    )
    spans = duplicates.take(concat_ranges(lo, hi - lo))
    offsets = sizes_to_offsets(hi - lo)
    start, end, source_id = (
        spans[name].to_numpy() for name in ("start", "end", "source_id")
    )
    words = split_words(documents["text"])
    rows = np.repeat(np.arange(len(documents)), hi - lo)

    byte_starts = words.starts[words.offsets[rows] + start]
    next_word_starts = np.append(words.starts, len(words.data))[
        words.offsets[rows] + end
    ]
    byte_lengths = (
        np.minimum(next_word_starts, words.text_offsets[rows + 1]) - byte_starts
    )
    deduped_bytes = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    texts = to_binary(
        deduped_bytes, words.text_offsets - sizes_to_offsets(byte_lengths)[offsets]
    ).cast(pa.string())
    is_null = documents["text"].is_null().to_numpy()
    return pa.table(
        {
            "text": texts.take(pa.array(np.arange(len(texts)), mask=is_null)),
            "others": documents["others"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(sizes_to_offsets(end - start)[offsets]),
            "repeats": to_struct_lists(
                offsets, start=start, end=end, source_id=source_id
            ),
        }
    )
