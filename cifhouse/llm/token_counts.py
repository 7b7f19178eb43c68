"""Per-field or per-section token counts, computed by tokenizing each full document once.

Tokenizing sections separately would count tokens that do not occur in the full text. Instead, each token is mapped
to its character range, and those ranges are interval-joined with the sections. A **span** describes a section by
its `name`, `start` (inclusive) and `end` (exclusive), as 0-based code point offsets.
"""

import base64
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifhouse.functions.quoting import identifier
from cifhouse.llm import blocks
from cifhouse.llm.arrays import (
    from_binary,
    list_sums,
    sizes_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    to_struct_lists,
)
from cifhouse.llm.columns import valid_text

# Pre-tokenization pattern used by the published byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# The tokenizer's regex engine overflows on very long whitespace runs inside a text. The pattern already splits
# such a run before its last character, so splitting the text there does not change the tokens.
_LONG_WHITESPACE_CHARS = 1 << 17
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])([^\S\x1c-\x1f]{{{_LONG_WHITESPACE_CHARS},}})[^\S\x1c-\x1f](?=[\S\x1c-\x1f])"
)

# How to attribute a token that overlaps multiple spans: to the first, the last, or the first with the largest overlap.
AttributionRule = Literal["first", "last", "majority"]

_COUNTS_SCHEMA = """n_tokens long, n_crossing long, n_outside long,
    sections array<struct<name: string, start: long, end: long, n_tokens: long>>"""


def count_tokens(
    documents: DataFrame,
    ranks_path: str,
    spans: Column | None = None,
    rule: AttributionRule = "majority",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add each text's `n_tokens`, and `sections`, which lists its spans with the `n_tokens` attributed to each.

    `n_crossing` counts tokens that overlap multiple spans, each attributed to one span by `rule`. `n_outside`
    counts tokens that overlap none. The section counts and `n_outside` sum to `n_tokens`. Special token strings
    are treated as ordinary text.

    Returns one row per input row, regardless of its other columns; those that share a name with an added column
    are overwritten. Null text is treated as empty, and long text is never truncated. Spans are clipped to the text,
    characters in overlapping spans belong to the one that starts first, and a span with a null start or end is empty.

    Args:
        documents: DataFrame with a `text` column.
        ranks_path: Path to a byte-level BPE vocabulary in tiktoken format.
        spans: Array column of spans. If omitted or null, each line is a span.
        rule: How to attribute a token that overlaps multiple spans.
        pattern: The vocabulary's pre-tokenization regex.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"The rule is one of {', '.join(get_args(AttributionRule))}")
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))
    encoding_bc = documents.sparkSession.sparkContext.broadcast(
        tiktoken.Encoding(
            Path(ranks_path).stem,
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
    )

    def count_slice_tokens(texts: pa.Array, input_spans: pa.Array) -> pa.Array:
        ids = [_encode(encoding_bc.value, text or "") for text in texts.to_pylist()]
        return _count_tokens_by_span(
            texts,
            token_byte_lengths[np.concatenate(ids)],
            sizes_to_offsets(list(map(len, ids))),
            input_spans,
            rule,
        )

    @F.arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(texts: pa.Array, input_spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                count_slice_tokens(texts[rows], input_spans[rows])
                for rows in blocks.iter_slices(texts)
            ]
        )

    spans_col = (F.lit(None) if spans is None else spans).cast(
        "array<struct<name: string, start: long, end: long>>"
    )
    counts = count_tokens_udf(valid_text(), spans_col)
    return documents.withColumns(
        {
            name: counts[name]
            for name in ("n_tokens", "n_crossing", "n_outside", "sections")
        }
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into `text` with `separator`, and add their `spans`. Nulls are treated as empty strings."""
    values = [
        F.coalesce(F.col(identifier(field)).cast("string"), F.lit(""))
        for field in fields
    ]
    spans, start = [], F.lit(0)
    for field, value in zip(fields, values, strict=True):
        end = start + F.length(value)
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.withColumns(
        {"text": F.concat_ws(separator, *values), "spans": F.array(*spans)}
    )


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    splits = [match.end(1) for match in _LONG_WHITESPACE_PATTERN.finditer(text)]
    return np.concatenate(
        [
            encoding.encode_to_numpy(text[start:end])
            for start, end in pairwise([0, *splits, len(text)])
        ]
    )


def _count_tokens_by_span(
    texts: pa.Array,
    token_byte_lengths: np.ndarray,
    token_offsets: np.ndarray,
    input_spans: pa.Array,
    rule: AttributionRule,
) -> pa.Array:
    """Count tokens per span for a batch of texts. Positions are character offsets into the whole batch."""
    data, text_byte_offsets = from_binary(texts)
    is_char_start = data & 0xC0 != 0x80
    byte_to_char = sizes_to_offsets(is_char_start)
    text_starts = byte_to_char[text_byte_offsets]
    token_byte_offsets = sizes_to_offsets(token_byte_lengths)
    # A token that starts or ends inside a multi-byte character covers that whole character.
    token_starts = byte_to_char[token_byte_offsets[:-1] + 1] - 1
    token_ends = byte_to_char[token_byte_offsets[1:]]

    line_ends = byte_to_char[np.flatnonzero(data == ord("\n")) + 1]
    rows, names, starts, ends = _resolve_spans(input_spans, text_starts, line_ends)
    assigned_spans, span_counts = _join_intervals(
        token_starts, token_ends, starts, ends, rule
    )
    sections = to_struct_lists(
        np.searchsorted(rows, np.arange(len(texts) + 1)),
        name=names,
        start=starts - text_starts[rows],
        end=ends - text_starts[rows],
        n_tokens=np.bincount(assigned_spans, minlength=len(rows)),
    )
    counts = (
        np.diff(token_offsets),
        list_sums(span_counts > 1, token_offsets),
        list_sums(span_counts == 0, token_offsets),
        sections,
    )
    return pa.StructArray.from_arrays(
        counts, ["n_tokens", "n_crossing", "n_outside", "sections"]
    )


def _resolve_spans(
    input_spans: pa.Array, text_starts: np.ndarray, line_ends: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return each span's row, name, start and end, defaulting to one span per line where `input_spans` is null."""
    rows = parent_indices(
        sizes_to_offsets(input_spans.value_lengths().fill_null(0).to_numpy())
    )
    names, starts, ends = input_spans.flatten().flatten()
    lengths = np.diff(text_starts)[rows]
    is_bounded = pc.and_(starts.is_valid(), ends.is_valid())
    starts, ends = (
        pc.if_else(is_bounded, bound, 0).to_numpy().clip(0, lengths)
        for bound in (starts, ends)
    )
    starts, ends = text_starts[rows] + starts, text_starts[rows] + np.maximum(
        starts, ends
    )

    line_offsets = np.union1d(text_starts, line_ends)
    line_rows = np.searchsorted(text_starts, line_offsets[:-1], "right") - 1
    is_fallback = input_spans.is_null().to_numpy(zero_copy_only=False)[line_rows]
    rows = np.append(rows, line_rows[is_fallback])
    names = pa.concat_arrays(
        [names, pa.repeat(pa.scalar("line", names.type), is_fallback.sum())]
    )
    order = np.argsort(rows, kind="stable")
    starts, ends = np.append(starts, line_offsets[:-1][is_fallback]), np.append(
        ends, line_offsets[1:][is_fallback]
    )
    return rows[order], names.take(order), starts[order], ends[order]


def _join_intervals(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AttributionRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the assigned span for each token that overlaps any, and the number of spans that every token overlaps."""
    order = np.argsort(starts, kind="stable")
    starts, ends = (
        np.maximum(
            starts[order], np.maximum.accumulate(np.append(0, ends[order]))[:-1]
        ),
        ends[order],
    )
    order, starts, ends = (values[starts < ends] for values in (order, starts, ends))
    assigned_spans = np.searchsorted(ends, token_starts, "right")
    span_counts = np.searchsorted(starts, token_ends) - assigned_spans

    crossing = np.flatnonzero(span_counts > 1)
    token_idx = np.repeat(crossing, span_counts[crossing])
    span_idx = concat_ranges(assigned_spans[crossing], span_counts[crossing])
    overlap = np.minimum(ends[span_idx], token_ends[token_idx]) - np.maximum(
        starts[span_idx], token_starts[token_idx]
    )
    priority_order = np.lexsort(
        (
            span_idx,
            {"first": span_idx, "last": -span_idx, "majority": -overlap}[rule],
            token_idx,
        )
    )
    assigned_spans[crossing] = span_idx[priority_order][is_run_start(token_idx)]
    return order[assigned_spans[span_counts > 0]], span_counts
