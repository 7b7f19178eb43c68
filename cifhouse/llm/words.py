"""Word tokenization: as SQL expressions, and as byte offsets and 64-bit hashes for a batch within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cifhouse.llm.arrays import from_binary, sizes_to_offsets, concat_ranges

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_BYTE_PREFIX_MASKS = np.uint64([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)])


def extract_words(text_col: str) -> Column:
    """Split a text column into an array of words. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text_col: str) -> Column:
    return F.size(extract_words(text_col)).cast("long")


class Words(NamedTuple):
    """A tokenized batch of texts.

    Attributes:
        data: Concatenated bytes of all texts.
        text_offsets: Start offset of each text in `data`, followed by the end offset of the last.
        starts: Start offset of each word in `data`.
        ends: Exclusive end offset of each word in `data`.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def run_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `length`-word window that fits within one text, and the per-text offsets."""
        counts = (np.diff(self.offsets) - length + 1).clip(min=0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split texts into words on the separator bytes. A null text has no words."""
    data, text_offsets = from_binary(texts)
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    values = values + _STEP
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice of a byte array, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[sizes.clip(max=8)]
    ) + sizes.astype(np.uint64)
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    slice_idx = np.repeat(long_idx, tail_counts)
    tail_chunks = (
        uint64_view[starts[slice_idx] + offsets]
        & _BYTE_PREFIX_MASKS[(sizes[slice_idx] - offsets).clip(max=8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(tail_chunks) + offsets.astype(np.uint64)),
        sizes_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, length: int, stride: int = 1) -> np.ndarray:
    """Hash the n-gram of `length` words, `stride` apart, at each position where a complete one fits."""
    count = max(len(word_hashes) - (length - 1) * stride, 0)
    ngram_hashes = np.full(count, stride, np.uint64)
    for offset in range(0, length * stride, stride):
        ngram_hashes *= _FIRST_MIX
        ngram_hashes += word_hashes[offset : offset + count]
    return mix64(ngram_hashes)
