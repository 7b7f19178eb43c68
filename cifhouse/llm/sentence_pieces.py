"""SentencePiece encoding via a dictionary of distinct chunks, and decoding.

SentencePiece replaces whitespace with a marker. If no piece contains a marker after a non-marker character, no
merge can cross the start of a run of markers. A text can then be split into **chunks** (a word plus its leading
markers), and its token ids are the concatenation of its chunks' ids. Each distinct chunk in the corpus is
therefore tokenized once, and its ids are joined back to every occurrence (see `lexicon`).
"""

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cifhouse.llm.arrays import from_binary, sizes_to_offsets, concat_ranges, to_binary
from cifhouse.llm.lexicon import BLOCK_BYTES, Assembler, EncodedCorpus
from cifhouse.runtime.scratch import Scratch

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Appending this protobuf field to a serialized model disables its normalizer: no character map, no dummy prefix,
# and no whitespace removal. Chunks have already been normalized as part of the full text.
_WITHOUT_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode(
    documents: DataFrame, model_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace `text` with `ids`, matching SentencePiece's `encode` on the full text, without BOS or EOS ids.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. Null or empty text yields no
    ids, and long text is never truncated. Other columns are preserved, but an existing `ids` column is overwritten.

    Raises:
        ValueError: The model has pieces that span words.
    """
    return _encode(documents, model_path, block_bytes, with_text=False)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `text` by decoding `ids` with SentencePiece. Null ids are treated as empty."""
    processor_bc = encoded_df.sparkSession.sparkContext.broadcast(
        SentencePieceProcessor(model_file=model_path)
    )

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(processor_bc.value, ids)

    return encoded_df.withColumn("text", decode_udf("ids"))


def round_trip(
    documents: DataFrame, model_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode and then decode, using one Python worker per task instead of the two that separate calls would need."""
    return _encode(documents, model_path, block_bytes, with_text=True)


def _encode(
    documents: DataFrame, model_path: str, block_bytes: int, with_text: bool
) -> DataFrame:
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    sentinel_id = processor.get_piece_size()
    for piece in map(processor.id_to_piece, range(sentinel_id)):
        if SPACE_MARKER in piece.lstrip(SPACE_MARKER):
            raise ValueError(
                f"Words cannot be segmented one by one, as the model has the piece {piece!r}"
            )
    id_dtype = np.min_scalar_type(sentinel_id)
    sc = documents.sparkSession.sparkContext
    processor_bc = sc.broadcast(processor)
    segmenter_bc = sc.broadcast(
        SentencePieceProcessor(model_proto=model + _WITHOUT_NORMALIZER)
    )

    def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return _split_into_chunks(
            [processor_bc.value.normalize(text or "") for text in texts.to_pylist()]
        )

    def encode_chunks(chunks: pa.Array, _: np.ndarray) -> pa.Array:
        id_lists = (
            segmenter_bc.value.encode(chunk) + [sentinel_id]
            for chunk in chunks.cast(pa.string()).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(id_lists), id_dtype)
        return to_binary(ids, np.append(0, np.flatnonzero(ids == sentinel_id) + 1))

    def build_assembler(encoded_chunks: np.ndarray) -> Assembler:
        ids = encoded_chunks.view(id_dtype)
        starts = np.append(0, np.flatnonzero(ids == sentinel_id) + 1)

        def assemble_ids(
            chunk_indices: np.ndarray, offsets: np.ndarray
        ) -> list[pa.Array]:
            sizes = starts[chunk_indices + 1] - starts[chunk_indices] - 1
            flat_ids = ids[concat_ranges(starts[chunk_indices], sizes)].astype(np.int32)
            id_lists = pa.ListArray.from_arrays(
                pa.array(sizes_to_offsets(sizes)[offsets], pa.int32()), flat_ids
            )
            return (
                [id_lists, _decode_ids(processor_bc.value, id_lists)]
                if with_text
                else [id_lists]
            )

        return assemble_ids

    corpus = EncodedCorpus.store(
        documents, split_texts, Scratch(documents.sparkSession, "chunks"), block_bytes
    )
    return corpus.join_back(
        encode_chunks,
        build_assembler,
        "ids array<int>, text string" if with_text else "ids array<int>",
    )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    id_lists = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else []
        for row in ids
    )
    return pa.array(
        (processor.decode(row) if row else "" for row in id_lists),
        pa.string(),
        size=len(ids),
    )


def _split_into_chunks(normalized: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of markers. Markers become spaces, which are shorter and tokenize identically."""
    data, text_offsets = from_binary(
        pa.array([text.replace(SPACE_MARKER, " ") for text in normalized], pa.string())
    )
    is_marker = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, text_offsets)
