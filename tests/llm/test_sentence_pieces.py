import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cifhouse.llm import sentence_pieces
from cifhouse.llm.lexicon import EncodedCorpus
from cifhouse.llm.queries import SENTENCEPIECE_MODEL, get_tokenizer_path
from cifhouse.runtime.scratch import Scratch
from tests.llm.corpus import to_multiset, create_documents_df, make_edge_case_rows


@pytest.fixture(scope="module")
def model() -> str:
    return get_tokenizer_path(SENTENCEPIECE_MODEL)


def expected(model_path: str, rows) -> Counter:
    tokenizer = SentencePieceProcessor(model_file=model_path)
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text, *_ in rows]
    return Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids) if ids else "")
        for doc_id, ids in encoded
    )


def test_ids_match_reference_tokenizer_for_mixed_whitespace_and_markers(spark, model):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        "é",
        "漢",
        "🙂",
        ");",
        " ",
        "12",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    encoded_df = sentence_pieces.encode(
        create_documents_df(spark, texts), model, block_bytes=30_000
    )
    assert to_multiset(
        sentence_pieces.decode(encoded_df, model), "doc_id", "ids", "text"
    ) == expected(model, enumerate(texts))


def test_handles_edge_case_rows(odd_documents, model):
    decoded_df = sentence_pieces.round_trip(odd_documents, model)
    assert to_multiset(decoded_df, "doc_id", "ids", "text") == expected(
        model, make_edge_case_rows()
    )
    assert sorted(decoded_df.columns) == sorted(odd_documents.columns)


def test_handles_input_without_text(spark, no_documents, model):
    assert sentence_pieces.encode(no_documents, model).collect() == []
    assert to_multiset(
        sentence_pieces.encode(create_documents_df(spark, [None, ""]), model), "ids"
    ) == {((),): 2}


def test_null_or_empty_ids_decode_to_empty_string(spark, model):
    encoded_df = spark.createDataFrame([(None,), ([],), ([None],)], "ids array<int>")
    assert to_multiset(sentence_pieces.decode(encoded_df, model), "text") == {("",): 3}


def test_rejects_model_with_pieces_crossing_word_boundaries(
    no_documents, model, tmp_path
):
    # Append a synthetic piece as a field of the model's serialized protobuf.
    piece = "a▁b".encode()
    invalid_model_path = tmp_path / "spanning.model"
    invalid_model_path.write_bytes(
        Path(model).read_bytes() + bytes([10, len(piece) + 2, 10, len(piece)]) + piece
    )
    with pytest.raises(ValueError, match="a▁b"):
        sentence_pieces.encode(no_documents, str(invalid_model_path))


def test_distinct_terms_are_deduplicated_across_blocks(spark):
    def tokenize_as_single_term(texts):
        return texts.cast(pa.binary()), np.arange(len(texts) + 1)

    documents_df = create_documents_df(spark, ["hot", "hot", "cold"] * 50).selectExpr(
        "*", "doc_id < 3 AS skipped"
    )
    with Scratch(spark, "test") as scratch:
        corpus = EncodedCorpus.store(
            documents_df,
            tokenize_as_single_term,
            scratch,
            block_bytes=2000,
            uncounted="skipped",
        )
        term_counts_df = corpus.distinct_terms(
            lambda terms, counts: pa.table(
                {"term": terms.cast(pa.string()), "n": counts}
            ),
            "term string, n long",
        )
        assert to_multiset(term_counts_df) == {("hot", 98): 1, ("cold", 49): 1}
