import random
from dataclasses import replace

import numpy as np
import pytest

from cifhouse.llm import toxicity
from cifhouse.llm.toxicity import DEFAULT_SETTINGS, fit_ftrl
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    """Generate synthetic labeled texts where a bigram or skip-gram signals toxicity, but no unigram does."""
    rng, labeled_texts = random.Random(3), []
    for doc_id in range(1200):
        is_toxic = doc_id % 3 == 0
        phrases = (
            ["glorp snarf", f"zib w{doc_id} quux"]
            if is_toxic
            else ["snarf glorp", f"quux w{doc_id} zib"]
        )
        labeled_texts.append(
            (
                f"{generate_text(rng, 30)} {rng.choice(phrases)} {generate_text(rng, 30)}",
                int(is_toxic),
            )
        )
    return labeled_texts


@pytest.fixture(scope="module")
def model(spark, examples):
    train_labels_df = labels(
        spark, ((doc_id, label) for doc_id, (_, label) in enumerate(examples[:900]))
    )
    settings = replace(DEFAULT_SETTINGS, shard_bytes=150_000)
    return toxicity.train(
        create_documents_df(spark, (text for text, _ in examples)),
        train_labels_df,
        settings,
    )


def test_sparse_model_classifies_held_out_texts_using_bigrams_and_skip_grams(
    spark, examples, model
):
    scored_rows = (
        toxicity.score(
            create_documents_df(spark, (text for text, _ in examples)), model
        )
        .filter("doc_id >= 900")
        .collect()
    )
    assert all((row.score >= 0.5) == examples[row.doc_id][1] for row in scored_rows)
    assert 2 <= len(model.features) < 500


def test_detects_toxicity_at_end_of_long_text_ignoring_case_and_punctuation(
    spark, model
):
    texts = ["filler " * 200_000 + "GLORP, Snarf!", "filler " * 200_000, None, ""]
    assert to_multiset(
        toxicity.drop_toxic_documents(create_documents_df(spark, texts), model),
        "doc_id",
    ) == {(1,): 1, (2,): 1, (3,): 1}


def test_single_ftrl_step_matches_closed_form():
    settings = replace(DEFAULT_SETTINGS, alpha=0.5, beta=1, l1=1, l2=2, epochs=1)
    weights = fit_ftrl(
        [np.array([0, 1])], np.array([6.0, 1.0, 9.0]), np.array([1]), settings
    )
    assert weights.tolist() == [(3 - 1) / ((1 + 3) / 0.5 + 2), 0, 0]


def test_handles_edge_case_rows(spark, odd_documents):
    labels_df = labels(
        spark,
        [(1, 1), (1, 0), (2, 0), (3, 1), (None, 1), (5, 0), (6, None), (7, 1), (99, 1)],
    )
    model = toxicity.train(odd_documents, labels_df)
    scored_rows = toxicity.score(odd_documents, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )
    assert (
        toxicity.drop_toxic_documents(odd_documents, model).columns
        == odd_documents.columns
    )


@pytest.mark.parametrize("given", [[], [(0, 0)], [(1, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_labels(spark, given):
    documents_df = create_documents_df(spark, ["some words", None])
    assert (
        toxicity.drop_toxic_documents(
            documents_df, toxicity.train(documents_df, labels(spark, given))
        ).count()
        == 2
    )


def test_handles_empty_input(spark, no_documents):
    assert (
        toxicity.score(
            no_documents, toxicity.train(no_documents, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
