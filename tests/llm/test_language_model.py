import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cifhouse.llm.language_model import score_documents
from cifhouse.llm.log_bilinear import ModelSettings, Network
from tests.llm.corpus import (
    tokenize_lowercase,
    create_documents_df,
    make_edge_case_rows,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    context_words=12, predicted_words=8, endings=1, epochs=2
)


def make_random_network() -> Network:
    network = Network.untrained(
        ModelSettings(dimensions=4), np.arange(9) % 5, np.arange(1, 6) / 15
    )
    network.weights[:] = np.random.default_rng(0).normal(0, 0.5, network.weights.shape)
    return network


@pytest.mark.parametrize("scale", [1, 30])
def test_class_probabilities_sum_to_one(scale):
    sequences = np.array([[7, 2, last] for last in range(5)])
    network = make_random_network()
    network.weights[:] *= scale
    log_probabilities = network.log_probabilities(
        sequences.ravel(), np.arange(0, 16, 3)
    )
    assert np.exp(log_probabilities[2::3]).sum() == pytest.approx(1, abs=1e-6)
    assert len(set(log_probabilities[::3].round(6))) == 1


def test_gradient_matches_finite_difference_of_nce_log_likelihood():
    network = make_random_network()
    rng = np.random.default_rng(1)
    contexts = rng.integers(9, size=(8, 3))
    classes = rng.integers(5, size=8)
    noise = rng.integers(5, size=(2, 3))

    def log_likelihood(weights: np.ndarray) -> float:
        total = 0.0
        for i, context in enumerate(contexts):
            predicted = np.append(1, (weights[context].ravel() @ weights[9:21])[1:])
            odds = np.exp(weights[21:] @ predicted) / 3
            total += (
                np.log(odds / (1 + odds))[classes[i]]
                - np.log(1 + odds)[noise[i // 4]].sum()
            )
        return total

    weights = network.weights.astype(float)
    step = 1e-6 * rng.normal(size=network.weights.shape)
    central_difference = (
        log_likelihood(weights + step) - log_likelihood(weights - step)
    ) / 2
    assert (network.gradient(contexts, classes, noise) * step).sum() == pytest.approx(
        central_difference, rel=1e-3
    )


def test_learns_word_order_and_probabilities_sum_to_at_most_one(spark):
    rng = random.Random(2)
    cycle = [f"w{i}" for i in range(16)]
    train_texts = [
        " ".join((cycle * 4)[rng.randrange(16) :][:40]) for _ in range(1500)
    ] + cycle * 200
    eval_texts = [
        " ".join(cycle * 2),
        " ".join(reversed(cycle * 2)),
        "",
        *cycle,
        "unknown",
    ]
    scored_df = score_documents(
        create_documents_df(spark, eval_texts + train_texts),
        F.col("doc_id") < len(eval_texts),
        SMALL_MODEL_SETTINGS,
        100_000,
    )
    ordered_row, reversed_row, *short_rows = (
        scored_df.filter("held_out").orderBy("doc_id").collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert ordered_row.score > ordered_row.base_score + 10 > reversed_row.score + 10
    assert 0.3 < sum(10**row.score for row in short_rows) <= 1


def test_token_counts_are_exact_for_edge_case_rows(odd_documents):
    rows = [
        (doc_id, doc_id is not None and doc_id >= 6, [*tokenize_lowercase(text), None])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    expected = Counter()
    for doc_id, held_out, tokens in rows:
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        expected[
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            round(base_score, 3),
        ] += 1

    scored_rows = score_documents(odd_documents, F.col("doc_id") >= 6).collect()
    assert (
        Counter(
            (r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 3))
            for r in scored_rows
        )
        == expected
    )
    assert all(
        row.train_tokens == counts.total() and -math.inf < row.score < 0
        for row in scored_rows
    )
    assert {row.symbols for row in scored_rows} == {"extra"}


def test_handles_empty_training_set(spark, no_documents):
    assert score_documents(no_documents, F.lit(False)).collect() == []
    row = score_documents(
        create_documents_df(spark, ["a b"]), F.lit(True), SMALL_MODEL_SETTINGS
    ).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert row.score == pytest.approx(3 * math.log10(0.5))
