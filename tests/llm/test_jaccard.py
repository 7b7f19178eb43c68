import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cifhouse.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from cifhouse.llm.shingles import choose_prefix_level
from tests.llm.corpus import (
    to_multiset,
    tokenize_lowercase,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)


def brute_force_jaccard(rows: list[tuple], width: int, threshold: float) -> Counter:
    tokenized = [tokenize_lowercase(text) for _, text, _ in rows]
    shingles = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    components = [{row} for row in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    min_ids = [
        min(
            (rows[row][0] for row in component if rows[row][0] is not None),
            default=None,
        )
        for component in components
    ]
    return Counter(
        (rows[row][0], len(shingles[row]), min_ids[row], degrees[row])
        for row in range(len(rows))
    )


def generate_near_duplicates(rng: random.Random, vocab_size: int) -> list[tuple]:
    """Generate documents by making small edits to earlier ones, so that many pairs fall near any similarity threshold."""
    texts = [
        generate_text(rng, length, vocab_size).split()
        for length in (2, 5, 12, 30, 60, 60, 150)
    ]
    while len(texts) < 300:
        variant = list(rng.choice(texts))
        position = rng.randrange(60)
        variant[position : position + rng.randrange(3)] = (
            generate_text(rng, rng.randrange(3), vocab_size).upper().split()
        )
        texts.append(variant)
    return [
        (doc_id, " ".join(text), "a")
        for doc_id, text in zip(rng.sample(range(999), 300), texts, strict=True)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary", "cell_sets"),
    [(4, 0.85, 5000, 1), (5, 0.8, 3, 8), (2, 0.5, 12, 1024)],
)
def test_clusters_match_brute_force_for_any_cell_size(
    spark, width, threshold, vocabulary, cell_sets
):
    rows = generate_near_duplicates(random.Random(width), vocabulary)
    clusters_df = cluster_near_duplicates(
        table(spark, rows), width, threshold, block_bytes=30_000, cell_sets=cell_sets
    )
    assert to_multiset(clusters_df) == brute_force_jaccard(rows, width, threshold)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in zip("aabb", (100, 85, 100, 84))
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), shingle_words=1, threshold=0.85
    )
    assert to_multiset(clusters_df, "doc_id", "component_id") == Counter(
        [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_prefix_extends_only_over_short_posting_lists():
    assert choose_prefix_level(np.array([2] * 21 + [10_000] * 79), overlap=80) == 1
    assert choose_prefix_level(np.array([2] * 30 + [10_000] * 70), overlap=80) == 10


def test_handles_edge_case_rows(odd_documents):
    assert to_multiset(cluster_near_duplicates(odd_documents)) == brute_force_jaccard(
        make_edge_case_rows(), 5, 0.8
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert to_multiset(deduplicated_df, "doc_id", "address") == Counter(
        (doc_id, "extra") for doc_id in (1, 1, 2, 3, 4, None, 5, -8)
    )


def test_handles_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
