import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cifhouse.llm.mixing import assign_cyclic_weights, find_golden_step, plan_mix
from cifhouse.llm.queries import plan_standard_mix
from cifhouse.llm.words import word_count
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    uses_python_udf,
    table,
    words,
)

WEIGHTS = {
    "hot": 1.0,
    "small": 5.0,
    "medium": 3.0,
    None: 2.0,
    "unwanted": 0.0,
    "absent": 4.0,
}
BLOCK_WORDS = 50


def reference_water_filling(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        level = (budget - sum(capped.values())) / sum(uncapped.values())
        allocations = {source: level * weight for source, weight in uncapped.items()}
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    sources = (
        ["hot"] * 700
        + ["small"] * 20
        + ["medium"] * 200
        + [None] * 500
        + ["unwanted"] * 30
    )
    rows = [
        (doc_id, source, rng.choice((0, 3, 40, 170)))
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, length long")


def build_mix_plan(documents):
    weights_df = documents.sparkSession.createDataFrame(
        list(WEIGHTS.items()), "source string, weight double"
    )
    return plan_mix(
        documents,
        F.col("length"),
        weights_df,
        total_share=1.1,
        max_epochs=2,
        block_words=BLOCK_WORDS,
    )


@pytest.fixture(scope="module")
def mix(documents):
    return build_mix_plan(documents)


def test_sampled_word_counts_match_capped_source_targets(mix):
    usage_rows = mix.usage().collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in usage_rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_water_filling(sizes, WEIGHTS, 1.1 * sizes.total(), 2)
    assert {row.source: row.target for row in usage_rows} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    for row in usage_rows:
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
    assert not uses_python_udf(mix.usage())


def test_schedule_has_fixed_size_blocks_and_interleaves_sources_proportionally(mix):
    pieces_df = mix.pieces.join(mix.documents, "row_id")
    slots = (
        pieces_df.groupBy("slot", "source")
        .agg(F.sum("words").alias("words"))
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in slots] == list(range(len(slots)))
    totals = Counter(row.source for row in slots)
    running_counts = Counter()
    for row in slots:
        running_counts[row.source] += 1
        assert row.words == BLOCK_WORDS or (
            running_counts[row.source] == totals[row.source] and row.words < BLOCK_WORDS
        )
        assert all(
            abs(running_counts[source] - (row.slot + 1) * totals[source] / len(slots))
            < 4
            for source in totals
        )


def test_mix_is_independent_of_partitioning(documents, mix, settings):
    expected = to_multiset(mix.usage(), "doc_id", "taken")
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        to_multiset(build_mix_plan(documents.repartition(5)).usage(), "doc_id", "taken")
        == expected
    )


def test_whole_document_copies_match_rounded_usage(mix):
    expected_copies = {
        (row.doc_id,): int(row.taken / row.size + 0.5)
        for row in mix.usage().filter("size > 0").collect()
    }
    assert to_multiset(mix.whole_documents(), "doc_id") == Counter(expected_copies)


@pytest.mark.parametrize("slots", [0, 1, 2, 6, 30_030, 2**40, 10**12])
def test_golden_step_is_coprime_with_slot_count(slots):
    assert math.gcd(find_golden_step(slots), slots) == 1


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    documents_df = table(
        spark, [(1, "", source) for source in ("b", None, "B", "é", "a", "a")]
    )
    assert dict(assign_cyclic_weights(documents_df, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_handles_edge_case_rows(odd_documents):
    mix = plan_standard_mix(odd_documents, word_count("text"))
    usage_rows = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage_rows) == Counter(
        (i, len(words(t))) for i, t, _ in make_edge_case_rows()
    )
    assert sum(row.taken for row in usage_rows) == pytest.approx(
        1.5 * sum(row.size for row in usage_rows), abs=3
    )
    assert all(
        row.taken <= 2 * row.size and row.row_id == "extra" for row in usage_rows
    )
    assert mix.whole_documents().columns == odd_documents.columns


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_handles_input_without_words(spark, rows):
    usage_df = plan_standard_mix(table(spark, rows), word_count("text")).usage()
    assert to_multiset(usage_df, "size", "target", "taken") == Counter(
        [(0, 0, 0)] * len(rows)
    )
