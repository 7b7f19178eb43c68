"""Tests for the error bounds of approximate queries and models, against brute force or held-out rows."""

import hashlib
import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cifhouse.analytics import models
from cifhouse.sources.dataset import SCHEMAS
from tests.support import plain

DATASETS = ["large", "odd", "empty"]


def sequences(data_dir: str) -> dict[tuple[str, str], tuple[str, ...]]:
    polymers = defaultdict(dict)
    for row in sorted(
        plain.table(data_dir, "bronze_entity_poly_seq"), key=lambda row: row["seq_id"]
    ):
        if None not in (row["entity_id"], row["num"], row["mon_id"]):
            polymers[row["experiment_id"], row["entity_id"]].setdefault(
                row["num"], row["mon_id"].upper()
            )
    return {
        key: tuple(monomers[num] for num in sorted(monomers))
        for key, monomers in polymers.items()
    }


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", ["stage_percentiles"])
def test_approx_percentiles_are_within_rank_tolerance(result):
    timings_by_stage = defaultdict(dict)
    for row in plain.table(result.data_dir, "stage_timings"):
        if row["elapsed_s"] is not None and math.isfinite(row["elapsed_s"]):
            timings_by_stage[row["stage"]][row["timing_id"]] = row["elapsed_s"]
    assert {row.stage: row.measurements for row in result.rows} == {
        s: len(v) for s, v in timings_by_stage.items()
    }
    for stage, count, *estimates in result.rows:
        values = sorted(timings_by_stage[stage].values())
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("dataset", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", ["tag_cardinality"])
def test_approx_distinct_counts_are_within_five_percent(result):
    values_by_tag = defaultdict(list)
    for row in plain.table(result.data_dir, "fetched_files"):
        if row["cif_text"] is not None and isinstance(
            parsed := plain.read(row["cif_text"]), dict
        ):
            for tag, tag_values in parsed.items():
                values_by_tag[tag] += [
                    value for value in tag_values if value not in ("?", ".")
                ]
    assert {row.tag: row.value_count for row in result.rows} == {
        t: len(v) for t, v in values_by_tag.items() if v
    }
    for tag, _, estimate in result.rows:
        exact = len(set(values_by_tag[tag]))
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("dataset", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", ["similar_polymers"])
def test_similar_pairs_have_exact_scores_and_high_recall(result):
    key_by_sequence = {}
    for key, sequence in sorted(sequences(result.data_dir).items()):
        if len(sequence) >= 20:
            key_by_sequence.setdefault(sequence, key)
    kmers = {
        key: {chain[i : i + 5] for i in range(len(chain) - 4)}
        for chain, key in key_by_sequence.items()
    }
    jaccard = {
        a + b: len(kmers[a] & kmers[b]) / len(kmers[a] | kmers[b])
        for a, b in combinations(sorted(kmers), 2)
    }
    expected = {
        (*pair, similarity) for pair, similarity in jaccard.items() if similarity >= 0.7
    }
    actual = set(map(tuple, result.rows))
    assert len(actual) == len(result.rows) and actual <= expected
    assert len(expected - actual) <= 0.01 * len(expected)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", ["method_classifier"])
def test_method_classifier_beats_majority_class_baseline(result):
    methods = defaultdict(set)
    for row in plain.table(result.data_dir, "bronze_exptl"):
        if row["method"] is not None:
            methods[row["experiment_id"]].add(row["method"].upper())
    expected = {}
    for entry in {
        row["experiment_id"] for row in plain.table(result.data_dir, "bronze_entity")
    }:
        split = (
            "test" if hashlib.md5(entry.encode()).hexdigest()[0] in "012" else "train"
        )
        expected[entry] = (
            (*methods[entry], split)
            if len(methods[entry]) == 1
            else (None, "unlabelled")
        )
    assert len(result.rows) == len(expected)
    assert {
        row.experiment_id: (row.known_method, row.data_split) for row in result.rows
    } == expected

    train_label_counts = Counter(
        row.known_method for row in result.rows if row.data_split == "train"
    )
    assert all(
        row.predicted_method in (train_label_counts or [None]) for row in result.rows
    )
    if train_label_counts.total() >= 1000:
        test_rows = [row for row in result.rows if row.data_split == "test"]
        accuracy = statistics.mean(
            row.predicted_method == row.known_method for row in test_rows
        )
        baseline = statistics.mean(
            row.known_method == train_label_counts.most_common(1)[0][0]
            for row in test_rows
        )
        assert accuracy >= baseline + 0.1


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", ["polymer_weight_imputation"])
def test_imputed_weights_are_within_tolerance_on_held_out_rows(result):
    polymers = sequences(result.data_dir)
    expected = {}
    for row in plain.table(result.data_dir, "bronze_entity"):
        if (row["experiment_id"], row["id"]) in polymers:
            labelled = row["formula_weight"], "train" if row["seq_id"] % 5 else "test"
            expected[row["seq_id"]] = (
                labelled if 0 < (labelled[0] or 0) < math.inf else (None, "unlabelled")
            )
    assert len(result.rows) == len(expected)
    assert {
        row.seq_id: (row.stated_weight, row.data_split) for row in result.rows
    } == expected
    assert all(math.isfinite(row.predicted_weight) for row in result.rows)
    if len(expected) >= 2000:
        relative_errors = [
            abs(r.predicted_weight / r.stated_weight - 1)
            for r in result.rows
            if r.data_split == "test"
        ]
        assert statistics.median(relative_errors) <= 0.005


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", ["composition_clusters"])
def test_clusters_are_compact_with_exact_centroid_distances(result):
    polymers = sequences(result.data_dir)
    fractions = {
        key: {m: n / len(chain) for m, n in Counter(chain).items()}
        for key, chain in polymers.items()
    }
    rows = {(row.experiment_id, row.entity_id): row for row in result.rows}
    assert {key: row.sequence_length for key, row in rows.items()} == {
        k: len(c) for k, c in polymers.items()
    }

    def squared_distances(keys):
        centroid = Counter()
        for key in keys:
            centroid.update(
                {
                    monomer: fraction / len(keys)
                    for monomer, fraction in fractions[key].items()
                }
            )
        return [
            sum(
                (fractions[key].get(monomer, 0) - centroid[monomer]) ** 2
                for monomer in centroid
            )
            for key in keys
        ]

    assignments = {
        (frozenset(fractions[key].items()), row.cluster_id) for key, row in rows.items()
    }
    assert len(assignments) == len({composition for composition, _ in assignments})
    assert {cluster for _, cluster in assignments} == set(
        range(min(5, len(assignments)))
    )
    for cluster in range(5):
        members = [key for key, row in rows.items() if row.cluster_id == cluster]
        assert [rows[key].squared_distance for key in members] == pytest.approx(
            squared_distances(members), abs=1e-9
        )
    if len(rows) >= 1000:
        assert sum(row.squared_distance for row in result.rows) <= 0.55 * sum(
            squared_distances(list(rows))
        )


@pytest.mark.parametrize(
    "chains",
    [["A", "AA"], ["AB", "BA", "A", "AAB"], ["A", "AA", "B", "C", "D", "E", "F"]],
)
def test_small_inputs_produce_no_empty_clusters(spark, chains):
    rows = [
        (0, chain, "1", monomer, num, "n")
        for chain in chains
        for num, monomer in enumerate(chain)
    ]
    clustered_df = models.cluster_compositions(
        spark.createDataFrame(rows, SCHEMAS["bronze_entity_poly_seq"])
    )
    compositions = {
        frozenset((m, chain.count(m) / len(chain)) for m in chain) for chain in chains
    }
    assert {row.cluster_id for row in clustered_df.collect()} == set(
        range(min(5, len(compositions)))
    )


def test_classifier_learns_rare_methods_among_many_classes(spark):
    entries = [
        (f"E{method}-{i}", method)
        for method in range(81)
        for i in range(30 if method < 64 else 12)
    ]
    entity_types = [
        ("polymer", None),
        ("non-polymer", None),
        ("water", None),
        ("other", "1.1.1.1"),
    ]
    entity = [
        (0, entry, "1", None, None, None, ec_number, entity_type, 1, None)
        for entry, method in entries
        for digit_index, (entity_type, ec_number) in enumerate(entity_types)
        for _ in range(method // 3**digit_index % 3 + 1)
    ]
    exptl = [(0, entry, entry, f"M{method}") for entry, method in entries]
    predictions_df = models.predict_methods(
        spark.createDataFrame(entity, SCHEMAS["bronze_entity"]),
        spark.createDataFrame(exptl, SCHEMAS["bronze_exptl"]),
    )
    assert predictions_df.filter("predicted_method != known_method").isEmpty()


def test_imputation_learns_separate_weights_for_rare_monomers(spark):
    polymers = list(
        enumerate(
            monomer for monomer in range(140) for _ in range(10 if monomer < 128 else 5)
        )
    )
    poly_seq = [
        (0, f"E{index}", "1", f"M{monomer}", num, "n")
        for index, monomer in polymers
        for num in range(3)
    ]
    entity = [
        (
            index,
            f"E{index}",
            "1",
            None,
            3.0 * (100 + 5 * monomer) + index % 3,
            None,
            None,
            "polymer",
            1,
            None,
        )
        for index, monomer in polymers
    ]
    imputed_df = models.impute_weights(
        spark.createDataFrame(poly_seq, SCHEMAS["bronze_entity_poly_seq"]),
        spark.createDataFrame(entity, SCHEMAS["bronze_entity"]),
    )
    assert imputed_df.filter(
        "abs(predicted_weight / stated_weight - 1) > 0.01"
    ).isEmpty()


def test_clustering_separates_polymers_with_different_rare_monomers(spark):
    chains = [[f"M{monomer}" for monomer in range(130)]] * 3 + [
        ["RARE1"],
        ["RARE2"],
        ["RARE3"],
        ["RARE4"],
    ] * 2
    rows = [
        (0, f"E{n}", "1", name, num, "n")
        for n, chain in enumerate(chains)
        for num, name in enumerate(chain)
    ]
    clustered_df = models.cluster_compositions(
        spark.createDataFrame(rows, SCHEMAS["bronze_entity_poly_seq"])
    )
    assert clustered_df.filter("squared_distance > 1e-9").isEmpty()
