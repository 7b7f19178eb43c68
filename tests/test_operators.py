"""Test the generic operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from cifhouse.operators import graph, joins, similarity
from cifhouse.operators.ordering import number_rows, with_previous_values
from cifhouse.runtime.scratch import Scratch


def generate_shuffled_names(count: int) -> list[str]:
    return [
        f"{number:x}é" for number in random.Random(count).sample(range(10**6), count)
    ]


def generate_random_edges(num_nodes: int, num_edges: int) -> list[tuple[str, str]]:
    rng = random.Random(num_edges)
    names = generate_shuffled_names(num_nodes)
    return [(rng.choice(names), rng.choice(names)) for _ in range(num_edges)]


def compute_shortest_distances(
    start: str, neighbours: dict[str, set[str]]
) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


GRAPHS = {
    "chain": list(pairwise(generate_shuffled_names(600))),
    "sparse": generate_random_edges(300, 330),
    "dense": generate_random_edges(40, 100),
    "hub": [(name, "hub") for name in generate_shuffled_names(200)]
    + [("hub", "end"), ("hub", "hub")],
    "diamonds": [
        edge
        for n in range(40)
        for branch in "ab"
        for edge in pairwise([f"{n}", f"{n}{branch}", f"{n + 1}"])
    ],
    "ladder": [(f"{n}", f"{n + step}") for n in range(118) for step in (1, 2)]
    + [
        edge
        for chain in range(100)
        for edge in pairwise(f"{chain}{suffix}" for suffix in "abc")
    ],
    "closed ring": [*pairwise("abcdefga"), ("x", "a"), ("x", "y")],
}


@pytest.fixture
def stored_passes(monkeypatch) -> list:
    scratch_dirs, store = [], Scratch.store_measured
    monkeypatch.setattr(
        Scratch,
        "store_measured",
        lambda *args: scratch_dirs.append(args[0]) or store(*args),
    )
    return scratch_dirs


@pytest.mark.parametrize("in_pieces", [False, True])
def test_connected_components_match_bfs(
    spark, settings, monkeypatch, stored_passes, in_pieces
):
    if in_pieces:
        settings({"spark.sql.execution.arrow.maxBytesPerBatch": "100"})
        monkeypatch.setattr(graph, "BATCHES_PER_CONTRACTION", 1)
    edges = [
        (f"{a} {name}", f"{b} {name}")
        for name, graph_edges in GRAPHS.items()
        for a, b in graph_edges
    ]
    neighbours, expected = defaultdict(set), {}
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    for min_node in sorted(neighbours):
        if min_node not in expected:
            members = compute_shortest_distances(min_node, neighbours)
            expected |= {node: (node, min_node, len(members)) for node in members}

    components_df = graph.connected_components(spark.createDataFrame(edges))
    assert sorted(
        components_df.select("node", "component", "component_size").collect()
    ) == sorted(expected.values())
    assert (2 if in_pieces else 0) < len(stored_passes) <= 12


@pytest.mark.parametrize("name", GRAPHS)
def test_reachable_sinks_match_bfs(spark, stored_passes, name):
    successors = defaultdict(set)
    for source, target in GRAPHS[name]:
        if source != target:
            successors[source].add(target)
    expected = []
    for source in successors:
        sinks = [
            (source, node, hops)
            for node, hops in compute_shortest_distances(source, successors).items()
            if node not in successors
        ]
        expected += sinks or [(source, None, None)]

    assert sorted(
        graph.find_reachable_sinks(spark.createDataFrame(GRAPHS[name])).collect()
    ) == sorted(expected)
    assert len(stored_passes) <= 12 and not any(
        scratch_dir.exists() for scratch_dir in stored_passes[:-2]
    )


def test_converged_sources_are_excluded_from_later_iterations(spark, monkeypatch):
    row_counts, store = [], Scratch.store_measured

    def store_and_record_count(*args):
        stored_df, counts = store(*args)
        row_counts.append(stored_df.filter("source RLIKE '[ab]$'").count())
        return stored_df, counts

    monkeypatch.setattr(Scratch, "store_measured", store_and_record_count)
    graph.find_reachable_sinks(spark.createDataFrame(GRAPHS["ladder"][180:]))
    assert row_counts[:3] == [200, 100, 0]


@pytest.mark.parametrize("crowded_bucket", [similarity.CROWDED_BUCKET, 3])
def test_similar_sets_match_brute_force_jaccard(spark, monkeypatch, crowded_bucket):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded_bucket)
    monkeypatch.setattr(similarity, "BLOCK_SIZE", 7)
    rng = random.Random(3)

    def generate_tokens(count: int) -> list[int]:
        return [rng.getrandbits(64) - 2**63 for _ in range(count)]

    shared_tokens = generate_tokens(30)
    base_tokens = generate_tokens(40)
    sets = [shared_tokens + generate_tokens(10) for _ in range(150)]
    sets += [
        rng.sample(base_tokens, rng.randint(28, 40))
        + generate_tokens(rng.randint(0, 4))
        for _ in range(100)
    ]
    sets += [base_tokens[:7], base_tokens[:10], generate_tokens(1)]
    all_pairs = [
        (a, b, len({*x} & {*y}) / len({*x, *y}))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    ]
    expected = {pair for pair in all_pairs if pair[2] >= 0.7}

    df = spark.createDataFrame(list(enumerate(sets)), "key int, tokens array<bigint>")
    actual = similarity.find_similar_sets(df, 0.7).collect()
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.995 * len(expected) > 1000


@pytest.mark.parametrize("key", ["id * 1000000007", "hex(id) || '\\''"])
@pytest.mark.parametrize("wanted", [0, 200, 50_000])
def test_prefilter_keeps_all_matches_with_few_false_positives(spark, key, wanted):
    df = spark.range(300_000).selectExpr("id", f"{key} AS key")
    filtered_df = joins.prefilter_by_key_hash(df, df.filter(f"id < {wanted}"), "key")
    matches, false_positives = filtered_df.selectExpr(
        f"count_if(id < {wanted})", f"count_if(id >= {wanted})"
    ).first()
    assert (
        filtered_df.columns == df.columns
        and matches == wanted
        and false_positives < 6_000
    )


def test_row_numbers_are_contiguous_across_partitions_ties_and_nulls(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = (
        [None] * 5
        + ["tie"] * 400
        + ["10", "9", "Z", "a", "é", chr(0x1F600), chr(0xFF21)]
        + generate_shuffled_names(500)
    )
    df = spark.createDataFrame([(value,) for value in values], "v string")
    numbered_df = number_rows(df, [F.desc("v")], "position", split_ties=True)
    expected = sorted(filter(None, values), reverse=True) + [None] * 5
    assert numbered_df.collect() == list(enumerate(expected, 1))
    assert (
        numbered_df.filter("v = 'tie'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )


def test_previous_values_match_lag_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id % 50 + 1) AS key", "id")
    expected_df = df.selectExpr(
        "key", "id", "lag(id) OVER (PARTITION BY key ORDER BY id)"
    ).dropna()
    assert sorted(with_previous_values(df, "key", ["id"], ["id"]).collect()) == sorted(
        expected_df.collect()
    )
