from collections import Counter

import pytest

from cifhouse.llm.sharding import (
    Shard,
    assign_shards,
    count_shard_movements,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import to_multiset, make_edge_case_rows, uses_python_udf

ROWS = 40_000


@pytest.fixture
def documents(spark):
    return spark.range(ROWS).toDF("doc_id")


def test_row_counts_are_proportional_to_shard_weights(documents):
    layout = [
        Shard(0, "x", "a", 1),
        Shard(5, "x", "a", 3),
        Shard(2, "x", "b", 2),
        Shard(3, "y", "a", 4),
    ]
    drained_shard = Shard(4, "z", "a", 0)
    counts = dict(
        documents.groupBy(
            shard_for_key("doc_id", [*layout, drained_shard]).alias("shard")
        )
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {shard.number: ROWS * shard.weight / 10 for shard in layout}, rel=0.05
    )


def test_adding_shard_in_new_region_moves_rows_only_to_new_shard(documents):
    moves = count_shard_movements(
        documents, build_uniform_layout(8), build_uniform_layout(9)
    ).collect()
    assert {move.new_shard for move in moves} == {8}
    assert sum(move["count"] for move in moves) == pytest.approx(ROWS / 9, rel=0.05)


def test_reweighting_within_rack_moves_rows_only_within_that_rack(documents):
    old_layout = build_uniform_layout(8)
    new_layout = [
        old_layout[0]._replace(weight=1.5),
        old_layout[1]._replace(weight=0.5),
        *old_layout[2:],
    ]
    assert to_multiset(
        count_shard_movements(documents, old_layout, new_layout),
        "old_shard",
        "new_shard",
    ) == {(1, 0): 1}


def test_increasing_shard_weight_moves_rows_only_toward_its_subtree(documents):
    old_layout = build_uniform_layout(8)
    for move in count_shard_movements(
        documents, old_layout, [old_layout[0]._replace(weight=3), *old_layout[1:]]
    ).collect():
        assert move.new_shard.bit_length() < move.old_shard.bit_length()


def test_slots_are_contiguous_when_skewed_key_spans_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(
        spark.range(3000).selectExpr("if(id % 2 = 0, 7, id) AS doc_id"),
        build_uniform_layout(3),
    )
    rows = sharded_df.orderBy("shard", "slot").collect()
    for shard, count in Counter(row.shard for row in rows).items():
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(count))
        assert [row.doc_id for row in shard_rows] == sorted(
            row.doc_id for row in shard_rows
        )
    assert not uses_python_udf(sharded_df)


def test_handles_edge_case_rows(spark, odd_documents, tmp_path):
    sharded_df = assign_shards(odd_documents, build_uniform_layout(8))
    assert to_multiset(sharded_df, "doc_id", "text", "source", "key") == Counter(
        (*row, "extra") for row in make_edge_case_rows()
    )
    assert len(to_multiset(sharded_df, "shard", "slot")) == len(make_edge_case_rows())
    assert len(to_multiset(sharded_df, "doc_id", "shard")) == len(
        {row[0] for row in make_edge_case_rows()}
    )
    write_shards(odd_documents, build_uniform_layout(8), str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    ) == to_multiset(sharded_df, "doc_id", "shard")


def test_handles_empty_input(no_documents):
    assert assign_shards(no_documents, build_uniform_layout(8)).collect() == []


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "x", "a", -1)], [Shard(0, "x", "a"), Shard(0, "y", "a")]]
)
def test_rejects_invalid_layouts(layout):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", layout)
