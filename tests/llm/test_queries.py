import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from cifhouse.llm import queries
from tests.llm.corpus import to_multiset


@pytest.fixture(scope="module")
def data_dir(datasets) -> str:
    return datasets["medium"]


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    "name", ["substring_dedup", "nearest_vectors", "jaccard_components"]
)
def test_query_matches_reference_sql(spark, data_dir, sql, name):
    assert to_multiset(getattr(queries, name)(spark, data_dir)) == Counter(
        sql(getattr(queries, f"{name.upper()}_SQL"))
    )


def test_source_targets_match_reference_sql(spark, data_dir, sql):
    actual = (
        queries.source_mix(spark, data_dir)
        .select("doc_id", "size", "source_size", "target")
        .collect()
    )
    expected = {row[:3]: row[3] for row in sql(queries.SOURCE_TARGETS_SQL)}
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


def test_sentencepiece_digests_match_reference_tokenizer(spark, data_dir, sql):
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    expected = Counter()
    for doc_id, text in sql("SELECT doc_id, text FROM documents"):
        ids = tokenizer.encode(text)
        digests = (
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (",".join(map(str, ids)), tokenizer.decode(ids))
        )
        expected[doc_id, len(ids), *digests] += 1
    assert to_multiset(queries.sentencepiece_digests(spark, data_dir)) == expected


def test_language_model_beats_unigram_baseline_on_held_out_set(spark, data_dir):
    held_out_rows = (
        queries.language_model_scores(spark, data_dir).filter("held_out").collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in held_out_rows)
    assert (
        sum(row.score > row.base_score for row in held_out_rows)
        > 0.85 * len(held_out_rows)
        > 0
    )


def test_detects_toxic_documents_in_held_out_set(spark, datasets):
    labels_df = queries.read_table(spark, datasets["large"], "labels")
    scored_df = (
        queries.toxicity_scores(spark, datasets["large"])
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]
    )


def test_adding_ninth_shard_moves_rows_only_to_new_shard(spark, data_dir, sql):
    assignments = queries.shard_placement(spark, data_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in sql("SELECT doc_id, text FROM documents")
    }
    assert {row[:3] for row in assignments} == {
        (i, len(text) + 1, zlib.crc32(text)) for i, text in texts.items()
    }
    assert {row.shard for row in assignments} == set(range(8))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        8
    }


def test_line_token_counts_sum_to_document_total(spark, data_dir):
    rows = queries.paragraph_token_counts(spark, data_dir).collect()
    assert rows and all(
        sum(line.n_tokens for line in row.sections) == row.n_tokens > 0 for row in rows
    )
