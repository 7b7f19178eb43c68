import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cifhouse.llm.queries import SENTENCEPIECE_MODEL, get_tokenizer_path
from tests.llm.corpus import create_documents_df, generate_text, words


def write_labels(spark, data_dir, rows) -> str:
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    rng = random.Random(6)
    clean_texts = [generate_text(rng, 200) for _ in range(100)]
    # "glorp" is a synthetic toxic term used only for testing.
    toxic_texts = [
        f"{generate_text(rng, 100)} glorp {generate_text(rng, 100)}" for _ in range(40)
    ]
    unique_text = generate_text(rng, 150)
    duplicate_texts = [
        clean_texts[0],
        f"{clean_texts[1]} appended",
        f"{' '.join(words(clean_texts[2])[50:110])} {unique_text}",
    ]
    documents_df = create_documents_df(
        spark, clean_texts + toxic_texts + duplicate_texts
    ).withColumn("n_chars", F.length("text").cast("long"))
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = write_labels(
        spark, tmp_path, [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 130)]
    )

    result = corpus_pipeline.run(spark, data_dir).collect()

    assert {row.doc_id: row.text for row in result} == dict(enumerate(clean_texts)) | {
        142: unique_text
    }
    assert sum(len(words(row.text)) for row in result) == pytest.approx(
        1.5 * (100 * 200 + 150), abs=100
    )
    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    assert all(
        row.ids == tokenizer.encode(row.text) and row.n_chars == len(row.text)
        for row in result
    )


@pytest.mark.parametrize("corpus", ["odd_documents", "no_documents"])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, request, tmp_path, corpus
):
    input_df = stage_df = request.getfixturevalue(corpus)
    data_dir = write_labels(spark, tmp_path, [(1, 0), (None, 1)])
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == input_df.dtypes
        stage(spark, stage_df, data_dir).write.parquet(str(tmp_path / name))
        stage_df = spark.read.parquet(str(tmp_path / name))
    assert stage_df.isEmpty() == input_df.isEmpty()
