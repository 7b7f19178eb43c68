"""Pipeline that turns raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory, and processes the full output of
the previous stage. Every stage except the last preserves its input columns. See each operator's docstring for how
it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifhouse.llm import jaccard, sentence_pieces, substrings, toxicity
from cifhouse.llm.queries import (
    SENTENCEPIECE_MODEL,
    read_table,
    plan_standard_mix,
    get_tokenizer_path,
)
from cifhouse.llm.words import word_count
from cifhouse.runtime.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents that score 0.5 or higher."""
    return toxicity.drop_toxic_documents(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 13 or more words that appear in an earlier document, and drop documents this empties.

    If an `n_chars` column is present, it is recomputed for modified texts.
    """
    nested_df = docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS given")
    deduped_df = substrings.remove_duplicate_substrings(nested_df, min_words=13).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.expr("if(n_removed > 0, length(text), given.n_chars)"),
    }
    return deduped_df.select(
        *(
            updated_columns.get(name, F.col("given")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source matches its weight in the standard mix."""
    return plan_standard_mix(docs, word_count("text")).whole_documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, adding `ids` and `n_tokens` and replacing `text` with the decoded ids."""
    encoded_df = sentence_pieces.round_trip(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return docs
