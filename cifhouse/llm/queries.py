"""Corpus operators with their standard settings, each runnable on a dataset as `query(spark, data_dir)`.

`data_dir` must contain `documents.parquet`, plus `labels.parquet` or `embeddings.parquet` for queries that need them.
The `TOKENIZER_DIR` environment variable points to the tokenizer files. Queries return digests and counts; use the
underlying operators to get the texts, ids and spans. Each `<NAME>_SQL` constant is a DuckDB reference implementation
of a query, or of the part of it that can be expressed in SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cifhouse.llm import (
    jaccard,
    language_model,
    mixing,
    sentence_pieces,
    sharding,
    substrings,
    top_k,
    toxicity,
)
from cifhouse.llm.token_counts import count_tokens
from cifhouse.llm.words import WORD_PATTERN, word_count, extract_words

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"
_LOWER_WORDS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}')"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes (CRC32) to `fold`. Rows with a null id are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def plan_standard_mix(documents: DataFrame, size: Column) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 5, 2 and 1 and at most two epochs."""
    weights = mixing.assign_cyclic_weights(documents, (5, 2, 1))
    return mixing.plan_mix(documents, size, weights, total_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    usage = plan_standard_mix(doc_sizes, F.col("size")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


SOURCE_TARGETS_SQL = f"""
    WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels(step, level) AS (
        SELECT 0, 0::DOUBLE
        UNION ALL
        SELECT step + 1,
               (SELECT (1.5 * sum(source_size) - sum(if(level * weight > 2 * source_size, 2 * source_size, 0)))
                       / sum(if(level * weight > 2 * source_size, 0, weight)) FROM sources)
        FROM levels WHERE step < (SELECT count(*) FROM sources))
    SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""


def sentencepiece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.round_trip(
        documents, get_tokenizer_path(SENTENCEPIECE_MODEL)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words found in earlier documents, and return word counts and a digest of the remainder."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=13
    )
    text_digest = F.sha2(F.concat_ws(" ", extract_words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = f"""
    WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
               unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS passage
        FROM split),
    repeated AS (SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
    removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeated),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return language_model.score_documents(documents, held_out=in_fold(2, 7))


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, in total and per line."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        documents, get_tokenizer_path(BYTE_PAIR_RANKS), rule="majority"
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity classifier trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.train(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 8 shards in 2 regions, and report its shard after adding a 9th in a 3rd region."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'key' AS law",
    )
    sharded = sharding.assign_shards(documents, sharding.build_uniform_layout(8))
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.build_uniform_layout(9)),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 64).alias("vector")
    )
    return top_k.search(
        top_k.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND q.vec_id != v.vec_id)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, linking pairs with 4-word shingle Jaccard >= 0.85."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


JACCARD_COMPONENTS_SQL = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle) WHERE a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
           min(other) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
    FROM reached GROUP BY doc_id"""
