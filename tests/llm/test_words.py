import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cifhouse.llm import blocks
from cifhouse.llm.arrays import from_binary, list_sums, sizes_to_offsets, to_binary
from cifhouse.llm.blocks import BlockedCorpus
from cifhouse.llm.words import hash_ngrams, split_words
from cifhouse.runtime.scratch import Scratch
from tests.llm.corpus import create_documents_df, words

TEXTS = st.lists(st.none() | st.text("aaaaab é\x00\t\n ", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_reference_regex(texts):
    tokenized = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    decoded_words = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends, strict=True)
    ]
    assert decoded_words == [word for text in texts for word in words(text)]
    assert np.diff(tokenized.offsets).tolist() == [len(words(text)) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, length):
    tokenized = split_words(pa.array(texts, pa.string()))
    hashes = hash_ngrams(tokenized.hashes(), length)[tokenized.run_starts(length)[0]]
    ngrams = [
        tuple(tokens[i : i + length])
        for tokens in map(words, texts)
        for i in range(len(tokens) - length + 1)
    ]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**31 - 1), max_size=4), max_size=5))
def test_lists_round_trip_through_binary(lists):
    packed = to_binary(
        np.array(sum(lists, []), np.int32), sizes_to_offsets(list(map(len, lists)))
    )
    values, offsets = from_binary(pa.chunked_array([packed[:2], packed[2:]]), np.int32)
    assert values.tolist() == sum(lists, [])
    assert list_sums(values, offsets).tolist() == list(map(sum, lists))


def test_slices_are_size_bounded_without_splitting_oversized_values():
    texts = pa.array(["a" * 30, None, "b" * 500, "", "c"])
    assert list(blocks.iter_slices(texts, 200)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_with_facts_joins_bounded_blocks_without_shuffling_text(spark):
    def count_rows(block: pa.Table, facts: pa.Table) -> pa.Table:
        return pa.table({"rows": [len(block)], "facts": [len(facts)]})

    with Scratch(spark, "test") as scratch:
        corpus = BlockedCorpus.store(
            create_documents_df(spark, ["x" * 36] * 200), scratch, block_bytes=1000
        )
        counts_df = corpus.with_facts(
            corpus.rows.selectExpr(blocks.BLOCK_FROM_ADDRESS_EXPR),
            count_rows,
            "rows long, facts long",
        )
        assert (
            counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert all(counts.rows == counts.facts <= 10 for counts in counts_df.collect())
        assert corpus.rows.select("address").distinct().count() == 200
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("scratch")
    ]
