import random
from collections import Counter

import pytest

from cifhouse.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    words,
)


def brute_force_substring_dedup(rows: list[tuple], length: int) -> Counter:
    def enumerate_ngrams(text):
        tokens = words(text)
        return enumerate(
            tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)
        )

    first_doc_ids = {}
    for doc_id, text, _ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    result = Counter()
    for doc_id, text, _ in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate_ngrams(text)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(length)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words(text)) if i not in removed_positions
        )
        result[doc_id, len(words(text)), len(removed_positions), remaining_words] += 1
    return result


def summary(rows) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words(row.text))) for row in rows
    )


@pytest.mark.parametrize(("length", "vocabulary"), [(13, 2), (6, 5), (1, 3000)])
def test_dedup_matches_brute_force_for_partial_overlaps(spark, length, vocabulary):
    rng = random.Random(length)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(60), vocabulary), "a")
        for doc_id in rng.sample(range(1000), 200)
    ]
    deduplicated_rows = remove_duplicate_substrings(
        table(spark, rows), length, block_bytes=8000
    ).collect()
    assert summary(deduplicated_rows) == brute_force_substring_dedup(rows, length)
    assert any(0 < row.n_removed < row.n_words for row in deduplicated_rows)


def test_removes_maximal_duplicate_spans_and_preserves_remaining_text(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    short_prefix = " ".join(passage.split()[:12])
    texts = [
        f"first {passage}",
        f" a\tb\n\n{passage}\nc  d ",
        f"{short_prefix} other",
        f"x {passage} y {passage} ",
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(
            create_documents_df(spark, texts)
        ).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in range(4)] == [
        texts[0],
        " a\tb\n\nc  d ",
        texts[2],
        "x y ",
    ]
    assert [tuple(span) for span in rows_by_id[3].repeats] == [(1, 61, 0), (62, 122, 0)]


def test_handles_edge_case_rows(odd_documents):
    deduplicated_df = remove_duplicate_substrings(odd_documents)
    rows = deduplicated_df.collect()
    assert summary(rows) == brute_force_substring_dedup(make_edge_case_rows(), 13)
    assert sum(row.text is None for row in rows) == 2
    assert {(row.address, row["a.b"]) for row in rows} == {("extra", "extra")}
    assert sorted(deduplicated_df.columns) == sorted(
        [*odd_documents.columns, "n_removed", "repeats"]
    )


def test_handles_input_without_ngrams(spark, no_documents):
    assert remove_duplicate_substrings(no_documents).collect() == []
    assert to_multiset(
        remove_duplicate_substrings(table(spark, [(None, "a b", "a")])),
        "text",
        "n_removed",
    ) == {("a b", 0): 1}
