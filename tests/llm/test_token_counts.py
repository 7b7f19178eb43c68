import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cifhouse.llm.queries import BYTE_PAIR_RANKS, get_tokenizer_path
from cifhouse.llm.token_counts import count_tokens, concat_fields
from tests.llm.corpus import to_multiset, create_documents_df, make_edge_case_rows


@pytest.fixture(scope="module")
def ranks() -> str:
    return get_tokenizer_path(BYTE_PAIR_RANKS)


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes token character offsets using an independent library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def brute_force_token_counts(
    token_offsets: list[tuple], spans: list[tuple], rule: str
) -> tuple:
    span_by_position = {}
    for span_idx, (_, start, end) in sorted(
        enumerate(spans), key=lambda span: max(span[1][1], 0)
    ):
        for position in range(start, end):
            span_by_position.setdefault(position, span_idx)
    counts, n_crossing = Counter(), 0
    for start, end in token_offsets:
        overlaps = Counter(
            span_by_position[position]
            for position in range(start, end)
            if position in span_by_position
        )
        n_crossing += len(overlaps) > 1
        ranked_spans = {
            "first": list(overlaps),
            "last": list(overlaps)[::-1],
            "majority": [span_idx for span_idx, _ in overlaps.most_common()],
        }
        counts[ranked_spans[rule][0] if overlaps else None] += 1
    return (
        len(token_offsets),
        n_crossing,
        counts[None],
        [counts[span_idx] for span_idx in range(len(spans))],
    )


@pytest.mark.parametrize("rule", ["first", "last", "majority"])
def test_span_token_counts_match_brute_force_for_each_rule(spark, ranks, offsets, rule):
    rng = random.Random(4)
    fragments = [
        " information",
        " the",
        "ing",
        "\n",
        "  ",
        "é",
        "漢",
        "🙂",
        "'s",
        "2024",
        ".",
    ]
    rows = [
        (
            "".join(rng.choices(fragments, k=rng.randrange(15))),
            [
                ("s", rng.randrange(-2, 30), rng.randrange(40))
                for _ in range(rng.randrange(6))
            ],
        )
        for _ in range(500)
    ]
    documents_df = spark.createDataFrame(
        rows, "text string, spans array<struct<name: string, start: int, end: int>>"
    )
    for row in count_tokens(documents_df, ranks, F.col("spans"), rule).collect():
        actual = (
            row.n_tokens,
            row.n_crossing,
            row.n_outside,
            [section.n_tokens for section in row.sections],
        )
        assert actual == brute_force_token_counts(offsets(row.text), row.spans, rule)


def test_fields_are_concatenated_before_tokenization(spark, ranks):
    records_df = spark.createDataFrame(
        [("in", None, "formation")], "head string, gap string, tail string"
    )
    row = count_tokens(
        concat_fields(records_df, ["head", "gap", "tail"], ""), ranks, F.col("spans")
    ).first()
    assert (row.n_tokens, row.n_crossing) == (1, 1)
    assert [tuple(section) for section in row.sections] == [
        ("head", 0, 2, 0),
        ("gap", 2, 2, 0),
        ("tail", 2, 11, 1),
    ]


def test_null_spans_are_treated_as_empty(spark, ranks):
    spans = F.expr("array(NULL, struct('a' AS name, NULL AS start, 3 AS end))")
    row = count_tokens(create_documents_df(spark, ["one two"]), ranks, spans).first()
    assert (row.n_outside, [section.n_tokens for section in row.sections]) == (
        2,
        [0, 0],
    )


def test_counts_tokens_per_line_for_edge_case_rows(odd_documents, ranks, offsets):
    rows = count_tokens(odd_documents, ranks).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (
            row.n_tokens
            == len(offsets(row.text))
            == sum(section.n_tokens for section in row.sections)
        )
        lines = [row.text[section.start : section.end] for section in row.sections]
        assert "".join(lines) == (row.text or "") and not any(
            "\n" in line[:-1] for line in lines
        )


def test_handles_very_long_whitespace_run(spark, ranks, offsets):
    text = "a" + "\n" * 1_100_000 + " b"
    assert to_multiset(
        count_tokens(create_documents_df(spark, [text]), ranks), "n_tokens"
    ) == {(len(offsets(text)),): 1}


def test_tokenizer_udf_appears_once_in_physical_plan(no_documents, ranks):
    counts_df = count_tokens(no_documents, ranks)
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("counts_of(")
        == 1
    )
    assert counts_df.collect() == []
