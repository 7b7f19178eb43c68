"""Tests for the single-document mmCIF parser. The malformed inputs are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cifhouse.functions.mmcif import MalformedTextError, parse_tag_values
from tests.support import plain
from tests.support.samples import DOCUMENT


def read(text: str, wanted: set[bytes] | None = None) -> str | dict[str, list[str]]:
    try:
        values_by_tag = parse_tag_values(
            text.encode(), wanted if wanted is None else frozenset(wanted)
        )
    except MalformedTextError as error:
        return str(error)
    return {
        tag.decode(): [value.decode() for value in values]
        for tag, values in values_by_tag.items()
    }


def test_parses_pairs_loops_quotes_and_text_fields():
    values_by_tag = read(DOCUMENT)
    assert values_by_tag["_exptl.method"] == ["X-RAY DIFFRACTION"]
    assert values_by_tag["_pdbx_database_PDB_obs_spr.details"] == [
        "first line\nsecond # line"
    ]
    assert values_by_tag["_entity.pdbx_description"] == [
        "DNA (5'-D(*CP*G)-3')",
        "water",
    ]
    assert values_by_tag["_entity.details"] == ["?", "."]
    assert values_by_tag["_chem_comp.name"] == ["WATER", "2'-DEOXYCYTIDINE"]


@pytest.mark.parametrize(
    ("written", "values"),
    [
        ("'' \"\" ' a '", ["", "", " a "]),
        ("a#b #c 'd\ne", ["a#b", "e"]),
        (
            "'_tag' 'loop_' \"data_x\" loop_x a_b",
            ["_tag", "loop_", "data_x", "loop_x", "a_b"],
        ),
        ("O5' 'it's' ;x", ["O5'", "it's", ";x"]),
        ("\n;\n a \t\n\n;", ["\n a\n"]),
        ("\n;a\n;'b c' d\n;e\n;;f\n;g\n;#h", ["a", "b c", "d", "e", ";f", "g"]),
        ("a\vb c\fd e\xa0f g\0h", ["a\vb", "c\fd", "e\xa0f", "g\0h"]),
        ("", []),
    ],
)
def test_parses_value_syntax_variants(written, values):
    assert read(f"data_x loop_ _a.b {written}") == {"_a.b": values}


def test_allows_loop_with_incomplete_last_row():
    assert read("data_x loop_ _a _b # _c\n _d 1 2 3 4") == {
        "_a": ["1", "4"],
        "_b": ["2"],
        "_d": ["3"],
    }


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("", "no_header"),
        ("# data_x", "no_header"),
        ("_a 1", "no_header"),
        ("'data_x", "open_quote"),
        ("data_x _a 'b'c", "open_quote"),
        ("data_x _a 'b\nc'", "open_quote"),
        ("data_x loop_ '", "open_quote"),
        ("data_x _a\n;b\n ;", "open_text_field"),
        ("data_x _a", "tag_without_value"),
        ("data_x _a _a 1", "tag_without_value"),
        ("data_x _a data_y", "tag_without_value"),
        ("data_x loop_ 1", "loop_without_tags"),
        ("data_x _a 1 DATA_y", "second_block"),
        ("data_x _a 1 _a 'open", "repeated_tag"),
        ("data_x loop_ _a _a", "repeated_tag"),
        ("data_x _a 1 2 _a 3", "value_without_tag"),
    ],
)
def test_reports_first_error_regardless_of_tag_filter(text, fault):
    assert read(text) == read(text, wanted=set()) == fault


def test_tag_filter_keeps_only_case_sensitive_matches():
    assert read(DOCUMENT, {b"_entity.type", b"_EXPTL.method"}) == {
        "_entity.type": ["polymer", "water"]
    }


def test_parses_pathological_inputs_in_linear_time():
    size = 300_000
    bodies = [
        "x" * size + "_",
        "a_ " * size,
        " " * size + "'",
        "'" + "a'" * size,
        "\n;" + "b\n" * size,
        "#\n" * size,
    ]
    start_time = time.process_time()
    for body in bodies:
        read(f"data_x loop_ _a {body}")
    assert time.process_time() - start_time < 20


FRAGMENTS = [
    "_a",
    "_b",
    "_c.d",
    "_A",
    "loop_",
    "LOOP_",
    "data_",
    "x",
    "é",
    "?",
    "'",
    '"',
    "#",
    ";",
    "\n;",
    "\f",
]
SEPARATORS = ["", " ", " ", " ", "\t", "\n", "\n", "\r", "\r\n"]


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.sampled_from(["", "data_x ", "data_x\nloop_ _p _q\n"]),
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from(SEPARATORS)).map("".join),
        max_size=12,
    ),
)
def test_parser_matches_reference_implementation(prefix, fragments):
    text = prefix + "".join(fragments)
    assert read(text) == plain.read(text)


LINES = st.text(st.characters(codec="utf-8", exclude_characters="\r\n")).map(
    lambda line: line.rstrip(" \t")
)
VALUES = st.lists(
    LINES.filter(lambda line: not line.startswith(";")), min_size=1, max_size=3
).map("\n".join)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(VALUES, VALUES), max_size=5),
    st.sampled_from(["\n", "\r\n", "\r"]),
)
def test_serialized_values_round_trip(rows, line_ending):
    serialized_values = [
        f"\n;{v}\n;" if "\n" in v or "'" in v else f"'{v}'" for row in rows for v in row
    ]
    text = " ".join(["data_x loop_ _a _b", *serialized_values]).replace(
        "\n", line_ending
    )
    assert read(text) == {"_a": [a for a, _ in rows], "_b": [b for _, b in rows]}
