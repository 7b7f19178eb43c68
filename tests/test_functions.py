import hashlib
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType

from cifhouse.functions import ids, tags, texts, values
from cifhouse.functions.quoting import identifier, timestamp_literal, literal


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str):
        value = spark.sql(f"SELECT {expression}").first()[0]
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return evaluate_expression


@pytest.mark.parametrize(
    ("function", "given", "expected"),
    [
        (ids.normalize_id, " é1x ", " É1X "),
        (ids.trim_id, " 1a b \t\xa0\N{IDEOGRAPHIC SPACE}\x85", " 1a b"),
        (ids.archive_path, "100D", "00/100d.cif.gz"),
        (ids.archive_path, "x", "/x.cif.gz"),
        (ids.entry_of_path, "qx/7qx2m.cif.gz", "7QX2M"),
        (ids.entry_of_path, "qx/7QX2M.cif.gz", None),
        (ids.entry_of_path, "old/qx/7qx2m.cif.gz", None),
        (ids.is_archive_file, "qx/7qx2m.cif.gz.tmp", False),
        (ids.is_archive_file, "a", False),
        (tags.tag_category, "_a.b.c", "a"),
        (tags.tag_category, "_plain", "plain"),
        (tags.tag_column, "_a.b.c", "b_c"),
        (tags.tag_column, "_plain", ""),
        (
            texts.content_hash,
            "é\r\n\r\r\n",
            hashlib.md5("é\n\n\n".encode()).hexdigest(),
        ),
        (texts.content_hash, "", hashlib.md5(b"").hexdigest()),
    ],
)
def test_string_functions(evaluate, function, given, expected):
    assert evaluate(function(literal(given))) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("sql_type", "cases"),
    [
        ("string", {"?": None, ".": None, "?x": "?x", "": "", " ?": " ?"}),
        (
            "int",
            {
                " 7 ": 7,
                "+7": 7,
                "07": 7,
                "1.5": None,
                "12A": None,
                "3000000000": None,
                "": None,
            },
        ),
        (
            "double",
            {"1.5e+03": 1500.0, "1.23(4)": None, "1,5": None, "n/a": None, ".": None},
        ),
        ("decimal(9,3)", {"1.0005": Decimal("1.001"), "1234567": None}),
        ("date", {"2001-02-03": date(2001, 2, 3), "2001-02-30": None}),
        (
            "timestamp",
            {
                "2001-02-03": datetime(2001, 2, 3, tzinfo=UTC),
                " 2001-02-03T04:05:06.5 ": datetime(
                    2001, 2, 3, 4, 5, 6, 500_000, tzinfo=UTC
                ),
                "2021-03-14 02:30": datetime(2021, 3, 14, 2, 30, tzinfo=UTC),
                "2001-02-03 04:05:06+02:00": datetime(2001, 2, 3, 2, 5, 6, tzinfo=UTC),
                "2001-02-03T04:05:06Z": datetime(2001, 2, 3, 4, 5, 6, tzinfo=UTC),
                "2001-02-30": None,
            },
        ),
    ],
)
def test_casts_are_independent_of_session_config(
    evaluate, settings, ansi, sql_type, cases
):
    settings({"spark.sql.ansi.enabled": ansi})
    data_type = DataType.fromDDL(sql_type)
    assert {
        raw: evaluate(values.cast_value(literal(raw), data_type)) for raw in cases
    } == cases


@pytest.mark.parametrize("text", ["", "é\n", "a\r\r\nb\n\r"])
def test_python_hash_matches_spark_sql_hash(evaluate, text):
    assert texts.hash_in_task(text.encode()) == evaluate(
        texts.content_hash(literal(text))
    )


def test_utc_date_uses_utc_day_boundaries(evaluate):
    assert evaluate(
        values.utc_date(timestamp_literal(datetime(2024, 3, 1, 0, 5)))
    ) == date(2024, 3, 1)
    assert evaluate(
        values.utc_date(timestamp_literal(datetime(1969, 12, 31, 23)))
    ) == date(1969, 12, 31)


def test_quoted_literals_and_identifiers_round_trip(spark, evaluate):
    special_chars = "a'b\\n`c\"); --\n${spark.app.name}"
    assert evaluate(literal(special_chars)) == special_chars
    assert spark.sql(f"SELECT 1 AS {identifier('U[1].`x')}").columns == ["U[1].`x"]
    non_utc_ts = datetime(2024, 2, 1, 9, 0, 0, 1, tzinfo=timezone(timedelta(hours=9)))
    assert evaluate(timestamp_literal(non_utc_ts)) == non_utc_ts
