"""Small test corpora and pure-Python reference tokenizers. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "address block bucket codes others document row_id part key size slot shard epoch taken target weight level "
    "digest start end tree symbols label Score ids n_tokens n_words held_out given a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return "".join(
        f"w{rng.randrange(vocab_size)}" + rng.choice("       \n")
        for _ in range(num_words)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, empty and very long texts, duplicate rows and ids, and unusual characters."""
    rng = random.Random(0)
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 120_000)
    return [
        (1, passage, "a"),
        (1, passage, "a"),
        (1, "the same id with another text", "b"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n\r\x0b\x0c ", "b"),
        (None, passage, "b"),
        (None, None, None),
        (5, long_text, "c"),
        (
            6,
            f"Ünï cödé 漢字 🙂\x00 ▁marked  <s> <|endoftext|>\r\n\n{passage.upper()} ",
            "é",
        ),
        (7, f"  before {passage}\tafter", None),
        (-8, "x" * 100_000, "c"),
        (2**62, f"{long_text} tail", "a"),
    ]


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMA)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, ((doc_id, text, "a") for doc_id, text in enumerate(texts)))


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison, converting arrays to tuples."""
    rows = df.select(*columns or "*").collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
