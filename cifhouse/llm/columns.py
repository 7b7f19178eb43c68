"""Pack passthrough columns into a struct to avoid name collisions with an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by the Unicode replacement character."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def pack_non_text_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        valid_text().alias("text"), F.expr("struct(* EXCEPT (text)) AS others")
    )


def flatten_struct(df: DataFrame, struct_column: str, *extra_columns: str) -> DataFrame:
    """Select a struct's fields as top-level columns, followed by `extra_columns`, which replace same-named fields."""
    field_names = [
        name
        for name in df.schema[struct_column].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col(struct_column)[name].alias(name) for name in field_names),
        *extra_columns
    )
