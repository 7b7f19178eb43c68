"""Diff two versions of tables as multisets of rows, using null-safe equality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cifhouse.functions.quoting import identifier
from cifhouse.operators.grouping import aggregate, union_tables


def diff_rows(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count `rows_added` and `rows_removed` for each key and `table_name` with differences.

    Each table holds both versions, marked by `row_sign`: 1 for the newer and -1 for the older. Summing the sign over
    identical rows needs no join, and partial aggregation cancels matching rows before the shuffle where possible.
    """
    unmatched = {
        name: aggregate(
            df,
            [identifier(column) for column in df.columns if column != "row_sign"],
            "sum(row_sign) AS row_sign",
        ).filter("row_sign != 0")
        for name, df in tables.items()
    }
    return aggregate(
        union_tables(unmatched, *keys, "row_sign"),
        [*keys, "table_name"],
        "sum(greatest(row_sign, 0)) AS rows_added",
        "sum(greatest(-row_sign, 0)) AS rows_removed",
    )
