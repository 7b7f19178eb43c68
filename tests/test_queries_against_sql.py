"""Test that every query with an equivalent SQL statement returns the same rows as that statement."""

import inspect

import pytest

from cifhouse.queries.index import all_queries
from tests.support.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query_fn in all_queries().items()
    if (statement := getattr(inspect.getmodule(query_fn), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("dataset", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_reference(query, result):
    expected_columns, expected_rows = run_sql(result.data_dir, SQL_BY_QUERY[query])
    assert result.columns == expected_columns
    assert_same_rows(result.rows, expected_rows)
