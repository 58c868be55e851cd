"""Tests that each query matches its DuckDB SQL equivalent and runs on empty tables."""

import pytest

from ledgerkit.equivalents import equivalent_sql
from tests.support import assert_same_rows, run_duckdb_query, get_library_queries

QUERIES = get_library_queries()


@pytest.mark.parametrize("query", list(filter(equivalent_sql, QUERIES)))
def test_query_matches_equivalent_sql(spark, data_dir, query):
    expected = run_duckdb_query(data_dir, equivalent_sql(query))
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, query):
    actual = query(spark, empty_dir).toArrow()
    if statement := equivalent_sql(query):
        assert_same_rows(actual, run_duckdb_query(empty_dir, statement))
