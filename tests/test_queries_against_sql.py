"""Test that each query matches its reference SQL statement, where one is defined."""

import pytest

from paysieve.cli import get_named_queries
from paysieve.plain_sql import get_query_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_named_queries().items() if get_query_sql(query)
}
parametrize_sql_queries = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL.keys()
)


@parametrize_sql_queries
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_query_sql(query), data_dir)


@parametrize_sql_queries
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, awkward_dir, as_if_large, query
):
    assert_matches_sql(query(spark, awkward_dir), get_query_sql(query), awkward_dir)


@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), get_query_sql(query), empty_dir)


@pytest.mark.parametrize(
    "name", sorted(get_named_queries().keys() - QUERIES_WITH_SQL.keys())
)
def test_queries_without_sql_handle_empty_tables(spark, empty_dir, name):
    result_df = get_named_queries()[name](spark, empty_dir)
    if name == "inject_then_audit":
        assert [row[1:] for row in result_df.collect()] == [(0, 0, 0, 0)] * 6
    else:
        assert result_df.collect() == []
