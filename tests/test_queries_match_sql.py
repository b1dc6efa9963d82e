"""Tests that each query with reference SQL returns the same result as that SQL."""

import pytest

from footfall.plans import get_all_queries, get_query_sql
from tests.support import assert_same_table, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in get_all_queries().items()
    if get_query_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, samples, query):
    data_dir = str(samples / "sf0.001")
    assert_same_table(query(spark, data_dir), run_sql(data_dir, get_query_sql(query)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, odd_data, query):
    expected = run_sql(odd_data, get_query_sql(query))
    assert expected.num_rows > 0
    assert_same_table(query(spark, odd_data), expected)
