"""Tests that every query handles empty tables and avoids physical operators that do not scale."""

import pytest

from footfall.plans import get_all_queries
from tests.support import write_tables

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", get_all_queries())
def test_query_returns_no_rows_and_avoids_unscalable_operators(
    spark, empty_data, written, name
):
    result_df = get_all_queries()[name](spark, empty_data)
    assert result_df.collect() == []
    for df in (*written, result_df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
