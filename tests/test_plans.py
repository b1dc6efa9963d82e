"""Tests that physical plans prune columns, push down filters and parse each message once."""

import re

import pytest

from footfall.plans import get_all_queries


def get_executed_plan(spark, data_dir: str, name: str) -> str:
    return (
        get_all_queries()[name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+)#\d+", " ".join(re.findall(r"FileScan parquet \[(.*?)]", plan))
        )
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("session_openings", {"topic", "msg_value"}),
        ("offset_batch_ranges", {"topic", "partition_id", "msg_offset", "arrived_at"}),
        ("active_devices_rolling", {"dt", "mid"}),
        ("movie_match", {"doc_id", "name", "score"}),
    ],
)
def test_scan_prunes_unused_columns(spark, odd_data, name, columns):
    assert get_scanned_columns(get_executed_plan(spark, odd_data, name)) == columns


@pytest.mark.parametrize(
    "name",
    ["log_parse", "dau_daily_totals", "dau_hourly_vs_yesterday", "page_transitions"],
)
def test_topic_filter_is_pushed_down_and_messages_are_parsed_once(
    spark, odd_data, name
):
    plan = get_executed_plan(spark, odd_data, name)
    assert plan.count("FileScan") == plan.count("from_json(") == 1
    assert "EqualTo(topic,ODS_BASE_LOG)" in plan


def test_forecast_pushes_down_training_date_range(spark, odd_data):
    execution = get_all_queries()["dau_forecast"](spark, odd_data)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    assert "GreaterThanOrEqual(dt,2024-01-01), LessThanOrEqual(dt,2024-02-25)" in plan


def test_inverted_index_scans_and_tokenizes_names_once(spark, odd_data, written):
    get_all_queries()["movie_term_table"](spark, odd_data)
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in written)
    assert len(re.findall(r"FileScan parquet \[[^]]*name#", plans)) == 1


def test_only_deep_pagination_bypasses_window_group_limit(spark, odd_data, written):
    get_all_queries()["movie_search_batch"](spark, odd_data)
    plans = [df._jdf.queryExecution().sparkPlan().toString() for df in written]
    assert sum("WindowGroupLimit" in plan for plan in plans) == 2
    sort_plans = [plan for plan in plans if "rangepartitioning" in plan]
    assert len(sort_plans) == 2 and all(
        re.search(r"(wanted|depth)#\d+L > \d+", plan) for plan in sort_plans
    )
