"""Example-based tests for the operational and product analytics reports."""

import json

from footfall.defaults import GROUP, TOPIC
from footfall.operators import (
    activity,
    expiry,
    indexing,
    log_audit,
    offsets,
    records,
    search,
    visits,
)
from footfall.schemas import (
    INDEX_WRITES_SCHEMA,
    MOVIES_SCHEMA,
    OFFSET_COMMITS_SCHEMA,
    SEARCH_REQUESTS_SCHEMA,
)
from footfall.storage.table import create_small_df
from footfall.streaming.dau_jobs import EmitJob
from tests.support import at, message, collect_sorted_rows, view


def test_clock_skew_correction_falls_back_to_arrival_time(log_of):
    log_df = log_of(
        message(0, view("right", 1), 1),
        message(1, view("offline", 1), 100),
        message(2, view("ahead", 25), 1),
        message(3, view("right", -24 * 366), 1),
    )
    assert collect_sorted_rows(
        activity.compare_clock_skew_correction(records.openings(log_df))
    ) == [
        ("2023-03-01", 1, 0, 0, 1),
        ("2024-03-01", 2, 3, 1, 0),
        ("2024-03-02", 1, 0, 0, 1),
    ]


def test_short_ttl_double_counts_device(log_of):
    log_df = log_of(
        *(message(n, view("a", 1), hours) for n, hours in enumerate([1, 7, 31]))
    )
    tradeoff_df = expiry.expiry_tradeoff(
        records.openings(log_df), ttl_hours=[6, 24, 25]
    )
    assert collect_sorted_rows(tradeoff_df, "ttl_hours", "passed", "counted_again") == [
        (6, 3, 1),
        (24, 2, 1),
        (25, 1, 0),
    ]


def test_rebuilt_seen_sets_prevent_reemitting_indexed_devices(spark, inbox, settings):
    writes = [("20240228", "2024-02-28", "old"), ("20240301", "2024-03-01", "a")]
    rows = (
        dict(zip(("index_day", "dt", "mid"), row), write_id=n)
        for n, row in enumerate(writes)
    )
    seen_sets_df = indexing.rebuild_seen_sets(
        create_small_df(spark, rows, INDEX_WRITES_SCHEMA)
    )
    assert collect_sorted_rows(seen_sets_df) == [("2024-03-01", "a", at(48))]

    job = EmitJob(spark, settings())
    job.day_sets.seed(seen_sets_df)
    inbox.add(message(0, view("a", 20), 20), message(1, view("b", 20), 20))
    job.drain(inbox)
    assert collect_sorted_rows(job.emitted.read(), "mid") == [("b",)]


def test_replay_point_covers_out_of_order_messages(log_of):
    log_df = log_of(
        *(message(n, None, hours) for n, hours in enumerate([1, 49, 2, 25, 50]))
    )
    assert collect_sorted_rows(
        offsets.replay_points(log_df).drop("topic", "partition_id")
    ) == [
        ("2024-03-01", 0, 5),
        ("2024-03-02", 1, 4),
        ("2024-03-03", 1, 4),
    ]


def test_consumer_stalls_include_ended_and_ongoing_commit_gaps_with_catch_up_totals(
    spark, log_of
):
    group_commits = [
        (GROUP, *commit) for commit in [(0, 0), (0.99, 1), (2, 5), (3, 5), (9, 2)]
    ]
    group_commits += [("just up", 9.01, 0), ("down", 1, 6)]
    columns = ("topic", "group_id", "committed_at", "until_offset", "partition_id")
    rows = [
        (TOPIC, group, at(hours), offset, n)
        for group, hours, offset in group_commits
        for n in (0, 1)
    ]
    commits = (dict(zip(columns, row), commit_id=n) for n, row in enumerate(rows))
    log_df = log_of(
        *(message(offset, None) for offset in (0, 1, 1, 4, 5)), message(3, None, 10, 1)
    )
    stalls_df = offsets.find_consumer_stalls(
        log_df, create_small_df(spark, commits, OFFSET_COMMITS_SCHEMA)
    )
    assert collect_sorted_rows(stalls_df.drop("topic")) == [
        (GROUP, at(0.99), at(2), 3),
        (GROUP, at(2), at(3), 0),
        (GROUP, at(3), at(9), 0),
        (GROUP, at(9), None, 3),
        ("down", at(1), None, 0),
    ]


def test_reject_impact_counts_only_devices_without_same_day_session_start(log_of):
    keys = ["active", "browsing", "browsing", None]
    rejects = [message(n, "{}", 2) | {"msg_key": key} for n, key in enumerate(keys)]
    views = [
        message(4, view("active", 1), 30),
        message(5, view("browsing", 1, "home"), 1),
    ]
    impact_df = log_audit.estimate_reject_impact(log_of(*rejects, *rejects, *views))
    assert collect_sorted_rows(impact_df) == [("2024-03-01", 1, 4, 1, 1)]


def test_funnel_step_requires_all_previous_steps(log_of):
    paths = {"buyer": "abc", "browser": "aa", "skipper": "ac", "stray": "x"}
    views = [view(mid, 1, page=page) for mid, pages in paths.items() for page in pages]
    log_df = log_of(*(message(n, payload) for n, payload in enumerate(views)))
    assert collect_sorted_rows(
        visits.compute_funnel(records.get_valid_records(log_df), "abcd").drop("dt")
    ) == [
        (1, "a", 3, None),
        (2, "b", 1, 1 / 3),
        (3, "c", 1, 1.0),
        (4, "d", 0, 0.0),
    ]


def test_funnel_orders_by_event_time_within_and_across_minutes(log_of):
    paths = {"backwards": "cba", "second try": "bacbc", "too early": "acb"}
    views = [
        view(f"{mid} {interval_hours}", 1 + n * interval_hours, page=page)
        for interval_hours in (0.001, 0.01, 1)
        for mid, pages in paths.items()
        for n, page in enumerate(pages)
    ]
    log_df = log_of(*(message(n, payload) for n, payload in enumerate(reversed(views))))
    step_counts = collect_sorted_rows(
        visits.compute_funnel(records.get_valid_records(log_df), "abc"),
        "step",
        "devices",
    )
    assert step_counts == [(1, 9), (2, 6), (3, 3)]


def test_error_rates_deduplicate_redelivered_errors(log_of):
    error_message = message(
        0, json.dumps({"common": {"mid": "a", "vc": "v1"}, "err": {}, "ts": 0})
    )
    no_error_payload = json.dumps(
        {"common": {"mid": "b", "vc": "v1"}, "err": None, "ts": 0}
    )
    valid_df = records.get_valid_records(
        log_of(error_message, error_message, message(1, no_error_payload)), also=["err"]
    )
    assert collect_sorted_rows(visits.compute_error_rates(valid_df)) == [
        ("1970-01-01", "v1", 2, 1, 1, 0.5)
    ]


def test_phrase_has_zero_hits_only_if_no_term_matches(spark):
    phrases = ["blue sea", "Blue moon", "moon, BLUE, moon", "?", None]
    rows = ({"request_id": n, "query_text": phrase} for n, phrase in enumerate(phrases))
    movies_df = create_small_df(
        spark, [{"doc_id": 1, "name": "Red Sea"}], MOVIES_SCHEMA
    )
    zero_hit_df = search.find_zero_hit_phrases(
        create_small_df(spark, rows, SEARCH_REQUESTS_SCHEMA), movies_df
    )
    assert collect_sorted_rows(zero_hit_df) == [("", 2), ("blue moon", 2)]
