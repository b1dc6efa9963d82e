"""Query tests on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import itertools

import pytest

from footfall.defaults import GROUP, TOPIC
from footfall.plans import get_all_queries
from tests.support import (
    at,
    message,
    to_epoch_ms,
    collect_sorted_rows,
    view,
    write_tables,
)


def day(day_offset: int) -> str:
    """Return the ISO date `day_offset` days after Friday, 2024-03-01."""
    return at(24 * day_offset).date().isoformat()


def index(day_offset: int) -> str:
    return day(day_offset).replace("-", "")


def write(mid: str, day_offset: int, **fields) -> dict:
    return {
        "mid": mid,
        "dt": day(day_offset),
        "index_day": index(day_offset),
        "ts": 0,
        **fields,
    }


def journal(*writes: dict) -> list[dict]:
    """Build index_writes rows with sequential write IDs, plus a duplicate of the first row."""
    rows = [
        {"write_id": n, "batch_id": 1, "hr": "00", **row}
        for n, row in enumerate(writes)
    ]
    return [*rows, rows[0]]


def log(*texts: str | tuple) -> list[dict]:
    """Build app_log rows with sequential offsets, plus a duplicate of the first row.

    Each entry is a payload or a (payload, arrival hour[, partition]) tuple.
    """
    entries = (entry if isinstance(entry, tuple) else (entry,) for entry in texts)
    rows = [message(offset, *entry) for offset, entry in enumerate(entries)]
    return [*rows, rows[0]]


def make_offset_commits(*commits: tuple[int, int]) -> list[dict]:
    """Build the job's offset_commits rows from (partition, offset) pairs, in commit order."""
    common_fields = {"topic": TOPIC, "group_id": GROUP, "committed_at": at(0)}
    return [
        common_fields
        | {"commit_id": n, "partition_id": partition, "until_offset": offset}
        for n, (partition, offset) in enumerate(commits)
    ]


MOVIES = [
    {"doc_id": doc_id, "name": name, "score": score}
    for doc_id, name, score in [
        (5, "Red Sea", 7.0),
        (4, "SEA's end", 7.0),
        (3, "operation", 9.0),
        (2, "red", None),
        (1, "red-red", float("nan")),
        (6, "Réd redwood", 10.0),
        (7, None, 10.0),
    ]
]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects some or all columns."""
    input_dirs = (tmp_path / str(n) for n in itertools.count())

    def run_query(query_name: str, *columns: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            get_all_queries()[query_name](
                spark, write_tables(next(input_dirs), **tables)
            ),
            *columns,
        )

    return run_query


def test_cube_uses_earliest_write_and_distinguishes_nulls_from_subtotals(result):
    writes = journal(
        write("a", 0, ar="late", ts=2), write("a", 0, ts=1), write("b", 0, ar="")
    )
    area_rows = [(n, ar, 1) for n in range(4) for ar in (None, "")]
    actual = result(
        "dau_dimension_cube", "rolled_up", "ar", "devices", index_writes=writes
    )
    assert actual == area_rows + [(n, None, 2) for n in range(4, 8)]


def test_rolling_windows_span_seven_and_thirty_days(result):
    writes = [
        write("a", 0),
        *(write("b", n) for n in (6, 7, 29, 30)),
        write("c", 0, dt="no day"),
    ]
    assert result("active_devices_rolling", index_writes=journal(*writes)) == [
        (day(0), 1, 1, 1, 1.0),
        (day(6), 1, 2, 2, 0.5),
        (day(7), 1, 1, 2, 0.5),
        (day(29), 1, 1, 2, 0.5),
        (day(30), 1, 1, 1, 1.0),
    ]


def test_weeks_start_on_monday_and_inactive_weeks_report_churn(result):
    writes = journal(write("a", 2), write("a", 3), write("b", 3), write("a", 17))
    assert result("weekly_growth_accounting", index_writes=writes) == [
        (day(-4), 1, 1, 0, 0, 0),
        (day(3), 2, 1, 1, 0, 0),
        (day(10), 0, 0, 0, 0, 2),
        (day(17), 1, 0, 0, 1, 0),
        (day(24), 0, 0, 0, 0, 1),
    ]


def test_cohort_uses_first_channel_even_if_null(result):
    writes = journal(
        write("a", 0), write("a", 0, ch="tie"), write("b", 0), write("a", 400, ch="x")
    )
    assert result("retention_cohorts", index_writes=writes) == [
        (day(0), None, 0, 2, 2, 1.0),
        (day(0), None, 400, 1, 2, 0.5),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(result):
    writes = journal(*(write("a", n) for n in (-1, 0, 2, 6, 7)), write("b", 3))
    assert result("device_streaks", index_writes=writes) == [
        ("a", 5, 3, 2, "2024-02-29", 3),
        ("b", 1, 1, 1, day(3), 0),
    ]


def test_version_components_are_compared_numerically(result):
    versions = ["v2.10.0", "v2.9.3", "v2.10", None]
    writes = journal(*(write(str(n), 0, vc=vc) for n, vc in enumerate(versions)))
    assert result(
        "version_adoption", "vc", "share", "share_at_least", index_writes=writes
    ) == [
        (None, 0.25, None),
        ("v2.10", 0.25, None),
        ("v2.10.0", 0.25, 0.25),
        ("v2.9.3", 0.25, 0.5),
    ]


def test_version_rollback_starts_new_period(result):
    observations = [(1, "v1"), (2, None), (3, ""), (4, "v1"), (5, "v2"), (5, "v1")]
    writes = journal(*(write("a", 0, ts=ts, vc=vc) for ts, vc in observations))
    assert result("device_version_history", index_writes=writes) == [
        ("a", 1, "v1", None, 1, 5),
        ("a", 2, "v2", "v1", 5, 5),
        ("a", 3, "v1", "v2", 5, None),
    ]


def test_exactly_half_or_twice_the_median_is_normal(result):
    daily_counts = enumerate([2, 2, 2, 2, 1, 4, 5])
    writes = journal(
        *(write(str(mid), n) for n, count in daily_counts for mid in range(count))
    )
    assert result(
        "dau_anomalies", "dt", "devices", "baseline", "verdict", index_writes=writes
    ) == [
        (day(4), 1, 2, "normal"),
        (day(5), 4, 2, "normal"),
        (day(6), 5, 2, "spike"),
        *((day(n), 0, 2, "drop") for n in (7, 8, 9)),
        (day(10), 0, 1, "drop"),
    ]


def test_forecast_extrapolates_linear_trend_and_weekly_seasonality(result):
    trend = [
        write(str(mid), n - 60, ar="up") for n in range(56) for mid in range(n // 7 + 1)
    ]
    mondays = [write("m", n - 60) for n in range(0, 56, 7)]
    writes = journal(*trend, *mondays, write("early", -61), write("late", -4))
    actual = result("dau_forecast", "ar", "dt", "forecast", index_writes=writes)
    assert [dt for _, dt, _ in actual] == [day(n) for n in range(-4, 3)] * 2
    assert [value for *_, value in actual] == pytest.approx(
        [1, 0, 0, 0, 0, 0, 0] + [9] * 7
    )


def test_devices_are_linked_transitively_by_non_empty_account_ids(result):
    logins = [
        ("b", "1"),
        ("Z", "1"),
        ("b", "2"),
        ("c", "2"),
        ("c", ""),
        ("d", ""),
        ("e", None),
    ]
    writes = journal(*(write(mid, 0, uid=uid) for mid, uid in logins))
    assert result("device_identity_groups", index_writes=writes) == [
        *((mid, "Z", 3, 2) for mid in "Zbc"),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]


def test_second_write_counts_as_overwrite_even_in_same_batch(result):
    writes = journal(
        write("a", 0), write("a", 0), write("a", 0, batch_id=2), write("a", 1)
    )
    assert result("index_bulk_report", index_writes=writes) == [
        (1, index(0), 2, 1, 1),
        (1, index(1), 1, 1, 0),
        (2, index(0), 1, 0, 1),
    ]


def test_late_writes_are_audited_and_rerouted(result):
    late_writes = [write(mid, 0, index_day=index(1), ts=-1) for mid in "abc"]
    writes = journal(write("a", 0, uid="u"), *late_writes, write("c", 1))
    assert result("index_routing_audit", index_writes=writes) == [
        (day(0), 3, 1, 1, 1, 1),
        (day(1), 1, 1, 0, 0, 0),
    ]
    columns = ("index_day", "mid", "uid", "old_index_day", "old_indexes")
    assert result("index_reroute_event_day", *columns, index_writes=writes) == [
        (index(0), "a", None, index(1), 2),
        (index(0), "b", None, index(1), 1),
        (index(0), "c", None, index(1), 1),
        (index(1), "c", None, index(1), 1),
    ]


def test_reconciliation_ignores_days_without_seen_set(result):
    seen = [{"dt": day(0), "mid": mid, "expires_at": at(0)} for mid in ("a", "B", "B")]
    writes = journal(write("a", 0, index_day=index(5)), write("b", 0), write("c", 1))
    assert result("seen_index_reconcile", seen_devices=seen, index_writes=writes) == [
        (day(0), "B", "not_written"),
        (day(0), "b", "not_marked"),
    ]


def test_first_arrival_is_flagged_new_with_ties_broken_by_lowest_partition(result):
    app_log = log(
        (view("a", 1), 9, 0), (view("a", 2), 5, 1), (view("a", 3), 5, 0), view("A", 1)
    )
    actual = result("first_seen_flags", "msg_offset", "is_new", app_log=app_log)
    assert actual == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_seen_set_starts_new_lifetime_after_exactly_one_idle_day(result):
    arrivals = [("a", 1), ("a", 24.5), ("b", 25), ("a", 49)]
    app_log = log(*((view(mid, 1), hours) for mid, hours in arrivals))
    assert result("seen_set_lifetimes", app_log=app_log) == [
        (day(0), 1, at(1), at(49), 3, 2),
        (day(0), 2, at(49), at(73), 1, 1),
    ]


def test_device_with_any_login_is_not_counted_as_guest(result):
    logins = [("a", None), ("a", 7), ("b", "7"), ("c", ""), ("c", "")]
    app_log = log(*(view(mid, 1, uid=uid) for mid, uid in logins), view("d", 1, "home"))
    assert result("dau_daily_totals", app_log=app_log) == [(day(0), 5, 3, 1, 1)]


def test_cumulative_hourly_dau_is_compared_with_previous_calendar_day(result):
    app_log = log(
        view("a", 5), view("a", 1), view("b", 23.99), view("a", 24), view("a", 72)
    )
    by_hour = {
        row[:2]: row[2:] for row in result("dau_hourly_vs_yesterday", app_log=app_log)
    }
    assert len(by_hour) == 72
    assert [by_hour[day(0), hr] for hr in ("01", "05")] == [(1, 1, None), (0, 1, None)]
    assert [by_hour[day(1), hr] for hr in ("00", "23")] == [(1, 1, 0), (0, 1, 2)]
    assert by_hour[day(3), "23"] == (0, 1, None)


def test_device_arriving_exactly_at_lateness_cutoff_is_missed(result):
    app_log = log((view("a", 1), -5), (view("a", 1), 500), (view("b", 1), 30))
    actual = result("dau_lateness_tradeoff", "wait_hours", "missed", app_log=app_log)
    assert actual == [(0, 1), (1, 1), (6, 1), (24, 0), (72, 0), (168, 0)]


def test_transitions_deduplicate_payloads_and_treat_missing_page_as_empty(result):
    app_log = log(view("a", 1), view("a", 1), view("a", 2, ""), view("b", 1, page=None))
    assert result(
        "page_transitions", app_log=[*app_log, message(9, view("b", 2, 404))]
    ) == [
        (day(0), "", "", 1, 1, 1 / 3),
        (day(0), "", "home", 2, 1, 2 / 3),
        (day(0), "404", "home", 1, 1, 1.0),
    ]


def test_account_counts_as_one_person_on_at_most_ten_devices(result):
    views = [view(f"{uid}:{n}", 1, uid=uid) for uid in (10, 11) for n in range(uid)]
    app_log = log(*views, view("10:0", 25), view("10:1", 25), view("guest", 25, uid=""))
    actual = result("daily_active_people", app_log=app_log)
    assert actual == [(day(0), 21, 12, 1), (day(1), 3, 2, 1)]


def test_top_ten_devices_break_ties_by_code_point(result):
    app_log = log(*(view(mid, 1) for mid in "abcdefghijZzz"))
    actual = result("busiest_devices_daily", "place", "mid", "share", app_log=app_log)
    assert actual == [
        (1, "z", 2 / 13),
        *((n, mid, 1 / 13) for n, mid in enumerate("Zabcdefgh", 2)),
    ]


def test_uncounted_devices_are_classified_by_reason(result):
    launch = f'{{"common":{{"mid":"quiet"}},"ts":{to_epoch_ms(at(25))}}}'
    prior_views = [view("owl", 23.5), view("lost", 23.49)]
    app_log = log(
        launch, launch, *prior_views, view("owl", 24, "home"), view("lost", 24, "home")
    )
    assert result("dau_uncounted_devices", app_log=app_log) == [
        (day(1), "lost", "opening_missing", 1, to_epoch_ms(at(24))),
        (day(1), "owl", "past_midnight", 1, to_epoch_ms(at(24))),
        (day(1), "quiet", "no_view", 2, to_epoch_ms(at(25))),
    ]


def test_partition_load_counts_bytes_and_uses_start_inclusive_intervals(result):
    app_log = log(
        ("é", 0), (None, 4.999 / 3600), ("ab", 5 / 3600), ("", 0.5, 1), ("x", 1)
    )
    assert [row[1:] for row in result("partition_load_hourly", app_log=app_log)] == [
        (0, at(0), 3, 4, 2, 0.75),
        (0, at(1), 1, 1, 1, 1.0),
        (1, at(0), 1, 0, 1, 0.25),
    ]


def test_log_quality_counts_duplicate_rows_only_as_deliveries(result):
    app_log = log(
        view("a", -0.001), view("a", 0, "home"), view("a", 24), None, ("{}", 24)
    )
    assert result("log_quality_daily", app_log=app_log) == [
        (day(0), 5, 4, 1, 1, 1, 2),
        (day(1), 1, 1, 1, 0, 0, 0),
    ]


def test_rewinds_and_lag_use_latest_commit_instead_of_max_offset(result):
    tables = {
        "app_log": log((None, 5), (None, 2), (None, 4), (None, 3)),
        "offset_commits": make_offset_commits(
            (0, 3), (0, 3), (0, 0), (0, 2), (7, 9), (7, 8)
        ),
    }
    rewinds = result(
        "offset_rewinds", "commit_id", "previous_offset", "replayed_records", **tables
    )
    assert rewinds == [(2, 3, 3), (5, 9, 0)]
    assert [row[2:] for row in result("consumer_lag", **tables)] == [
        (0, 2, 4, 2, at(3)),
        (7, 8, None, 0, None),
    ]


def test_device_day_is_lost_only_if_all_session_starts_are_skipped_and_none_indexed(
    result,
):
    views = [view(mid, 2) for mid in ("lost", "written", "read", "read")]
    tables = {
        "app_log": log(*views, (view("lost", 1), 0, 1)),
        "offset_commits": make_offset_commits((0, 9), (0, 3)),
        "index_writes": journal(write("written", 0)),
    }
    assert result("skipped_device_days", **tables) == [
        (day(0), "lost", 1, 1, to_epoch_ms(at(1)))
    ]


def test_pagination_sorts_missing_scores_last_and_breaks_ties_by_id(result):
    actual = result(
        "movie_search_pages", "hit", "page_no", "total_hits", "doc_id", movies=MOVIES
    )
    assert actual == [
        (1, 1, 5, 3),
        (2, 1, 5, 4),
        (3, 2, 5, 5),
        (4, 2, 5, 1),
        (5, 3, 5, 2),
    ]


def test_batch_search_sorts_and_paginates_per_request(result):
    columns = ("request_id", "query_text", "sort_order", "page_from", "page_size")
    requests = [
        (1, "sea operation", "ASC", None, None),
        (2, "red, sea: OPERATION", "asc", 2, 5000),
        (3, "sea operation", None, 0, 2),
        *(
            (n, "red", None, *page)
            for n, page in [(4, (-1, 2)), (5, (0, 0)), (6, (3, 1))]
        ),
        (7, "?", None, 0, 9),
    ]
    tables = {
        "movies": MOVIES,
        "search_requests": [dict(zip(columns, row)) for row in requests],
    }
    assert result("movie_search_batch", "request_id", "hit", "doc_id", **tables) == [
        *[(1, 1, 3), (1, 2, 4)],
        *[(2, 3, 3), (2, 4, 1), (2, 5, 2)],
        *[(3, 1, 3), (3, 2, 4)],
    ]
