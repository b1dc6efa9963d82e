"""Tests for landing and stateful streaming jobs: redelivery, batch replay and state eviction."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from footfall.storage.table import create_small_df
from footfall.streaming.landing import LandingJob, SplitJob
from footfall.streaming.stateful_jobs import (
    DashboardJob,
    LateCutoffJob,
    NewDevicesJob,
    OnlineDevicesJob,
)
from footfall.streaming.tables import BatchTable
from tests.support import at, message, collect_sorted_rows, view


def get_last_batch_health(job):
    return job.health.batches().orderBy("batch_id", ascending=False).first()


def test_landing_deduplicates_redeliveries_and_keeps_late_messages(
    spark, inbox, settings, forget_commit
):
    first_batch = [message(5, view("a", 1), 1), message(6, "{}", 1)]
    inbox.add(*first_batch, *first_batch)
    LandingJob(spark, settings()).drain(inbox)
    inbox.add(
        *first_batch,
        message(2, view("a", -900, "cart"), 0),
        message(7, view("a", 1), 2),
    )
    LandingJob(spark, settings()).drain(inbox)
    forget_commit(1)

    job = LandingJob(spark, settings())
    job.drain(inbox)
    landed = collect_sorted_rows(job.landed.read(), "msg_offset", "kind")
    assert landed == [(2, "view"), (5, "opening"), (7, "opening")]
    rejects = collect_sorted_rows(
        job.quarantine.read(), "msg_offset", "reason", "msg_value"
    )
    assert rejects == [(6, "bad_ts", "{}")]


def test_redelivery_lookup_prunes_by_day_and_offset_range(
    spark, inbox, settings, monkeypatch
):
    first_batch = [message(n, view("a", 24 * n), 72) for n in range(3)]
    inbox.add(*first_batch)
    job = LandingJob(spark, settings())
    job.drain(inbox)
    scans, original_write = [], BatchTable.write

    def spy_write(table, df, batch_id):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        scans.append((df.inputFiles(), plan))
        original_write(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", spy_write)
    inbox.add(first_batch[1], message(3, view("a", 48), 72))
    job.drain(inbox)
    [(paths, plan)] = scans
    assert {path.split("/")[-3] for path in paths} == {"dt=2024-03-02"}
    assert "GreaterThanOrEqual(msg_offset,1), LessThanOrEqual(msg_offset,2)" in plan
    assert collect_sorted_rows(job.landed.read(), "msg_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_split_extracts_only_objects_and_recovers_from_crash_between_table_writes(
    spark, inbox, settings, monkeypatch
):
    record = {
        "common": {"mid": "a", "model": "X"},
        "start": '{"entry":"in a string"}',
        "page": {},
        "err": {"code": 1.5, "ts": 9},
        "actions": [
            None,
            {"kind": "tap", "ts": "86400000"},
            '{"kind":"text"}',
            {"ts": 1.5},
            [{}],
        ],
        "shown": {"item": "no list"},
        "ts": 5,
    }
    payload = json.dumps(record).replace("1.5", "1.50")
    inbox.add(message(0, payload), message(0, payload))
    job = SplitJob(spark, settings())
    monkeypatch.setattr(list(job.tables.values())[3], "write", lambda *args: 1 / 0)
    with pytest.raises(StreamingQueryException, match="division by zero"):
        job.drain(inbox)

    inbox.add(message(0, payload))
    job = SplitJob(spark, settings())
    job.drain(inbox)
    assert collect_sorted_rows(
        job.overview(), "section", "place", "label", "dt", "ts"
    ) == [
        ("actions", 2, "tap", "1970-01-02", 86_400_000),
        ("actions", 4, None, "1970-01-01", 5),
        ("err", 0, "1.50", "1970-01-01", 5),
        ("page", 0, None, "1970-01-01", 5),
    ]


def test_replayed_dashboard_batch_does_not_double_count(
    spark, inbox, settings, forget_commit
):
    inbox.add(message(0, view("a", 1, ch="web"), 1))
    DashboardJob(spark, settings()).drain(inbox)
    inbox.add(
        message(1, view("a", 0, ch="app"), 900), message(2, view("b", 1, ch="web"), 900)
    )
    DashboardJob(spark, settings()).drain(inbox)
    forget_commit(1)

    job = DashboardJob(spark, settings())
    job.drain(inbox)
    assert collect_sorted_rows(job.counts.read()) == [
        ("2024-03-01", "01", None, "web", 2)
    ]


def test_late_cutoff_diverts_session_starts_and_evicts_closed_days(
    spark, inbox, settings
):
    job = LateCutoffJob(spark, settings(monitor=True))
    inbox.add(message(0, view("a", 1), 1), message(1, view("future", 60_000), 1))
    job.drain(inbox)
    inbox.add(
        message(2, view("just in time", 1), 47.99),
        message(3, view("late", 1), 48),
        message(4, view("a", 200), 200),
    )
    job.drain(inbox)

    assert collect_sorted_rows(job.devices.read()) == [
        ("2024-03-01", "a", at(1)),
        ("2024-03-01", "just in time", at(47.99)),
        ("2024-03-09", "a", at(200)),
    ]
    assert collect_sorted_rows(job.diverted.read(), "mid") == [("future",), ("late",)]
    assert (
        get_last_batch_health(job).state_rows,
        get_last_batch_health(job).dropped_as_late,
    ) == (1, 0)


@pytest.mark.parametrize(("lag_hours", "table"), [(6, "diverted"), (12, "devices")])
def test_session_start_from_lagging_partition_is_stored_or_diverted(
    spark, inbox, settings, lag_hours, table
):
    for offset in (0, 1):
        inbox.add(message(offset, view("ahead", 56), 56))
        LateCutoffJob(spark, settings(partition_lag_hours=lag_hours)).drain(inbox)
    lagging = [
        message(n, view(mid, 24 * n), 47, 1) for n, mid in enumerate(["closed", "open"])
    ]
    inbox.add(*lagging, *lagging)
    job = LateCutoffJob(spark, settings(partition_lag_hours=lag_hours))
    job.drain(inbox)

    assert ("closed",) in collect_sorted_rows(getattr(job, table).read(), "mid")
    all_devices = collect_sorted_rows(job.devices.read(), "mid") + collect_sorted_rows(
        job.diverted.read(), "mid"
    )
    assert sorted(all_devices) == [("ahead",), ("closed",), ("open",)]


def test_record_for_evicted_window_is_stored_as_overdue(spark, inbox, settings):
    job = OnlineDevicesJob(spark, settings(partition_lag_hours=0))
    for offset, (hours, partition) in enumerate([(9, 0), (9, 0), (1, 1)]):
        inbox.add(message(offset, view("a", hours), hours, partition))
        job.drain(inbox)
    assert collect_sorted_rows(job.overdue.read()) == [
        (1, 2, "a", at(11 / 12)),
        (1, 2, "a", at(1)),
    ]
    assert collect_sorted_rows(job.counts.read(), "devices") == [(1,), (1,)]


def test_late_cutoff_closes_days_at_local_midnight(spark, inbox, settings):
    inbox.add(message(0, view("a", 1), 15.9), message(1, view("b", 1), 16))
    job = LateCutoffJob(spark, settings(zone="Asia/Shanghai"), wait_days=0)
    job.drain(inbox)
    assert collect_sorted_rows(job.devices.read(), "mid") == [("a",)]
    assert collect_sorted_rows(job.diverted.read(), "mid") == [("b",)]


def test_online_devices_publishes_open_windows_and_evicts_closed_windows(
    spark, inbox, settings
):
    job = OnlineDevicesJob(spark, settings(monitor=True))
    inbox.add(message(0, view("a", 1), 1), message(1, view("wrong clock", 2.001), 1))
    job.drain(inbox)
    assert collect_sorted_rows(job.counts.read(), "window_start", "devices") == [
        (at(11 / 12), 1),
        (at(1), 1),
    ]

    late_messages = [message(2, view("a", 1), 2), message(3, view("b", 1), 2)]
    inbox.add(*late_messages, message(4, view("a", 20), 20))
    job.drain(inbox)
    counts = collect_sorted_rows(job.counts.read(), "window_start", "devices")
    assert [count for _, count in counts] == [2, 2, 1, 1]
    assert get_last_batch_health(job).state_rows == 2


def test_new_devices_are_emitted_once_across_restarts(spark, inbox, settings):
    known_devices_df = create_small_df(spark, [{"mid": "old"}], "mid string")
    inbox.add(message(0, view("new", 5, ch="first"), 5))
    NewDevicesJob(spark, settings(), known_devices_df).drain(inbox)

    later_views = [view("new", 1, ch="second"), view("old", 90), view("OLD", 90)]
    inbox.add(
        *(message(offset, payload, 90) for offset, payload in enumerate(later_views, 1))
    )
    job = NewDevicesJob(spark, settings(), known_devices_df)
    job.drain(inbox)
    assert collect_sorted_rows(job.announced.read(), "mid", "ch") == [
        ("OLD", None),
        ("new", "first"),
    ]
