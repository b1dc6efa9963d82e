"""Tests for the DAU streaming jobs: state expiry, offsets, restarts and crash recovery."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from footfall.defaults import GROUP, TOPIC
from footfall.plans.actives.queries import dau_backfill_job
from footfall.plans.streams import queries
from footfall.schemas import ACTIVITY_COLUMNS, SEEN_DEVICES_SCHEMA
from footfall.sinks.daily_index import IndexJournal
from footfall.sinks.offset_store import OffsetStore
from footfall.sources.catalog import read_table, read_topic
from footfall.sources.replay import ReplayLogSource
from footfall.storage.snapshots import SnapshotStore
from footfall.storage.table import create_small_df
from footfall.streaming import day_sets
from footfall.streaming.dau_jobs import BatchCountJob, EmitJob, IndexJob, SeenStateJob
from footfall.streaming.day_sets import DailySeenSets
from footfall.streaming.recovery_drill import run_recovery_drill
from tests import brute_force
from tests.support import at, message, collect_sorted_rows, view


def test_resumed_job_matches_brute_force_deduplication(
    spark, odd_rows, odd_data, tmp_path
):
    reference_sets = brute_force.DaySets(odd_rows["seen_devices"])
    unread = brute_force.get_unread_messages(
        odd_rows["app_log"], odd_rows["offset_commits"]
    )
    expected = {
        (row["partition_id"], row["msg_offset"], row["mid"], row["dt"], row["hr"]): (
            json.loads(row["msg_value"]) | {"dt": row["dt"], "hr": row["hr"]}
        )
        for row in filter(reference_sets.admit, brute_force.openings(unread))
    }

    emitted = collect_sorted_rows(
        queries.dau_resume_job(spark, odd_data, str(tmp_path))
    )
    assert len(emitted) == len(expected) > 100
    assert {row[:-1]: json.loads(row[-1]) for row in emitted} == expected
    file_contents = (
        file.read_text("utf-8") for file in tmp_path.glob("lines/*/part-*")
    )
    assert sorted("".join(file_contents).splitlines()) == sorted(
        row[-1] for row in emitted
    )


def test_recovery_drill_stores_each_device_day_exactly_once(
    spark, odd_rows, odd_data, settings
):
    index = IndexJournal(spark, f"{settings().folder}/index")
    source = ReplayLogSource(
        read_topic(spark, odd_data), f"{settings().folder}/replay", slices=3
    )
    assert run_recovery_drill(spark, settings(), source, index) == 2

    log_rows = [row for row in odd_rows["app_log"] if row["topic"] == TOPIC]
    app_opens = brute_force.openings(log_rows)
    assert collect_sorted_rows(index.documents(), "index_day", "mid") == sorted(
        {(row["dt"].replace("-", ""), row["mid"]) for row in app_opens}
    )
    source_records = {
        tuple(row[name] for name in ACTIVITY_COLUMNS) for row in app_opens
    }
    assert (
        set(collect_sorted_rows(index.documents(), *ACTIVITY_COLUMNS)) <= source_records
    )

    job = IndexJob(spark, settings())
    by_offset = sorted(log_rows, key=lambda row: row["msg_offset"])
    end_offsets = {row["partition_id"]: row["msg_offset"] + 1 for row in by_offset}
    assert job.offset_store.load(TOPIC, GROUP) == end_offsets
    invalid_rows = [row for row in log_rows if brute_force.reason(row["msg_value"])]
    assert collect_sorted_rows(
        job.quarantine.read(), "partition_id", "msg_offset"
    ) == sorted({(row["partition_id"], row["msg_offset"]) for row in invalid_rows})


def test_keys_match_backfill_after_two_crashes(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    recovered_df = queries.dau_crash_recovery_job(spark, data_dir, str(tmp_path))
    backfilled_df = dau_backfill_job(spark, data_dir)
    assert collect_sorted_rows(recovered_df, "dt", "mid") == collect_sorted_rows(
        backfilled_df, "dt", "mid"
    )


def test_failed_batch_commits_no_offsets_and_replay_is_idempotent(
    spark, inbox, settings, monkeypatch
):
    inbox.add(message(5, view("a", 1), 1), message(6, "", 1))
    job = IndexJob(spark, settings())
    upsert = job.index.upsert

    def fail_after_writing(documents, write_id):
        upsert(documents, write_id)
        raise OSError("connection lost")

    monkeypatch.setattr(job.index, "upsert", fail_after_writing)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        job.drain(inbox)
    assert job.offset_store.load(TOPIC, GROUP) == {}

    job = IndexJob(spark, settings())
    job.drain(inbox)
    assert collect_sorted_rows(job.index.writes(), "index_day", "mid") == [
        ("20240301", "a")
    ]
    assert job.offset_store.load(TOPIC, GROUP) == {0: 7}
    assert job.ledger.reports().first().asDict(recursive=True) == {
        "batch_id": 0,
        "messages": 2,
        "rejected": 1,
        "openings": 1,
        "saved": {"20240301": 1},
        "ranges": [{"partition_id": 0, "from_offset": 5, "until_offset": 7}],
        "reached": {"0": 7},
    }


def test_crash_after_saving_offsets_loses_no_data(
    spark, inbox, settings, forget_commit
):
    job_settings = settings(offset_journal=f"{settings().folder}/saves")
    inbox.add(message(0, view("a", 1), 1))
    EmitJob(spark, job_settings).drain(inbox)
    forget_commit(0)

    job = EmitJob(spark, job_settings)
    job.drain(inbox)
    assert collect_sorted_rows(job.emitted.read(), "mid") == [("a",)]
    assert collect_sorted_rows(job.offset_store.entries(), "until_offset") == [(1,)]
    assert collect_sorted_rows(
        spark.read.parquet(job_settings.offset_journal), "until_offset"
    ) == [(1,), (1,)]


def test_app_open_refreshes_ttl_and_seen_set_expires_after_idle_day(
    spark, inbox, settings
):
    journal_path = f"{settings().folder}/saves"
    job = EmitJob(spark, settings(offset_journal=journal_path))
    seen = [{"dt": "2024-03-01", "mid": mid, "expires_at": at(500)} for mid in "ab"]
    job.day_sets.seed(create_small_df(spark, seen, SEEN_DEVICES_SCHEMA))
    inbox.add(message(0, view("b", 1), 1), message(1, view("b", 1), 24.9))
    job.drain(inbox)
    inbox.add(
        *(
            message(n, view("a", n - 1), hours)
            for n, hours in enumerate([48, 72, 73], 2)
        )
    )
    job.drain(inbox)

    assert collect_sorted_rows(job.emitted.read(), "msg_offset") == [(3,)]
    assert collect_sorted_rows(job.day_sets.dump()) == [("2024-03-01", "a", at(97))]
    assert collect_sorted_rows(spark.read.parquet(journal_path), "until_offset") == [
        (2,),
        (5,),
    ]


def test_app_open_from_lagging_partition_does_not_shorten_ttl(spark, inbox, settings):
    job = SeenStateJob(spark, settings())
    for partition, hours in enumerate([10, 4]):
        inbox.add(message(0, view("a", 1), hours, partition))
        job.drain(inbox)
    assert collect_sorted_rows(job.day_sets.dump()) == [("2024-03-01", "a", at(34))]


def test_superseded_and_expired_state_is_deleted(spark, inbox, settings, tmp_path):
    state_sizes = []
    for offset, (mid, hours) in enumerate(
        [("a", 1), ("b", 2), ("c", 3), ("d", 30), ("d", 31)]
    ):
        job = SeenStateJob(spark, settings())
        job.day_sets = DailySeenSets(spark, str(tmp_path / "sets"), fold_every=3)
        inbox.add(message(offset, view(mid, hours), hours))
        job.drain(inbox)
        state_sizes.append(job.day_sets.dump().count())
        assert job.day_sets.size() == state_sizes[-1]

    assert state_sizes == [1, 2, 3, 1, 1]
    stored_df = spark.read.schema("mid string").parquet(
        f"{tmp_path}/sets", recursiveFileLookup=True
    )
    assert collect_sorted_rows(stored_df.dropna()) == [("d",)]


def test_periodic_compaction_rewrites_only_recent_members_without_data_loss(
    spark, log_of, settings, tmp_path
):
    job = EmitJob(spark, settings())
    job.day_sets = DailySeenSets(spark, str(tmp_path / "sets"), fold_every=3)
    log_df = log_of(
        *(message(n, view(mid, n), n) for n, mid in enumerate("abacdaebcd"))
    )
    source = job.replay_of(log_df, slices=10)

    def read_compacted_rows() -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/sets/folded"), "version", "mid"
        )

    for _ in range(6):
        job.step(source)
    assert read_compacted_rows() == [(2, "a"), (2, "b"), (5, "c"), (5, "d")]
    job.drain(source)
    assert read_compacted_rows() == [(8, mid) for mid in "abcde"]
    assert collect_sorted_rows(job.emitted.read(), "mid") == [(mid,) for mid in "abcde"]


def test_batch_reads_only_unexpired_seen_sets_for_its_dates(
    spark, inbox, settings, monkeypatch
):
    monkeypatch.setattr(day_sets, "OPENINGS_PER_LOOKUP", 2)
    # The sets are, in order: unreferenced, expired, referenced by one app open, and by two.
    expiry_hours = {
        "2024-02-27": 50,
        "2024-02-28": 0,
        "2024-02-29": 50,
        "2024-03-01": 50,
    }
    seen = (
        {"dt": d, "mid": m, "expires_at": at(h)}
        for d, h in expiry_hours.items()
        for m in "ab"
    )
    job = EmitJob(spark, settings())
    job.day_sets.seed(create_small_df(spark, seen, SEEN_DEVICES_SCHEMA))
    views = [view("a", -30), view("a", -5), view("a", 1), view("c", 1)]
    inbox.add(*(message(n, payload, 1) for n, payload in enumerate(views)))
    scans, write_once = [], SnapshotStore.write_once

    def spy_write_once(store, version, df, metadata):
        scans.append((df.inputFiles(), df._jdf.queryExecution().sparkPlan().toString()))
        return write_once(store, version, df, metadata)

    monkeypatch.setattr(SnapshotStore, "write_once", spy_write_once)
    job.drain(inbox)
    [(paths, plan)] = scans
    assert {path.split("/")[-2] for path in paths} == {"lifetime=2", "lifetime=3"}
    assert plan.count("EqualTo(hash,") == 1
    assert collect_sorted_rows(job.emitted.read(), "msg_offset") == [(0,), (3,)]


def test_expired_members_still_in_storage_do_not_count_as_seen(spark, inbox, settings):
    job = EmitJob(spark, settings())
    today_messages = [message(n, view(f"m{n}", 30), 30) for n in range(1, 6)]
    inbox.add(message(0, view("a", 1), 1), *today_messages)
    job.drain(inbox)
    for offset in (6, 7):
        inbox.add(message(offset, view("a", 1), 31))
        job.drain(inbox)
    assert collect_sorted_rows(
        job.emitted.read().filter("mid = 'a'"), "msg_offset"
    ) == [(0,), (6,)]
    assert job.day_sets.size() == 6


@pytest.mark.parametrize("slices", [1, 7])
def test_seen_sets_are_independent_of_batch_boundaries(
    spark, odd_rows, odd_data, settings, slices
):
    log_rows = [row for row in odd_rows["app_log"] if row["topic"] == TOPIC]
    reference_sets = brute_force.DaySets(odd_rows["seen_devices"])
    deduplicated = filter(reference_sets.admit, brute_force.openings(log_rows))
    expected = sorted((row["partition_id"], row["msg_offset"]) for row in deduplicated)

    job = EmitJob(spark, settings())
    job.day_sets.seed(read_table(spark, odd_data, "seen_devices"))
    job.drain(job.replay_of(read_topic(spark, odd_data), slices))
    assert (
        collect_sorted_rows(job.emitted.read(), "partition_id", "msg_offset")
        == expected
    )
    assert collect_sorted_rows(job.day_sets.dump()) == reference_sets.dump(
        max(row["arrived_at"] for row in log_rows)
    )


def test_rejects_job_directory_of_another_topic(spark, inbox, settings):
    inbox.add(message(0, view("a", 1), 1))
    SeenStateJob(spark, settings()).drain(inbox)
    with pytest.raises(ValueError, match=f"belongs to a job on topic {TOPIC}"):
        SeenStateJob(spark, settings(topic="OTHER")).drain(inbox)


def test_new_job_resumes_from_saved_offsets_and_exported_state(
    spark, inbox, settings, tmp_path
):
    inbox.add(message(0, view("a", 1), 1))
    old_job = IndexJob(spark, settings())
    old_job.drain(inbox)

    inbox.add(message(1, view("a", 2), 2), message(2, view("b", 2), 2))
    new_job = IndexJob(
        spark, settings(folder=str(tmp_path / "new")), index=old_job.index
    )
    new_job.day_sets.seed(old_job.day_sets.dump())
    new_job.drain(inbox)
    assert collect_sorted_rows(new_job.ledger.reports(), "messages") == [(2,)]
    assert collect_sorted_rows(new_job.index.writes(), "mid", "hr", "write_id") == [
        ("a", "01", 0),
        ("b", "02", 1),
    ]


def test_reset_to_latest_skips_existing_messages_only_on_first_start(
    spark, inbox, settings
):
    OffsetStore(spark, settings().offset_store).save(TOPIC, GROUP, {0: 11})
    inbox.add(
        *(
            message(n, view(f"{p}:{n}", 1), 1, partition=p)
            for p in (0, 1)
            for n in (10, 11)
        )
    )
    EmitJob(spark, settings(reset="latest")).drain(inbox)

    inbox.add(
        *(message(n, view(f"{p}:{n}", 2), 2, partition=p) for p, n in [(1, 12), (2, 0)])
    )
    job = EmitJob(spark, settings(reset="latest"))
    job.drain(inbox)
    assert collect_sorted_rows(job.emitted.read(), "mid") == [
        ("0:11",),
        ("1:12",),
        ("2:0",),
    ]


@pytest.mark.parametrize("any_traffic", [False, True])
def test_new_job_reads_previously_idle_partition(
    spark, inbox, settings, tmp_path, any_traffic
):
    inbox.add(*(message(0, view("old", 1), 1, partition) for partition in (0, 1)))
    job = EmitJob(spark, settings(reset="latest"))
    if any_traffic:
        job.drain(inbox)
        inbox.add(message(1, view("busy", 1), 1, partition=0))
        job.drain(inbox)
    else:
        job.drain(job.replay_of(spark.read.parquet(f"{tmp_path}/inbox")))
    assert job.offset_store.load(TOPIC, GROUP) == {0: 1 + any_traffic, 1: 1}

    inbox.add(
        *(message(5, view(f"new{partition}", 2), 2, partition) for partition in (0, 1))
    )
    new_job = EmitJob(spark, settings(reset="latest", folder=f"{tmp_path}/new"))
    new_job.drain(inbox)
    assert collect_sorted_rows(new_job.emitted.read(), "mid") == [("new0",), ("new1",)]


def test_late_app_open_overwrites_document_when_indexed_by_arrival_day(
    spark, inbox, settings
):
    job = IndexJob(spark, settings(), index_day="arrival")
    for offset, event_hours in enumerate([25, 23]):
        inbox.add(message(offset, view("a", event_hours), 25 + offset))
        job.drain(inbox)
    assert collect_sorted_rows(job.index.documents(), "index_day", "dt") == [
        ("20240302", "2024-03-01")
    ]


def test_counts_are_merged_for_interval_spanning_two_batches(spark, inbox, settings):
    job = BatchCountJob(spark, settings())
    duplicate = message(0, view("a", 1), 1)
    inbox.add(duplicate, duplicate)
    job.drain(inbox)
    inbox.add(duplicate, message(1, view("b", 1), 1.001), message(2, None, 2))
    job.drain(inbox)
    assert collect_sorted_rows(job.counts()) == [(at(1), 4, 2), (at(2), 0, 0)]


def test_strict_job_fails_on_invalid_record_and_reports_its_position(
    spark, inbox, settings
):
    inbox.add(message(0, view("a", 1), 1), message(1, "{}", 1))
    job = IndexJob(spark, settings(strict=True))
    with pytest.raises(
        StreamingQueryException, match=r"\(bad_ts\).*partition 0, offset 1"
    ):
        job.drain(inbox)
    assert job.index.documents().isEmpty()
    assert job.offset_store.load(TOPIC, GROUP) == {}


def test_live_service_names_indexes_by_processing_time(
    spark, odd_rows, odd_data, tmp_path
):
    started_at = datetime.now(UTC)
    index_df = queries.dau_live_service_job(spark, odd_data, str(tmp_path))
    documents = collect_sorted_rows(index_df, "index_day", "mid")
    assert len(list(tmp_path.glob("ledger/*.json"))) == 3
    assert {day for day, _ in documents} <= {
        f"{started_at:%Y%m%d}",
        f"{datetime.now(UTC):%Y%m%d}",
    }
    unread = brute_force.get_unread_messages(
        odd_rows["app_log"], odd_rows["offset_commits"]
    )
    assert {mid for _, mid in documents} == {
        row["mid"] for row in brute_force.openings(unread)
    }


def test_service_ingests_new_files_until_stopped(spark, inbox, settings):
    inbox.add()
    job = IndexJob(spark, settings(batch_seconds=1))
    with ThreadPoolExecutor(1) as pool:
        service_future = pool.submit(job.serve, inbox)
        try:
            for offset, mid in enumerate("aba"):
                inbox.add(message(offset, view(mid, 1), 1))
                deadline = time.monotonic() + 120
                while job.offset_store.load(TOPIC, GROUP) != {0: offset + 1}:
                    assert not service_future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        service_future.result()
    assert collect_sorted_rows(job.index.documents(), "mid") == [("a",), ("b",)]


def test_recovery_drill_crashes_twice_on_single_batch_log(spark, log_of, settings):
    job = IndexJob(spark, settings())
    source = job.replay_of(log_of(message(0, view("a", 1), 1)))
    assert run_recovery_drill(spark, settings(), source, job.index) == 2
    assert collect_sorted_rows(job.index.writes(), "mid") == [("a",)]


def test_console_output_is_written_once_per_batch(
    spark, inbox, settings, monkeypatch, capsys
):
    calls = []
    map_in_arrow = type(spark.range(0)).mapInArrow

    def spy_map_in_arrow(df, print_fn, schema):
        calls.append((print_fn, df.toArrow().combine_chunks().to_batches()))
        return map_in_arrow(df, print_fn, schema)

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", spy_map_in_arrow)
    inbox.add(*(message(n, view(mid, 1), 1) for n, mid in enumerate("aba")))
    EmitJob(spark, settings(), to_console=True).drain(inbox)

    [(print_fn, batches)] = calls
    assert [len(batch) for batch in print_fn(batches)] == [0]
    records = map(json.loads, capsys.readouterr().out.splitlines())
    assert sorted(record["common"]["mid"] + record["hr"] for record in records) == [
        "a01",
        "b01",
    ]


def test_batch_health_reports_decreasing_backlog_and_state_size(
    spark, odd_rows, odd_data
):
    log_rows = [row for row in odd_rows["app_log"] if row["topic"] == TOPIC]
    reference_sets = brute_force.DaySets()
    for app_open in brute_force.openings(log_rows):
        reference_sets.admit(app_open)

    batches = queries.stream_batch_health(spark, odd_data).orderBy("batch_id").collect()
    expected_backlog = len(log_rows)
    for batch in batches:
        expected_backlog -= batch.messages
        assert batch.backlog == expected_backlog
        assert batch.overran == (batch.duration_ms > 5000)
        assert batch.input_per_second > 0 and batch.processed_per_second > 0
    assert (len(batches), expected_backlog) == (3, 0)
    assert batches[-1].state_rows == len(
        reference_sets.dump(max(row["arrived_at"] for row in log_rows))
    )
