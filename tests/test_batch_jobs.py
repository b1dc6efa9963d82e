"""Tests for batch job outputs and rerun behavior."""

import json
from datetime import date

import pytest

from footfall.jobs import cleaning, daily_table
from footfall.jobs.days import ALL_DAYS, DayRange
from footfall.jobs.incremental import IncrementalLoad
from footfall.jobs.index_merge import merge_log
from footfall.operators import indexing, records
from footfall.operators.dedup import daily_actives
from footfall.plans.offsets.queries import offset_start_positions
from footfall.schemas import MESSAGE_POSITION_KEY
from footfall.sinks.daily_index import DailyIndexes
from footfall.sources.archive import write_archive
from footfall.sources.catalog import read_table
from footfall.storage.table import ParquetTable, create_small_df
from tests.support import message, collect_sorted_rows, view


def list_directory(directory) -> list[str]:
    return sorted(entry.name for entry in directory.glob("[!._]*"))


def test_day_range_is_inclusive_with_microsecond_precision(log_of):
    microsecond = 1 / 3_600_000_000
    arrival_hours = [-microsecond, 0, 48 - microsecond, 48]
    log_df = log_of(*(message(n, None, hours) for n, hours in enumerate(arrival_hours)))
    day_range = DayRange(date(2024, 3, 1), date(2024, 3, 2))
    assert collect_sorted_rows(
        log_df.filter(day_range.holds_arrival()), "msg_offset"
    ) == [(1,), (2,)]
    assert log_df.filter(ALL_DAYS.holds_arrival()).count() == 4
    with pytest.raises(ValueError, match="after the last"):
        DayRange(day_range.last, day_range.first)


def test_backfill_overwrites_only_affected_partitions(spark, log_of, tmp_path):
    initial_log_df = log_of(
        message(0, view("a", 1)), message(1, view("b", 25)), message(2, "{}")
    )
    daily_table.backfill(initial_log_df, str(tmp_path))
    devices_df = daily_table.backfill(
        log_of(message(3, view("c", 26), 26)), str(tmp_path)
    )

    assert collect_sorted_rows(devices_df, "dt", "mid") == [
        ("2024-03-01", "a"),
        ("2024-03-02", "c"),
    ]
    assert list_directory(tmp_path / "devices") == ["dt=2024-03-01", "dt=2024-03-02"]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine_df, "msg_offset", "reason") == [(2, "bad_ts")]


def test_archive_replay_breaks_ties_by_content_and_tags_rejects_with_file(
    spark, log_of, tmp_path
):
    multiline_json = json.dumps(json.loads(view("a", 1, ch="web")), indent=1).replace(
        "\n", "\r\n"
    )
    log_df = log_of(
        message(0, view("a", 1, uid="7")),
        message(1, multiline_json, 30),
        message(2, None),
        message(3, "[]", 30),
    )
    write_archive(log_df, f"{tmp_path}/archive")
    devices_df = daily_table.replay_archive(spark, f"{tmp_path}/archive", str(tmp_path))

    assert list_directory(tmp_path / "archive") == [
        "arrival_day=2024-03-01",
        "arrival_day=2024-03-02",
    ]
    assert collect_sorted_rows(devices_df, "mid", "uid", "ch") == [("a", None, "web")]
    (rejected_row,) = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert (rejected_row.reason, rejected_row.msg_value) == ("not_object", "[]")
    assert "/archive/arrival_day=2024-03-02/" in rejected_row.file_name


def test_incremental_load_recovers_and_is_idempotent(
    spark, log_of, tmp_path, monkeypatch
):
    log_df = log_of(
        message(0, view("seen", 1), 1),
        message(1, view("a", 5), 5),
        message(2, view("a", 2), 24),
        message(3, view("b", 3), 24),
        message(4, view("c", 48), 48),
    )
    load = IncrementalLoad(spark, str(tmp_path))
    load.seed(
        create_small_df(
            spark, [{"dt": "2024-03-01", "mid": "seen"}], "dt string, mid string"
        )
    )
    load.run(log_df, date(2024, 3, 1))

    def fail(*args):
        raise OSError("could not record progress")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "append_few", fail)
        load.run(log_df, date(2024, 3, 3))
    assert load.loaded_through() == date(2024, 3, 1)

    for day in (2, 2, 3, 1):
        load.run(log_df, date(2024, 3, day))
    assert load.loaded_through() == date(2024, 3, 3)
    assert collect_sorted_rows(load.devices(), "mid", "hr", "load_day") == [
        ("a", "05", "2024-03-01"),
        ("b", "03", "2024-03-02"),
        ("c", "00", "2024-03-03"),
    ]


def test_every_offset_is_either_accepted_or_rejected(spark, odd_data, tmp_path):
    log_df = read_table(spark, odd_data, "app_log")
    rejected_df = cleaning.split_rejects(log_df, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")

    output_keys = collect_sorted_rows(
        rejected_df, *MESSAGE_POSITION_KEY
    ) + collect_sorted_rows(accepted_df, *MESSAGE_POSITION_KEY)
    assert sorted(output_keys) == collect_sorted_rows(
        log_df.distinct(), *MESSAGE_POSITION_KEY
    )
    assert len(list_directory(tmp_path / "rejects")) == 5


def test_deduplicate_keeps_rows_intact(spark, odd_data, tmp_path):
    log_df = read_table(spark, odd_data, "app_log")
    deduplicated_df = cleaning.deduplicate(log_df, f"{tmp_path}/cleaned")
    assert set(collect_sorted_rows(deduplicated_df, *log_df.columns)) < set(
        collect_sorted_rows(log_df)
    )


def test_strict_load_is_all_or_nothing(log_of, tmp_path):
    valid_rows = [
        message(0, view("a", 1)),
        message(0, view("a", 1)),
        message(2, view("b", 1)),
    ]
    with pytest.raises(records.InvalidRecordError, match="partition 0, offset 1"):
        cleaning.StrictLoad.validate(log_of(*valid_rows, message(1, None))).publish(
            f"{tmp_path}/records"
        )
    assert list_directory(tmp_path) == []

    load = cleaning.StrictLoad.validate(log_of(*valid_rows))
    assert collect_sorted_rows(load.publish(f"{tmp_path}/records"), "mid") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(load.report.drop("topic")) == [(0, None, None, 2, 0, 0)]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, log_of, tmp_path
):
    existing_events = [view("a", 1), view("a", 25, uid="7"), view("b", 25)]
    session_starts_df = records.openings(
        log_of(*(message(n, event) for n, event in enumerate(existing_events)))
    )
    indexes = DailyIndexes(spark, f"{tmp_path}/indexes")
    indexes.replace_days(
        indexing.with_event_index_day(daily_actives(session_starts_df))
    )
    original_files = list_directory(tmp_path / "indexes/index_day=20240301")

    log_df = log_of(message(3, view("a", 26)), message(4, view("c", 26)))
    for expected_outcome in ("inserted", "replaced"):
        changes_df = merge_log(log_df, indexes, f"{tmp_path}/quarantine")
        assert collect_sorted_rows(changes_df, "mid", "outcome") == [
            ("a", "replaced"),
            ("c", expected_outcome),
        ]
        assert collect_sorted_rows(
            indexes.documents(), "index_day", "mid", "hr", "uid"
        ) == [
            ("20240301", "a", "01", None),
            ("20240302", "a", "02", None),
            ("20240302", "b", "01", None),
            ("20240302", "c", "02", None),
        ]
    assert list_directory(tmp_path / "indexes/index_day=20240301") == original_files


def test_starting_offsets_json_lists_every_partition_per_group(
    spark, odd_data, tmp_path
):
    expected = {}
    for row in offset_start_positions(spark, odd_data, str(tmp_path)).collect():
        offsets_by_topic = expected.setdefault(row.group_id, {})
        offsets_by_topic.setdefault(row.topic, {})[
            str(row.partition_id)
        ] = row.start_offset

    documents = collect_sorted_rows(spark.read.text(str(tmp_path)), "group_id", "value")
    assert [(group, json.loads(text)) for group, text in documents] == sorted(
        expected.items()
    )
