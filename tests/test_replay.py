"""Tests for replaying a stored log as a stream."""

import pytest

from footfall.defaults import GROUP, TOPIC
from footfall.sources import replay
from footfall.sources.streams import StartPosition
from footfall.streaming.consumer import OffsetCommitJob
from tests.support import message, collect_sorted_rows


def test_replay_stages_only_messages_from_start_position(spark, log_of, tmp_path):
    log_df = log_of(
        *(message(n, "{}", n) for n in range(6)), message(9, "{}", topic="OTHER")
    )
    source = replay.ReplayLogSource(log_df, str(tmp_path), slices=1)
    source.stream(StartPosition(TOPIC, {0: 4}, "earliest"))
    staged_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert collect_sorted_rows(staged_df, "msg_offset") == [(4,), (5,)]


def test_large_log_is_replayed_in_more_slices_in_arrival_order(
    spark, log_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "MOST_ROWS_PER_CORE", 1)
    row_count = 12 * spark.sparkContext.defaultParallelism
    log_df = log_of(*(message(n, "{}", hours=n) for n in reversed(range(row_count))))
    source = replay.ReplayLogSource(log_df, str(tmp_path))
    source.stream(StartPosition(TOPIC, {}, "earliest"))
    source.deliver_more()
    source.deliver_more()

    delivered_df = spark.read.parquet(f"{tmp_path}/delivered")
    assert collect_sorted_rows(delivered_df, "msg_offset") == [
        (n,) for n in range(row_count // 4)
    ]


def test_staged_files_survive_stop_and_are_deleted_once_consumed(
    spark, log_of, settings, tmp_path
):
    job = OffsetCommitJob(spark, settings())
    source = job.replay_of(
        log_of(*(message(n, "{}", hours=n) for n in range(3))), slices=3
    )
    job.step(source)
    assert job.offset_store.load(TOPIC, GROUP) == {0: 1}

    job.drain(source)
    assert collect_sorted_rows(job.ledger.reports(), "batch_id", "messages") == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]
    assert list(tmp_path.glob("job/replay/**/*.parquet")) == []


def test_replay_rejects_zero_slices(log_of, tmp_path):
    with pytest.raises(ValueError, match="at least one slice"):
        replay.ReplayLogSource(log_of(), str(tmp_path), slices=0)
