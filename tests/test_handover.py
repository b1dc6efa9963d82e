"""Tests that each consumer group stores every message once, without redundant I/O or shuffles."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.defaults import TOPIC
from footfall.operators import dedup
from footfall.schemas import APP_LOG_SCHEMA, SUBSCRIPTIONS_SCHEMA
from footfall.sinks.offset_store import OffsetStore
from footfall.sources import replay
from footfall.storage.table import create_small_df
from footfall.streaming.handover import CopyJob, consume_all
from tests.support import message, collect_sorted_rows, write_parquet


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


@pytest.fixture
def consume(spark, settings, tmp_path):
    """Return a function that consumes a log with consumer groups a and b.

    Group a has saved offsets for two partitions, and group b for one.
    """
    store = OffsetStore(spark, settings().offset_store)
    store.save(TOPIC, "a", {0: 1, 1: 2})
    store.save(TOPIC, "b", {0: 3})
    rows = (
        {"group_id": group_id, "topic": TOPIC, "reset_policy": "earliest"}
        for group_id in "ab"
    )
    subscriptions_df = create_small_df(spark, rows, SUBSCRIPTIONS_SCHEMA)
    return lambda log_df: collect_sorted_rows(
        consume_all(
            subscriptions_df, log_df, settings().offset_store, f"{tmp_path}/run"
        ).drop("topic")
    )


def test_consumer_groups_on_same_topic_share_one_log_copy(
    consume, log_of, written, tmp_path
):
    log_df = log_of(
        *(message(n, "{}", n, partition) for n in range(4) for partition in (0, 1))
    )
    expected = [
        ("a", 0, 1, 4, 3),
        ("a", 1, 2, 4, 2),
        ("b", 0, 3, 4, 1),
        ("b", 1, 0, 4, 4),
    ]
    assert consume(log_df) == expected
    assert sum("span" in df.columns for df in written) == 1

    parquet_files = list(tmp_path.glob("run/**/*.parquet"))
    assert {file.parents[1] for file in parquet_files} == {
        tmp_path / f"run/{n}/messages" for n in (0, 1)
    }
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in parquet_files
    } == {"ZSTD"}


def test_shared_log_copy_survives_consumer_group_crash(
    spark, consume, log_of, monkeypatch
):
    monkeypatch.setattr(replay, "MOST_ROWS_PER_CORE", 4)
    end_offset = 12 * spark.sparkContext.defaultParallelism + 1
    commit = CopyJob._commit
    log_df = log_of(*(message(n, "{}", hours=n) for n in range(end_offset)))

    def commit_or_fail(job, batch_id, *args):
        if (job.settings.group, batch_id) == ("b", 1):
            raise OSError("made up for the test")
        commit(job, batch_id, *args)

    monkeypatch.setattr(CopyJob, "_commit", commit_or_fail)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        consume(log_df)
    monkeypatch.setattr(CopyJob, "_commit", commit)
    assert consume(log_df) == [
        ("a", 0, 1, end_offset, end_offset - 1),
        ("b", 0, 3, end_offset, end_offset - 3),
    ]


def with_read_counter(df, column: str):
    """Return an instrumented DataFrame and an accumulator counting reads of a string column."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: read_count.add(1) or value, useArrow=False
    ).asNondeterministic()
    return df.withColumn(column, counting_udf(column)), read_count


def test_additional_consumer_groups_do_not_add_log_scans(spark, tmp_path):
    write_parquet(
        tmp_path / "log.parquet", [message(n, "{}") for n in range(3)], APP_LOG_SCHEMA
    )

    def count_rows_read(group_ids: str) -> int:
        log_df, read_count = with_read_counter(
            spark.read.parquet(f"{tmp_path}/log.parquet"), "topic"
        )
        subscriptions_df = create_small_df(
            spark,
            ({"group_id": group_id, "topic": TOPIC} for group_id in group_ids),
            SUBSCRIPTIONS_SCHEMA,
        )
        result_df = consume_all(
            subscriptions_df,
            log_df,
            f"{tmp_path}/{group_ids}/store",
            f"{tmp_path}/{group_ids}/run",
        )
        assert collect_sorted_rows(result_df) == [
            (group_id, TOPIC, 0, 3, 3, 0) for group_id in group_ids
        ]
        return read_count.value

    assert count_rows_read("abc") == count_rows_read("a")


@pytest.mark.usefixtures("as_if_large")
def test_single_batch_scan_finds_offset_ranges_and_duplicates(
    spark, inbox, settings, monkeypatch
):
    job = CopyJob(spark, settings())
    reads_before_write = []
    write_batch = job.write_batch

    def spy_write_batch(df, batch_id):
        df, read_count = with_read_counter(df, "topic")
        monkeypatch.setattr(
            job.messages,
            "write",
            lambda *_: reads_before_write.append(read_count.value),
        )
        write_batch(df.filter(F.col("topic") == TOPIC), batch_id)

    monkeypatch.setattr(job, "write_batch", spy_write_batch)
    inbox.add(*(message(n, "{}") for n in (3, 3, 64, 200)))
    job.drain(inbox)
    report = job.ledger.reports().first()
    assert (report.messages, report.ranges) == (4, [(0, 3, 201)])
    assert reads_before_write == [4]


@pytest.mark.parametrize("few_messages", [0, 100])
def test_handles_null_reset_policies_idle_topics_and_duplicate_offsets(
    spark, log_of, tmp_path, monkeypatch, few_messages
):
    monkeypatch.setattr(dedup, "FEW_MESSAGES", few_messages)
    store = OffsetStore(spark, f"{tmp_path}/store")
    store.save(TOPIC, "b", {0: 70, 9: 4})
    store.save(TOPIC, "c", {0: 500})
    rows = [
        ("a", TOPIC, "earliest"),
        ("a", "IDLE", None),
        ("b", TOPIC, None),
        ("c", TOPIC, ""),
    ]
    columns = ("group_id", "topic", "reset_policy")
    subscriptions_df = create_small_df(
        spark, (dict(zip(columns, row)) for row in rows), SUBSCRIPTIONS_SCHEMA
    )
    duplicates = [message(5, None), message(70, "")] * 2
    conflicts = [message(2, payload, partition=1) for payload in (None, "{}")]
    log_df = log_of(
        *duplicates,
        *conflicts,
        message(900, "{}", topic="OTHER"),
        message(901, "", topic=None),
    )

    assert collect_sorted_rows(
        consume_all(subscriptions_df, log_df, f"{tmp_path}/store", f"{tmp_path}/run")
    ) == [
        ("a", TOPIC, 0, 5, 71, 2),
        ("a", TOPIC, 1, 2, 3, 2),
        ("b", TOPIC, 0, 70, 71, 1),
        ("b", TOPIC, 1, 3, 3, 0),
        ("c", TOPIC, 0, 500, 500, 0),
        ("c", TOPIC, 1, 3, 3, 0),
    ]
    assert store.load(TOPIC, "b") == {0: 71, 1: 3, 9: 4}
    assert store.load("IDLE", "a") == {}


def test_large_batch_shuffles_only_duplicates(spark, log_of, settings, monkeypatch):
    offsets_df = (
        spark.range(120_000).union(spark.range(0, 120_000, 100)).toDF("msg_offset")
    )
    log_df = offsets_df.crossJoin(
        F.broadcast(log_of(message(0, "{}")).drop("msg_offset"))
    )
    job = CopyJob(spark, settings())
    shuffled_counts = []
    write = job.messages.write

    def spy_write(df, batch_id):
        # Disable AQE on the stream's own session, as an adaptive plan would hide its operators.
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        shuffled_counts.append(count_shuffled_rows(plan))
        write(df, batch_id)

    monkeypatch.setattr(job.messages, "write", spy_write)
    job.drain(job.replay_of(log_df, slices=1))
    stored_df = job.messages.read()
    assert stored_df.count() == stored_df.distinct().count() == 120_000
    assert 1_200 <= sum(shuffled_counts) <= 2_400


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("most_words", [0, 100])
def test_redelivered_messages_are_stored_exactly_once(
    spark, inbox, settings, monkeypatch, most_words
):
    monkeypatch.setattr(dedup, "MOST_REPEATED_WORDS", most_words)
    delivery_counts = {
        -1: 2,
        0: 1,
        1: 2,
        63: 2,
        64: 3,
        65: 1,
        128: 4,
        129: 1,
        192: 3,
        193: 2,
        2**40: 5,
    }
    initial_messages = [
        message(n, None) for n, count in delivery_counts.items() for _ in range(count)
    ]
    job = CopyJob(spark, settings())
    inbox.add(*initial_messages[::2], message(1, "{}", partition=1))
    inbox.add(*initial_messages[1::2])
    job.drain(inbox)
    inbox.add(message(0, None), message(2, None), message(2, "{}", partition=1))
    job.drain(inbox)

    expected = [*((0, n) for n in sorted([*delivery_counts, 2])), (1, 1), (1, 2)]
    assert (
        collect_sorted_rows(job.messages.read(), "partition_id", "msg_offset")
        == expected
    )
