"""Queries on consumer group offsets and lag."""

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import GROUP, TOPIC
from footfall.operators import offsets, records
from footfall.schemas import MESSAGE_POSITION_KEY
from footfall.sinks.lines import write_lines
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.scratch import materialize, new_scratch_path


def _read_log_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "app_log"), read_table(
        spark, data_dir, "offset_commits"
    )


def _read_job_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), TOPIC, GROUP
    )


def offset_batch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset range of each 5-second batch in each partition."""
    return offsets.compute_batch_ranges(read_table(spark, data_dir, "app_log"))


def offset_store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest committed offset per consumer group, topic and partition."""
    return offsets.stored_offsets(read_table(spark, data_dir, "offset_commits"))


def offset_start_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return starting offsets per group and partition, and write them as one document per group."""
    messages, commits = _read_log_and_commits(spark, data_dir)
    subscriptions = read_table(spark, data_dir, "subscriptions")
    start_offsets = materialize(
        offsets.resolve_start_offsets(subscriptions, commits, messages), "positions"
    )
    documents = offsets.start_documents(start_offsets)
    write_lines(
        documents,
        "document",
        "group_id",
        output or new_scratch_path(spark, "start-documents"),
    )
    return start_offsets


def offset_resume_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that the job's consumer group has not yet processed."""
    messages = read_topic(spark, data_dir).select(
        *MESSAGE_POSITION_KEY, "msg_value", "arrived_at"
    )
    return offsets.get_unread_messages(
        messages, _read_job_offsets(spark, data_dir)
    ).drop("topic")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and partition, in records and in time."""
    return offsets.compute_consumer_lag(*_read_log_and_commits(spark, data_dir))


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a group's offset and count the messages each one replayed."""
    return offsets.find_offset_rewinds(*_read_log_and_commits(spark, data_dir))


def skipped_device_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unindexed device-days that the job would skip when resuming from committed offsets."""
    return offsets.find_skipped_device_days(
        records.openings(read_topic(spark, data_dir)),
        _read_job_offsets(spark, data_dir),
        read_table(spark, data_dir, "index_writes"),
    )


def offset_replay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset to seek to in each partition to replay the log from each day."""
    return offsets.replay_points(read_table(spark, data_dir, "app_log"))


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each group's past or ongoing commit gaps of an hour or more, with catch-up metrics."""
    return offsets.find_consumer_stalls(*_read_log_and_commits(spark, data_dir))
