"""Consumer offset operations: batch offset ranges, committed offsets and consumer lag.

A committed offset is the next offset to read, so ranges run from ``from_offset`` (inclusive) to
``until_offset`` (exclusive).
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.defaults import BATCH_SECONDS
from footfall.functions import clock, offset_bits
from footfall.operators.dedup import last_per_key
from footfall.operators.ordering import get_block_id, with_previous_value
from footfall.operators.skew import broadcast_or_salted_join, salted_join
from footfall.schemas import (
    DEVICE_DAY_KEY,
    CONSUMER_OFFSET_KEY,
    TOPIC_PARTITION_KEY,
    MESSAGE_POSITION_KEY,
)
from footfall.storage.scratch import materialize

# A consumer is considered stalled after this many minutes without a commit.
STALL_MINUTES = 60


def offset_range_aggs() -> tuple[Column, Column]:
    """Return the ``from_offset`` and ``until_offset`` aggregates for a group of messages."""
    return F.min("msg_offset").alias("from_offset"), (F.max("msg_offset") + 1).alias(
        "until_offset"
    )


def get_partition_bounds(log: DataFrame) -> DataFrame:
    """Return the offset range available in the log for each partition."""
    return log.groupBy(*TOPIC_PARTITION_KEY).agg(*offset_range_aggs())


def compute_batch_ranges(
    log: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute the offset range and distinct message count per arrival interval and partition."""
    batch_start = clock.interval_start(F.col("arrived_at"), batch_seconds).alias(
        "batch_start"
    )
    return (
        log.groupBy(batch_start, *TOPIC_PARTITION_KEY, offset_bits.word())
        .agg(*offset_range_aggs(), offset_bits.count().alias("records"))
        .groupBy("batch_start", *TOPIC_PARTITION_KEY)
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
            F.sum("records").alias("records"),
        )
    )


def stored_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit and the ``commits`` count per consumer group and partition.

    The latest commit is used even if an earlier one has a higher offset.
    """
    commit_history = commits.select(
        *CONSUMER_OFFSET_KEY, "until_offset", "commit_id", "committed_at"
    )
    return last_per_key(
        commit_history, CONSUMER_OFFSET_KEY, ["commit_id"], commits=F.count("*")
    )


def get_committed_offsets(commits: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Return the committed (topic, partition_id, until_offset) for one consumer group and topic."""
    group_commits = commits.filter(
        (F.col("topic") == topic) & (F.col("group_id") == group_id)
    )
    return stored_offsets(group_commits).select(*TOPIC_PARTITION_KEY, "until_offset")


def resolve_start_offsets(
    subscriptions: DataFrame, commits: DataFrame, log: DataFrame
) -> DataFrame:
    """Resolve the start offset for each subscription and partition.

    Uses the committed offset if there is one, and the subscription's reset policy otherwise.
    """
    bounds = get_partition_bounds(log).toDF(*TOPIC_PARTITION_KEY, "earliest", "latest")
    committed_offsets = stored_offsets(commits).select(
        *CONSUMER_OFFSET_KEY, F.col("until_offset").alias("stored")
    )
    resets_to_earliest = F.col("reset_policy") == "earliest"
    start_offset = F.coalesce(
        "stored", F.when(resets_to_earliest, F.col("earliest")), "latest"
    )
    origin = F.when(F.col("stored").isNotNull(), "stored").when(
        resets_to_earliest, "earliest"
    )
    return (
        subscriptions.join(bounds, "topic")
        .join(committed_offsets, list(CONSUMER_OFFSET_KEY), "left")
        .select(
            "group_id",
            *TOPIC_PARTITION_KEY,
            start_offset.alias("start_offset"),
            origin.otherwise("latest").alias("origin"),
            start_offset.between(F.col("earliest"), F.col("latest")).alias("in_range"),
        )
    )


def start_documents(start_offsets: DataFrame) -> DataFrame:
    """Build the Kafka source ``startingOffsets`` JSON for each consumer group."""

    def collect_sorted_map(key_col: str, value_col: str) -> Column:
        # The collected list is bounded by the number of partitions the group subscribes to.
        entries = F.collect_list(F.struct(key_col, value_col))
        sorted_entries = F.array_sort(
            entries, lambda a, b: F.when(a[key_col] < b[key_col], -1).otherwise(1)
        )
        return F.map_from_entries(sorted_entries)

    return (
        start_offsets.groupBy("group_id", "topic")
        .agg(collect_sorted_map("partition_id", "start_offset").alias("offsets"))
        .groupBy("group_id")
        .agg(F.to_json(collect_sorted_map("topic", "offsets")).alias("document"))
    )


def get_unread_messages(log: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Return the deduplicated messages at or after each partition's committed offset.

    Partitions without a committed offset are excluded.
    """
    return (
        broadcast_or_salted_join(
            log, committed_offsets, TOPIC_PARTITION_KEY, spread_by=["msg_offset"]
        )
        .filter(F.col("msg_offset") >= F.col("until_offset"))
        .select(*log.columns)
        .distinct()
    )


def _aggregate_offset_buckets(log: DataFrame, target_offsets: DataFrame) -> DataFrame:
    """Aggregate the log to a ``_count`` and earliest arrival time per offset bitmap word.

    Words that contain a target offset are aggregated per offset instead.
    """
    target_words = target_offsets.select(
        *TOPIC_PARTITION_KEY, offset_bits.word(), F.lit(True).alias("marked")
    ).distinct()
    messages = log.select(*MESSAGE_POSITION_KEY, "arrived_at", offset_bits.word())
    bucket = F.when(F.col("marked"), F.col("msg_offset")).otherwise(F.col("word"))
    return (
        broadcast_or_salted_join(
            messages,
            target_words,
            [*TOPIC_PARTITION_KEY, "word"],
            spread_by=["msg_offset"],
            how="left",
        )
        .groupBy(*TOPIC_PARTITION_KEY, bucket.alias("cell"))
        .agg(
            offset_bits.count().alias("_count"), F.min("arrived_at").alias("arrived_at")
        )
        .withColumnRenamed("cell", "msg_offset")
    )


def compute_backlog(log: DataFrame, target_offsets: DataFrame) -> DataFrame:
    """Compute the backlog at or after each distinct position in ``target_offsets``.

    Adds ``tail_records`` (the distinct offset count) and ``oldest_arrival`` (null if the backlog
    is empty). Targets are unioned and sorted with the messages, so the cost scales with the sum
    of the input sizes rather than their product. Only offset blocks that contain a target are
    processed row by row.
    """
    block_key = [*TOPIC_PARTITION_KEY, "_block"]
    target_offsets = (
        target_offsets.select(*MESSAGE_POSITION_KEY)
        .distinct()
        .withColumn("_count", F.lit(0))
    )
    buckets_and_targets = _aggregate_offset_buckets(log, target_offsets).unionByName(
        target_offsets, allowMissingColumns=True
    )
    buckets_and_targets = materialize(buckets_and_targets, "cells").withColumn(
        "_block", get_block_id("msg_offset")
    )

    def aggregate_preceding_rows(window: WindowSpec) -> tuple[Column, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_count").over(frame), F.lit(0)), F.min(
            "arrived_at"
        ).over(frame)

    block_desc_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy(
        F.desc("_block")
    )
    later_count, later_arrival = aggregate_preceding_rows(block_desc_window)
    target_blocks = (
        buckets_and_targets.groupBy(*block_key)
        .agg(
            F.bool_or(F.col("_count") == 0).alias("_marked"),
            F.sum("_count").alias("_count"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .withColumns({"_later_count": later_count, "_later_arrival": later_arrival})
        .filter("_marked")
        .select(*block_key, "_later_count", "_later_arrival")
    )
    in_block_count, in_block_arrival = aggregate_preceding_rows(
        Window.partitionBy(*block_key).orderBy(F.desc("msg_offset"), F.desc("_count"))
    )
    backlog_cols = {
        "tail_records": in_block_count + F.col("_later_count"),
        "oldest_arrival": F.least(in_block_arrival, F.col("_later_arrival")),
    }
    return (
        buckets_and_targets.join(target_blocks, block_key)
        .withColumns(backlog_cols)
        .filter(F.col("_count") == 0)
        .select(*MESSAGE_POSITION_KEY, *backlog_cols)
    )


def compute_consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the log end offset, unread count and oldest unread arrival per committed offset."""
    committed_offsets = stored_offsets(commits).withColumnRenamed(
        "until_offset", "msg_offset"
    )
    committed_offsets = materialize(
        committed_offsets.select(*CONSUMER_OFFSET_KEY, "msg_offset"), "stored-offsets"
    )
    return (
        committed_offsets.join(
            compute_backlog(log, committed_offsets), list(MESSAGE_POSITION_KEY)
        )
        .join(get_partition_bounds(log), list(TOPIC_PARTITION_KEY), "left")
        .select(
            *CONSUMER_OFFSET_KEY,
            F.col("msg_offset").alias("until_offset"),
            F.col("until_offset").alias("end_offset"),
            F.col("tail_records").alias("unread_records"),
            F.col("oldest_arrival").alias("oldest_unread_at"),
        )
    )


def _with_range_record_count(
    commits: DataFrame,
    log: DataFrame,
    from_offset_col: str,
    until_offset_col: str,
    output_col: str,
) -> DataFrame:
    """Add the number of distinct log offsets in each commit's range, or 0 for a reversed range."""
    # The count for a range is the backlog at its start minus the backlog at its end.
    endpoints = materialize(commits, "ranges").select(
        "*",
        F.posexplode(F.array(from_offset_col, until_offset_col)).alias(
            "_end", "msg_offset"
        ),
    )
    record_count = F.sum(
        F.when(F.col("_end") == 0, 1).otherwise(-1) * F.col("tail_records")
    )
    return (
        salted_join(
            endpoints,
            compute_backlog(log, endpoints),
            MESSAGE_POSITION_KEY,
            spread_by=["commit_id"],
        )
        .groupBy(*commits.columns)
        .agg(F.greatest(record_count, F.lit(0)).alias(output_col))
    )


def find_offset_rewinds(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer offset, with the number of messages each replays."""
    rewinds = (
        with_previous_value(
            commits, CONSUMER_OFFSET_KEY, "commit_id", "until_offset", "previous_offset"
        )
        .filter(F.col("until_offset") < F.col("previous_offset"))
        .select("commit_id", *CONSUMER_OFFSET_KEY, "previous_offset", "until_offset")
    )
    return _with_range_record_count(
        rewinds, log, "until_offset", "previous_offset", "replayed_records"
    )


def find_consumer_stalls(
    log: DataFrame, commits: DataFrame, stall_minutes: int = STALL_MINUTES
) -> DataFrame:
    """Find gaps of at least ``stall_minutes`` in a consumer group's commits for a topic.

    ``resumed_at`` is null if the stall is ongoing as of the latest message or commit.
    ``catch_up_records`` counts the messages covered by the first commits after the stall, or those
    still unread if it is ongoing. This distinguishes a failed or stuck consumer from an idle topic.
    """
    group_key = ["topic", "group_id"]
    threshold_us = stall_minutes * 60_000_000
    timestamps = log.select("arrived_at").union(commits.select("committed_at"))
    (now_us,) = timestamps.agg(F.unix_micros(F.max("arrived_at"))).first()

    # Periods are as long as the stall threshold, so a stall always crosses a period boundary and
    # only the first and last commit of each period need to be sorted.
    commit = F.struct("committed_at", "commit_id", "until_offset")
    first_last_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
    period = clock.interval_start(F.col("committed_at"), stall_minutes * 60).alias(
        "period"
    )
    period_commits = commits.withColumns({"first": commit, "last": commit}).groupBy(
        *CONSUMER_OFFSET_KEY, period
    )
    period_commits = materialize(period_commits.agg(*first_last_aggs), "saves")

    period_window = Window.partitionBy(*group_key).orderBy("period")
    stalled_at = F.col("last.committed_at")
    resumed_at = F.col("resumed_at")
    gap_us = F.coalesce(F.unix_micros(resumed_at), F.lit(now_us)) - F.unix_micros(
        stalled_at
    )
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    periods = (
        period_commits.groupBy(*group_key, "period")
        .agg(*first_last_aggs)
        .withColumn("resumed_at", F.lead("first.committed_at").over(period_window))
        .withColumn("stalled_at", F.when(gap_us >= threshold_us, stalled_at))
        .withColumn("stall", F.count("stalled_at").over(preceding_window))
    )

    # Group a partition's commits between two stalls into a run, keyed by the stall that ends it.
    stall_window = Window.partitionBy(*CONSUMER_OFFSET_KEY).orderBy("stall")
    is_open = resumed_at.isNull() & F.col("stalled_at").isNotNull()
    open_stall = F.max(F.when(is_open, F.col("stall"))).over(
        Window.partitionBy(*group_key)
    )
    runs = periods.select(*group_key, "period", "stall", open_stall.alias("open_stall"))
    catch_up_ranges = (
        period_commits.join(runs, [*group_key, "period"])
        .groupBy(*CONSUMER_OFFSET_KEY, "stall", "open_stall")
        .agg(*first_last_aggs)
        .select(
            *CONSUMER_OFFSET_KEY,
            "last.commit_id",
            F.coalesce(F.lead("stall").over(stall_window) - 1, "open_stall").alias(
                "ended"
            ),
            F.col("last.until_offset").alias("from_offset"),
            F.lead("first.until_offset", 1, 2**63 - 1)
            .over(stall_window)
            .alias("until_offset"),
        )
        .dropna(subset="ended")
    )
    catch_up_counts = (
        _with_range_record_count(
            catch_up_ranges, log, "from_offset", "until_offset", "records"
        )
        .groupBy(*group_key, F.col("ended").alias("stall"))
        .agg(F.sum("records").alias("catch_up_records"))
    )
    return (
        periods.dropna(subset="stalled_at")
        .join(catch_up_counts, [*group_key, "stall"], "left")
        .fillna({"catch_up_records": 0})
        .select(*group_key, "stalled_at", "resumed_at", "catch_up_records")
    )


def get_first_offsets_since(log: DataFrame, day: date) -> DataFrame:
    """Return each partition's lowest offset arriving on or after UTC ``day`` as ``from_offset``."""
    messages_since = log.filter(
        F.col("arrived_at") >= datetime.combine(day, time(), UTC)
    )
    return get_partition_bounds(messages_since).drop("until_offset")


def replay_points(log: DataFrame) -> DataFrame:
    """Return the offset to replay from for each partition and UTC arrival day.

    ``start_offset`` is the lowest offset that arrived on or after that day, and
    ``replayed_records`` is the number of records from that offset to the end of the log.
    """
    day_desc_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy(F.desc("day"))
    replay_offsets = (
        log.groupBy(*TOPIC_PARTITION_KEY, clock.arrival_day().alias("day"))
        .agg(F.min("msg_offset").alias("msg_offset"))
        .withColumn("msg_offset", F.min("msg_offset").over(day_desc_window))
    )
    replay_offsets = materialize(replay_offsets, "replay-points")
    return replay_offsets.join(
        compute_backlog(log, replay_offsets), list(MESSAGE_POSITION_KEY)
    ).select(
        *TOPIC_PARTITION_KEY,
        clock.format_date(F.col("day")).alias("arrival_day"),
        F.col("msg_offset").alias("start_offset"),
        F.col("tail_records").alias("replayed_records"),
    )


def find_skipped_device_days(
    session_starts: DataFrame,
    committed_offsets: DataFrame,
    written_device_days: DataFrame,
) -> DataFrame:
    """Find unwritten device-days that resuming from ``committed_offsets`` would skip entirely.

    A session start is skipped if it precedes the committed offset or its partition has none.
    """
    distinct_starts = session_starts.select(
        *MESSAGE_POSITION_KEY, *DEVICE_DAY_KEY, "ts"
    ).distinct()
    offset = F.col("msg_offset")
    start_offset = F.col("until_offset")
    return (
        broadcast_or_salted_join(
            distinct_starts,
            committed_offsets,
            TOPIC_PARTITION_KEY,
            spread_by=["msg_offset"],
            how="left",
        )
        .groupBy(*DEVICE_DAY_KEY)
        .agg(
            F.count_if(offset < start_offset).alias("behind_offset"),
            F.count_if(start_offset.isNull()).alias("without_offset"),
            F.min("ts").alias("first_ts"),
            F.count_if(offset >= start_offset).alias("_unread"),
        )
        .filter(F.col("_unread") == 0)
        .drop("_unread")
        .join(
            written_device_days.select(*DEVICE_DAY_KEY).distinct(),
            list(DEVICE_DAY_KEY),
            "left_anti",
        )
    )
