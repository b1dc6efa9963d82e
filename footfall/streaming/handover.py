"""Run all consumer groups from a shared offset store, the only state carried between runs."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import groupby

from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.operators.dedup import (
    DuplicateOffsets,
    flagged_repeats,
    has_duplicate_offset,
    build_offset_bitmaps,
)
from footfall.operators.offsets import get_partition_bounds
from footfall.schemas import APP_LOG_SCHEMA, CONSUMER_OFFSET_KEY, TOPIC_PARTITION_KEY
from footfall.sources.replay import ReplayLogSource
from footfall.sources.streams import StartPosition
from footfall.storage.scratch import cached
from footfall.storage.table import create_small_df
from footfall.streaming.consumer import OffsetCommitJob, write_new_messages
from footfall.streaming.job import StreamSettings
from footfall.streaming.ledger import collect_partition_ranges, range_summary_aggs
from footfall.streaming.tables import BatchTable

_MAX_CONCURRENT_TOPICS = 8
_MAX_CONCURRENT_GROUPS = 8
_BOUNDS_SCHEMA = "topic string, partition_id bigint, from_offset bigint"
_CONSUMER_POSITION_SCHEMA = "topic string, group_id string, partition_id bigint, start bigint, until_offset bigint"


class CopyJob(OffsetCommitJob):
    """Appends each message, valid or not, to ``messages`` exactly once, then commits its offset."""

    reads = (
        "topic",
        "partition_id",
        "msg_offset",
        "msg_key",
        "msg_value",
        "arrived_at",
    )

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        # zstd compresses raw JSON to about half the size of Snappy, Spark's default codec.
        self.messages = BatchTable(
            spark, self.path("messages"), APP_LOG_SCHEMA, compression="zstd"
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return messages

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Compute offset ranges and duplicates in one scan, caching only one row per 64 offsets.
        with cached(build_offset_bitmaps(batch_df, *range_summary_aggs())) as cached_df:
            # The bitmaps are small, so cap their partition count at that of the batch.
            bitmaps = cached_df.coalesce(max(batch_df.rdd.getNumPartitions(), 1))
            ranges = collect_partition_ranges(
                bitmaps, subtotals=True, repeats=F.count_if(has_duplicate_offset())
            )
            duplicates = DuplicateOffsets(
                bitmaps.filter(has_duplicate_offset()),
                sum(row.repeats for row in ranges),
            )
            if message_count := sum(row.messages for row in ranges):
                reread = self._reread(batch_id, ranges)
                with flagged_repeats(batch_df, message_count, duplicates) as flagged_df:
                    write_new_messages(self.messages, flagged_df, batch_id, reread)
        self._commit(batch_id, ranges, {})


def consume_all(
    subscriptions: DataFrame, log: DataFrame, offset_store: str, work_dir: str
) -> DataFrame:
    """Consume ``log`` with a new job per subscription, resuming only from the offset store.

    Jobs on the same topic share one replay, each with its own start offsets and output table.
    Returns the consumed offset range and ``records`` count per consumer group and topic partition.
    """
    spark = log.sparkSession

    def create_job(job_index: int, subscription: Row) -> CopyJob:
        topic = subscription.topic
        group = subscription.group_id
        reset = "earliest" if subscription.reset_policy == "earliest" else "latest"
        options = {"reset": reset, "offset_store": offset_store}
        return CopyJob(
            spark, StreamSettings(f"{work_dir}/{job_index}", topic, group, **options)
        )

    def get_job_result(
        job: CopyJob, start: StartPosition
    ) -> tuple[list[dict], DataFrame]:
        topic = job.settings.topic
        group = job.settings.group
        group_key = {"topic": topic, "group_id": group}
        positions = [
            group_key
            | {"partition_id": p, "start": start.offsets.get(p), "until_offset": end}
            for p, end in job.offset_store.load(topic, group).items()
        ]
        return positions, job.messages.read().withColumn("group_id", F.lit(group))

    def consume_topic(
        topic_index: int, jobs: list[CopyJob]
    ) -> list[tuple[list[dict], DataFrame]]:
        replay = ReplayLogSource(
            log.select(*CopyJob.reads), f"{work_dir}/replay/{topic_index}", slices=1
        )
        topic = jobs[0].settings.topic
        end_offsets = {
            row.partition_id: row.until_offset for row in bounds if row.topic == topic
        }
        start_positions = list(
            group_pool.map(lambda job: job.first_start(replay, end_offsets), jobs)
        )
        for sources in replay.shared(start_positions):
            list(group_pool.map(CopyJob.drain, jobs, sources))
        return list(group_pool.map(get_job_result, jobs, start_positions))

    # Start the Py4J callback server up front so the threads do not race to start it.
    ensure_callback_server_started(spark.sparkContext._gateway)
    groups = (
        subscriptions.coalesce(1).sortWithinPartitions("topic", "group_id").collect()
    )
    # Collect the bounds once (one row per partition) for all start positions and the final result.
    is_subscribed = F.col("topic").isin(list({row.topic for row in groups}))
    bounds = get_partition_bounds(log.filter(is_subscribed)).collect()
    with (
        ThreadPoolExecutor(_MAX_CONCURRENT_GROUPS) as group_pool,
        ThreadPoolExecutor(_MAX_CONCURRENT_TOPICS) as topic_pool,
    ):
        jobs = group_pool.map(create_job, range(len(groups)), groups)
        jobs_by_topic = [
            list(topic_jobs)
            for _, topic_jobs in groupby(jobs, lambda job: job.settings.topic)
        ]
        results_by_topic = topic_pool.map(
            consume_topic, range(len(jobs_by_topic)), jobs_by_topic
        )
        results = [
            result for topic_results in results_by_topic for result in topic_results
        ]

    positions_df = create_small_df(
        spark, (row for rows, _ in results for row in rows), _CONSUMER_POSITION_SCHEMA
    )
    consumed_dfs = (
        df.select(*CONSUMER_OFFSET_KEY)
        for df in [positions_df.limit(0), *(m for _, m in results)]
    )
    counts = reduce(DataFrame.union, consumed_dfs).groupBy(*CONSUMER_OFFSET_KEY).count()
    return (
        positions_df.join(
            create_small_df(spark, map(Row.asDict, bounds), _BOUNDS_SCHEMA),
            list(TOPIC_PARTITION_KEY),
        )
        .join(counts, list(CONSUMER_OFFSET_KEY), "left")
        .select(
            "group_id",
            *TOPIC_PARTITION_KEY,
            F.coalesce("start", "from_offset").alias("from_offset"),
            "until_offset",
            F.coalesce("count", F.lit(0)).alias("records"),
        )
    )
