"""Queries that run a streaming job over a replay of the stored log and return its output.

The replay splits the log into a few arrival-time slices, one per micro-batch. Some queries simulate
a deployment by stopping the job after the first slice and restarting it from its checkpoint.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.offsets import stored_offsets
from footfall.schemas import CONSUMER_OFFSET_KEY
from footfall.sinks.offset_store import OffsetStore
from footfall.sources.catalog import read_table
from footfall.sources.replay import ReplayLogSource
from footfall.storage.scratch import new_scratch_path
from footfall.streaming.consumer import OffsetCommitJob
from footfall.streaming.dau_jobs import BatchCountJob, EmitJob, IndexJob, SeenStateJob
from footfall.streaming.handover import consume_all
from footfall.streaming.job import StreamJob, StreamSettings
from footfall.streaming.landing import LandingJob, SplitJob
from footfall.streaming.recovery_drill import run_recovery_drill
from footfall.streaming.stateful_jobs import (
    DashboardJob,
    LateCutoffJob,
    NewDevicesJob,
    OnlineDevicesJob,
)


def _build_earliest_settings(
    spark: SparkSession, output: str | None, **settings
) -> StreamSettings:
    return StreamSettings(
        output or new_scratch_path(spark, "stream"), reset="earliest", **settings
    )


def _build_settings_with_offset_store(
    spark: SparkSession, data_dir: str, output: str | None, **settings
) -> StreamSettings:
    """Build settings with an offset store copied from ``data_dir``, leaving the source intact."""
    output_dir = output or new_scratch_path(spark, "stream")
    store_path = f"{output_dir}/offset_store"
    OffsetStore(spark, store_path).seed(read_table(spark, data_dir, "offset_commits"))
    return StreamSettings(output_dir, offset_store=store_path, **settings)


def _create_replay_source(
    job: StreamJob, data_dir: str, slices: int = 2
) -> ReplayLogSource:
    return job.replay_of(read_table(job.spark, data_dir, "app_log"), slices)


def _drain_with_restart(job: StreamJob, data_dir: str) -> None:
    source = _create_replay_source(job, data_dir)
    job.step(source)
    job.drain(source)


def dau_index_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the main job from stored offsets and seen sets, indexing by arrival day."""
    job = IndexJob(
        spark,
        _build_settings_with_offset_store(spark, data_dir, output),
        index_day="arrival",
    )
    job.day_sets.seed(read_table(spark, data_dir, "seen_devices"))
    _drain_with_restart(job, data_dir)
    return job.index.documents()


def dau_resume_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume from offsets and seen sets, emitting each device-day's first session start as JSON."""
    job = EmitJob(spark, _build_settings_with_offset_store(spark, data_dir, output))
    job.day_sets.seed(read_table(spark, data_dir, "seen_devices"))
    _drain_with_restart(job, data_dir)
    return job.emitted.read()


def dau_seen_state_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily seen sets over the full log and return the members of unexpired sets."""
    job = SeenStateJob(spark, _build_earliest_settings(spark, output))
    job.drain(_create_replay_source(job, data_dir))
    return job.day_sets.dump()


def dau_batch_count_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the session starts and newly seen devices in each 5-second batch."""
    job = BatchCountJob(spark, _build_earliest_settings(spark, output))
    job.drain(_create_replay_source(job, data_dir))
    return job.counts()


def dau_live_service_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job as a service with a 5-second trigger, indexing by processing date.

    The stored log replaces the broker and a Parquet journal replaces the search cluster, so the
    service stops at the end of the log. ``footfall stream index`` connects to the real systems.
    """
    job = IndexJob(
        spark,
        _build_settings_with_offset_store(spark, data_dir, output),
        index_day="clock",
    )
    job.serve(_create_replay_source(job, data_dir, slices=3))
    return job.index.documents()


def dau_crash_recovery_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the full log by event day with two injected crashes and return the final index."""
    output_dir = output or new_scratch_path(spark, "stream")
    settings = _build_earliest_settings(
        spark, output_dir, offset_store=f"{output_dir}/offset_store"
    )
    job = IndexJob(spark, settings)
    batches_before = job.ledger.batches()
    crashes = run_recovery_drill(
        spark, settings, _create_replay_source(job, data_dir, slices=3), job.index
    )
    if crashes != 2 and job.ledger.batches() > batches_before:
        raise RuntimeError(
            f"the drill crashed the job {crashes} times instead of twice"
        )
    return job.index.documents()


def offset_save_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the full log, commit the group's offsets and return current and previous offsets."""
    settings = _build_settings_with_offset_store(
        spark, data_dir, output, resume=False, reset="earliest"
    )
    job = OffsetCommitJob(spark, settings)
    job.drain(_create_replay_source(job, data_dir))
    previous_offsets = stored_offsets(
        read_table(spark, data_dir, "offset_commits")
    ).select(
        *CONSUMER_OFFSET_KEY,
        F.col("until_offset").alias("previous_offset"),
        F.col("commit_id").alias("previous_commit"),
    )
    has_new_commit = ~F.col("commit_id").eqNullSafe(F.col("previous_commit"))
    joined_offsets = job.offset_store.entries().join(
        previous_offsets, list(CONSUMER_OFFSET_KEY), "left"
    )
    return joined_offsets.select(
        *CONSUMER_OFFSET_KEY,
        "until_offset",
        "previous_offset",
        has_new_commit.alias("saved"),
    )


def offset_handover_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    handover_time: datetime = datetime(2024, 3, 7, tzinfo=UTC),
) -> DataFrame:
    """Run each consumer group until ``handover_time``, then resume using only the offset store."""
    settings = _build_settings_with_offset_store(spark, data_dir, output)
    subscriptions, messages = (
        read_table(spark, data_dir, name) for name in ("subscriptions", "app_log")
    )

    def run_consumers(run_no: int, available_messages: DataFrame) -> DataFrame:
        consumed = consume_all(
            subscriptions,
            available_messages,
            settings.offset_store,
            f"{settings.folder}/run{run_no}",
        )
        return consumed.select(
            "group_id", "topic", F.lit(run_no).alias("run_no"), *consumed.columns[2:]
        )

    return run_consumers(1, messages.filter(F.col("arrived_at") < handover_time)).union(
        run_consumers(2, messages)
    )


def log_split_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the log into tables of launches, page views, errors, actions and impressions."""
    job = SplitJob(spark, _build_earliest_settings(spark, output))
    _drain_with_restart(job, data_dir)
    return job.overview()


def stream_log_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each valid message exactly once to a typed landing table partitioned by event day."""
    job = LandingJob(spark, _build_earliest_settings(spark, output))
    _drain_with_restart(job, data_dir)
    return job.landed.read()


def stream_dau_late_cutoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find daily active devices with one day of allowed lateness, diverting late session starts."""
    job = LateCutoffJob(spark, _build_earliest_settings(spark, output))
    job.drain(_create_replay_source(job, data_dir))
    return job.devices.read()


def stream_dau_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain dashboard counts of active devices by day, hour, area and channel."""
    job = DashboardJob(spark, _build_earliest_settings(spark, output))
    job.drain(_create_replay_source(job, data_dir))
    return job.counts.read()


def stream_online_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count online devices in ten-minute windows that slide every five minutes."""
    job = OnlineDevicesJob(spark, _build_earliest_settings(spark, output))
    job.drain(_create_replay_source(job, data_dir))
    return job.counts.read().drop("dt")


def stream_new_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each device that has never been indexed, with its acquisition channel."""
    index_writes = read_table(spark, data_dir, "index_writes")
    job = NewDevicesJob(spark, _build_earliest_settings(spark, output), index_writes)
    _drain_with_restart(job, data_dir)
    return job.announced.read()


def stream_batch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the main job's duration, rates, backlog and state per batch, flagging overruns."""
    job = IndexJob(spark, _build_earliest_settings(spark, output, monitor=True))
    job.drain(_create_replay_source(job, data_dir, slices=3))
    return job.health.batches()
