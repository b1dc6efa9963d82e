"""Settings, start position handling and query lifecycle shared by all streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent import futures
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall import defaults
from footfall.schemas import MESSAGE_POSITION_KEY
from footfall.sinks.offset_store import OffsetStore
from footfall.sources.replay import ReplayLogSource
from footfall.sources.streams import (
    LogSource,
    Offsets,
    OffsetResetPolicy,
    StartPosition,
)
from footfall.storage import files
from footfall.streaming.health import HealthMonitor


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming job.

    ``folder`` holds the job's checkpoint, state and tables, which must stay in sync: to start over,
    use a new directory. A new job starts from the offsets committed for ``group`` in
    ``offset_store``, falling back to the ``reset`` policy where there are none or if ``resume`` is
    off. Commits are also appended to ``offset_journal``, if set. With ``strict``, an invalid record
    fails the job instead of being quarantined. With ``monitor``, batch health metrics are recorded.

    Jobs that evict state wait ``partition_lag_hours`` for a partition that lags the others in
    arrival time. Records later than that are written to a side table.
    """

    folder: str
    topic: str = defaults.TOPIC
    group: str = defaults.GROUP
    zone: str = defaults.ZONE
    reset: OffsetResetPolicy = "latest"
    offset_store: str | None = None
    offset_journal: str | None = None
    resume: bool = True
    batch_seconds: int = defaults.BATCH_SECONDS
    set_ttl_seconds: int = defaults.SET_TTL_SECONDS
    partition_lag_hours: int = defaults.PARTITION_LAG_HOURS
    strict: bool = False
    monitor: bool = False


class PlannedBatch(NamedTuple):
    """Metadata that Spark writes to the checkpoint's offset log before running a batch."""

    watermark_ms: int
    source_end: dict


class StreamJob(ABC):
    """Base class for jobs defined by a streaming transformation and a micro-batch writer.

    After a failure Spark retries the uncommitted batch with the same ID and the same messages,
    so ``write_batch`` must be idempotent.
    """

    output_mode = "append"

    # The log columns that the job reads.
    reads = (*MESSAGE_POSITION_KEY, "arrived_at", "msg_value")

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self.spark = spark
        self.settings = settings
        store_path = settings.offset_store
        self.offset_store = (
            OffsetStore(spark, store_path, settings.offset_journal)
            if store_path
            else None
        )
        self.health = HealthMonitor(spark, self.path("health"), settings.batch_seconds)

    def path(self, name: str) -> str:
        return f"{self.settings.folder}/{name}"

    @abstractmethod
    def plan(self, messages: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def stored_state_rows(self) -> int:
        """Return the number of state rows stored outside Spark's state store."""
        return 0

    def replay_of(self, log: DataFrame, slices: int = 2) -> ReplayLogSource:
        """Create a source that replays a stored log, tracking progress in the job's directory."""
        return ReplayLogSource(log.select(*self.reads), self.path("replay"), slices)

    def step(self, source: LogSource) -> None:
        """Process the currently available data and stop. For a replay, this is one slice."""
        query = self.start(source, availableNow=True)
        self._supervise(query, source, query.awaitTermination)

    def drain(self, source: LogSource) -> None:
        """Resume from where the job last stopped, process the rest of the log and return."""
        if source.ends:
            self._follow(source, interval_seconds=0)
        else:
            self.step(source)

    def serve(self, source: LogSource) -> None:
        """Process a batch every ``batch_seconds`` until stopped, or until the log ends."""
        self._follow(source, self.settings.batch_seconds)

    def start(self, source: LogSource, **trigger: str | bool) -> StreamingQuery:
        """Start the job with the given Spark trigger, for callers that manage the query."""
        messages = source.stream(self.first_start(source)).select(*self.reads)
        if self.settings.monitor:
            messages = self.health.observe(messages)
        return (
            self.plan(messages)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(partial(self._run_batch, source))
            .start()
        )

    def planned(self, batch_id: int) -> PlannedBatch:
        entry = files.read_text(self.spark, self.path(f"checkpoint/offsets/{batch_id}"))
        _, metadata, source_end, *_ = entry.splitlines()
        return PlannedBatch(
            json.loads(metadata)["batchWatermarkMs"], json.loads(source_end)
        )

    def first_start(
        self, source: LogSource, end_offsets: Offsets | None = None
    ) -> StartPosition:
        """Return the job's initial start position, resolving and persisting it on first use.

        After that, the checkpoint takes precedence. Resolving it again would skip messages that
        arrived during downtime, and a batch that committed its offsets just before a crash would
        be empty on retry. Pass the topic's ``end_offsets``, if known, to avoid a source lookup.
        """
        topic = self.settings.topic
        start_path = self.path("start.json")
        if not files.exists(self.spark, start_path):
            should_resume = self.offset_store and self.settings.resume
            committed = (
                self.offset_store.load(topic, self.settings.group)
                if should_resume
                else {}
            )
            start = StartPosition(topic, committed, self.settings.reset)
            if end_offsets is not None and start.reset == "latest":
                start = StartPosition(topic, end_offsets | committed, "earliest")
            files.write_text(self.spark, start_path, source.pin(start).to_json())
        start = StartPosition.from_json(files.read_text(self.spark, start_path))
        if start.topic != topic:
            raise ValueError(
                f"{self.settings.folder} belongs to a job on topic {start.topic}"
            )
        return start

    def _run_batch(self, source: LogSource, batch_df: DataFrame, batch_id: int) -> None:
        self.write_batch(batch_df, batch_id)
        if self.settings.monitor:
            self.health.note_stored_state(batch_id, self.stored_state_rows())
        # Advance the source before the batch commits, so the query only idles at the end of the log.
        source.deliver_more()

    def _follow(self, source: LogSource, interval_seconds: int) -> None:
        query = self.start(source, processingTime=f"{interval_seconds} seconds")

        def drain_and_stop() -> None:
            query.processAllAvailable()
            # A query that was stopped externally may have left messages unread.
            if query.isActive:
                query.stop()
                source.release()

        self._supervise(
            query, source, drain_and_stop if source.ends else query.awaitTermination
        )

    def _supervise(
        self, query: StreamingQuery, source: LogSource, wait_fn: Callable
    ) -> None:
        """Record health metrics until ``wait_fn`` returns, and always stop the query on exit."""
        with futures.ThreadPoolExecutor(max_workers=1) as pool:
            future = pool.submit(wait_fn)
            try:
                while not futures.wait([future], self.health.poll_seconds).done:
                    self._record_health(query, source)
                future.result()
            finally:
                query.stop()
                self._record_health(query, source)

    def _record_health(self, query: StreamingQuery, source: LogSource) -> None:
        if self.settings.monitor:
            self.health.record(query, source, self.first_start(source))
