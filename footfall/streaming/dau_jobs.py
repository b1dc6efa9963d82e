"""Daily-active-device jobs that deduplicate session starts to the first per device and day.

All of them deduplicate against the daily seen sets and differ in how they output the result.
"""

from collections.abc import Mapping
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import clock, json_text
from footfall.operators import indexing
from footfall.operators.records import is_valid, is_session_start
from footfall.schemas import ACTIVITY_COLUMNS, ARRIVAL_ORDER, DEVICE_DAY_KEY
from footfall.sinks.daily_index import IndexJournal, IndexSink
from footfall.sinks.lines import print_lines, write_lines
from footfall.storage import files
from footfall.storage.scratch import cached
from footfall.streaming.consumer import MicroBatch, RecordJob
from footfall.streaming.day_sets import DailySeenSets
from footfall.streaming.job import StreamSettings
from footfall.streaming.tables import BatchTable

# Which timestamp selects a document's daily index: event, arrival or processing time.
IndexDay = Literal["event", "arrival", "clock"]


class SeenStateJob(RecordJob):
    """Updates the daily seen sets and discards the records."""

    openings_only = True

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.day_sets = DailySeenSets(
            spark, self.path("day_sets"), settings.set_ttl_seconds
        )

    def deliver(self, batch: MicroBatch) -> Mapping | None:
        self._first_openings(batch)
        return None

    def stored_state_rows(self) -> int:
        return self.day_sets.size()

    def _first_openings(self, batch: MicroBatch, *columns: str) -> DataFrame:
        required_columns = dict.fromkeys((*DEVICE_DAY_KEY, *ARRIVAL_ORDER, *columns))
        return self.day_sets.admit(
            batch.records.filter(is_session_start()).select(*required_columns), batch
        )


class IndexJob(SeenStateJob):
    """The main job: upserts deduplicated session starts into a daily index, keyed by device ID.

    The sink defaults to the job's own ``IndexJournal``. The ledger reports the number of
    documents ``saved`` by each batch, per index.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        index_day: IndexDay = "event",
        index: IndexSink | None = None,
    ):
        super().__init__(spark, settings)
        self._index_day = index_day
        self.index = index or IndexJournal(spark, self.path("index"))

    def deliver(self, batch: MicroBatch) -> Mapping:
        documents_df = indexing.route_to_daily_index(
            self._first_openings(batch, *ACTIVITY_COLUMNS), self._day(batch)
        )
        return {
            "saved": self.index.upsert(documents_df, self._first_write_id + batch.id)
        }

    @cached_property
    def _first_write_id(self) -> int:
        """The base added to batch IDs so that write IDs continue from the index's last write.

        This is needed because batch IDs reset with a new job directory.
        """
        write_id_path = self.path("first_write_id")
        if not files.exists(self.spark, write_id_path):
            files.write_text(self.spark, write_id_path, str(self.index.next_write_id()))
        return int(files.read_text(self.spark, write_id_path))

    def _day(self, batch: MicroBatch) -> Column:
        timestamps_ms = {
            "event": F.col("ts"),
            "arrival": F.unix_millis("arrived_at"),
            "clock": F.lit(batch.started_ms).cast("bigint"),
        }
        return clock.to_local_date(timestamps_ms[self._index_day], self.settings.zone)


class EmitJob(SeenStateJob):
    """Emits each deduplicated session start as a JSON line: the full object plus ``dt`` and ``hr``.

    Lines go to text files under ``lines``, or to executor stdout if ``to_console`` is set.
    The ``emitted`` table stores each line with its partition and offset.
    """

    needs_text = True

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, to_console: bool = False
    ):
        super().__init__(spark, settings)
        self._to_console = to_console
        schema = (
            "partition_id bigint, msg_offset bigint, mid string, dt string, hr string, "
            "record string"
        )
        self.emitted = BatchTable(spark, self.path("emitted"), schema)

    def plan(self, messages: DataFrame) -> DataFrame:
        # Only session starts and rejects are written, so drop all other raw text before caching.
        raw_text = F.when(~is_valid() | is_session_start(), F.col("msg_value"))
        return super().plan(messages).withColumn("msg_value", raw_text)

    def deliver(self, batch: MicroBatch) -> None:
        record = json_text.set_fields(
            F.col("msg_value"), dt=F.col("dt"), hr=F.col("hr")
        )
        first_seen_df = self._first_openings(batch, "hr", "msg_value").withColumn(
            "record", record
        )
        with cached(first_seen_df.select(*self.emitted.columns)) as lines_df:
            self.emitted.write(lines_df, batch.id)
            if self._to_console:
                print_lines(lines_df, "record")
            else:
                output_df = lines_df.withColumn("batch_id", F.lit(batch.id))
                write_lines(output_df, "record", "batch_id", self.path("lines"))


class BatchCountJob(SeenStateJob):
    """Counts session starts and new devices per ``batch_seconds`` arrival-time window.

    Using arrival time gives the same counts whether the job runs live or processes a backlog.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        schema = "batch_start timestamp, openings bigint, new_devices bigint"
        self._counts = BatchTable(spark, self.path("counts"), schema)

    def deliver(self, batch: MicroBatch) -> None:
        window_start = clock.interval_start(
            F.col("arrived_at"), self.settings.batch_seconds
        )

        def to_count_rows(
            df: DataFrame, session_start_flag: Column, new_device_flag: int
        ) -> DataFrame:
            counts_df = df.select(
                window_start, session_start_flag.cast("int"), F.lit(new_device_flag)
            )
            return counts_df.toDF(*self._counts.columns)

        session_counts_df = to_count_rows(
            batch.parsed, is_valid() & is_session_start(), 0
        )
        device_counts_df = to_count_rows(self._first_openings(batch), F.lit(False), 1)
        self._counts.write(
            self._summed(session_counts_df.unionByName(device_counts_df)), batch.id
        )

    def counts(self) -> DataFrame:
        """Return the counts so far, with one row per window even if it spans micro-batches."""
        return self._summed(self._counts.read())

    @staticmethod
    def _summed(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("openings", "new_devices"))
        return counts_df.groupBy("batch_start").agg(*sums)
