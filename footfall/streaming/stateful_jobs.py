"""Stateful jobs that deduplicate using Spark's state store, with one small state row per key."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.operators import records
from footfall.operators.dedup import first_per_key
from footfall.operators.skew import salted_join
from footfall.schemas import ARRIVAL_ORDER, DEVICE_DAY_KEY
from footfall.storage.scratch import cached
from footfall.storage.snapshots import SnapshotStore
from footfall.streaming.job import StreamJob, StreamSettings
from footfall.streaming.tables import BatchTable, CountTable


def _aggregate_first_arrivals(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """In update mode, emit the first row by arrival for each key in a batch, flagged ``is_new``.

    Unlike ``dropDuplicates``, an aggregation is deterministic and partially aggregates hot keys
    before the shuffle. A key is new if its first and latest batch timestamps are equal.
    """
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return first_per_key(timestamped_df, key_cols, ARRIVAL_ORDER, is_new=is_new).drop(
        "batch_time"
    )


def deduplicate_by_arrival(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit each key's first row by arrival, only in the batch where the key first appears."""
    return _aggregate_first_arrivals(stream, key_cols).filter("is_new").drop("is_new")


class BoundedStateJob(StreamJob):
    """Keeps the first row per key, using a watermark to evict the state of closed windows.

    Spark silently drops rows whose window has closed. To recover them, the raw messages also bypass
    the aggregation, and the few older than the watermark are anti-joined with the updated keys.
    """

    output_mode = "update"
    key: tuple[str, ...]

    @abstractmethod
    def keyed(self, messages: DataFrame) -> DataFrame:
        """Return rows whose ``key`` columns are non-null and include a watermarked window."""

    @abstractmethod
    def earliest_time_ms(self, arrived_at: Column) -> Column:
        """Return a lower bound on the watermark column for a message with this arrival time."""

    @abstractmethod
    def publish(
        self, first_seen_df: DataFrame, late_df: DataFrame | None, batch_id: int
    ) -> None:
        """Write the rows for new keys, and any rows that arrived after their state was evicted."""

    def plan(self, messages: DataFrame) -> DataFrame:
        passthrough_df = messages.select(F.struct("*").alias("message"))
        updated_df = _aggregate_first_arrivals(self.keyed(messages), self.key)
        return updated_df.unionByName(passthrough_df, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_update = F.col("message").isNull()
        watermark_ms = self.planned(batch_id).watermark_ms
        is_behind_watermark = (
            self.earliest_time_ms(F.col("message.arrived_at")) < watermark_ms
        )
        with cached(batch_df.filter(is_update | is_behind_watermark)) as cached_df:
            updated_df = cached_df.filter(is_update)
            lagging_df = cached_df.filter(~is_update)
            late_df = None
            if lagging_df.count():
                candidates = self.keyed(lagging_df.select("message.*"))
                updated_keys = updated_df.select(*self.key)
                late_df = salted_join(
                    candidates, updated_keys, self.key, ["msg_offset"], "anti"
                ).distinct()
            self.publish(
                updated_df.filter("is_new").drop("is_new", "message"), late_df, batch_id
            )


class LateCutoffJob(BoundedStateJob):
    """Computes daily active devices with bounded state.

    A session start is on time if it arrives within ``wait_days`` before or after its event date.
    Each device-day with an on-time session start goes to ``devices``, and out-of-window session
    starts go to ``diverted``. Windows close by broker time, so device clock skew cannot close one
    early. An on-time session start is also diverted if its partition lags so far that the state
    for its date has been evicted.
    """

    key = ("open", *DEVICE_DAY_KEY, "diverted")

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, wait_days: int = 1
    ):
        super().__init__(spark, settings)
        self._wait_days = wait_days
        self.devices = BatchTable(
            spark,
            self.path("devices"),
            "dt string, mid string, first_arrival timestamp",
            ["dt"],
        )
        self.diverted = BatchTable(
            spark,
            self.path("diverted"),
            "partition_id bigint, msg_offset bigint, mid string, dt string, ts bigint, "
            "arrived_at timestamp",
        )

    def keyed(self, messages: DataFrame) -> DataFrame:
        zone = self.settings.zone
        wait_days = self._wait_days
        event_date = clock.to_local_date(F.col("ts"), zone)
        arrival_date = clock.arrival_day(zone)
        is_on_time = F.col("on_time")
        # State is keyed by the arrival window accepted for each date, so the watermark evicts it
        # when that window closes. Each diverted session start is keyed by its partition and offset.
        center_date = F.when(is_on_time, event_date).otherwise(arrival_date)
        diverted_key = F.when(is_on_time, "").otherwise(
            F.concat_ws(":", "partition_id", "msg_offset")
        )
        return (
            records.openings(messages, zone)
            .withColumn(
                "on_time", F.abs(F.datediff(arrival_date, event_date)) <= wait_days
            )
            .withColumn("local_arrival", F.from_utc_timestamp("arrived_at", zone))
            .withWatermark(
                "local_arrival", f"{self.settings.partition_lag_hours} hours"
            )
            .withColumn(
                "open", F.window("local_arrival", f"{2 * wait_days + 1} days", "1 day")
            )
            .filter(
                clock.to_local_date(F.unix_millis("open.start"))
                == F.date_sub(center_date, wait_days)
            )
            .select(
                "open",
                *DEVICE_DAY_KEY,
                diverted_key.alias("diverted"),
                *ARRIVAL_ORDER,
                "ts",
            )
        )

    def earliest_time_ms(self, arrived_at: Column) -> Column:
        return F.unix_millis(F.from_utc_timestamp(arrived_at, self.settings.zone))

    def publish(
        self, first_seen_df: DataFrame, late_df: DataFrame | None, batch_id: int
    ) -> None:
        is_on_time = F.col("diverted") == ""
        devices = first_seen_df.filter(is_on_time).withColumnRenamed(
            "arrived_at", "first_arrival"
        )
        self.devices.write(devices, batch_id)
        diverted_df = first_seen_df.filter(~is_on_time)
        self.diverted.write(
            diverted_df if late_df is None else diverted_df.unionByName(late_df),
            batch_id,
        )


class DashboardJob(StreamJob):
    """Maintains live daily active device ``counts`` by first-seen hour, area and channel.

    Session starts are counted however late they arrive, so state is never evicted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        key_schema = "dt string, hr string, ar string, ch string"
        self.counts = CountTable(spark, self.path("counts"), key_schema)

    def plan(self, messages: DataFrame) -> DataFrame:
        session_starts = records.openings(messages, self.settings.zone)
        projected_df = session_starts.select(
            *DEVICE_DAY_KEY, *ARRIVAL_ORDER, "hr", "ar", "ch"
        )
        return deduplicate_by_arrival(projected_df, DEVICE_DAY_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(batch_df, batch_id)


class OnlineDevicesJob(BoundedStateJob):
    """Maintains exact ``counts`` of distinct devices over sliding event-time windows.

    Records whose event time is more than ``clock_error_minutes`` from their arrival are ignored.
    Counts are published incrementally, and a window's state is evicted once it is final. A record
    whose partition lags so far that its window has been evicted goes to ``overdue``.
    """

    key = ("window", "mid")

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        window_minutes: int = 10,
        slide_minutes: int = 5,
        clock_error_minutes: int = 60,
    ):
        super().__init__(spark, settings)
        self._window = (f"{window_minutes} minutes", f"{slide_minutes} minutes")
        self._clock_error_minutes = clock_error_minutes
        self.counts = CountTable(
            spark, self.path("counts"), "dt string, window_start timestamp"
        )
        schema = (
            "partition_id bigint, msg_offset bigint, mid string, window_start timestamp"
        )
        self.overdue = BatchTable(spark, self.path("overdue"), schema)

    def keyed(self, messages: DataFrame) -> DataFrame:
        clock_skew_us = F.abs(F.col("ts") * 1000 - F.unix_micros("arrived_at"))
        # The watermark delay covers the allowed clock skew in both directions, plus partition lag.
        delay_minutes = (
            2 * self._clock_error_minutes + 60 * self.settings.partition_lag_hours
        )
        return (
            records.get_valid_records(messages)
            .filter(clock_skew_us <= self._clock_error_minutes * 60_000_000)
            .withColumn("event_time", F.timestamp_millis("ts"))
            .withWatermark("event_time", f"{delay_minutes} minutes")
            .select(F.window("event_time", *self._window), "mid", *ARRIVAL_ORDER)
        )

    def earliest_time_ms(self, arrived_at: Column) -> Column:
        return F.unix_millis(arrived_at) - self._clock_error_minutes * 60_000

    def publish(
        self, first_seen_df: DataFrame, late_df: DataFrame | None, batch_id: int
    ) -> None:
        start = F.col("window.start")
        day = clock.format_date(
            clock.to_local_date(F.unix_millis(start), self.settings.zone)
        )
        self.counts.add(
            first_seen_df.select(day.alias("dt"), start.alias("window_start")), batch_id
        )
        if late_df is not None:
            self.overdue.write(late_df.withColumn("window_start", start), batch_id)


class NewDevicesJob(StreamJob):
    """Appends the first session start of each device not in ``known`` to ``announced``.

    ``known`` is a DataFrame with a ``mid`` column. It seeds the state store in the first batch, so
    later batches look up devices in state instead of rescanning the history.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, settings: StreamSettings, known: DataFrame):
        super().__init__(spark, settings)
        self._known = known
        self.announced = BatchTable(
            spark,
            self.path("announced"),
            "mid string, ar string, ch string, vc string, dt string, ts bigint, "
            "arrived_at timestamp",
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        known_devices = SnapshotStore(self.spark, self.path("known"), "mid string")
        known_devices.write_once(0, self._known.select("mid").distinct())
        required_cols = dict.fromkeys((*self.announced.columns, *ARRIVAL_ORDER))
        session_starts = records.openings(messages, self.settings.zone).select(
            *required_cols
        )
        # Known devices have a null arrival time, which sorts before that of any session start.
        combined_df = session_starts.unionByName(
            known_devices.stream(0), allowMissingColumns=True
        )
        return deduplicate_by_arrival(combined_df, ["mid"]).dropna(subset="arrived_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.announced.write(batch_df, batch_id)
