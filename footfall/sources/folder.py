"""Log source backed by files in a landing directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.offsets import get_partition_bounds
from footfall.schemas import APP_LOG_SCHEMA
from footfall.sources.streams import LogSource, StartPosition
from footfall.storage.table import create_small_df


class FileLogSource(LogSource):
    """A log source that reads Parquet files added to a directory in arrival order by a collector.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._path = path
        self._options = {"recursiveFileLookup": "true", **(options or {})}

    def pin(self, start: StartPosition) -> StartPosition:
        if start.reset == "earliest":
            return start
        bounds = get_partition_bounds(
            self._retained().filter(F.col("topic") == start.topic)
        )
        end_offsets = dict(bounds.select("partition_id", "until_offset").collect())
        # Partitions added later contain only new messages, so read them from the beginning.
        return StartPosition(start.topic, end_offsets | start.offsets, "earliest")

    def stream(self, start: StartPosition) -> DataFrame:
        return self._from(self._landing(), start)

    def backlog(
        self, start: StartPosition, progress: Mapping, last_arrival: datetime | None
    ) -> int:
        log = self._from(self._retained(), start)
        # Parquet statistics let this count skip data that has already been consumed.
        return (
            log.filter(F.col("arrived_at") > last_arrival) if last_arrival else log
        ).count()

    def _landing(self) -> DataFrame:
        return (
            self._spark.readStream.schema(APP_LOG_SCHEMA)
            .options(**self._options)
            .parquet(self._path)
        )

    def _retained(self) -> DataFrame:
        return (
            self._spark.read.schema(APP_LOG_SCHEMA)
            .options(**self._options)
            .parquet(self._path)
        )

    def _from(self, log: DataFrame, start: StartPosition) -> DataFrame:
        messages = log.filter(F.col("topic") == start.topic)
        if not start.offsets:
            return messages
        rows = (
            {"partition_id": partition, "start": offset}
            for partition, offset in start.offsets.items()
        )
        start_offsets = create_small_df(
            self._spark, rows, "partition_id bigint, start bigint"
        )
        # Safe to broadcast: there is only one row per topic partition.
        return (
            messages.join(F.broadcast(start_offsets), "partition_id", "left")
            .filter(F.col("start").isNull() | (F.col("msg_offset") >= F.col("start")))
            .select(*log.columns)
        )
