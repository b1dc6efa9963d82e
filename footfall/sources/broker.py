"""Kafka-backed log source."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.streams import LogSource, Offsets, StartPosition


class KafkaLogSource(LogSource):
    """A log source that reads a Kafka topic. Requires ``spark-sql-kafka`` on the classpath.

    Spark fails to start unless explicit starting offsets cover every partition. Jobs store an
    offset for each, so the ``partitions`` count is needed only if partitions were added since.
    ``options`` are passed to the Kafka source, for example security settings or a rate limit.
    """

    # Kafka's sentinel values for a partition's earliest and latest offsets.
    _RESET_OFFSETS = {"earliest": -2, "latest": -1}

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        partitions: int | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._partitions = partitions
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def starting_offsets(self, start: StartPosition) -> str:
        """Build the value of the Kafka source's ``startingOffsets`` option."""
        if not start.offsets:
            return start.reset
        min_partitions = max(start.offsets) + 1
        if self._partitions is not None and self._partitions < min_partitions:
            raise ValueError(
                f"{start.topic} cannot have {self._partitions} partitions: "
                f"an offset is stored for partition {min_partitions - 1}"
            )
        reset_offsets = dict.fromkeys(
            range(self._partitions or min_partitions), self._RESET_OFFSETS[start.reset]
        )
        return json.dumps({start.topic: reset_offsets | start.offsets})

    def assigned(self, start: StartPosition, batch_end: Mapping) -> Offsets:
        return start.offsets | {
            int(partition): end
            for partition, end in batch_end.get(start.topic, {}).items()
        }

    def stream(self, start: StartPosition) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(**self._options)
        messages = reader.load(
            subscribe=start.topic, startingOffsets=self.starting_offsets(start)
        )
        return messages.select(
            "topic",
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("arrived_at"),
        )

    def backlog(
        self, start: StartPosition, progress: Mapping, last_arrival: datetime | None
    ) -> int:
        consumed = progress["endOffset"][start.topic]
        latest = (progress.get("latestOffset") or {}).get(start.topic, {})
        return sum(
            max(end - consumed.get(partition, end), 0)
            for partition, end in latest.items()
        )
