"""Per-batch health metrics for a streaming query."""

import json
import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.streams import LogSource, StartPosition
from footfall.storage.table import ParquetTable

BATCH_HEALTH_SCHEMA = (
    "batch_id bigint, started_at timestamp, duration_ms bigint, messages bigint, "
    "last_arrival timestamp, input_per_second double, processed_per_second double, "
    "backlog bigint, state_rows bigint, dropped_as_late bigint, overran boolean"
)

# Spark retains progress for only the last 100 batches, so poll well within that limit.
_BATCHES_PER_POLL = 12
_OBSERVATION_NAME = "input"
_EPOCH = datetime.fromtimestamp(0, UTC)

log = logging.getLogger(__name__)


class HealthMonitor:
    """Records each batch's duration, rates, backlog, state size and any trigger interval overrun.

    ``input_per_second`` is the rate at which the batch's messages reached the broker. A job keeps
    up as long as ``processed_per_second`` stays above it.
    """

    def __init__(self, spark: SparkSession, path: str, batch_seconds: int):
        self._table = ParquetTable(spark, path, BATCH_HEALTH_SCHEMA)
        self._interval_ms = batch_seconds * 1000
        self._stored_state: dict[int, int] = {}
        self._recorded: tuple[int, datetime | None] | None = None
        self.poll_seconds = batch_seconds * _BATCHES_PER_POLL

    def batches(self) -> DataFrame:
        return self._table.read()

    def observe(self, messages: DataFrame) -> DataFrame:
        """Attach observed metrics for message count and arrival times, avoiding a second scan."""
        return messages.observe(
            _OBSERVATION_NAME,
            F.count("*").alias("messages"),
            F.unix_micros(F.min("arrived_at")).alias("first_us"),
            F.unix_micros(F.max("arrived_at")).alias("last_us"),
        )

    def note_stored_state(self, batch_id: int, row_count: int) -> None:
        self._stored_state[batch_id] = row_count

    def record(
        self, query: StreamingQuery, source: LogSource, start: StartPosition
    ) -> None:
        """Append metrics for the batches completed since the last call."""
        last_batch_id, last_arrival = self._recorded or self._last_stored()
        rows = []
        for progress in (json.loads(update.json) for update in query.recentProgress):
            if (
                progress["batchId"] > last_batch_id
                and "addBatch" in progress["durationMs"]
            ):
                row = self._describe(progress)
                last_batch_id = row["batch_id"]
                last_arrival = row["last_arrival"] or last_arrival
                row["backlog"] = source.backlog(
                    start, progress["sources"][0], last_arrival
                )
                rows.append(row)
                if row["overran"]:
                    log.warning(
                        "batch %(batch_id)d took %(duration_ms)d ms, %(backlog)d wait",
                        row,
                    )
        if rows:
            self._table.append_few(rows)
        self._recorded = (last_batch_id, last_arrival)

    def _last_stored(self) -> tuple[int, datetime | None]:
        latest_df = self.batches().agg(
            F.max("batch_id"), F.unix_micros(F.max("last_arrival"))
        )
        last_batch_id, last_arrival_us = latest_df.first()
        return -1 if last_batch_id is None else last_batch_id, _epoch_us_to_datetime(
            last_arrival_us
        )

    def _describe(self, progress: dict) -> dict:
        metrics = progress.get("observedMetrics", {}).get(_OBSERVATION_NAME, {})
        message_count = metrics.get("messages", 0)
        arrival_span_ms = (
            (metrics["last_us"] - metrics["first_us"]) / 1000 if message_count else 0
        )
        duration_ms = progress["durationMs"]["triggerExecution"]
        state_operators = progress["stateOperators"]
        external_state_rows = self._stored_state.pop(progress["batchId"], 0)
        return {
            "batch_id": progress["batchId"],
            "started_at": datetime.fromisoformat(progress["timestamp"]),
            "duration_ms": duration_ms,
            "messages": message_count,
            "last_arrival": _epoch_us_to_datetime(metrics.get("last_us")),
            "input_per_second": 1000
            * message_count
            / max(arrival_span_ms, self._interval_ms),
            "processed_per_second": 1000 * message_count / max(duration_ms, 1),
            "state_rows": external_state_rows
            + sum(op["numRowsTotal"] for op in state_operators),
            "dropped_as_late": sum(
                op["numRowsDroppedByWatermark"] for op in state_operators
            ),
            "overran": duration_ms > self._interval_ms,
        }


def _epoch_us_to_datetime(epoch_us: int | None) -> datetime | None:
    return None if epoch_us is None else _EPOCH + timedelta(microseconds=epoch_us)
