"""Fault-injection drill that crashes the index job before and after an upsert and restarts it."""

from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from footfall.sinks.daily_index import IndexSink
from footfall.sources.streams import LogSource
from footfall.streaming.dau_jobs import IndexJob
from footfall.streaming.job import StreamSettings


class DrillCrash(RuntimeError):
    """A failure deliberately injected by the recovery drill."""


class _FaultInjectingIndex:
    """Fails the second upsert before it writes, and the fourth after it has written.

    If the log is too short for that, the remaining failures are injected in its last batch.
    """

    def __init__(self, index: IndexSink, source: LogSource):
        self._index, self._source = index, source
        self._upserts = self._crashes = 0

    def upsert(self, documents: DataFrame, write_id: int) -> Mapping[str, int]:
        self._upserts += 1
        self._crash(
            1, "devices are marked as seen, but their documents are not written"
        )
        saved_counts = self._index.upsert(documents, write_id)
        self._crash(2, "documents are written, but their offsets are not saved")
        return saved_counts

    def next_write_id(self) -> int:
        return self._index.next_write_id()

    def _crash(self, crash_number: int, error_message: str) -> None:
        is_due = self._upserts == 2 * crash_number or not self._source.holds_back()
        if is_due and self._crashes == crash_number - 1:
            self._crashes = crash_number
            raise DrillCrash(error_message)


def run_recovery_drill(
    spark: SparkSession, settings: StreamSettings, source: LogSource, index: IndexSink
) -> int:
    """Load the log into ``index`` by event date, injecting crashes in the second and third batches.

    Each restart is a new job that recovers only from persisted state. Returns the crash count.
    """
    faulty_index = _FaultInjectingIndex(index, source)
    crash_count = 0
    while True:
        try:
            IndexJob(spark, settings, "event", faulty_index).drain(source)
        except StreamingQueryException as exc:
            # Spark propagates exceptions raised in foreachBatch only as text, so match by name.
            if DrillCrash.__name__ not in str(exc):
                raise
            crash_count += 1
        else:
            return crash_count
