"""Replay a stored log as a stream to backfill messages that the broker no longer retains."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.folder import FileLogSource
from footfall.sources.streams import LogSource, StartPosition
from footfall.storage import files

# Maximum number of rows each core has to cache per slice.
MOST_ROWS_PER_CORE = 4_000_000

# Spark packs whole files into tasks. With one file per core, a few would run in a second wave.
_FILES_PER_CORE = 4
_MIN_ROWS_PER_FILE = 12_000


def _arrival_ms() -> Column:
    return F.unix_millis("arrived_at")


def _get_earliest_start(starts: Sequence[StartPosition]) -> StartPosition:
    """Return a position covering all pinned ``starts``. Partitions with no offset are read fully."""
    partitions = set.intersection(*(set(start.offsets) for start in starts))
    offsets = {
        partition: min(start.offsets[partition] for start in starts)
        for partition in partitions
    }
    return StartPosition(starts[0].topic, offsets, "earliest")


class _SharedReplayView(FileLogSource):
    """A per-job view of the slices that a shared replay has delivered so far."""

    ends = True
    is_read = False

    def release(self) -> None:
        self.is_read = True


class ReplayLogSource(FileLogSource):
    """A source that replays a stored log in arrival order, regardless of row and file order.

    On the first run, the required messages are staged in ``folder`` without a shuffle, partitioned
    into arrival-time slices with similar row counts. ``slices`` sets their number, which is raised
    if a batch would otherwise be too large to cache. Each micro-batch reads one slice. The staged
    copy survives a crash, so a restarted job resumes with the slices referenced by its checkpoint.
    """

    ends = True

    def __init__(self, log: DataFrame, folder: str, slices: int = 2):
        if slices < 1:
            raise ValueError("a replay needs at least one slice")
        super().__init__(log.sparkSession, f"{folder}/delivered")
        self._log = log
        self._slices = slices
        self._waiting = f"{folder}/waiting"
        self._own = files.ManagedDirectories(self._spark)

    def stream(self, start: StartPosition) -> DataFrame:
        self._begin(start)
        return self._landing()

    def shared(self, starts: Sequence[StartPosition]) -> Iterator[Sequence[LogSource]]:
        """Replay one staged copy to several jobs on a topic. ``starts`` must be pinned to this log.

        For each slice, yields one source per job to drain. If any job stops before draining its
        source, the replay stops too and the staged copy is retained for a restart.
        """
        self._begin(_get_earliest_start(starts))
        while True:
            sources = [_SharedReplayView(self._spark, self._path) for _ in starts]
            yield sources
            if not all(source.is_read for source in sources):
                return
            if not self.holds_back():
                break
            self.deliver_more()
        self.release()

    def holds_back(self) -> bool:
        return bool(files.list_directory(self._spark, self._waiting))

    def deliver_more(self) -> None:
        if pending_slices := files.list_directory(self._spark, self._waiting):
            next_slice = min(
                pending_slices, key=lambda name: int(name.removeprefix("span="))
            )
            files.move(
                self._spark,
                f"{self._waiting}/{next_slice}",
                f"{self._path}/{next_slice}",
            )

    def release(self) -> None:
        # Keep the empty "waiting" directory as a completion marker for reruns.
        self._own.remove(self._path)

    def _retained(self) -> DataFrame:
        return self._log

    def _begin(self, start: StartPosition) -> None:
        if not files.exists(self._spark, self._waiting):
            # Only the run that creates the staged copy may delete it.
            self._own.make(self._path)
            self._copy(self._from(self._log, start))
        files.make_directory(self._spark, self._path)
        if not files.list_directory(self._spark, self._path):
            self.deliver_more()

    def _copy(self, messages: DataFrame) -> None:
        boundaries, rows_per_file = self._spans(messages, self._slices)
        earlier_boundaries = F.filter(
            F.lit(boundaries).cast("array<bigint>"),
            lambda end_ms: end_ms < _arrival_ms(),
        )
        writer = messages.withColumn(
            "span", F.array_size(earlier_boundaries)
        ).write.partitionBy("span")
        with self._own.drafting(self._waiting) as staging_dir:
            writer.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
                staging_dir
            )

    def _spans(self, messages: DataFrame, slices: int) -> tuple[list[int], int]:
        """Return the inclusive end time (ms) of each slice but the last, and the rows per file."""
        probabilities = [n / slices for n in range(1, slices + 1)]
        quantiles = F.approx_percentile(_arrival_ms(), probabilities, 100 * slices)
        row_count, boundaries = messages.agg(F.count("*"), quantiles).first()
        rows_per_core = row_count // self._spark.sparkContext.defaultParallelism
        if (required_slices := math.ceil(rows_per_core / MOST_ROWS_PER_CORE)) > slices:
            return self._spans(messages, required_slices)
        rows_per_file = rows_per_core // (slices * _FILES_PER_CORE)
        return (boundaries or [])[:-1], max(rows_per_file, _MIN_ROWS_PER_FILE)
