"""Parquet-backed daily indexes. Documents are keyed by device id within each day."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import indexing
from footfall.operators.dedup import last_per_key
from footfall.schemas import DOCUMENT_KEY, INDEX_DOCUMENT_SCHEMA
from footfall.storage import files
from footfall.storage.scratch import ScratchDirectory, materialize
from footfall.storage.table import ParquetTable, create_small_df

_WRITE_SCHEMA = f"{INDEX_DOCUMENT_SCHEMA}, write_id bigint"


class IndexSink(Protocol):
    """A sink that accepts document upserts from a streaming job."""

    def upsert(self, documents: DataFrame, write_id: int) -> Mapping[str, int]:
        """Idempotently upsert documents, one per key, replacing those with lower write ids.

        Returns the number of documents written to each daily index.
        """

    def next_write_id(self) -> int:
        """Return a write id greater than all previous ones."""


class _Segment(NamedTuple):
    """One day's data for write ids ``first`` through ``last``, at compaction level ``tier``."""

    first: int
    last: int
    tier: int


class IndexJournal:
    """Log-structured daily indexes for frequent small upserts from a single writer.

    An upsert appends a segment to each affected day. Every ``fold_every`` segments of one tier are
    compacted into one segment of the next. A day that has been idle for ``quiet_writes`` upserts
    is compacted into a single segment with one row per key. Reads return the latest write per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_every: int = 24,
        quiet_writes: int = 720,
    ):
        self._spark, self._path = spark, path
        self._fold_every = fold_every
        self._quiet_writes = quiet_writes
        self._own = files.ManagedDirectories(spark)
        self._open_days: dict[str, list[_Segment]] | None = None

    def next_write_id(self) -> int:
        return max(
            (segment.last + 1 for day in self._days() for segment in self._stored(day)),
            default=0,
        )

    def upsert(self, documents: DataFrame, write_id: int) -> Mapping[str, int]:
        staging_dir = self._own.make(f"{self._path}/_draft-{uuid.uuid4().hex}")
        try:
            staging_table = ParquetTable(
                self._spark, staging_dir, _WRITE_SCHEMA, split_by=("index_day",)
            )
            staging_table.append(documents.withColumn("write_id", F.lit(write_id)))
            counts_by_day = indexing.count_documents_per_day(staging_table.read())
            for day in counts_by_day:
                # Skip replayed upserts, whose segment already exists or has been compacted.
                if all(segment.last < write_id for segment in self._stored(day)):
                    segment_dir = self._folder(day, _Segment(write_id, write_id, 0))
                    files.make_directory(self._spark, segment_dir.rpartition("/")[0])
                    self._own.publish(f"{staging_dir}/index_day={day}", segment_dir)
        finally:
            self._own.remove(staging_dir)
        self._tidy(counts_by_day, write_id)
        return counts_by_day

    def writes(self, index_days: Iterable[str] | None = None) -> DataFrame:
        """Return writes for ``index_days`` (default: all), except those dropped by compaction."""
        days = self._days() if index_days is None else index_days
        return self._read(
            [self._folder(day, segment) for day in days for segment in self._parts(day)]
        )

    def documents(self, index_days: Iterable[str] | None = None) -> DataFrame:
        """Return current documents for all or selected days. Single-segment days skip the shuffle."""
        single_segment_dirs, multi_segment_dirs = [], []
        for day in self._days() if index_days is None else index_days:
            segment_dirs = [self._folder(day, segment) for segment in self._parts(day)]
            (
                single_segment_dirs if len(segment_dirs) == 1 else multi_segment_dirs
            ).extend(segment_dirs)
        deduplicated = last_per_key(
            self._read(multi_segment_dirs), DOCUMENT_KEY, ["write_id"]
        )
        return self._read(single_segment_dirs).union(deduplicated).drop("write_id")

    def superseded(self) -> list[str]:
        """Return the directories of segments superseded by compaction."""
        return [
            self._folder(day, segment)
            for day in self._days()
            for segment in sorted({*self._stored(day)} - {*self._parts(day)})
        ]

    def _tidy(self, written_days: Iterable[str], write_id: int) -> None:
        if self._open_days is None:
            self._open_days, written_days = {}, self._days()
        self._open_days |= {day: self._parts(day) for day in written_days}
        for day, segments in list(self._open_days.items()):
            if len(segments) > 1 and write_id - segments[-1].last >= self._quiet_writes:
                segments[:] = [self._fold(day, segments)]
            while (
                len(latest_segments := segments[-self._fold_every :])
                == self._fold_every
            ):
                if latest_segments[0].tier > latest_segments[-1].tier:
                    break
                segments[-self._fold_every :] = [self._fold(day, latest_segments)]
            if len(segments) <= 1:
                del self._open_days[day]

    def _fold(self, day: str, segments: Sequence[_Segment]) -> _Segment:
        compacted = _Segment(segments[0].first, segments[-1].last, segments[0].tier + 1)
        segment_dirs = [self._folder(day, segment) for segment in segments]
        deduplicated = last_per_key(
            self._read(segment_dirs), DOCUMENT_KEY, ["write_id"]
        ).drop("index_day")
        with self._own.drafting(self._folder(day, compacted)) as staging_dir:
            deduplicated.write.mode("append").parquet(staging_dir)
        for segment_dir in segment_dirs:
            self._own.remove(segment_dir)
        return compacted

    def _days(self) -> list[str]:
        return [
            name.removeprefix("index_day=")
            for name in files.list_directory(self._spark, self._path)
        ]

    def _stored(self, day: str) -> list[_Segment]:
        names = files.list_directory(self._spark, f"{self._path}/index_day={day}")
        return [
            _Segment(*map(int, name.removeprefix("part=").split("_"))) for name in names
        ]

    def _parts(self, day: str) -> list[_Segment]:
        """Return the segments not superseded by compaction, oldest first."""
        segments = []
        for segment in sorted(
            self._stored(day), key=lambda segment: (segment.first, -segment.last)
        ):
            if not segments or segment.first > segments[-1].last:
                segments.append(segment)
        return segments

    def _folder(self, day: str, segment: _Segment) -> str:
        return f"{self._path}/index_day={day}/part={segment.first}_{segment.last}_{segment.tier}"

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_df(self._spark, [], _WRITE_SCHEMA)
        df = (
            self._spark.read.schema(_WRITE_SCHEMA)
            .option("basePath", self._path)
            .parquet(*paths)
        )
        return df.select(*indexing.DOCUMENT_COLUMNS, "write_id")


def compact(writes: DataFrame, path: str) -> DataFrame:
    """Overwrite the day partitions in ``writes`` with their latest documents; return the table."""
    schema = f"{INDEX_DOCUMENT_SCHEMA}, write_id bigint, version bigint"
    table = ParquetTable(writes.sparkSession, path, schema, split_by=("index_day",))
    table.replace_splits(indexing.get_latest_documents(writes))
    return table.read()


class DailyIndexes:
    """Daily indexes with one row per document, for large, infrequent upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(
            spark, path, INDEX_DOCUMENT_SCHEMA, split_by=("index_day",)
        )

    def documents(self) -> DataFrame:
        return self._table.read()

    def replace_days(self, documents: DataFrame) -> None:
        self._table.replace_splits(documents)

    def merge(self, documents: DataFrame) -> DataFrame:
        """Upsert documents, one per key, reading and rewriting only the affected day partitions.

        Returns (index_day, mid, outcome) per document. The outcome is ``inserted`` or ``replaced``.
        """
        with ScratchDirectory(documents.sparkSession, "upsert") as scratch:
            source = scratch.materialize(documents)
            target = self._table.read_days(self._table.days_in(source))
            outcomes = materialize(indexing.outcomes(target, source), "outcomes")
            self._table.replace_splits(indexing.upsert(target, source))
        return outcomes

    def with_outcomes(self, outcomes: DataFrame) -> DataFrame:
        """Return all documents with their merge outcome, marking unaffected ones as ``kept``."""
        is_affected_day = F.col("index_day").isin(self._table.days_in(outcomes))
        documents = self.documents()
        merged = documents.filter(is_affected_day).join(
            outcomes, list(DOCUMENT_KEY), "left"
        )
        all_documents = merged.unionByName(
            documents.filter(~is_affected_day), allowMissingColumns=True
        )
        return all_documents.fillna({"outcome": "kept"})
