"""Consumer jobs that record offset ranges, quarantine invalid messages and commit offsets last."""

from abc import abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.conditions import any_of
from footfall.operators import records
from footfall.operators.dedup import flagged_repeats
from footfall.schemas import MESSAGE_POSITION_KEY, REJECT_SCHEMA
from footfall.sources.streams import LogSource
from footfall.storage.scratch import cached
from footfall.streaming.job import StreamJob, StreamSettings
from footfall.streaming.ledger import BatchLedger, collect_partition_ranges
from footfall.streaming.tables import BatchTable


class OffsetCommitJob(StreamJob):
    """Records each batch in its ``ledger`` and commits the end offsets to the offset store.

    Used directly, it advances a consumer group's offsets without parsing the messages.
    """

    reads = (*MESSAGE_POSITION_KEY, "arrived_at")

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.ledger = BatchLedger(spark, self.path("ledger"))

    def start(self, source: LogSource, **trigger: str | bool) -> StreamingQuery:
        start = self.first_start(source)
        group = self.settings.group
        self._assigned = partial(source.assigned, start)
        if self.offset_store:
            # Save the starting offsets so the next run resumes here even if no batch arrives.
            stored_offsets = self.offset_store.load(start.topic, group)
            unsaved_offsets = {
                p: offset
                for p, offset in start.offsets.items()
                if p not in stored_offsets
            }
            self.offset_store.save(start.topic, group, unsaved_offsets)
        return super().start(source, **trigger)

    def plan(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE_POSITION_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._commit(batch_id, collect_partition_ranges(batch_df), {})

    def _reread(self, batch_id: int, offset_ranges: Sequence[Row]) -> dict[int, range]:
        """Return, per partition, the batch's offsets below earlier batches' high-water mark."""
        high_water_marks = self.ledger.reached_before(batch_id)
        return {
            partition_id: range(
                row.from_offset, min(row.until_offset, high_water_marks[partition_id])
            )
            for row in offset_ranges
            if row.from_offset
            < high_water_marks.get(partition_id := row.partition_id, row.from_offset)
        }

    def _commit(
        self, batch_id: int, offset_ranges: Sequence[Row], counts: Mapping
    ) -> None:
        assignment = self._assigned(self.planned(batch_id).source_end)
        end_offsets = self.ledger.record(batch_id, offset_ranges, counts, assignment)
        if self.offset_store:
            self.offset_store.save(
                self.settings.topic, self.settings.group, end_offsets
            )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ``parsed`` messages and metadata, both identical on replay.

    ``reread`` maps each partition to the offsets that earlier batches may already have consumed.
    ``started_ms`` is the wall-clock time when the batch was first planned. Both ``started_ms``
    and ``last_arrival_us`` are None for an empty batch.
    """

    id: int
    parsed: DataFrame
    accepted: int
    rejected: int
    openings: int
    reread: Mapping[int, range]
    started_ms: int | None
    last_arrival_us: int | None

    @property
    def records(self) -> DataFrame:
        """The valid messages."""
        return self.parsed.filter(records.is_valid())


def write_new_messages(
    table: BatchTable,
    flagged_df: DataFrame,
    batch_id: int,
    reread_ranges: Mapping[int, range],
    transform: Callable[[DataFrame], DataFrame] = lambda messages: messages,
) -> None:
    """Transform and write the output of ``flagged_repeats``, deduplicated by partition and offset.

    An offset above the high-water mark cannot be in the table, so no per-message state is needed.
    Only offsets in ``reread_ranges`` are looked up, and only in their rows' date partitions.
    Those rows and in-batch duplicates are shuffled for deduplication; the rest are written directly.
    """
    offset = F.col("msg_offset")
    partition = F.col("partition_id")
    is_reread = any_of(
        [
            (partition == p) & offset.between(r[0], r[-1])
            for p, r in reread_ranges.items()
        ]
    )
    maybe_duplicate = F.col("may_repeat") | is_reread
    new_df = transform(flagged_df.filter(~maybe_duplicate)).select(*table.columns)
    deduped_df = (
        transform(flagged_df.filter(maybe_duplicate)).select(*table.columns).distinct()
    )
    if reread_ranges:
        existing_df = table.by_batch(beside=deduped_df.filter(is_reread)).filter(
            F.col("batch_id") < batch_id
        )
        deduped_df = deduped_df.join(
            existing_df.filter(is_reread), ["partition_id", "msg_offset"], "left_anti"
        )
    table.write(new_df.unionByName(deduped_df), batch_id)


class RecordJob(OffsetCommitJob):
    """Parses each batch once, quarantines rejects, writes valid records, then commits offsets."""

    reads = StreamJob.reads

    # ``needs_text`` keeps the raw text of valid records for ``deliver``. ``openings_only`` means
    # ``deliver`` reads only session-start fields, so other messages can skip parsing.
    needs_text = False
    openings_only = False
    # Extra fields for ``records.parse`` to add.
    also: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.quarantine = BatchTable(spark, self.path("quarantine"), REJECT_SCHEMA)

    @abstractmethod
    def deliver(self, batch: MicroBatch) -> Mapping | None:
        """Write a batch's records and return any counts to add to its report.

        If this raises, the batch's offsets are not committed.
        """

    def plan(self, messages: DataFrame) -> DataFrame:
        parsed_df = records.parse(
            messages, self.settings.zone, self.openings_only, self.also
        )
        if not self.needs_text:
            parsed_df = records.drop_valid_raw_text(parsed_df)
        # In a stream, current_timestamp() is the batch timestamp, which is checkpointed for replay.
        return parsed_df.withColumn("batch_time", F.current_timestamp())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = records.is_valid()
        with cached(batch_df):
            offset_ranges = collect_partition_ranges(
                batch_df,
                rejected=F.count_if(~is_valid),
                openings=F.count_if(is_valid & records.is_session_start()),
                started_ms=F.unix_millis(F.max("batch_time")),
                last_arrival_us=F.unix_micros(F.max("arrived_at")),
            )
            batch = self._describe(batch_id, batch_df, offset_ranges)
            if batch.rejected:
                self._reject(batch_df.filter(~is_valid), batch)
            counts = {"rejected": batch.rejected, "openings": batch.openings}
            counts.update(self.deliver(batch) or {})
        self._commit(batch_id, offset_ranges, counts)

    def _describe(
        self, batch_id: int, batch_df: DataFrame, offset_ranges: Sequence[Row]
    ) -> MicroBatch:
        return MicroBatch(
            batch_id,
            batch_df,
            accepted=sum(row.messages - row.rejected for row in offset_ranges),
            rejected=sum(row.rejected for row in offset_ranges),
            openings=sum(row.openings for row in offset_ranges),
            reread=self._reread(batch_id, offset_ranges),
            started_ms=max((row.started_ms for row in offset_ranges), default=None),
            last_arrival_us=max(
                (row.last_arrival_us for row in offset_ranges), default=None
            ),
        )

    def _reject(self, rejected_df: DataFrame, batch: MicroBatch) -> None:
        if self.settings.strict:
            first_reject = (
                rejected_df.select(*MESSAGE_POSITION_KEY, "reason")
                .orderBy(*MESSAGE_POSITION_KEY)
                .first()
            )
            raise records.InvalidRecordError(*first_reject)
        with flagged_repeats(rejected_df, batch.rejected) as flagged_df:
            write_new_messages(self.quarantine, flagged_df, batch.id, batch.reread)
