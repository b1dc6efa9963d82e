"""Jobs that ingest the log into typed landing tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.dedup import flagged_repeats
from footfall.operators.records import is_session_start
from footfall.operators.sections import EXTRA_FIELDS, SECTIONS, with_page_fields
from footfall.schemas import ACTIVITY_SCHEMA
from footfall.streaming.consumer import MicroBatch, RecordJob, write_new_messages
from footfall.streaming.job import StreamSettings
from footfall.streaming.tables import BatchTable


class LandingJob(RecordJob):
    """Appends each valid message, however late, to ``landed`` once, partitioned by event date.

    ``kind`` is ``opening`` for a session start, ``view`` for any other page view, or ``other``.
    """

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        schema = (
            f"partition_id bigint, msg_offset bigint, kind string, {ACTIVITY_SCHEMA}"
        )
        self.landed = BatchTable(spark, self.path("landed"), schema, split_by=["dt"])

    def deliver(self, batch: MicroBatch) -> None:
        kind = (
            F.when(is_session_start(), "opening")
            .when(F.col("has_page"), "view")
            .otherwise("other")
        )
        classified_df = batch.records.withColumn("kind", kind)
        with flagged_repeats(classified_df, batch.accepted) as flagged_df:
            write_new_messages(self.landed, flagged_df, batch.id, batch.reread)


class SplitJob(RecordJob):
    """Flattens each record section into its own date-partitioned table, writing each object once."""

    needs_text = True
    also = EXTRA_FIELDS

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self.tables = {
            section: BatchTable(
                spark, self.path(section.name), section.schema, split_by=["dt"]
            )
            for section in SECTIONS
        }

    def plan(self, messages: DataFrame) -> DataFrame:
        return with_page_fields(super().plan(messages))

    def deliver(self, batch: MicroBatch) -> None:
        with flagged_repeats(batch.records, batch.accepted) as flagged_df:
            for section, table in self.tables.items():
                flatten_section = partial(section.rows, zone=self.settings.zone)
                write_new_messages(
                    table, flagged_df, batch.id, batch.reread, flatten_section
                )

    def overview(self) -> DataFrame:
        """Return the union of all section tables, with ``section`` and ``label`` columns."""
        section_dfs = (
            table.read().select(
                "partition_id",
                "msg_offset",
                F.lit(section.name).alias("section"),
                "place",
                "mid",
                F.col(section.texts[0]).alias("label"),
                "dt",
                "ts",
            )
            for section, table in self.tables.items()
        )
        return reduce(DataFrame.union, section_dfs)
