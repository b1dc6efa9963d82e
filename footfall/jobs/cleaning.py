"""Jobs that validate and deduplicate the log. Each writes new tables and never overwrites data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.defaults import ZONE
from footfall.operators import records
from footfall.operators.dedup import distinct_messages
from footfall.operators.log_audit import find_strict_stop_offsets
from footfall.schemas import (
    APP_LOG_SCHEMA,
    TOPIC_PARTITION_KEY,
    MESSAGE_POSITION_KEY,
    RECORD_SCHEMA,
    REJECT_SCHEMA,
)
from footfall.storage.scratch import materialize
from footfall.storage.table import ParquetTable


def split_rejects(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each offset to ``accepted`` or ``rejects`` (partitioned by reason); return rejects."""
    spark = log_df.sparkSession
    rejects = ParquetTable(
        spark, f"{output_dir}/rejects", REJECT_SCHEMA, split_by=("reason",)
    )
    rejects.create(records.rejects(log_df).select(*rejects.columns).distinct())

    # Anti-join against the stored rejects to avoid parsing the whole log again.
    accepted = log_df.dropDuplicates(list(MESSAGE_POSITION_KEY)).join(
        rejects.read(), list(MESSAGE_POSITION_KEY), "left_anti"
    )
    ParquetTable(spark, f"{output_dir}/accepted", APP_LOG_SCHEMA).create(accepted)
    return rejects.read()


def deduplicate(log_df: DataFrame, path: str) -> DataFrame:
    """Write each message's first arrival with its send and delivery counts; return the table."""
    table = ParquetTable(
        log_df.sparkSession, path, f"{APP_LOG_SCHEMA}, sends bigint, deliveries bigint"
    )
    table.create(distinct_messages(log_df))
    return table.read()


@dataclass(frozen=True)
class StrictLoad:
    """An all-or-nothing load that publishes only if every record is valid.

    ``report`` lists each partition's stop offset; see ``log_audit.find_strict_stop_offsets``.
    """

    messages: DataFrame
    report: DataFrame

    @classmethod
    def validate(cls, messages: DataFrame) -> "StrictLoad":
        return cls(
            messages, materialize(find_strict_stop_offsets(messages), "validation")
        )

    def publish(self, path: str, zone: str = ZONE) -> DataFrame:
        """Write typed records by day, or raise ``InvalidRecordError`` for the first invalid one."""
        failures = self.report.dropna(subset="stop_offset").select(
            *TOPIC_PARTITION_KEY, "stop_offset", "reason"
        )
        if first_failure := failures.orderBy(*TOPIC_PARTITION_KEY).first():
            raise records.InvalidRecordError(*first_failure)
        table = ParquetTable(
            self.messages.sparkSession, path, RECORD_SCHEMA, split_by=("dt",)
        )
        table.create(
            records.get_valid_records(self.messages, zone).dropDuplicates(
                list(MESSAGE_POSITION_KEY)
            )
        )
        return table.read()
