"""Queries that parse, clean and audit the raw log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.jobs import cleaning
from footfall.operators import log_audit, records
from footfall.schemas import ACTIVITY_COLUMNS, MESSAGE_POSITION_KEY, RECORD_SCHEMA
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed row with its event day and hour."""
    columns = StructType.fromDDL(RECORD_SCHEMA).names
    return records.get_valid_records(read_topic(spark, data_dir)).select(columns)


def session_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session-start page views as activity records."""
    return records.openings(read_topic(spark, data_dir)).select(*ACTIVITY_COLUMNS)


def log_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the log into accepted and rejected messages and return the rejects with reasons."""
    messages = read_table(spark, data_dir, "app_log")
    return cleaning.split_rejects(
        messages, output or new_scratch_path(spark, "quarantine")
    )


def log_strict_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the log only if all messages are valid and report where each partition would stop."""
    load = cleaning.StrictLoad.validate(read_topic(spark, data_dir))
    try:
        load.publish(output or new_scratch_path(spark, "strict-load"))
    except records.InvalidRecordError as error:
        log.error("strict load published nothing: %s", error)
    return load.report.drop("topic", "reason")


def log_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated log and return each retained message's send and delivery counts."""
    messages = read_table(spark, data_dir, "app_log")
    deduplicated = cleaning.deduplicate(
        messages, output or new_scratch_path(spark, "cleaned-log")
    )
    return deduplicated.select(
        *MESSAGE_POSITION_KEY, "arrived_at", "sends", "deliveries"
    )


def log_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid messages, date mismatches and session starts per arrival day."""
    return log_audit.compute_daily_quality(read_topic(spark, data_dir))


def log_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields by JSON type to detect schema drift between app releases."""
    return log_audit.profile_json_fields(read_topic(spark, data_dir))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return log_audit.find_offset_gaps(read_table(spark, data_dir, "app_log"))


def partition_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, peak batch size and topic share per partition, for stream sizing."""
    return log_audit.compute_hourly_load(read_table(spark, data_dir, "app_log"))


def busiest_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten device IDs by record count, usually placeholders and bots."""
    return log_audit.get_top_devices(
        records.get_valid_records(read_topic(spark, data_dir))
    )


def log_reject_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the undercount of daily active devices caused by rejected messages."""
    return log_audit.estimate_reject_impact(read_topic(spark, data_dir))
