"""Trend and per-device queries over the full index history."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import history, identity, records
from footfall.sinks.registry import DeviceRegistry
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.scratch import new_scratch_path


def _read_index_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_writes")


def dau_dimension_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of daily active devices by area, channel and version, with subtotals."""
    return history.build_dimension_cube(_read_index_writes(spark, data_dir))


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active devices and stickiness for each day."""
    return history.compute_rolling_active_devices(_read_index_writes(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly growth into new, retained, resurrected and churned devices."""
    return history.compute_growth_accounting(_read_index_writes(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N device retention by first active day and acquisition channel."""
    return history.compute_cohort_retention(_read_index_writes(spark, data_dir))


def device_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's streaks of consecutive active days and longest inactivity gap."""
    return history.streaks(_read_index_writes(spark, data_dir))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of devices on each app version, and on that version or newer."""
    return history.compute_version_shares(_read_index_writes(spark, data_dir))


def device_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each device spent on each app version."""
    return history.build_version_history(_read_index_writes(spark, data_dir))


def dau_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a channel's device count is below half or above twice its baseline."""
    return history.detect_channel_anomalies(_read_index_writes(spark, data_dir))


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of devices linked by shared accounts."""
    return identity.build_identity_groups(_read_index_writes(spark, data_dir))


def device_registry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a registry of one row per device from the index history, then merge in the log."""
    registry = DeviceRegistry(spark, output or new_scratch_path(spark, "registry"))
    registry.merge(_read_index_writes(spark, data_dir))
    registry.merge(records.openings(read_topic(spark, data_dir)))
    return registry.read()
