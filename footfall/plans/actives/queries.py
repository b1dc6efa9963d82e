"""Queries that find and count daily active devices in the stored log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.jobs.daily_table import backfill
from footfall.jobs.incremental import IncrementalLoad
from footfall.operators import activity, dedup, expiry, identity, records
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.scratch import new_scratch_path

MARKET_ZONES = ("Asia/Shanghai", "America/New_York")


def _read_session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.openings(read_topic(spark, data_dir))


def _get_run_end_dates(messages: DataFrame) -> list[date]:
    """Return the midpoint and last arrival dates, or an empty list if the log is empty."""
    min_date, max_date = messages.agg(
        F.min(clock.arrival_day()), F.max(clock.arrival_day())
    ).first()
    return [min_date + (max_date - min_date) // 2, max_date] if max_date else []


def dau_backfill_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the earliest session start per device and day from the full log."""
    return backfill(
        read_topic(spark, data_dir), output or new_scratch_path(spark, "backfill")
    )


def dau_incremental_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the log in two incremental runs, each adding only new device-days."""
    messages = read_topic(spark, data_dir)
    load = IncrementalLoad(spark, output or new_scratch_path(spark, "incremental"))
    load.seed(read_table(spark, data_dir, "seen_devices"))
    for end_date in _get_run_end_dates(messages):
        load.run(messages, end_date)
    return load.devices()


def first_seen_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all session starts, flagging the first to arrive per device and day with 1."""
    return dedup.flag_first_arrivals(_read_session_starts(spark, data_dir))


def dau_sliding_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate session starts with a 24-hour sliding TTL, flagging remaining duplicates."""
    return expiry.deduplicate_with_ttl(_read_session_starts(spark, data_dir))


def seen_set_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily seen set's creation time, expiry time and size, for state sizing."""
    return expiry.set_lifetimes(_read_session_starts(spark, data_dir))


def dau_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by first active hour in each market's time zone."""
    return activity.first_hours_by_zone(
        _read_session_starts(spark, data_dir), MARKET_ZONES
    )


def dau_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts, devices, signed-in accounts and guest devices per day."""
    return activity.daily_totals(_read_session_starts(spark, data_dir))


def dau_hourly_vs_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's cumulative hourly device counts with the previous day's."""
    return activity.hourly_cumulative_devices(_read_session_starts(spark, data_dir))


def dau_lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices missed per day at each allowed lateness, to help choose a cutoff."""
    return activity.lateness_tradeoff(_read_session_starts(spark, data_dir))


def daily_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, treating devices that share personal accounts as one user."""
    return identity.count_active_users(_read_session_starts(spark, data_dir))


def dau_clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily devices before and after dating clock-skewed session starts by arrival."""
    return activity.compare_clock_skew_correction(_read_session_starts(spark, data_dir))


def dau_expiry_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the devices double-counted per day under each candidate TTL, to help choose one."""
    return expiry.expiry_tradeoff(_read_session_starts(spark, data_dir))


def dau_uncounted_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device-days that have activity but no session start, with the reason."""
    return activity.uncounted_devices(
        records.get_valid_records(read_topic(spark, data_dir))
    )
