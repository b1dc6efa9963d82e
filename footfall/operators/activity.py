"""Active device counts, computed from session starts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import ZONE
from footfall.functions import clock
from footfall.operators.records import get_account_id, is_session_start
from footfall.operators.visits import SESSION_TIMEOUT_MINUTES
from footfall.schemas import DEVICE_DAY_KEY, MESSAGE_POSITION_KEY

WAIT_HOURS = (0, 1, 6, 24, 72, 168)

# A record cannot arrive before it is created, and offline devices discard records after a week.
CLOCK_AHEAD_HOURS = 1
CLOCK_BEHIND_HOURS = 7 * 24


def daily_totals(session_starts: DataFrame) -> DataFrame:
    """Count session starts, devices, signed-in accounts and guest-only devices per day."""
    session_counts = (
        session_starts.select(
            *MESSAGE_POSITION_KEY, *DEVICE_DAY_KEY, get_account_id().alias("uid")
        )
        .distinct()
        .groupBy(*DEVICE_DAY_KEY, "uid")
        .count()
    )
    device_count = F.count_distinct("mid")
    signed_in_count = F.count_distinct(F.when(F.col("uid").isNotNull(), F.col("mid")))
    return session_counts.groupBy("dt").agg(
        F.sum("count").alias("openings"),
        device_count.alias("devices"),
        F.count_distinct("uid").alias("accounts"),
        (device_count - signed_in_count).alias("guest_devices"),
    )


def hourly_cumulative_devices(session_starts: DataFrame) -> DataFrame:
    """Count first-seen devices for all 24 hours, with current and previous-day running totals."""
    daily_counts = (
        session_starts.groupBy(*DEVICE_DAY_KEY)
        .agg(F.min_by(F.col("hr").cast("int"), "ts").alias("hour"))
        .groupBy("dt")
        .agg(
            F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24))).alias(
                "hours"
            )
        )
    )
    hourly_counts = daily_counts.select(
        "dt", F.posexplode("hours").alias("hour", "new_devices")
    ).withColumn(
        "devices_so_far",
        F.sum("new_devices").over(Window.partitionBy("dt").orderBy("hour")),
    )
    epoch_day = F.unix_date(F.col("dt").cast("date"))
    previous_day_window = (
        Window.partitionBy("hour").orderBy(epoch_day).rangeBetween(-1, -1)
    )
    return hourly_counts.select(
        "dt",
        clock.format_hour(F.col("hour")).alias("hr"),
        "new_devices",
        "devices_so_far",
        F.max("devices_so_far").over(previous_day_window).alias("yesterday_so_far"),
    )


def first_hours_by_zone(session_starts: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Count devices by the local hour of their first session start, per time zone and local day."""
    ts = F.col("ts")

    def to_local_time(zone: str) -> Column:
        return F.struct(
            F.lit(zone).alias("zone_id"),
            clock.to_local_date(ts, zone).alias("day"),
            clock.to_local_hour(ts, zone).alias("hour"),
        )

    return (
        session_starts.select("mid", ts, F.inline(F.array(*map(to_local_time, zones))))
        .groupBy("zone_id", "day", "mid")
        .agg(F.min_by("hour", ts).alias("hour"))
        .groupBy(
            "zone_id",
            clock.format_date(F.col("day")).alias("dt"),
            clock.format_hour(F.col("hour")).alias("hr"),
        )
        .agg(F.count("*").alias("devices"))
    )


def lateness_tradeoff(
    session_starts: DataFrame, wait_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Measure device count completeness at each of ``wait_hours`` after the end of a UTC day."""
    day_end = (F.unix_date(F.col("dt").cast("date")).cast("bigint") + 1) * clock.DAY_MS
    lateness = F.unix_millis(F.min("arrived_at")) - day_end

    def count_arrived_within(hours: int) -> Column:
        arrived_count = F.count_if(F.col("lateness") < hours * clock.HOUR_MS)
        return F.struct(
            F.lit(hours).alias("wait_hours"), arrived_count.alias("counted")
        )

    return (
        session_starts.groupBy(*DEVICE_DAY_KEY)
        .agg(lateness.alias("lateness"))
        .groupBy("dt")
        .agg(
            F.array(*map(count_arrived_within, wait_hours)).alias("waits"),
            F.count("*").alias("devices"),
        )
        .select("dt", F.inline("waits"), "devices")
        .withColumn("missed", F.col("devices") - F.col("counted"))
        .withColumn("completeness", F.col("counted") / F.col("devices"))
        .drop("devices")
    )


def compare_clock_skew_correction(
    session_starts: DataFrame, zone: str = ZONE
) -> DataFrame:
    """Compare daily device counts before and after replacing skewed event times with arrival times.

    An event time is skewed if it is more than ``CLOCK_AHEAD_HOURS`` after the arrival time or more
    than ``CLOCK_BEHIND_HOURS`` before it. The correction moves device-days between dates:
    ``gained`` counts those present only after the correction and ``lost`` those only before it.
    """
    delay = F.unix_millis("arrived_at") - F.col("ts")
    is_valid = delay.between(
        -CLOCK_AHEAD_HOURS * clock.HOUR_MS, CLOCK_BEHIND_HOURS * clock.HOUR_MS
    )
    corrected_date = F.when(is_valid, F.col("dt")).otherwise(
        clock.format_date(clock.arrival_day(zone))
    )
    date_variants = F.array(
        F.struct("dt", F.lit(False).alias("repaired")),
        F.struct(corrected_date.alias("dt"), F.lit(True).alias("repaired")),
    )
    before, after = F.col("before"), F.col("after")
    return (
        session_starts.select("mid", F.inline(date_variants))
        .groupBy(*DEVICE_DAY_KEY)
        .agg(
            F.bool_or(~F.col("repaired")).alias("before"),
            F.bool_or("repaired").alias("after"),
        )
        .groupBy("dt")
        .agg(
            F.count_if(before).alias("reported_devices"),
            F.count_if(after).alias("repaired_devices"),
            F.count_if(after & ~before).alias("gained"),
            F.count_if(before & ~after).alias("lost"),
        )
    )


def uncounted_devices(
    valid_records: DataFrame, timeout_minutes: int = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Find device-days with records but no session start, which the active device count omits.

    ``reason`` is ``no_view`` if there are no page views, ``past_midnight`` if the day's first view
    continues a session from the previous day, and ``opening_missing`` otherwise.
    """
    view_ts = F.when(F.col("has_page"), F.col("ts"))
    device_days = (
        valid_records.withColumn("opens", is_session_start())
        .select(*MESSAGE_POSITION_KEY, *DEVICE_DAY_KEY, "ts", "has_page", "opens")
        .distinct()
        .groupBy(*DEVICE_DAY_KEY)
        .agg(
            F.count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.bool_or("opens").alias("counted"),
            F.min(view_ts).alias("first_view"),
            F.max(view_ts).alias("last_view"),
        )
    )
    # The window runs over just one row per device and day.
    previous_view_ts = F.lag("last_view").over(Window.partitionBy("mid").orderBy("dt"))
    reason = (
        F.when(F.col("first_view").isNull(), "no_view")
        .when(
            F.col("first_view") - previous_view_ts <= timeout_minutes * 60_000,
            "past_midnight",
        )
        .otherwise("opening_missing")
    )
    uncounted = device_days.withColumn("reason", reason).filter("NOT counted")
    return uncounted.select(*DEVICE_DAY_KEY, "reason", "records", "first_ts")
