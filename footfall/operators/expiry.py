"""Deduplication against daily device sets with a sliding TTL.

Each event day has a set of the devices seen on it. Every session start, even from a known device,
resets the TTL of its day's whole set. An expired set is cleared, and the next session start for
that day begins a new *lifetime* of the set.

Scanning a day's session starts in order would put the whole day in one task. Instead, arrivals are
bucketed into TTL-sized *periods*. A set cannot expire between two arrivals in the same period, so
only the first and last arrival of each period need to be sorted.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import SET_TTL_SECONDS
from footfall.functions import clock
from footfall.operators.dedup import first_per_key
from footfall.operators.skew import broadcast_or_salted_join
from footfall.schemas import ACTIVITY_COLUMNS, ARRIVAL_ORDER, DEVICE_DAY_KEY
from footfall.storage.scratch import materialize

MEMBER_KEY = ("dt", "lifetime", "mid")
TTL_HOURS = (6, 24, 72)


def _period(ttl_seconds: int) -> Column:
    return F.unix_seconds(clock.interval_start(F.col("arrived_at"), ttl_seconds))


def _expiry_us(ttl_seconds: int) -> Column:
    return F.unix_micros(F.max("arrived_at")) + ttl_seconds * 1_000_000


def set_periods(session_starts: DataFrame, ttl_seconds: int) -> DataFrame:
    """Per ``dt`` and ``period``: its ``openings``, the first arrival and the expiry after the last.

    ``first_us`` and ``expires_us`` are epoch microseconds.
    """
    return session_starts.groupBy("dt", _period(ttl_seconds).alias("period")).agg(
        F.count("*").alias("openings"),
        F.unix_micros(F.min("arrived_at")).alias("first_us"),
        _expiry_us(ttl_seconds).alias("expires_us"),
    )


def with_lifetime(
    session_starts: DataFrame,
    periods: DataFrame,
    ttl_seconds: int,
    periods_bytes: int | None = None,
) -> DataFrame:
    """Add ``lifetime`` to each session start by joining ``periods`` on day and arrival period."""
    return broadcast_or_salted_join(
        session_starts.withColumn("period", _period(ttl_seconds)),
        periods.select("dt", "period", "lifetime"),
        on=["dt", "period"],
        spread_by=["mid", "msg_offset"],
        table_bytes=periods_bytes,
    ).select(*session_starts.columns, "lifetime")


def _numbered_periods(session_starts: DataFrame, ttl_seconds: int) -> DataFrame:
    """Return each period with its 1-based ``lifetime``, assuming the sets start empty."""
    day_window = Window.partitionBy("dt").orderBy("period")
    is_unexpired = F.col("first_us") < F.lag("expires_us").over(day_window)
    periods = (
        set_periods(session_starts, ttl_seconds)
        .withColumn("begins", F.when(is_unexpired, 0).otherwise(1))
        .withColumn("lifetime", F.sum("begins").over(day_window).cast("int"))
    )
    return materialize(periods, "periods")


def deduplicate_with_ttl(
    session_starts: DataFrame, ttl_seconds: int = SET_TTL_SECONDS
) -> DataFrame:
    """Return the first session start per device, day and set lifetime as an activity record.

    ``counted_before`` flags a device that is emitted again because the set expired in between.
    """
    projected = materialize(
        session_starts.select(*ACTIVITY_COLUMNS, *ARRIVAL_ORDER), "openings"
    )
    numbered = with_lifetime(
        projected, _numbered_periods(projected, ttl_seconds), ttl_seconds
    )
    deduplicated = first_per_key(numbered, MEMBER_KEY, ARRIVAL_ORDER)
    is_repeat = F.col("lifetime") > F.min("lifetime").over(
        Window.partitionBy(*DEVICE_DAY_KEY)
    )
    return deduplicated.select(
        *ACTIVITY_COLUMNS, "lifetime", is_repeat.alias("counted_before")
    )


def set_lifetimes(
    session_starts: DataFrame, ttl_seconds: int = SET_TTL_SECONDS
) -> DataFrame:
    """Return each set lifetime's creation time, expiry, session start count and member count."""
    arrivals = materialize(
        session_starts.select(*DEVICE_DAY_KEY, *ARRIVAL_ORDER).distinct(), "openings"
    )
    return (
        with_lifetime(arrivals, _numbered_periods(arrivals, ttl_seconds), ttl_seconds)
        .groupBy("dt", "lifetime")
        .agg(
            F.min("arrived_at").alias("created_at"),
            F.timestamp_micros(_expiry_us(ttl_seconds)).alias("expires_at"),
            F.count("*").alias("openings"),
            F.count_distinct("mid").alias("members"),
        )
    )


def expiry_tradeoff(
    session_starts: DataFrame, ttl_hours: Sequence[int] = TTL_HOURS
) -> DataFrame:
    """Count set lifetimes and duplicated device-days for each candidate TTL.

    A short TTL keeps less state, but a set may expire before the day's late records arrive.
    """
    projected = materialize(
        session_starts.select(*DEVICE_DAY_KEY, *ARRIVAL_ORDER), "openings"
    )

    def get_members(hours: int) -> DataFrame:
        seconds = hours * 3600
        numbered = with_lifetime(
            projected, _numbered_periods(projected, seconds), seconds
        )
        return numbered.select(F.lit(hours).alias("ttl_hours"), *MEMBER_KEY)

    emit_count = F.col("passes")
    return (
        reduce(lambda acc, df: acc.unionByName(df), map(get_members, ttl_hours))
        .groupBy("ttl_hours", *DEVICE_DAY_KEY)
        .agg(
            F.count_distinct("lifetime").alias("passes"),
            F.max("lifetime").alias("lifetime"),
        )
        .groupBy("ttl_hours", "dt")
        .agg(
            F.max("lifetime").alias("lifetimes"),
            F.count("*").alias("devices"),
            F.sum(emit_count).alias("passed"),
            F.count_if(emit_count > 1).alias("counted_again"),
        )
    )
