"""Date, hour and interval expressions, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.defaults import ZONE

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
DAY_SECONDS = DAY_MS // 1000


def _wall_clock_ms(epoch_ms: Column, zone: str) -> Column:
    if zone == "UTC":
        return epoch_ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone))


def to_local_date(epoch_ms: Column, zone: str = ZONE) -> Column:
    """Convert epoch milliseconds to a date in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_wall_clock_ms(epoch_ms, zone) / DAY_MS).cast("int")
    )


def to_local_hour(epoch_ms: Column, zone: str = ZONE) -> Column:
    """Convert epoch milliseconds to the hour of day (0 to 23) in ``zone``."""
    return F.floor(
        F.pmod(_wall_clock_ms(epoch_ms, zone), F.lit(DAY_MS)) / HOUR_MS
    ).cast("int")


def arrival_day(zone: str = ZONE) -> Column:
    """Return the date in ``zone`` on which the broker received the message."""
    return to_local_date(F.unix_millis("arrived_at"), zone)


def format_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def format_hour(hour: Column) -> Column:
    """Format an hour as HH."""
    return F.lpad(hour.cast("string"), 2, "0")


def format_compact_date(day: Column) -> Column:
    """Format a date or yyyy-MM-dd string as yyyyMMdd, as used in daily index names."""
    return F.replace(format_date(day), F.lit("-"), F.lit(""))


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null if it is invalid."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyyMMdd, returning null if it is invalid."""
    iso_text = F.regexp_replace(text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.when(F.length(text) == 8, parse_iso_date(iso_text))


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of ``seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))
