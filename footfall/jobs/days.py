"""Date ranges that limit what a job reads or overwrites."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``, unbounded by default.

    A log has only partial data for its first and last days, plus a few late records for many
    earlier days. Jobs that overwrite daily partitions need a range to leave those days intact.
    """

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day, {self.first}, is after the last, {self.last}"
            )

    def holds(self, day: Column) -> Column:
        """Return whether a date or yyyy-MM-dd string is in the range."""
        return day.cast("string").between(self.first.isoformat(), self.last.isoformat())

    def holds_arrival(self) -> Column:
        """Return whether a message's UTC arrival date is in the range."""
        # Compare the raw column with literals so predicate pushdown can skip other dates' files.
        return F.col("arrived_at").between(
            datetime.combine(self.first, time.min, UTC),
            datetime.combine(self.last, time.max, UTC),
        )


ALL_DAYS = DayRange()
