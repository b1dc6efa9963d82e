"""App version parsing for numeric comparison: v2.10.0 is newer than v2.9.3."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_version(version: Column) -> Column:
    """Parse a version like v2.10.1 into a sortable [major, minor, patch]; null if malformed."""
    is_valid = version.rlike(r"\Av[0-9]{1,9}\.[0-9]{1,9}\.[0-9]{1,9}\z")
    return F.when(
        is_valid, F.split(F.substr(version, F.lit(2)), r"\.").cast("array<int>")
    )
