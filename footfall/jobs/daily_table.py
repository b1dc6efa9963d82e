"""Batch jobs that build the daily active devices table from the log or its archive.

Both jobs write ``devices`` (partitioned by day) and ``quarantine`` under the output directory.
A rerun overwrites only the event-day partitions that are both in its input and within ``days``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import ZONE
from footfall.jobs.days import ALL_DAYS, DayRange
from footfall.jobs.quarantine import extract_session_starts, screened
from footfall.operators.dedup import daily_actives
from footfall.schemas import ACTIVITY_SCHEMA
from footfall.sources.archive import read_archive
from footfall.storage.table import ParquetTable

# Archived lines have no partition or offset, so timestamp ties are broken by content.
_CONTENT_ORDER = ("ts", "uid", "ar", "ch", "vc")


def _write_daily_actives(
    actives: DataFrame, output_dir: str, days: DayRange
) -> DataFrame:
    table = ParquetTable(
        actives.sparkSession, f"{output_dir}/devices", ACTIVITY_SCHEMA, split_by=("dt",)
    )
    table.replace_splits(actives.filter(days.holds(F.col("dt"))))
    return table.read()


def backfill(
    messages: DataFrame, output_dir: str, zone: str = ZONE, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Write each device's first session start per day from a topic's messages; return the table."""
    with extract_session_starts(
        messages, f"{output_dir}/quarantine", zone
    ) as session_starts:
        return _write_daily_actives(daily_actives(session_starts), output_dir, days)


def replay_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    zone: str = ZONE,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Like ``backfill``, but read JSON Lines files. Rejected lines keep their source file name."""
    schema = "file_name string, reason string, msg_value string, folder string"
    quarantine = ParquetTable(
        spark, f"{output_dir}/quarantine", schema, split_by=("folder",)
    )
    folder = F.split_part("file_name", F.lit("/"), F.lit(-2))
    lines = read_archive(spark, archive_dir).withColumn("folder", folder)
    with screened(lines, quarantine, zone) as session_starts:
        return _write_daily_actives(
            daily_actives(session_starts, _CONTENT_ORDER), output_dir, days
        )
