"""Incremental log ingestion, where each scheduled run adds only new device-days."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import ZONE
from footfall.jobs.days import DayRange
from footfall.jobs.quarantine import extract_session_starts
from footfall.operators.dedup import first_per_key
from footfall.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_COLUMNS,
    DEVICE_DAY_KEY,
    EVENT_ORDER,
)
from footfall.storage.table import ParquetTable

log = logging.getLogger(__name__)


class IncrementalLoad:
    """Maintains one row per device-day, the keys already seen, and a load watermark.

    A key counts as seen if it was seeded or previously loaded. Both tables are partitioned by day,
    so a run reads only the partitions for its session starts. The run ID is derived from the
    starting watermark, which is advanced last, so retrying a failed run overwrites that run's own
    partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, zone: str = ZONE):
        self._zone = zone
        self._quarantine = f"{folder}/quarantine"
        self._devices = ParquetTable(
            spark,
            f"{folder}/devices",
            f"{ACTIVITY_SCHEMA}, load_day string, run string",
            ("dt", "run"),
        )
        self._seeded = ParquetTable(
            spark, f"{folder}/seeded", "dt string, mid string", ("dt",)
        )
        self._progress = ParquetTable(
            spark, f"{folder}/progress", "loaded_through date"
        )

    def seed(self, seen_keys: DataFrame) -> None:
        """Mark the (dt, mid) pairs in ``seen_keys`` as already seen before the first run."""
        self._seeded.replace_splits(seen_keys.select(*DEVICE_DAY_KEY).distinct())

    def devices(self) -> DataFrame:
        """Return the activity records loaded so far, each with its arrival date."""
        return self._devices.read().drop("run")

    def loaded_through(self) -> date | None:
        """Return the watermark: the latest UTC arrival date loaded, if any."""
        return self._progress.read().agg(F.max("loaded_through")).first()[0]

    def run(self, messages: DataFrame, end_date: date) -> None:
        """Load one topic's messages for pending UTC arrival dates up to ``end_date``, inclusive."""
        watermark = self.loaded_through()
        if watermark and end_date <= watermark:
            log.info("nothing to do: loaded through %s", watermark)
            return
        start_date = watermark + timedelta(days=1) if watermark else date.min
        pending = messages.filter(DayRange(start_date, end_date).holds_arrival())

        run_id = f"after-{watermark}" if watermark else "first"
        with extract_session_starts(
            pending, self._quarantine, self._zone
        ) as session_starts:
            days = self._devices.days_in(session_starts)
            loaded = self._devices.read_days(days).filter(F.col("run") != run_id)
            seen_keys = self._seeded.read_days(days).unionByName(
                loaded.select(*DEVICE_DAY_KEY)
            )
            new_rows = _first_openings(session_starts).join(
                seen_keys, list(DEVICE_DAY_KEY), "left_anti"
            )
            self._devices.replace_splits(new_rows, run=run_id)
        self._progress.append_few([{"loaded_through": end_date}])
        log.info("loaded through %s", end_date)


def _first_openings(session_starts: DataFrame) -> DataFrame:
    """Return the first session start per device-day, by arrival date and then event order."""
    load_day = F.col("arrival_day").alias("load_day")
    projected = session_starts.select(
        *ACTIVITY_COLUMNS, load_day, "partition_id", "msg_offset"
    )
    return first_per_key(projected, DEVICE_DAY_KEY, ["load_day", *EVENT_ORDER])
