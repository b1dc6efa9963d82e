"""Merge log messages into the stored daily indexes."""

from pyspark.sql import DataFrame

from footfall.defaults import ZONE
from footfall.jobs.quarantine import extract_session_starts
from footfall.operators.dedup import daily_actives
from footfall.operators.indexing import with_event_index_day
from footfall.sinks.daily_index import DailyIndexes


def merge_log(
    messages: DataFrame, indexes: DailyIndexes, quarantine_path: str, zone: str = ZONE
) -> DataFrame:
    """Upsert each device's first session start per day into its daily index; return the results."""
    with extract_session_starts(messages, quarantine_path, zone) as session_starts:
        return indexes.merge(with_event_index_day(daily_actives(session_starts)))
