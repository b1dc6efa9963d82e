"""First step of the batch jobs: parse once, quarantine invalid records, keep session starts."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame

from footfall.functions import clock
from footfall.operators import records
from footfall.schemas import REJECT_SCHEMA
from footfall.storage.scratch import cached
from footfall.storage.table import ParquetTable


@contextmanager
def screened(
    messages: DataFrame, quarantine: ParquetTable, zone: str
) -> Iterator[DataFrame]:
    """Quarantine invalid records and yield the valid session starts.

    Invalid records are deduplicated and overwrite the quarantine partitions they belong to.
    """
    is_valid = records.is_valid()
    parsed = records.parse(records.prefilter_messages(messages), zone)
    filtered = parsed.filter(~is_valid | records.is_session_start())
    with cached(records.drop_valid_raw_text(filtered)) as cached_df:
        quarantine.replace_splits(
            cached_df.filter(~is_valid).select(*quarantine.columns).distinct()
        )
        yield cached_df.filter(is_valid)


def extract_session_starts(
    messages: DataFrame, quarantine: str, zone: str
) -> AbstractContextManager[DataFrame]:
    """Apply ``screened`` to log rows, adding a UTC ``arrival_day`` to partition the quarantine."""
    schema = f"{REJECT_SCHEMA}, arrival_day string"
    table = ParquetTable(
        messages.sparkSession, quarantine, schema, split_by=("arrival_day",)
    )
    dated_messages = messages.drop("msg_key").withColumn(
        "arrival_day", clock.format_date(clock.arrival_day())
    )
    return screened(dated_messages, table, zone)
