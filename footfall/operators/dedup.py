"""Deduplicate rows by key.

Rows are selected by aggregation, so each task drops its duplicates map-side before the shuffle
and a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import offset_bits
from footfall.schemas import (
    ACTIVITY_COLUMNS,
    ARRIVAL_ORDER,
    DEVICE_DAY_KEY,
    EVENT_ORDER,
)
from footfall.storage.scratch import cached, materialize

# Up to this many messages, a full shuffle is cheaper than the jobs that detect duplicate offsets.
FEW_MESSAGES = 100_000
# Maximum number of bitmap words with duplicates to broadcast (64 offsets and 24 bytes each).
MOST_REPEATED_WORDS = 1_000_000


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*key, *order)]
    selected_row = agg_func(F.struct(*order, *other_cols)).alias("_winner")
    deduplicated = rows.groupBy(*key).agg(
        selected_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return deduplicated.select(*key, "_winner.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's full row with the lowest ``order`` (nulls first), plus ``aggregates``."""
    return _select_row_per_key(F.min, rows, key, order, aggregates)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's full row with the highest ``order``, plus ``aggregates``."""
    return _select_row_per_key(F.max, rows, key, order, aggregates)


def daily_actives(openings: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Return one activity record per device and day: the first session start by ``order``."""
    required_cols = dict.fromkeys((*ACTIVITY_COLUMNS, *order))
    return first_per_key(openings.select(*required_cols), DEVICE_DAY_KEY, order).select(
        *ACTIVITY_COLUMNS
    )


def flag_first_arrivals(openings: DataFrame) -> DataFrame:
    """Deduplicate session starts and set ``is_new`` to 1 on the first arrival per device-day."""
    position_key = ["partition_id", "msg_offset"]
    deduplicated = materialize(
        openings.select(*DEVICE_DAY_KEY, *ARRIVAL_ORDER).distinct(), "openings"
    )
    first_arrivals = first_per_key(deduplicated, DEVICE_DAY_KEY, ARRIVAL_ORDER).select(
        *position_key, F.lit(1).alias("is_new")
    )
    # Join on partition and offset rather than device to avoid skew from high-volume devices.
    flagged = deduplicated.join(first_arrivals, position_key, "left").fillna(
        {"is_new": 0}
    )
    return flagged.select(*position_key, "mid", "dt", "is_new")


def build_offset_bitmaps(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute a topic's ``repeated`` bitmap and ``aggregates`` per partition and 64-offset word."""
    grouped = messages.groupBy("partition_id", offset_bits.word())
    return grouped.agg(offset_bits.repeated().alias("repeated"), *aggregates)


def has_duplicate_offset() -> Column:
    """Check whether a ``build_offset_bitmaps`` row contains a duplicate offset."""
    return F.col("repeated") != 0


class DuplicateOffsets(NamedTuple):
    """The ``build_offset_bitmaps`` rows that contain duplicates, and their count (``number``)."""

    words: DataFrame
    number: int


@contextmanager
def _find_duplicate_offsets(messages: DataFrame) -> Iterator[DuplicateOffsets]:
    with cached(
        build_offset_bitmaps(messages).filter(has_duplicate_offset())
    ) as bitmaps:
        yield DuplicateOffsets(bitmaps, bitmaps.count())


@contextmanager
def flagged_repeats(
    messages: DataFrame, count: int, known: DuplicateOffsets | None = None
) -> Iterator[DataFrame]:
    """Yield a topic's ``count`` messages with ``may_repeat``, false only for unique positions.

    Detection shuffles only offset bitmaps and is skipped if the duplicates are already ``known``.
    All messages are flagged if the input is small or there are too many duplicates to broadcast.
    """
    if count > FEW_MESSAGES:
        with (
            nullcontext(known) if known else _find_duplicate_offsets(messages)
        ) as duplicates:
            if duplicates.number <= MOST_REPEATED_WORDS:
                is_duplicate = (
                    F.coalesce("repeated", F.lit(0)).bitwiseAND(
                        offset_bits.offset_bit_mask()
                    )
                    != 0
                )
                yield (
                    messages.select("*", offset_bits.word())
                    .join(
                        F.broadcast(duplicates.words), ["partition_id", "word"], "left"
                    )
                    .select(*messages.columns, is_duplicate.alias("may_repeat"))
                )
                return
    yield messages.withColumn("may_repeat", F.lit(True))


def distinct_messages(log: DataFrame) -> DataFrame:
    """Deduplicate messages by topic and payload, keeping the first arrival.

    ``sends`` counts a payload's distinct (partition, offset) pairs and ``deliveries`` its rows.
    """
    # Payloads share long prefixes, so put a hash first in the grouping key to keep the sort cheap.
    hashed_messages = log.filter(F.col("msg_value").isNotNull()).withColumn(
        "_hash", F.xxhash64("msg_value")
    )
    return first_per_key(
        hashed_messages,
        ["_hash", "topic", "msg_value"],
        ARRIVAL_ORDER,
        sends=F.count_distinct("partition_id", "msg_offset"),
        deliveries=F.count("*"),
    ).drop("_hash")
