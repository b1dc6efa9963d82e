"""Tests that bitmap-based offset counting matches counting distinct offsets."""

import itertools
import random

import pytest

from footfall.defaults import TOPIC
from footfall.operators import log_audit, offsets
from footfall.schemas import MESSAGE_POSITION_KEY
from footfall.storage.table import create_small_df
from tests.support import at, message, collect_sorted_rows


@pytest.fixture(scope="module")
def arrivals() -> dict[int, int]:
    """Map each offset to its arrival hour.

    Covers full, partially filled and missing bitmap words, as well as negative offsets.
    """
    rng = random.Random(0)
    msg_offsets = [
        *range(-64, 130),
        *rng.sample(range(131, 700), 400),
        1023,
        1024,
        2**40 - 1,
        2**40,
    ]
    return {offset: rng.randrange(1000) for offset in sorted(msg_offsets)}


@pytest.fixture
def log(log_of, arrivals):
    rows = [message(offset, None, hour) for offset, hour in arrivals.items()]
    return log_of(*rows, *rows[::7])


def test_find_offset_gaps(log, arrivals):
    assert collect_sorted_rows(
        log_audit.find_offset_gaps(log), "from_offset", "until_offset"
    ) == [
        (prev + 1, curr)
        for prev, curr in itertools.pairwise(arrivals)
        if curr > prev + 1
    ]


@pytest.mark.usefixtures("as_if_large")
def test_compute_backlog(spark, log, arrivals):
    start_offsets = [-65, -64, -1, 0, 63, 64, 65, 130, 333, 800, 1024, 2**40, 2**40 + 1]
    rows = (
        dict(zip(MESSAGE_POSITION_KEY, (TOPIC, 0, start))) for start in start_offsets
    )
    positions_df = create_small_df(
        spark, rows, "topic string, partition_id bigint, msg_offset bigint"
    )

    backlogs = [
        [at(hour) for offset, hour in arrivals.items() if offset >= start]
        for start in start_offsets
    ]
    result_df = offsets.compute_backlog(log, positions_df)
    assert collect_sorted_rows(
        result_df, "msg_offset", "tail_records", "oldest_arrival"
    ) == [
        (start, len(backlog), min(backlog, default=None))
        for start, backlog in zip(start_offsets, backlogs)
    ]


def test_compute_batch_ranges(log, arrivals):
    ranges_df = offsets.compute_batch_ranges(log, batch_seconds=10**9)
    assert collect_sorted_rows(ranges_df, "from_offset", "until_offset", "records") == [
        (min(arrivals), max(arrivals) + 1, len(arrivals))
    ]
