"""Tests that operators which split large groups into chunks match a single pass per group."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from footfall.operators import ordering, skew
from footfall.operators.graph import connected_components
from footfall.storage.table import create_small_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed() -> list[tuple[str, int, int]]:
    """Return sorted (key, step, value) rows; a hot key and one of its runs span most chunks."""
    rng = random.Random(0)
    return sorted(
        (rng.choice("ahhhhhhz"), step, 0 if 0 < step < 600 else rng.randrange(2))
        for step in rng.sample(range(-200, 800), 400)
    )


@pytest.fixture
def frame(spark, skewed):
    rows = (dict(zip(("key", "step", "value"), row)) for row in reversed(skewed))
    return create_small_df(spark, rows, "key string, step bigint, value int")


def groups(rows, column_index: int) -> list[list]:
    return [
        list(group)
        for _, group in itertools.groupby(rows, key=lambda row: row[column_index])
    ]


def test_add_row_numbers(frame, skewed):
    numbered_df, row_count = ordering.add_row_numbers(frame, ["key", "step"], "n")
    assert row_count == len(skewed)
    assert collect_sorted_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(skewed, 1)
    ]


@pytest.mark.parametrize("depth", [0, 70, 10_000])
def test_get_top_n(frame, skewed, depth):
    top_df = ordering.get_top_n(frame, ["key", "step"], depth, "n")
    assert collect_sorted_rows(top_df) == [
        (n, *row) for n, row in enumerate(skewed[:depth], 1)
    ]


@pytest.mark.parametrize("depth", [0, 70, 10_000])
def test_get_top_n_per_key(frame, skewed, depth):
    assert collect_sorted_rows(
        ordering.get_top_n_per_key(frame, ["key"], ["step"], depth, "n")
    ) == [
        (*row, n)
        for group in groups(skewed, 0)
        for n, row in enumerate(group[:depth], 1)
    ]


def test_with_previous_value(frame, skewed):
    assert collect_sorted_rows(
        ordering.with_previous_value(frame, ["key"], "step", "value", "before")
    ) == [
        (*row, prev_row and prev_row[2])
        for group in groups(skewed, 0)
        for prev_row, row in itertools.pairwise([None, *group])
    ]


def test_split_into_runs(frame, skewed):
    runs_df = ordering.split_into_runs(
        frame, ["key"], ["step"], lambda a, b: a["value"] != b["value"]
    )
    assert collect_sorted_rows(
        runs_df, "key", "run_no", "first.step", "last.step", "size"
    ) == [
        (run[0][0], n, run[0][1], run[-1][1], len(run))
        for group in groups(skewed, 0)
        for n, run in enumerate(groups(group, 2), 1)
    ]


def test_with_group_aggregates(frame, skewed):
    result_df = skew.with_group_aggregates(
        frame, ["key"], ["step"], sum=(F.sum, "value"), low=(F.min, "step")
    )
    assert collect_sorted_rows(result_df) == [
        (*row, sum(value for _, _, value in group), group[0][1])
        for group in groups(skewed, 0)
        for row in group
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, frame, how):
    lookup_rows = [{"key": key, "label": n} for n, key in enumerate("hhzx")]
    lookup_df = create_small_df(spark, lookup_rows, "key string, label int")
    joined_df = skew.broadcast_or_salted_join(frame, lookup_df, ["key"], ["step"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        frame.join(lookup_df, "key", how)
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(300), 300)
    components = {
        0: list(itertools.pairwise(shuffled_nodes)),
        1000: list(itertools.pairwise(range(1000, 1100))),
        2000: [(2500, leaf) for leaf in range(2000, 3000, 7)],
        5000: [(5001, 5002), (5002, 5000), (5000, 5001), (5001, 5000), (5001, 5001)],
    }
    edge_rows = [{"a": a, "b": b} for edges in components.values() for a, b in edges]
    edge_rows.append({"a": 9000, "b": 9000})
    result_df = connected_components(create_small_df(spark, edge_rows, "a int, b int"))
    assert collect_sorted_rows(result_df) == sorted(
        (node, min_node)
        for min_node, edges in components.items()
        for node in set(itertools.chain(*edges)) - {min_node}
    )
