"""Cluster matching rows within each group without materializing all pairs.

Each group is split into *slices* of bounded size. A task compares the rows of a *tile*, made up of
one or two slices, and emits at most as many edges as the tile has rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    factorize,
    ranges,
    slice_by_size,
    row_offsets,
    rebatch_by_key,
)
from footfall.llm.steps import StepStore, partition_by_key
from footfall.operators.graph import connected_components
from footfall.operators.skew import broadcast_or_salted_join

SLICE_ROWS = 512
SLICE_BYTES = 2 << 20
# Above this many slices in a group, prefilter rows before comparing all pairs of slices.
SIFTED_SLICES = 16
LINKS_PER_TASK = 1_000_000
_PAIR_BATCH_SIZE = 1 << 16

# Takes a batch of rows and returns a vectorized match predicate over pairs of row indices.
Linker = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps elements to their set's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _star_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    is_child = roots != np.arange(len(roots))
    return pa.record_batch({"node": ids[is_child], "other": ids[roots[is_child]]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        links = pa.concat_batches(batches)
        ids, endpoints = np.unique([links["node"], links["other"]], return_inverse=True)
        yield _star_edges(ids, union_sets(np.arange(len(ids)), *endpoints))


def components(links: DataFrame, steps: StepStore) -> DataFrame:
    """Compute connected components from the materialized edge list ``links`` (node, other).

    Returns (id, component) for every node except the smallest in each component. Each task
    contracts a bounded partition of the edges into stars. If there are multiple partitions,
    large-star and small-star passes then merge the stars across them.
    """
    num_partitions = max(1, math.ceil(links.count() / LINKS_PER_TASK))
    stars = links.repartition(num_partitions).mapInArrow(
        _contract_edges, "node bigint, other bigint"
    )
    labels = (
        connected_components(stars) if num_partitions > 1 else steps.materialize(stars)
    )
    return labels.toDF("id", "component")


def mark_exact_duplicates(rows: DataFrame, steps: StepStore) -> DataFrame:
    """Add ``original`` and ``copies``: the minimum ``id`` and the row count for each ``digest``.

    Rows with a null digest are treated as unique.
    """
    duplicates = steps.materialize(
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return broadcast_or_salted_join(
        rows, duplicates, ["digest"], ["id"], "left"
    ).withColumns(
        {
            "original": F.coalesce("original", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def assign_slice(slices: Column | str, *seed: Column | str) -> Column:
    """Hash each row into one of ``slices`` slices, deterministically across task retries."""
    return F.pmod(F.xxhash64("group", "id", *seed), slices)


def in_tiles(members: DataFrame, partners: Column) -> DataFrame:
    """Replicate each row to the tiles (low, high) pairing its ``slice`` with a partner slice.

    The partner slices are 0 through ``partners`` - 1.
    """
    return (
        members.withColumn("partner", F.explode(F.sequence(F.lit(0), partners - 1)))
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .drop("partner")
    )


def _link_rows(
    rows: pa.RecordBatch, tile_sizes: np.ndarray, linker: Linker
) -> pa.RecordBatch:
    """Link matching rows within each tile, adjacent rows first, skipping connected pairs."""
    is_match = linker(rows)
    nodes, labels = factorize(rows["label"].to_numpy())
    roots = np.arange(len(labels))
    starts = row_offsets(tile_sizes)
    num_following = np.repeat(starts + tile_sizes - 1, tile_sizes) - np.arange(
        len(rows)
    )
    offset = 1
    while True:
        row_roots = roots[nodes]
        is_disconnected = np.minimum.reduceat(row_roots, starts) != np.maximum.reduceat(
            row_roots, starts
        )
        pending = np.flatnonzero(
            np.repeat(is_disconnected, tile_sizes) & (num_following >= offset)
        )
        if len(pending) == 0:
            return _star_edges(labels, roots)
        window_size = min(offset, max(1, _PAIR_BATCH_SIZE // len(pending)))
        pair_counts = np.minimum(num_following[pending] - offset + 1, window_size)
        left = np.repeat(pending, pair_counts)
        right = ranges(pending + offset, pair_counts)
        is_disjoint = row_roots[left] != row_roots[right]
        left = left[is_disjoint]
        right = right[is_disjoint]
        matched = is_match(left, right)
        roots = union_sets(roots, nodes[left[matched]], nodes[right[matched]])
        offset += window_size


def _link_tiles(tiles: DataFrame, items: DataFrame | None, linker: Linker) -> DataFrame:
    tile_key = ("group", "low", "high")
    max_bytes = SLICE_BYTES

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_sizes in rebatch_by_key(batches, tile_key):
            starts = row_offsets(tile_sizes)
            for tile_range in slice_by_size(
                np.add.reduceat(rows["bytes"].to_numpy(), starts), max_bytes
            ):
                chunk = rows.slice(
                    starts[tile_range.start], tile_sizes[tile_range].sum()
                )
                yield _link_rows(chunk, tile_sizes[tile_range], linker)

    if items is not None:
        tiles = items.join(
            tiles.select(*tile_key, "id", "label", "bytes").hint("shuffle_hash"), "id"
        )
    return partition_by_key(tiles, *tile_key).mapInArrow(
        link_partition, "node bigint, other bigint"
    )


def _slice_count(total_bytes: Column) -> Column:
    return F.ceil(total_bytes / SLICE_BYTES)


def _remaining_tiles(members: DataFrame, steps: StepStore) -> DataFrame:
    """Build tiles covering all pairs in each group, except within its largest ``label`` by load."""
    largest = F.max(F.struct("load", "label"))
    slice_counts = steps.materialize(
        members.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            largest["label"].alias("main"),
            _slice_count(largest["load"]).alias("main_slices"),
            _slice_count(F.sum("load") - largest["load"]).alias("other_slices"),
        )
        .filter("other_slices > 0")
    )
    in_main = F.col("label") == F.col("main")
    other_slices = F.col("other_slices")
    slice_id = F.when(in_main, other_slices + assign_slice("main_slices")).otherwise(
        assign_slice(other_slices)
    )
    return in_tiles(
        broadcast_or_salted_join(members, slice_counts, ["group"], ["id"]).withColumn(
            "slice", slice_id
        ),
        F.when(in_main, other_slices).otherwise(other_slices + F.col("main_slices")),
    )


def connect_within_groups(
    members: DataFrame,
    linker: Linker,
    prefilter: Callable[[DataFrame], DataFrame],
    steps: StepStore,
    items: DataFrame | None = None,
) -> DataFrame:
    """Link matching rows that share a group and return their connected ``components``.

    ``members`` has (group, id, bytes) plus the payload columns that ``linker`` needs, unless those
    are joined from ``items`` by id. ``bytes`` is the payload size.

    A large group is first hashed into slices twice with different seeds, which connects a dominant
    cluster of near duplicates in linear time. Only rows outside that cluster are then compared with
    all other rows. If there could be many such rows, ``prefilter`` first receives the (id, label)
    rows of the large groups and returns the ids that may match a row with a different label.
    """
    members = members.withColumn(
        "load", F.greatest("bytes", F.lit(SLICE_BYTES // SLICE_ROWS))
    )
    groups = steps.materialize(
        members.groupBy("group")
        .agg(F.count("*").alias("size"), _slice_count(F.sum("load")).alias("slices"))
        .filter("size > 1")
        .drop("size")
    )
    seeds = F.sequence(F.lit(1), F.least("slices", F.lit(2)))
    tiles = (
        broadcast_or_salted_join(members, groups, ["group"], ["id"])
        .withColumn("low", F.explode(seeds))
        .withColumns({"high": assign_slice("slices", "low"), "label": F.col("id")})
    )
    initial_components = components(
        steps.materialize(_link_tiles(tiles, items, linker)), steps
    )

    large_groups = groups.filter("slices > 1")
    (max_slices,) = large_groups.agg(F.max("slices")).first()
    if max_slices is None:
        return initial_components
    large_group_rows = broadcast_or_salted_join(
        broadcast_or_salted_join(members, large_groups, ["group"], ["id"]),
        initial_components,
        ["id"],
        ["group"],
        "left",
    )
    labeled = steps.materialize(
        large_group_rows.withColumn("label", F.coalesce("component", "id"))
    )
    if max_slices > SIFTED_SLICES:
        candidate_ids = prefilter(labeled.select("id", "label").distinct())
        labeled = steps.materialize(labeled.join(candidate_ids, "id", "semi"))
    remaining_links = _link_tiles(_remaining_tiles(labeled, steps), items, linker)
    return components(
        steps.materialize(remaining_links.union(initial_components)), steps
    )
