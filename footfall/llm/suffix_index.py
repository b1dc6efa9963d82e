"""An incremental suffix index, stored as log-structured levels of sparse suffix arrays.

Every substring of ``min_bytes`` bytes has one *anchor* (a minimizer), chosen from its content
alone. Equal substrings therefore have their anchors at the same offset, so only suffixes that start
at an anchor need indexing: about one in 85 for 200-byte substrings, with no missed matches.

A *level* is a table of these suffixes sorted by prefix. Each batch creates a level, which is
merge-joined against the earlier ones. Levels with the same number of batches are then compacted,
so n batches leave log n levels and each suffix is rewritten log n times.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    flatten,
    iter_chunks,
    ranges,
    matrix_to_binary_array,
    find_runs,
)
from footfall.llm.steps import StepStore, freeing_shuffles
from footfall.storage import files
from footfall.storage.scratch import cached

PREFIX_BYTES = 32

# Substrings anchored at ``position`` start ``least`` to ``most`` bytes before it. In periodic text
# they keep recurring for ``echo`` bytes, and only the first and last occurrences are indexed.
SUFFIXES_SCHEMA = (
    "prefix binary, doc_id bigint, position int, least int, most int, echo int"
)
# ``first`` flags at least one row per prefix; ``tied`` flags rows whose prefix may be duplicated.
_LEVEL_SCHEMA = f"{SUFFIXES_SCHEMA}, first boolean, tied boolean"

_CHUNK_BYTES = 128 << 10
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def _select_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position with the lowest 8-byte hash in each sliding window of positions.

    Positions whose bytes recur within their prefix rank last, to avoid an anchor in every period.
    """
    keys = sliding_uint64(data) * GOLDEN_RATIO
    fingerprints = (keys >> np.uint64(48)).astype(np.uint16)
    is_periodic = np.zeros(len(keys), bool)
    for period in range(1, PREFIX_BYTES - 7):
        is_periodic[:-period] |= fingerprints[:-period] == fingerprints[period:]
    keys[is_periodic] |= np.uint64(1 << 63)
    keys &= ~_LOW_32_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.astype(np.int32)


def _flag_consecutive_duplicates(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Flag the candidate spans of ``data`` whose bytes equal those of the previous span."""
    width = sizes.max()
    windows = sliding_window_view(np.pad(data, (0, width)), width)
    candidates = np.flatnonzero(is_candidate) + 1
    is_duplicate = np.zeros(len(starts), bool)
    for indices in np.array_split(candidates, len(candidates) // 4096 + 1):
        mismatches = windows[starts[indices]] != windows[starts[indices - 1]]
        is_duplicate[indices] = ~(
            mismatches & (np.arange(width) < sizes[indices, None])
        ).any(axis=1)
    return is_duplicate


def _anchored_suffixes(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        data, sizes = flatten(chunk["text"])
        if sizes.max() < min_bytes:
            continue
        ends = np.cumsum(sizes)
        tail_sizes = np.minimum(sizes, min_bytes - 1)
        anchors = np.resize(
            _select_anchors(data, min_bytes - PREFIX_BYTES + 1), len(data)
        )
        anchors[ranges(ends - tail_sizes, tail_sizes)] = -1
        starts, lengths = find_runs(anchors)
        is_valid = anchors[starts] >= 0
        starts = starts[is_valid]
        lengths = lengths[is_valid]
        positions = anchors[starts]
        doc_indices = np.searchsorted(ends, positions, side="right")
        least = positions - (starts + lengths - 1)
        most = positions - starts

        is_candidate = (
            (np.diff(doc_indices) == 0) & (np.diff(least) == 0) & (np.diff(most) == 0)
        )
        run_starts = np.flatnonzero(
            ~_flag_consecutive_duplicates(
                data, starts, lengths + min_bytes - 1, is_candidate
            )
        )
        run_ends = np.append(run_starts[1:], len(positions)) - 1
        repeat_extents = np.zeros(len(positions), np.int32)
        repeat_extents[run_starts] = positions[run_ends] - positions[run_starts]
        endpoints = np.union1d(run_starts, run_ends)
        positions = positions[endpoints]
        doc_indices = doc_indices[endpoints]
        yield pa.record_batch(
            {
                "prefix": matrix_to_binary_array(
                    sliding_window_view(data, PREFIX_BYTES)[positions]
                ),
                "doc_id": chunk["doc_id"].take(doc_indices),
                "position": (positions - (ends - sizes)[doc_indices]).astype(np.int32),
                "least": least[endpoints].astype(np.int32),
                "most": most[endpoints].astype(np.int32),
                "echo": repeat_extents[endpoints],
            }
        )


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag sorted suffixes as ``first`` and ``tied``, conservatively at batch boundaries."""
    for batch in filter(len, batches):
        same_prefix = np.asarray(
            pc.equal(batch["prefix"][1:], batch["prefix"][:-1]), bool
        )
        is_tied = np.append(True, same_prefix) | np.append(same_prefix, True)
        yield batch.append_column(
            "first", pa.array(np.append(True, ~same_prefix))
        ).append_column("tied", pa.array(is_tied))


def _merge_scan(suffixes: DataFrame, level: DataFrame) -> DataFrame:
    """Return the ``suffixes`` whose prefix is in ``level``, using a sort-merge semi join.

    The level contributes about one row per prefix, which lets AQE split skewed prefixes.
    """
    return suffixes.join(
        level.filter("first").select("prefix").hint("merge"), "prefix", "semi"
    )


class Level(NamedTuple):
    """The suffix array for ``batches`` consecutive batches, beginning at batch ``start``."""

    start: int
    batches: int


class SuffixIndex:
    """An index persisted in ``folder`` and reusable across runs. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, min_bytes: int = 200):
        if min_bytes < PREFIX_BYTES:
            raise ValueError(f"min_bytes must be {PREFIX_BYTES} or more")
        self.min_bytes = min_bytes
        self._spark = spark
        self._folder = f"{folder}/min_bytes={min_bytes}"
        self._own = files.ManagedDirectories(spark)

    def levels(self) -> list[Level]:
        """Return active levels, oldest and largest first, ignoring leftovers from compaction."""
        stored_levels = [
            Level(*map(int, name.split("-")[1:]))
            for name in files.list_directory(self._spark, self._folder)
        ]
        levels, next_start = [], 0
        while candidates := [
            level for level in stored_levels if level.start == next_start
        ]:
            levels.append(max(candidates))
            next_start += levels[-1].batches
        return levels

    def read(self, *levels: Level) -> DataFrame:
        return self._spark.read.schema(_LEVEL_SCHEMA).parquet(*map(self._path, levels))

    def add(self, texts: DataFrame, steps: StepStore) -> DataFrame:
        """Index a batch of (doc_id, text) rows, whose IDs must not already be indexed.

        Returns the new and existing suffixes that may share a prefix with another, new suffix.
        They include the anchor of every substring that the batch duplicates, and are materialized
        in ``steps``.
        """
        levels = self.levels()
        new_level = Level(sum(level.batches for level in levels), 1)
        extract_suffixes = partial(_anchored_suffixes, min_bytes=self.min_bytes)
        # Cache because range partitioning reads its input twice, first to sample the boundaries.
        with cached(texts.mapInArrow(extract_suffixes, SUFFIXES_SCHEMA)) as suffixes:
            self._write(new_level, suffixes)

        new_suffixes = self.read(new_level)
        match_dfs = [new_suffixes.filter("tied")]
        if levels:
            existing_matches = steps.materialize(
                _merge_scan(self.read(*levels), new_suffixes)
            )
            match_dfs += [
                existing_matches,
                _merge_scan(new_suffixes.filter("NOT tied"), existing_matches),
            ]
        matches = steps.materialize(
            reduce(DataFrame.union, match_dfs).drop("prefix", "first", "tied")
        )

        levels_to_merge = [new_level]
        while levels and levels[-1].batches == new_level.batches:
            levels_to_merge.append(levels.pop())
            new_level = Level(levels_to_merge[-1].start, 2 * new_level.batches)
        if len(levels_to_merge) > 1:
            self._write(new_level, self.read(*levels_to_merge).drop("first", "tied"))
            for level in levels_to_merge:
                self._own.remove(self._path(level))
        return matches

    def _path(self, level: Level) -> str:
        return f"{self._folder}/level-{level.start}-{level.batches}"

    def _write(self, level: Level, suffixes: DataFrame) -> None:
        # Range-partition on the full sort key so that a skewed prefix is spread across tasks.
        sort_cols = ("prefix", "doc_id", "position")
        sorted_suffixes = suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        with self._own.drafting(self._path(level)) as staging_path, freeing_shuffles(
            self._spark
        ):
            sorted_suffixes.mapInArrow(_compare_neighbours, _LEVEL_SCHEMA).write.mode(
                "append"
            ).parquet(staging_path)
