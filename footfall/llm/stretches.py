"""Candidate search for query texts by word overlap and n-grams, with no false negatives.

A *window* is a span of a text with twice as many words as the query, or fewer at the text's end.
Candidate intervals are stored as the columns of a matrix: the query index, and the first and last
word positions at which a matching window can start. Word positions are global across all texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    GOLDEN_RATIO,
    parent_indices,
    ranges,
    slice_by_size,
    row_offsets,
)
from footfall.llm.words import Words

_HIT_BATCH_SIZE = 1 << 19
_LOW_32_MASK = 0xFFFFFFFF


def merge_intervals(*intervals: np.ndarray) -> np.ndarray:
    """Merge the overlapping intervals of each query."""
    query_ids, first, last = np.concatenate(intervals, axis=1)
    first = np.sort(query_ids << 32 | first)
    last = np.sort(query_ids << 32 | last)
    is_start = np.ones(len(first), bool)
    is_start[1:] = first[1:] > last[:-1]
    return np.array(
        [
            first[is_start] >> 32,
            first[is_start] & _LOW_32_MASK,
            last[np.roll(is_start, -1)] & _LOW_32_MASK,
        ]
    )


class _Postings:
    """An index of which queries contain which term hashes."""

    def __init__(self, hashes: np.ndarray, query_ids: np.ndarray):
        self._hashes, term_ids = np.unique(hashes, return_inverse=True)
        pairs = np.unique(query_ids << 32 | term_ids)
        self._owners = pairs >> 32
        self._terms = pairs & _LOW_32_MASK

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted (query index, position) pairs for matching hashes, batched by query."""
        term_ids = pc.index_in(hashes, pa.array(self._hashes)).fill_null(-1).to_numpy()
        matched = np.flatnonzero(term_ids >= 0)
        positions_by_term = (
            np.sort(term_ids[matched].astype(np.int64) << 32 | matched) & _LOW_32_MASK
        )
        counts = np.bincount(term_ids[matched], minlength=len(self._hashes))
        starts = row_offsets(counts)[self._terms]
        sizes = counts[self._terms]
        for query_slice in slice_by_size(
            np.bincount(self._owners, sizes), _HIT_BATCH_SIZE
        ):
            batch_slice = slice(
                *np.searchsorted(self._owners, [query_slice.start, query_slice.stop])
            )
            positions = positions_by_term[
                ranges(starts[batch_slice], sizes[batch_slice])
            ]
            pairs = np.sort(
                np.repeat(self._owners[batch_slice], sizes[batch_slice]) << 32
                | positions
            )
            yield pairs >> 32, pairs & _LOW_32_MASK


class WordOverlapMatcher:
    """Finds every window that contains at least a fraction ``share`` of a query's words.

    Uses prefix filtering: a window missing at most m words must contain k of any m + k. The rarest
    words are indexed because they produce the fewest hits. ``rarity`` holds the plain IDF of each
    query word, normalized by the corpus maximum.
    """

    def __init__(self, queries: Words, weights: np.ndarray, share: float):
        counts = queries.counts
        query_ids = parent_indices(queries.counts)
        min_overlap = np.maximum(np.ceil(share * counts - 1e-9), 1).astype(np.int64)
        self._least = np.minimum(min_overlap, 2 + counts // 12)
        self._widths = 2 * counts
        idf = np.sqrt(weights[queries.hashes % np.uint64(len(weights))] / weights.max())
        self.rarity = dict(zip(queries.hashes.tolist(), idf.tolist()))
        idf_order = np.lexsort((-idf, query_ids))
        prefix_indices = idf_order[
            ranges(0, counts) < (counts - min_overlap + self._least)[query_ids]
        ]
        self._postings = _Postings(
            queries.hashes[prefix_indices], query_ids[prefix_indices]
        )

    def search(self, words: Words) -> Iterator[np.ndarray]:
        text_starts = np.repeat(row_offsets(words.counts), words.counts)
        for query_ids, positions in self._postings.hits(words.hashes):
            kth_hit = np.arange(len(positions)) + self._least[query_ids] - 1
            end = positions.take(kth_hit, mode="clip")
            first = np.maximum(end + 1 - self._widths[query_ids], text_starts[end])
            same_query = (kth_hit < len(positions)) & (
                query_ids.take(kth_hit, mode="clip") == query_ids
            )
            yield merge_intervals(
                np.array([query_ids, first, positions])[
                    :, same_query & (first <= positions)
                ]
            )


class NGramMatcher:
    """Finds every window that shares an n-gram of ``length`` words with a query."""

    def __init__(self, queries: Words, length: int):
        self._length = length
        self._widths = 2 * queries.counts
        hashes, query_ids, _ = self._runs(queries)
        self._postings = _Postings(hashes, query_ids)

    def _runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and start position of every n-gram."""
        hashes = np.zeros(max(len(words.hashes) - self._length + 1, 0), np.uint64)
        for offset in range(self._length):
            hashes *= GOLDEN_RATIO
            hashes += words.hashes[offset : offset + len(hashes)]
        ngram_counts = np.maximum(words.counts - self._length + 1, 0)
        starts = ranges(row_offsets(words.counts), ngram_counts)
        return hashes[starts], parent_indices(ngram_counts), starts

    def search(self, words: Words) -> Iterator[np.ndarray]:
        hashes, text_indices, starts = self._runs(words)
        for query_ids, ngram_indices in self._postings.hits(hashes):
            positions = starts[ngram_indices]
            text_starts = row_offsets(words.counts)[text_indices[ngram_indices]]
            first = np.maximum(
                positions + self._length - self._widths[query_ids], text_starts
            )
            yield merge_intervals(np.array([query_ids, first, positions]))
