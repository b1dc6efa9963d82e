"""Vectorised word tokenisation for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    flatten,
    mix64,
    parent_indices,
    ranges,
    row_offsets,
)

_SPACE = 0x20
_SPAN_BATCH_SIZE = 1 << 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps ``separators`` to spaces."""
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span that depends on all of its bytes and only on those."""
    lanes = sliding_uint64(data)
    num_batches = len(starts) // _SPAN_BATCH_SIZE + 1
    batches = zip(
        np.array_split(starts, num_batches), np.array_split(sizes, num_batches)
    )
    return np.concatenate([_hash_lanes(lanes, *batch) for batch in batches])


def _hash_lanes(lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    def read_lane(position: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return lanes[position] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]

    hashes = mix64(read_lane(starts, sizes)) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) >> 3
    span = np.repeat(long_spans, tail_counts)
    offset = 8 * ranges(1, tail_counts)
    tail_lanes = (
        read_lane(starts[span] + offset, sizes[span] - offset)
        + offset.astype(np.uint64) * GOLDEN_RATIO
    )
    hashes[long_spans] += np.add.reduceat(mix64(tail_lanes), row_offsets(tail_counts))
    return mix64(hashes)


@dataclass
class Words:
    """Flattened words: each word's span in ``data`` and its hash, plus the word count per text.

    Every word in ``data`` is surrounded by spaces.
    """

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes = SPLIT_ON_WHITESPACE
) -> Words:
    """Lowercase ASCII letters and split the texts into words. Null texts produce no words."""
    raw, lengths = flatten(texts)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    data = np.frombuffer(
        np.insert(raw, bounds, _SPACE).tobytes().translate(translation_table), np.uint8
    )
    in_word = data != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2].copy()
    sizes = edges[1::2] - edges[::2]
    counts = np.diff(np.searchsorted(starts, bounds + np.arange(len(bounds))))
    return Words(data, starts, sizes, hash_spans(data, starts, sizes), counts)


@dataclass
class Windows:
    """Word windows, each described by its text index, first word index and length."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    size: int

    def __len__(self) -> int:
        return len(self.owners)

    def __getitem__(self, index: np.ndarray | slice) -> "Windows":
        return Windows(
            self.owners[index], self.starts[index], self.lengths[index], self.size
        )

    def of(self, values: np.ndarray, padding: int) -> np.ndarray:
        """Gather per-word ``values`` into a padded matrix with one row per window."""
        if len(values) == 0:
            return np.full((len(self), self.size), padding, values.dtype)
        offsets = np.arange(self.size)
        matrix = values.take(self.starts[:, None] + offsets, mode="clip")
        matrix[offsets >= self.lengths[:, None]] = padding
        return matrix


def sliding_windows(word_counts: np.ndarray, size: int, stride: int) -> Windows:
    """Build sliding windows covering each text, aligning the last one with the end of the text.

    A text shorter than ``size`` produces one window, even if it is empty.
    """
    max_offsets = np.maximum(word_counts - size, 0)
    window_counts = 1 - (-max_offsets // stride)
    text_indices = parent_indices(window_counts)
    offsets = np.minimum(ranges(0, window_counts) * stride, max_offsets[text_indices])
    lengths = np.minimum(word_counts, size)[text_indices]
    return Windows(
        text_indices, row_offsets(word_counts)[text_indices] + offsets, lengths, size
    )
