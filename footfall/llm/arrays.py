"""Utilities for ragged NumPy arrays and for splitting Arrow batches into manageable chunks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def row_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array."""
    return np.cumsum(sizes) - sizes


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - row_offsets(sizes), sizes) + np.arange(sizes.sum())


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of appearance; return the codes and distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def rank_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's dense rank and the index of one occurrence of each distinct hash.

    Sorting with the indices packed into the low bits is several times faster than an argsort, and
    leaves the data almost sorted if the fallback argsort is needed.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes.take(order)
    is_run_start = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[
        : len(hashes)
    ]
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return ranks, order.compress(is_run_start)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and sizes of string or binary values. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and sizes. Inverse of ``flatten``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix, np.full(len(matrix), matrix.shape[1] * matrix.itemsize)
    )


def binary_array_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix."""
    return flatten(values)[0].view(dtype).reshape(len(values), -1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose total size, excluding the last row, is at most ``limit``."""
    for start, count in zip(*find_runs(row_offsets(sizes) // limit)):
        yield slice(int(start), int(start + count))


def slice_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1, limit
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], limit):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans batches, yielding each batch with its group sizes.

    The input must be sorted by ``key_columns``, which must be integer columns.
    """

    def concat_with_group_sizes(
        chunks: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(chunks)
        return (
            combined,
            find_runs(*(combined[name].to_numpy() for name in key_columns))[1],
        )

    buffered = []
    for batch in filter(len, batches):
        last_group_start = int(
            find_runs(*(batch[name].to_numpy() for name in key_columns))[0][-1]
        )
        if last_group_start:
            yield concat_with_group_sizes([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield concat_with_group_sizes(buffered)
