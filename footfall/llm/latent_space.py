"""Latent semantic search for a bounded set of query passages in a corpus of any size.

Corpus and query passages form the rows of a TF-IDF matrix restricted to the query vocabulary. The
latent space is spanned by its top right singular vectors, computed with randomised SVD (Halko,
Martinsson and Tropp, "Finding Structure with Randomness", 2011). Each task multiplies its passages
by a tall-and-skinny matrix, and only the sum of the products is collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    binary_array_to_matrix,
    iter_chunks,
    parent_indices,
    ranges,
    matrix_to_binary_array,
    find_runs,
)
from footfall.llm.words import (
    SPLIT_ON_PUNCTUATION,
    Windows,
    Words,
    split_words,
    sliding_windows,
)

# Corpus passages overlap by half, so a query passage, which is half as long, always fits in one.
PASSAGE_WORDS, SOUGHT_WORDS = 32, 16

_TERM_BUCKETS = 1 << 19
_TRACE = 0.1
_PAGE_CELLS = 512
_OVERSAMPLING = 8
_SCORE_BATCH_SIZE = 1 << 18


def sum_over_texts(
    texts: DataFrame, num_cells: int, accumulate: Callable[[Words, np.ndarray], None]
) -> np.ndarray:
    """Aggregate ``texts`` into an array of length ``num_cells``.

    ``accumulate`` adds each tokenized chunk to a task-local array in place. The partial sums are
    then split into pages and merged by page on the executors.
    """
    num_pages = -(-num_cells // _PAGE_CELLS)
    schema = "page bigint, cells binary"

    def serialize_pages(totals: np.ndarray) -> pa.RecordBatch:
        nonzero_pages = np.flatnonzero(totals.any(axis=1))
        page_data = matrix_to_binary_array(totals[nonzero_pages].astype(np.float32))
        return pa.record_batch({"page": nonzero_pages, "cells": page_data})

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_pages, _PAGE_CELLS))
        for chunk in iter_chunks(batches):
            accumulate(
                split_words(chunk["text"], SPLIT_ON_PUNCTUATION),
                totals.ravel()[:num_cells],
            )
        yield serialize_pages(totals)

    def merge_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_pages, _PAGE_CELLS))
        for batch in filter(len, batches):
            pages = binary_array_to_matrix(batch["cells"], np.float32)
            for page_id, page_data in zip(batch["page"].to_numpy(), pages):
                totals[page_id] += page_data
        yield serialize_pages(totals)

    partial_sums_df = texts.select("text").mapInArrow(aggregate_partition, schema)
    totals = np.zeros((num_pages, _PAGE_CELLS))
    for page_id, page_data in (
        partial_sums_df.repartition("page").mapInArrow(merge_pages, schema).collect()
    ):
        totals[page_id] = np.frombuffer(page_data, np.float32)
    return totals.ravel()[:num_cells]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32) & _TERM_BUCKETS - 1


def _weights(doc_freqs: np.ndarray, num_passages: float) -> np.ndarray:
    """Return the IDF, squared to offset the latent space's bias towards common words."""
    return (np.log((2 + num_passages) / (1 + doc_freqs)) ** 2).astype(np.float32)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the squared IDF weight of every hashed term over all corpus passages."""

    def accumulate_doc_freqs(words: Words, totals: np.ndarray) -> None:
        windows = sliding_windows(words.counts, PASSAGE_WORDS, PASSAGE_WORDS)
        terms = np.sort(windows.of(_buckets(words.hashes), _TERM_BUCKETS), axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _TERM_BUCKETS
        np.add.at(totals, terms.ravel(), 1.0)
        totals[-1] += len(windows)

    # Two cells follow the term buckets: one for padding and duplicates, one for the passage count.
    counts = sum_over_texts(texts, _TERM_BUCKETS + 2, accumulate_doc_freqs)
    return _weights(counts[:-2], counts[-1])


@dataclass
class _Terms:
    """Vocabulary of the TF-IDF matrix, with one word hash per column."""

    hashes: np.ndarray
    idf: np.ndarray

    def weights(self) -> np.ndarray:
        return self.idf[_buckets(self.hashes)]

    def scaled(self, matrix: np.ndarray) -> np.ndarray:
        """Scale each row of ``matrix`` by the weight of the corresponding term."""
        return (matrix * self.weights()[:, None]).astype(np.float32)


class _Passages:
    """Sparse TF-IDF matrix with one row per passage.

    Term frequencies are binary. Row norms include all words, even out-of-vocabulary ones.
    """

    def __init__(self, words: Words, windows: Windows, terms: _Terms):
        self._terms = terms
        bounds = windows.starts, windows.starts + windows.lengths
        cumulative_squares = np.append(
            0, np.cumsum(terms.idf.take(_buckets(words.hashes)) ** 2, dtype=float)
        )
        self.norms = np.sqrt(
            cumulative_squares[bounds[1]] - cumulative_squares[bounds[0]] + 1e-12
        ).astype(np.float32)

        term_indices = (
            pc.index_in(words.hashes, pa.array(terms.hashes)).fill_null(-1).to_numpy()
        )
        matched_positions = np.flatnonzero(term_indices >= 0)
        starts, ends = (np.searchsorted(matched_positions, bound) for bound in bounds)
        columns = term_indices[matched_positions][ranges(starts, ends - starts)]
        entries = np.sort(parent_indices(ends - starts) << 32 | columns)
        entries = entries[find_runs(entries)[0]]
        self._rows = entries >> 32
        self._columns = entries & 0xFFFFFFFF

    def telling_terms(self) -> _Terms:
        """Return the terms with a normalised weight of at least ``_TRACE`` in any passage.

        A term that is rare in these passages keeps a high weight even if it is common in the
        corpus. Otherwise, the most frequently leaked passages would be the hardest to find.
        """
        hashes = self._terms.hashes
        idf = self._terms.idf.copy()
        doc_freqs = np.bincount(self._columns, minlength=len(hashes))
        np.maximum.at(idf, _buckets(hashes), _weights(doc_freqs, len(self.norms)))
        weights = idf[_buckets(hashes)][self._columns]
        normalized_weights = (
            weights / np.sqrt(np.bincount(self._rows, weights**2))[self._rows]
        )
        return _Terms(
            hashes[np.unique(self._columns[normalized_weights >= _TRACE])], idf
        )

    def times(self, scaled_matrix: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix already weighted by ``_Terms.scaled``."""
        starts, counts = find_runs(self._rows)
        sort_order = np.argsort(-counts, kind="stable")
        starts = starts[sort_order]
        counts = counts[sort_order]
        sums = np.zeros((len(starts), scaled_matrix.shape[1]), np.float32)
        for offset in range(counts.max(initial=0)):
            num_rows = np.count_nonzero(counts > offset)
            sums[:num_rows] += scaled_matrix.take(
                self._columns[starts[:num_rows] + offset], axis=0
            )
        product = np.zeros((len(self.norms), scaled_matrix.shape[1]), np.float32)
        product[self._rows[starts]] = sums
        return product / self.norms[:, None]

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        entries = np.sort(self._columns << 32 | self._rows)
        columns = entries >> 32
        rows = entries & 0xFFFFFFFF
        starts, _ = find_runs(columns)
        factors = np.ascontiguousarray(matrix.T / self.norms)
        product = np.zeros((len(self._terms.hashes), len(factors)))
        sums = [np.add.reduceat(factor.take(rows), starts) for factor in factors]
        product[columns[starts]] = np.transpose(sums)
        return product * self._terms.weights()[:, None]


def _gram_product(
    texts: DataFrame, terms: _Terms, projection: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ projection / n`` for the corpus TF-IDF matrix ``A`` with ``n`` rows."""
    scaled_projection = terms.scaled(projection)

    def accumulate_product(words: Words, totals: np.ndarray) -> None:
        windows = sliding_windows(words.counts, PASSAGE_WORDS, PASSAGE_WORDS)
        passages = _Passages(words, windows, terms)
        totals[:-1] += passages.transposed_times(
            passages.times(scaled_projection)
        ).ravel()
        totals[-1] += len(windows)

    totals = sum_over_texts(texts, projection.size + 1, accumulate_product)
    return totals[:-1].reshape(projection.shape) / max(totals[-1], 1)


def _nystrom_factor(projection: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return a Nystrom factor of the Gram matrix ``G`` without another pass over the corpus.

    ``sketch`` is the precomputed product ``G @ projection``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ sketch)
    above_tolerance = eigenvalues > max(1e-5 * eigenvalues.max(), 1e-12)
    return sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )


class LatentIndex:
    """Index of query ``passages`` in a latent space fitted to both the queries and a corpus."""

    def __init__(
        self,
        queries: Words,
        texts: DataFrame,
        idf: np.ndarray,
        rank: int,
        num_passes: int = 1,
    ):
        self.passages = sliding_windows(queries.counts, SOUGHT_WORDS, SOUGHT_WORDS)
        all_terms = _Terms(np.unique(queries.hashes), idf)
        self._terms = terms = _Passages(
            queries, self.passages, all_terms
        ).telling_terms()
        query_matrix = _Passages(queries, self.passages, terms)
        sketch_size = min(rank + _OVERSAMPLING, len(self.passages))
        random_matrix = np.random.default_rng(0).normal(
            size=(len(self.passages), sketch_size)
        )
        sketch = query_matrix.transposed_times(random_matrix)
        for _ in range(num_passes):
            projection, _ = np.linalg.qr(sketch)
            # Weight the whole corpus as ``rank`` passages so it does not dominate the queries.
            sketch = rank * _gram_product(texts, terms, projection)
            sketch += query_matrix.transposed_times(
                query_matrix.times(terms.scaled(projection))
            )
        basis = np.linalg.svd(
            _nystrom_factor(projection, sketch), full_matrices=False
        ).U[:, :rank]
        self._basis = terms.scaled(basis)

        # Compensate for projection loss so each passage has a cosine similarity of 1 with itself.
        latent = query_matrix.times(self._basis)
        self._probes = latent / np.maximum(
            (latent**2).sum(axis=1, keepdims=True), 1e-12
        )
        self._norms = query_matrix.norms

    def search(self, words: Words, least: float) -> tuple[Windows, Windows]:
        """Return matching pairs of a passage from ``words`` and a query passage.

        A pair matches when its cosine similarity is at least ``least`` times the similarity
        expected if the passage contained the query passage.
        """
        windows = sliding_windows(words.counts, PASSAGE_WORDS, SOUGHT_WORDS)
        passages = _Passages(words, windows, self._terms)
        latent, matches = passages.times(self._basis), []
        batch_rows = max(1, _SCORE_BATCH_SIZE // len(self._probes))
        for start in range(0, len(latent), batch_rows):
            similarities = latent[start : start + batch_rows] @ self._probes.T
            norms = passages.norms[start : start + batch_rows, None]
            min_thresholds = least * np.minimum(self._norms.min() / norms[:, 0], 1)
            candidates = np.flatnonzero(similarities.max(axis=1) >= min_thresholds)
            hits = np.argwhere(
                similarities[candidates]
                >= least * np.minimum(self._norms / norms[candidates], 1)
            )
            matches.append((start + candidates[hits[:, 0]], hits[:, 1]))
        corpus_indices, query_indices = map(np.concatenate, zip(*matches))
        return windows[corpus_indices], self.passages[query_indices]
