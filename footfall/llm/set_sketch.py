"""SetSketch: compact, mergeable sketches for estimating set similarity.

The method is from Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (VLDB 2021).
Every element draws an exponential variate for each register. The register stores the minimum,
quantized to an integer on a logarithmic scale.
"""

import numpy as np

from footfall.llm.arrays import GOLDEN_RATIO, mix64, row_offsets

NUM_REGISTERS = 128

# The paper's settings for 16-bit registers: log base, exponential rate and maximum register value.
_BASE, _RATE, _TOP = 1.001, 20.0, 65535

# Reject a similarity when twice the log-likelihood ratio exceeds 4.5 standard deviations, squared.
_REJECTION_THRESHOLD = 4.5**2
_SEARCH_STEPS = 12


def sketch(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers per set in a ragged array of hashes. Empty sets get zeros."""
    multipliers = (
        mix64(np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    non_empty = sizes > 0
    starts = row_offsets(sizes)[non_empty]
    hash_halves = elements.astype(np.uint32), (elements >> np.uint64(32)).astype(
        np.uint32
    )
    min_hashes = np.empty((NUM_REGISTERS, len(starts)), np.uint32)
    for register, multiplier in enumerate(multipliers):
        min_hashes[register] = np.minimum.reduceat(
            hash_halves[register % 2] * multiplier, starts
        )
    variates = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / _RATE
    registers = np.zeros((len(sizes), NUM_REGISTERS), np.uint16)
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(variates) / np.log(_BASE)), 0, _TOP
    )
    return registers


def merge(registers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the union sketch of each group of consecutive sketches beginning at ``starts``."""
    return np.maximum.reduceat(registers, starts, axis=0)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers together with its band index."""
    num_bands = NUM_REGISTERS // width
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO
    for offset in range(width):
        keys = mix64(keys + registers[:, offset : num_bands * width : width])
    return keys.view(np.int64)


class JointLikelihood:
    """The likelihood of sketch pairs as a function of their sets' Jaccard similarity."""

    def __init__(self, left: np.ndarray, right: np.ndarray, left_fraction: np.ndarray):
        """``left_fraction`` is the size of the left set divided by the sum of both sizes."""
        self._above = (left > right).sum(axis=1)
        self._below = (left < right).sum(axis=1)
        self._left = left_fraction
        self._right = 1 - left_fraction

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_greater(
            fraction: np.ndarray, other_fraction: np.ndarray
        ) -> np.ndarray:
            exclusive_fraction = np.maximum(
                fraction - other_fraction * similarity, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)

        p_above = prob_greater(self._left, self._right)
        p_below = prob_greater(self._right, self._left)
        return (
            self._above * np.log(p_above)
            + self._below * np.log(p_below)
            + (NUM_REGISTERS - self._above - self._below) * np.log1p(-p_above - p_below)
        )

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection, as the likelihood is unimodal."""
        step = np.minimum(self._left / self._right, self._right / self._left) / 2
        similarity = step
        for _ in range(_SEARCH_STEPS):
            is_increasing = self.log_at(similarity + 1e-7) > self.log_at(similarity)
            step = step / 2
            similarity = similarity + np.where(is_increasing, step, -step)
        return similarity


def may_reach(
    registers: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    least: float,
) -> np.ndarray:
    """Flag pairs of non-empty sets whose sketches are consistent with similarity >= ``least``."""
    smaller = np.minimum(sizes[left], sizes[right])
    larger = np.maximum(sizes[left], sizes[right])
    pairs = np.flatnonzero(smaller >= least * larger - 1e-6)
    # Prune pairs whose count of matching registers is six standard deviations too low.
    min_matches = (
        NUM_REGISTERS * least - 6 * np.sqrt(NUM_REGISTERS * least * (1 - least)) - 3
    )
    pairs = pairs[
        (registers[left[pairs]] == registers[right[pairs]]).sum(axis=1) >= min_matches
    ]
    is_candidate = np.zeros(len(left), bool)
    if len(pairs):
        left, right = left[pairs], right[pairs]
        left_fraction = sizes[left] / (sizes[left] + sizes[right])
        likelihood = JointLikelihood(registers[left], registers[right], left_fraction)
        estimate = likelihood.estimate()
        lr_statistic = 2 * (likelihood.log_at(estimate) - likelihood.log_at(least))
        is_candidate[pairs] = (estimate >= least) | (
            lr_statistic <= _REJECTION_THRESHOLD
        )
    return is_candidate
