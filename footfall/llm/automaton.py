"""A smoothed n-gram model represented as a weighted automaton with failure (backoff) arcs.

Follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (ACL 2003). Each state is a history seen in training and has an arc for each token seen
after it. Any other token takes a single failure arc to the history without its oldest token.

Uses Witten-Bell smoothing, P(w | h) = (c(hw) + r(h) P(w | shorter h)) / (c(h) + r(h)), except that
the backoff mass r(h) is estimated from c(h) by Heaps' law. Every weight then depends only on raw
counts, so the successors of a frequent history never have to be collected in one place.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from footfall.llm.arrays import GOLDEN_RATIO, mix64, rank_hashes

# End-of-text token. As a history, it marks the start of the next text.
END = 0
NO_NGRAM = 0
_EMPTY_HISTORY = 0
_LANE_TOKENS = 32


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters.

    A history with count c has backoff mass ``scale * c ** exponent``. ``added`` is the unigram
    pseudocount.
    """

    scale: float = 6.0
    exponent: float = 0.75
    added: float = 0.5


@dataclass
class NGrams:
    """The distinct n-grams of a single order in a token sequence.

    ``history`` and ``suffix`` index into the (n-1)-grams, and ``token`` is the last token.
    """

    history: np.ndarray
    suffix: np.ndarray
    token: np.ndarray


def hash_ngrams(tokens: np.ndarray, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    """Yield even-valued hashes of the n-grams ending at each position, for n = 1, 2 and so on.

    ``tokens`` must start with END and index into the even-valued hashes in ``vocabulary``. The key
    is NO_NGRAM where an n-gram would cross into the previous text.
    """
    keys = token_hashes = vocabulary.take(tokens)
    yield keys
    boundaries = np.zeros(0, np.int64)
    while True:
        keys = mix64(np.roll(keys, 1) * GOLDEN_RATIO + token_hashes) << np.uint64(1)
        invalid_positions = np.append(0, boundaries + 1) % len(tokens)
        keys[invalid_positions] = NO_NGRAM
        yield keys
        boundaries = np.union1d(invalid_positions, np.flatnonzero(tokens == END))


def extract_ngrams(
    tokens: np.ndarray, vocabulary: np.ndarray, order: int
) -> list[NGrams]:
    """Return the n-grams up to ``order``: unigrams in ``vocabulary`` order, the rest by hash."""
    token_ids = np.arange(len(vocabulary), dtype=np.int32)
    ngrams = [NGrams(np.zeros_like(token_ids), np.zeros_like(token_ids), token_ids)]
    prev_ids = tokens
    for keys in itertools.islice(hash_ngrams(tokens, vocabulary), 1, order):
        ngram_ids, positions = rank_hashes(keys)
        ngrams.append(
            NGrams(
                prev_ids.take(positions - 1),
                prev_ids.take(positions),
                tokens.take(positions),
            )
        )
        prev_ids = ngram_ids
    return ngrams


def _transition_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (state, token) pair to a well-distributed integer key."""
    return (states << 32 | tokens).view(np.uint64) * GOLDEN_RATIO


class BackoffAutomaton:
    """The subset of a model's automaton reachable by the texts that ``ngrams`` came from."""

    def __init__(
        self,
        ngrams: list[NGrams],
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        """Build the automaton from n-gram training ``counts`` and unigram probabilities."""
        self._order = len(ngrams)
        # States are numbered by history length: the empty history, unigrams, bigrams and so on.
        state_offsets = np.cumsum([1] + [len(level.token) for level in ngrams[:-1]])
        has_state = (counts[0] > 0) & (self._order > 1)
        target = np.where(has_state, state_offsets[0] + ngrams[0].token, _EMPTY_HISTORY)
        self._start, probs = target[END], unigram_probs
        # The empty history has an arc for every token, so these can be indexed directly.
        self._token_targets = target
        self._token_weights = np.log10(unigram_probs)

        arc_keys = [np.zeros(0, np.uint64)]
        targets = [target[:0]]
        weights = [unigram_probs[:0]]
        backoff_states = [[_EMPTY_HISTORY]]
        backoff_weights = [[0.0]]
        for prev_idx, level in enumerate(ngrams[1:]):
            history_counts = counts[prev_idx]
            backoff_mass = (
                smoothing.scale * np.maximum(history_counts, 1) ** smoothing.exponent
            )
            total = history_counts + backoff_mass
            backoff_states.append(
                ngrams[prev_idx].suffix
                + (state_offsets[prev_idx - 1] if prev_idx else 0)
            )
            backoff_weights.append(np.log10(backoff_mass / total))

            ngram_counts = counts[prev_idx + 1]
            probs = ngram_counts + backoff_mass.take(level.history) * probs.take(
                level.suffix
            )
            probs /= total.take(level.history)
            if prev_idx + 2 < self._order:
                ngram_states = state_offsets[prev_idx + 1] + np.arange(
                    len(ngram_counts)
                )
                target = np.where(level.token == END, self._start, ngram_states)
            else:
                target = target.take(level.suffix)
            seen = np.flatnonzero(ngram_counts)
            arc_keys.append(
                _transition_keys(
                    state_offsets[prev_idx] + level.history[seen], level.token[seen]
                )
            )
            targets.append(target[seen])
            weights.append(np.log10(probs[seen]))
        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._targets = np.concatenate(targets)
        self._weights = np.concatenate(weights)
        self._fallbacks = np.concatenate(backoff_states)
        self._penalties = np.concatenate(backoff_weights)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and log10 probabilities."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            if (is_empty := states == _EMPTY_HISTORY).any():
                resolved = lanes[is_empty]
                next_states[resolved] = self._token_targets[tokens[resolved]]
                weights[resolved] += self._token_weights[tokens[resolved]]
                lanes = lanes[~is_empty]
                states = states[~is_empty]

            arcs = self._arcs.get_indexer(_transition_keys(states, tokens.take(lanes)))
            needs_backoff = arcs < 0
            resolved = lanes[~needs_backoff]
            arcs = arcs[~needs_backoff]
            next_states[resolved] = self._targets.take(arcs)
            weights[resolved] += self._weights.take(arcs)
            lanes = lanes[needs_backoff]
            states = states[needs_backoff]
            weights[lanes] += self._penalties[states]
            states = self._fallbacks[states]
        return next_states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token after the leading END, scored left to right.

        The tokens are split into vectorized lanes that advance in lockstep. Each lane starts one
        history length early, which is enough warm-up to reach the correct state by its first token.
        """
        warmup = max(self._order - 1, 1)
        starts = np.arange(1, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), self._start)
        weights = np.empty((len(starts), warmup + _LANE_TOKENS))
        for offset in range(-warmup, _LANE_TOKENS):
            step_tokens = tokens.take(starts + offset, mode="clip")
            states, weights[:, warmup + offset] = self.step(states, step_tokens)
        return weights[:, warmup:].ravel()[: len(tokens) - 1]
