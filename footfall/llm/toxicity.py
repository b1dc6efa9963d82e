"""A toxicity classifier that scores full texts using sliding windows.

The RNN input for each word is its word embedding concatenated with the sum of its character n-gram
embeddings, which generalise to inflections unseen in training. A text's score is the maximum over
its windows. Labels are per text, so training also uses each text's highest-scoring window.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    sliding_uint64,
    factorize,
    mix64,
    parent_indices,
    ranges,
    rank_hashes,
    find_runs,
    row_offsets,
    slice_texts,
)
from footfall.llm.corpus import repartition_if_small, select_texts
from footfall.llm.near_duplicates import shingle_sets
from footfall.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid
from footfall.llm.words import (
    SPLIT_ON_PUNCTUATION,
    Windows,
    Words,
    split_words,
    sliding_windows,
)
from footfall.storage.scratch import cached
from footfall.storage.table import create_small_df

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_FEATURE_KINDS = ("words", "grams")
# Short n-grams are extracted at every position in a word; long ones (stems) only as prefixes.
_GRAM_BYTES, _STEM_BYTES = (4, 5), (6, 7, 8)
_EMBEDDING_SIZE, _UNITS = 8, 8
_WINDOWS_AT_ONCE = 1024
_WORDS_AT_ONCE = 16_384
_TALLY_BYTES = 256 << 10
# A vocabulary holds the most discriminative features by G-test, plus the most frequent ones.
_LEAST_G = 12.0
_TELLING_FEATURES = 20_000
_COMMON_FEATURES = 30
_WORDS_PER_TEXT, _CLEAN_WEIGHT = 3, 20
_PHASES = 3
_STEPS_PER_PHASE = 60
_BATCH_WINDOWS = 96
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.005
# Label noise: the probability that a text is labelled toxic with no evidence in its windows.
# Modelling it prevents such labels from being attributed to harmless words.
_UNEXPLAINED = 0.1


def _extract_features(
    words: Words, word_indices: np.ndarray, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' ``kind`` feature keys and each key's index in ``word_indices``."""
    if kind == "words":
        return words.hashes[word_indices], np.arange(len(word_indices))
    starts = words.starts[word_indices]
    sizes = words.sizes[word_indices]
    lanes = sliding_uint64(words.data)
    keys, word_positions = [], []
    for length in _GRAM_BYTES + _STEM_BYTES:
        # Include the surrounding spaces so that prefixes and suffixes get distinct keys.
        counts = np.clip(sizes + 3 - length, 0, 1 if length in _STEM_BYTES else None)
        keys.append(
            lanes[ranges(starts - 1, counts)] & np.uint64((1 << 8 * length) - 1)
        )
        word_positions.append(parent_indices(counts))
    return np.concatenate(keys), np.concatenate(word_positions)


def _lookup_features(
    words: Words, word_indices: np.ndarray, kind: str, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ``vocabulary`` indices of the words' features and the count per word."""
    keys, word_positions = _extract_features(words, word_indices, kind)
    feature_ids = pc.index_in(keys, pa.array(vocabulary)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(feature_ids >= 0)
    matched = matched[np.argsort(word_positions[matched], kind="stable")]
    return feature_ids[matched], np.bincount(
        word_positions[matched], minlength=len(word_indices)
    )


class _EncodedTexts:
    """Texts encoded as windows of word IDs, with the vocabulary features of each distinct word."""

    def __init__(self, texts: pa.Array, vocabularies: dict[str, np.ndarray]):
        words = split_words(texts, SPLIT_ON_PUNCTUATION)
        self.windows = sliding_windows(words.counts, WINDOW_WORDS, WINDOW_STRIDE)
        self._numbers, unique_hashes = factorize(words.hashes)
        self._padding = len(unique_hashes)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[self._numbers] = np.arange(len(self._numbers))
        self._entries = {}
        batches = np.array_split(word_indices, len(word_indices) // _WORDS_AT_ONCE + 1)
        for kind, vocabulary in vocabularies.items():
            lookups = [
                _lookup_features(words, batch, kind, vocabulary) for batch in batches
            ]
            features, counts = map(np.concatenate, zip(*lookups))
            counts = np.append(counts, 0)
            self._entries[kind] = features, row_offsets(counts), counts

    def all_words(self) -> np.ndarray:
        return np.arange(self._padding + 1)

    def words_in(self, windows: Windows) -> np.ndarray:
        """Return a matrix of word IDs indexed by time step and window."""
        return windows.of(self._numbers, self._padding).T

    def entries(self, kind: str, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``word_ids`` and those words' feature IDs."""
        features, starts, counts = self._entries[kind]
        return (
            parent_indices(counts[word_ids]),
            features[ranges(starts[word_ids], counts[word_ids])],
        )

    def embed(self, weights: Weights, word_ids: np.ndarray) -> np.ndarray:
        embeddings = np.zeros(
            (len(word_ids), len(_FEATURE_KINDS), _EMBEDDING_SIZE), np.float32
        )
        for kind_index, kind in enumerate(_FEATURE_KINDS):
            positions, features = self.entries(kind, word_ids)
            starts, _ = find_runs(positions)
            embeddings[positions[starts], kind_index] = np.add.reduceat(
                weights[kind][features], starts
            )
        return embeddings.reshape(len(word_ids), -1)

    def logits(self, weights: Weights) -> np.ndarray:
        """Compute the network's logit for every window."""
        embeddings = self.embed(weights, self.all_words())
        batch_logits = []
        for start in range(0, len(self.windows), _WINDOWS_AT_ONCE):
            batch = self.windows[start : start + _WINDOWS_AT_ONCE]
            inputs = embeddings.take(self.words_in(batch), axis=0)
            batch_logits.append(ForwardPass(weights, inputs, batch.lengths).logits)
        return np.concatenate(batch_logits)

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((-scores, self.windows.owners))[
            find_runs(self.windows.owners)[0]
        ]


@dataclass
class ToxicityModel:
    """Size-limited vocabularies and model weights, totalling at most a few megabytes."""

    vocabularies: dict[str, np.ndarray]
    weights: Weights

    def predict(self, texts: pa.Array) -> np.ndarray:
        scores = np.empty(len(texts))
        for batch in slice_texts(texts):
            encoded = _EncodedTexts(texts[batch], self.vocabularies)
            logits = encoded.logits(self.weights).astype(np.float64)
            scores[batch] = sigmoid(logits[encoded.worst(logits)])
        return scores

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1. Null and blank texts score as an empty window."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(texts))

        return toxicity(text)


def _drop_similar_texts(texts: pa.Array) -> pa.Array:
    """Drop near-duplicate texts, which would make their ordinary words look discriminative."""
    seen, keep_mask = set(), []
    for batch in slice_texts(texts):
        for shingles in shingle_sets(texts[batch], 3):
            sketch = set(shingles[:8].tolist())
            keep_mask.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return texts.filter(keep_mask)


def _count_features(texts: pa.Array, kind: str) -> pd.Series:
    """Count each text's distinct words per feature key, then cap and sum the per-text counts."""
    total = pd.Series(0.0, np.zeros(0, np.uint64))
    for batch in slice_texts(texts, _TALLY_BYTES):
        words = split_words(texts[batch], SPLIT_ON_PUNCTUATION)
        text_indices = parent_indices(words.counts)
        _, first_indices = rank_hashes(
            mix64(words.hashes + text_indices.astype(np.uint64))
        )
        keys, word_positions = _extract_features(words, first_indices, kind)
        feature_ids, unique_keys = factorize(keys)
        pairs = np.sort(text_indices[first_indices][word_positions] << 32 | feature_ids)
        capped_ids = pairs[ranges(0, find_runs(pairs)[1]) < _WORDS_PER_TEXT].astype(
            np.int32
        )
        total = total.add(
            pd.Series(np.bincount(capped_ids), unique_keys).sort_index(), fill_value=0
        )
    return total


def _select_features(
    clean: pa.Array, toxic: pa.Array, kind: str
) -> tuple[np.ndarray, ...]:
    """Select a vocabulary and return its keys with a toxicity score for each."""
    class_counts = _count_features(clean, kind).align(
        _count_features(toxic, kind), fill_value=0
    )
    keys = class_counts[0].index.to_numpy()
    observed = np.stack(class_counts)
    class_sizes = np.array([[len(clean)], [len(toxic)]])
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=0
    )
    discriminative = np.argsort(-g_statistic, kind="stable")[:_TELLING_FEATURES]
    frequent = np.argsort(-observed.sum(axis=0), kind="stable")[:_COMMON_FEATURES]
    selected = np.union1d(
        discriminative[g_statistic[discriminative] >= _LEAST_G], frequent
    )
    # A single window can flag a whole text, so a feature must be very rare in clean texts.
    clean_rate, toxic_rate = observed[:, selected] / class_sizes
    ratios = (toxic_rate + 1 / class_sizes.sum()) / (
        _CLEAN_WEIGHT * clean_rate + 1 / class_sizes.sum()
    )
    # With this many comparisons, features that barely pass the test are mostly false positives.
    confidence = 1 - _LEAST_G / np.maximum(g_statistic[selected], _LEAST_G)
    return keys[selected], confidence * np.maximum(np.log(ratios), 0)


def _compute_gradients(
    encoded: _EncodedTexts, windows: Windows, toxic: np.ndarray, weights: Weights
) -> Weights:
    """Compute the cross-entropy gradients for a batch of windows."""
    word_ids, inverse = np.unique(encoded.words_in(windows), return_inverse=True)
    forward = ForwardPass(
        weights,
        encoded.embed(weights, word_ids)[inverse],
        windows.lengths,
        learning=True,
    )
    scores = sigmoid(forward.logits)
    posterior = scores / (scores + _UNEXPLAINED * (1 - scores))
    gradients, input_grads = forward.gradients(
        (scores - toxic * posterior) / len(toxic)
    )
    word_grads = np.stack(
        [np.bincount(inverse.ravel(), grad.T.ravel()) for grad in input_grads.T], axis=1
    )
    for kind, kind_grads in zip(
        _FEATURE_KINDS,
        np.split(word_grads.astype(np.float32), len(_FEATURE_KINDS), axis=1),
    ):
        word_positions, features = encoded.entries(kind, word_ids)
        gradients[kind] = np.zeros_like(weights[kind])
        np.add.at(gradients[kind], features, kind_grads[word_positions])
    return gradients


def _fit_platt_scaling(
    logits: np.ndarray, toxic: np.ndarray, odds: float
) -> np.ndarray:
    """Fit the Platt slope and intercept that calibrate per-text max logits to prior ``odds``."""
    counts = np.where(toxic, toxic.sum(), (~toxic).sum())
    targets = np.where(toxic, counts + 1, 1) / (counts + 2)
    sample_weights = np.where(toxic, odds, 1) / counts
    inputs = np.stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(25):
        scores = sigmoid(coefficients @ inputs)
        hessian = inputs * sample_weights * scores * (
            1 - scores
        ) @ inputs.T + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, inputs @ (sample_weights * (scores - targets))
        )
    return coefficients


def train(
    texts: pa.Array, toxic: np.ndarray, odds: float = 1.0, seed: int = 0
) -> ToxicityModel:
    """Train the network on labelled texts, calibrated to the corpus's prior ``odds`` of toxicity.

    If either class is missing, the model predicts a constant score.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(len(_FEATURE_KINDS) * _EMBEDDING_SIZE, _UNITS, rng)
    learning_rates = dict.fromkeys(weights, _NETWORK_RATE) | dict.fromkeys(
        _FEATURE_KINDS, _EMBEDDING_RATE
    )
    if toxic.all() or not toxic.any():
        weights["offset"] += np.log((toxic.sum() + 0.1) / ((~toxic).sum() + 0.9))
        weights |= dict.fromkeys(
            _FEATURE_KINDS, np.zeros((0, _EMBEDDING_SIZE), np.float32)
        )
        return ToxicityModel(
            dict.fromkeys(_FEATURE_KINDS, np.zeros(0, np.uint64)), weights
        )

    # Initialise embeddings from the count ratios, which also select the first phase's windows.
    vocabularies = {}
    class_texts = [_drop_similar_texts(texts.filter(mask)) for mask in (~toxic, toxic)]
    for kind in _FEATURE_KINDS:
        vocabularies[kind], evidence = _select_features(*class_texts, kind)
        weights[kind] = rng.normal(0, 0.01, (len(evidence), _EMBEDDING_SIZE)).astype(
            np.float32
        )
        weights[kind][:, 0] = evidence / 4
    encoded = _EncodedTexts(texts, vocabularies)
    evidence = encoded.embed(weights, encoded.all_words())[:, ::_EMBEDDING_SIZE].sum(
        axis=1
    )
    window_scores = evidence[encoded.words_in(encoded.windows)].max(axis=0)

    optimiser = Adam(weights)
    labels = toxic[encoded.windows.owners]
    top_windows = encoded.worst(window_scores)
    negative_weights = np.ones((~toxic).sum())
    for phase in range(_PHASES):
        # Every window of a clean text is a valid negative, so also sample those uniformly.
        pools = top_windows[toxic], top_windows[~toxic], np.flatnonzero(~labels)
        shape = _STEPS_PER_PHASE, _BATCH_WINDOWS // len(pools)
        probabilities = None, negative_weights / negative_weights.sum(), None
        decayed_rates = {
            name: rate / (phase + 1) for name, rate in learning_rates.items()
        }
        samples = [
            rng.choice(pool, shape, p=p) for pool, p in zip(pools, probabilities)
        ]
        for batch in np.hstack(samples):
            optimiser.step(
                _compute_gradients(
                    encoded, encoded.windows[batch], labels[batch], weights
                ),
                decayed_rates,
            )
        logits = encoded.logits(weights).astype(np.float64)
        top_windows = encoded.worst(logits)
        negative_weights = sigmoid(logits[top_windows[~toxic]]) + 0.01

    slope, intercept = _fit_platt_scaling(logits[top_windows], toxic, odds)
    weights["output"] *= slope
    weights["offset"][:] = slope * weights["offset"] + intercept
    return ToxicityModel(vocabularies, weights)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 10 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    ``max_documents`` and ``max_bytes`` limit the data collected to the driver, and each class gets
    half of both. The sample contains complete, deduplicated texts and depends only on their
    content. Null labels and IDs are ignored, and a text with conflicting labels counts as toxic.
    """
    texts = select_texts(documents).withColumn("draw", F.xxhash64("text", F.lit(seed)))
    candidates = (
        texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .join(
            labels.select("doc_id", F.col("toxic").cast("boolean")).dropna(), "doc_id"
        )
        .groupBy("draw")
        .agg(F.max("bytes").alias("bytes"), F.max("toxic").alias("toxic"))
    )
    selected_rows = []
    with cached(candidates):
        class_sizes = dict(candidates.groupBy("toxic").count().collect())
        for class_filter in (F.col("toxic"), ~F.col("toxic")):
            remaining_bytes = max_bytes // 2
            for row in (
                candidates.where(class_filter).orderBy("draw").take(max_documents // 2)
            ):
                if row["bytes"] <= remaining_bytes:
                    remaining_bytes -= row["bytes"]
                    selected_rows.append({"draw": row["draw"], "toxic": row["toxic"]})
    sample_keys = F.broadcast(
        create_small_df(
            documents.sparkSession, selected_rows, "draw bigint, toxic boolean"
        )
    )
    sample = (
        texts.join(sample_keys, "draw")
        .drop("doc_id")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    odds = class_sizes.get(True, 1) / class_sizes.get(False, 1)
    return train(
        sample["text"].combine_chunks(), np.array(sample["toxic"], bool), odds, seed
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, scoring all overlapping windows of its text.

    Null and blank texts score as an empty window. Rows with null or duplicate IDs are scored
    normally. Other columns are ignored, and empty input produces empty output.
    """
    return repartition_if_small(documents).select(
        "doc_id", model.score("text").alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns, without a shuffle."""
    return repartition_if_small(documents).where(model.score("text") < threshold)
