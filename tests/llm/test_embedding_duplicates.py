"""Test embedding groups against brute force and binary codes against exact inner products."""

import numpy as np
import pytest

from footfall.llm import embedding_duplicates
from footfall.llm.binary_codes import Codec
from footfall.llm.embedding_duplicates import embedding_groups
from tests.llm import brute_force
from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosines(
    vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    component_ids = brute_force.components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_groups_duplicates_and_leaves_invalid_vectors_unmatched(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    valid = [
        [3.0, 4.0],
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-200, 4.1e-200],
        [-3.0, -4.0],
        [3.0, 4, 0],
    ]
    rows = [*enumerate(valid + invalid), (0, [3.0, 4.0]), (4, None), (None, [3.0, 4.0])]
    result = collect_sorted_rows(
        embedding_groups(
            with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
        )
    )
    assert result[:4] == [(n, 3, 0, n == 0) for n in range(4)]
    assert result[4:] == [(n, 0, n, True) for n in range(4, 20)]


def test_skewed_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SLICE_ROWS", 64)
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(600, 64)))
    cluster = rotate_to_cosines(
        originals[[0] * 300], rng.uniform(0.98, 0.999, (300, 1)), rng
    )
    vectors = rng.permutation(
        np.concatenate([originals, cluster, cluster[:20], originals[[1] * 50]])
    )
    embeddings = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    assert collect_sorted_rows(
        embedding_groups(embeddings, miss_chance=1e-9)
    ) == brute_force_duplicates(vectors)


def test_counts_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SLICE_ROWS", 16)
    replication_factors = []
    original_in_tiles = embedding_duplicates.in_tiles

    def spy_in_tiles(members, partners):
        replication_factors.append(
            original_in_tiles(members, partners).count() / members.count()
        )
        return original_in_tiles(members, partners)

    monkeypatch.setattr(embedding_duplicates, "in_tiles", spy_in_tiles)
    cluster = rotate_to_cosines(np.eye(32)[[0] * 1000], 0.995, np.random.default_rng(0))
    result = embedding_groups(
        create_df(spark, enumerate(cluster.tolist()), EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(result) == [(n, 999, 0, n == 0) for n in range(1000)]
    assert replication_factors == [1]


def test_high_recall_and_no_false_positives_at_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2000, 48)))
    cosines = np.where(np.arange(2000) % 2, 0.9501, 0.9499)[:, None]
    vectors = np.concatenate([originals, rotate_to_cosines(originals, cosines, rng)])
    result = embedding_groups(
        create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    duplicates = set(
        collect_sorted_rows(result.filter("NOT kept"), "vec_id", "component_id")
    )
    assert duplicates <= {(2000 + n, n) for n in range(1, 2000, 2)}
    assert len(duplicates) >= 990


@pytest.mark.parametrize("cosine", [0.0, 0.95])
def test_estimates_are_unbiased_with_predicted_standard_deviation(cosine):
    rng = np.random.default_rng(2)
    codec = Codec(64, seed=0)
    originals = l2_normalize(rng.normal(size=(1000, 64)))
    codes, factors = codec.encode(
        np.concatenate([originals, rotate_to_cosines(originals, cosine, rng)])
    )
    errors = codec.estimates(codes, factors).diagonal(1000) - cosine
    assert errors.mean() == pytest.approx(0, abs=0.01)
    assert errors.std() == pytest.approx(
        codec.deviations(factors, cosine).mean(), rel=0.1
    )
