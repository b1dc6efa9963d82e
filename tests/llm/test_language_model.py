"""Test language model scores against the recursive reference implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import language_model
from footfall.llm.arrays import rank_hashes
from footfall.llm.automaton import Smoothing
from footfall.llm.queries import language_model_scores
from tests.llm.brute_force import NgramModel
from tests.llm.corpora import (
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)

ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "the"),
    (5, "The É of\x0cthe é"),
    (6, "the the the the"),
    (7, "the the the the"),
    (7, "the the the the"),
    (None, "of the unseen"),
    (8, generate_text(1, 20_000)),
    (70, "spam " * 20_000),
    (9, replace_random_words(generate_text(1, 300), 1, 60)),
    *((n, generate_text(n % 20, n)) for n in range(10, 70)),
]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_across_blocks_and_shards(
    documents_of, monkeypatch, order
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2000)
    documents = with_conflicting_columns(documents_of(ROWS))
    scored = language_model.score_documents(
        documents, F.col("doc_id") % 3 != 0, order
    ).collect()

    model = NgramModel([text for n, text in ROWS if n and n % 3], order, Smoothing())
    assert sorted(row.doc_id or 0 for row in scored) == sorted(n or 0 for n, _ in ROWS)
    for row in scored:
        expected = model.describe(dict(ROWS)[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected
        )
        assert (row.trained, row.train_tokens) == (
            bool((row.doc_id or 0) % 3),
            model.histories[()],
        )


@pytest.mark.parametrize("history", [("START",), ("the", "the"), ("of", "unseen")])
def test_conditional_probabilities_sum_to_one(history):
    model = NgramModel([text for _, text in ROWS[:8]], 3, Smoothing())
    tokens = [*model.vocabulary, "any other word"]
    assert sum(model.chance(history, token) for token in tokens) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_data(documents_of):
    [row] = language_model.score_documents(
        documents_of({1: "a b"}), F.lit(False)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, samples):
    scores = language_model_scores(spark, str(samples / "sf0.001")).filter("held_out")
    base_score, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert base_score < score < 0


def test_hashes_differing_only_in_low_bits_get_distinct_ranks():
    hashes = np.array([2**63 + 2, 1, 2**63, 2**63 + 2, 0, 2**63 + 1], np.uint64)
    ranks, unique_indices = rank_hashes(hashes)
    assert ranks.tolist() == [4, 1, 2, 4, 0, 3]
    assert np.array_equal(hashes[unique_indices], np.unique(hashes))
