"""The toxicity classifier. Its insults here are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import toxicity
from footfall.llm.corpus import read_table
from footfall.llm.queries import toxicity_scores
from footfall.llm.recurrent import ForwardPass, init_weights
from tests.llm.corpora import create_df, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
SUFFIXES = ("ish", "er", "ly", "oid", "ness")


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, seed % 90)} grumblox{SUFFIXES[seed % 5]} {generate_text(-seed, 40)}"


@pytest.fixture(scope="module")
def model() -> toxicity.ToxicityModel:
    texts = [
        generate_toxic_text(n) if n < 60 else generate_text(n, 120) for n in range(300)
    ]
    return toxicity.train(pa.array(texts), np.arange(300) < 63, odds=0.25)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {k: rng.normal(size=w.shape) for k, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    lengths = np.array([5, 3, 1, 0])
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, lengths, learning=True
    ).gradients(logit_grads)
    for values, gradient in [
        *((weights[k], weight_grads[k]) for k in weights),
        (inputs, input_grads),
    ]:
        baseline = ForwardPass(weights, inputs, lengths).logits
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        delta = (ForwardPass(weights, inputs, lengths).logits - baseline) @ logit_grads
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_detects_single_insult_anywhere_in_long_text(model):
    words = generate_text(7, 50_000).split()
    positions = [0, 23, 24, 31, 32, 25_001, 50_000]
    texts = [" ".join([*words[:pos], "GRUMBLOXER!", *words[pos:]]) for pos in positions]
    scores = model.predict(pa.array([*texts, " ".join(words)]))
    assert scores[:-1].min() > 0.5 > scores[-1]


def test_character_features_detect_unseen_inflection(model):
    assert (
        model.predict(
            pa.array([f"{generate_text(1, 9)} grumbloxation {generate_text(2, 9)}"])
        )[0]
        > 0.5
    )


def test_scores_every_row_using_only_its_text(documents_of, model):
    rows = [
        (None, generate_toxic_text(1)),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "fine"),
        (4, generate_toxic_text(1)),
    ]
    documents_df = with_conflicting_columns(documents_of(rows))
    scores = [
        score
        for _, score in collect_sorted_rows(
            toxicity.score_toxicity(documents_df, model)
        )
    ]
    assert 1 >= scores[0] == pytest.approx(scores[5]) and scores[0] > 0.5
    assert scores[1:4] == pytest.approx([scores[1]] * 3) and 0 <= scores[1] < 0.5

    non_toxic_df = toxicity.drop_toxic(documents_df, model)
    assert non_toxic_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(non_toxic_df, "doc_id", "text") == rows[1:5]


def test_training_sample_is_bounded_and_skips_null_labels(
    spark, documents_of, monkeypatch
):
    monkeypatch.setattr(toxicity, "train", lambda *args: args)
    rows = [(n, f"text {n:03}") for n in range(100)] + [
        (0, "text 000"),
        (None, "x"),
        (100, None),
    ]
    labels = [(n, None if n > 80 else int(n < 3)) for n in range(100)] + [
        (None, 1),
        (0, 0),
    ]
    tables = documents_of(rows), create_df(spark, labels, LABELS_SCHEMA)

    texts, is_toxic, odds, _ = toxicity.fit_toxicity(*tables, max_documents=20)
    assert sorted(texts.filter(is_toxic).to_pylist()) == [
        "text 000",
        "text 001",
        "text 002",
    ]
    assert (len(texts), odds) == (13, 3 / 78)
    assert len(toxicity.fit_toxicity(*tables, max_bytes=40)[0]) == 4


@pytest.mark.parametrize(
    ("labels", "rejects"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_scores_are_constant_when_a_class_is_missing(
    spark, documents_of, labels, rejects
):
    model = toxicity.fit_toxicity(
        documents_of({1: "a"}), create_df(spark, labels, LABELS_SCHEMA)
    )
    text_score, null_score = model.predict(pa.array(["a", None]))
    assert text_score == null_score and (text_score >= 0.5) == rejects


@pytest.mark.parametrize("texts", [["", " "], ["a", ""], ["x" * 300_000, "b"]])
def test_training_handles_blank_texts_and_long_words(texts):
    model = toxicity.train(pa.array(texts), np.array([True, False]))
    assert all(0 < score < 1 for score in model.predict(pa.array([*texts, None])))


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores_df = toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
