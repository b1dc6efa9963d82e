"""Test near-duplicate groups against brute force and sketch estimates against exact values."""

import numpy as np
import pytest

from footfall.llm import linking, set_sketch
from footfall.llm.near_duplicates import near_duplicate_groups
from footfall.llm.steps import StepStore
from tests.llm import brute_force
from tests.llm.corpora import (
    create_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_numbered_words(first: int, last: int) -> str:
    return " ".join(f"w{n}" for n in range(first, last + 1))


def test_groups_match_brute_force_on_edge_cases(documents_of):
    long_text = generate_text(1, 60_000)
    texts = {
        -5: None,
        1: None,
        2: "",
        3: " \t\n",
        4: "Two Words",
        5: "two\x0bwords ",
        6: "two words more",
        7: "É a",
        8: "é a",
        9: "a\u00a0b",
        10: "a b",
        # Sharing 8 of 10 shingles exactly meets the Jaccard threshold; 7 of 10 does not.
        11: make_numbered_words(0, 12),
        12: make_numbered_words(0, 10),
        13: make_numbered_words(3, 12),
        14: long_text,
        15: replace_random_words(long_text, 1, 900),
        16: long_text[:200_000] + " " + generate_text(2, 30_000),
        17: "spam " * 500,
        18: "spam " * 4,
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        **{100 - n: make_numbered_words(1000 + 4 * n, 1050 + 4 * n) for n in range(20)},
    }
    rows = [*texts.items(), (4, texts[4]), (5, "a lesser text"), (None, "two words")]
    result = near_duplicate_groups(
        with_conflicting_columns(documents_of(rows)), shingle_words=4
    )
    expected = brute_force.near_duplicate_groups(texts, 4)
    assert collect_sorted_rows(result) == expected
    assert {12: 11, 13: 13, 15: 14, 100: 81}.items() <= {
        row[0]: row[2] for row in expected
    }.items()


@pytest.mark.parametrize("sifted_slices", [1, 1000])
def test_groups_split_across_tasks_match_brute_force(
    documents_of, monkeypatch, sifted_slices
):
    monkeypatch.setattr(linking, "SLICE_ROWS", 16)
    monkeypatch.setattr(linking, "SIFTED_SLICES", sifted_slices)
    original = generate_text(1, 100)
    passage = generate_text(2, 60)
    texts = {n: replace_random_words(original, n, n % 4) for n in range(1, 160)}
    texts |= {200 + n: f"{passage} {generate_text(10 + n // 2, n)}" for n in range(60)}
    expected = brute_force.near_duplicate_groups(texts, 5)
    assert 30 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert collect_sorted_rows(near_duplicate_groups(documents_of(texts))) == expected


@pytest.mark.usefixtures("as_if_large")
def test_prunes_buckets_of_documents_sharing_only_a_passage(documents_of, monkeypatch):
    monkeypatch.setattr(linking, "SLICE_ROWS", 2)
    row_counts = []
    original_in_tiles = linking.in_tiles

    def spy_in_tiles(members, partners):
        row_counts.append(members.count())
        return original_in_tiles(members, partners)

    monkeypatch.setattr(linking, "in_tiles", spy_in_tiles)
    texts = {
        n: f"{generate_text(1, 70)} {generate_text(10 + n // 2, 30)} {n}"
        for n in range(200)
    }
    result = near_duplicate_groups(documents_of(texts))
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (n, n - n % 2) for n in texts
    ]
    bucket_row_count, *neighborhood_row_counts = row_counts
    assert bucket_row_count == 0 and sum(neighborhood_row_counts) < len(texts) / 2


def test_connected_components_are_independent_of_edge_partitioning(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 15)
    edges = np.random.default_rng(0).integers(0, 70, (45, 2)).tolist()
    with StepStore(spark, "test") as steps:
        result = collect_sorted_rows(
            linking.components(
                create_df(spark, edges, "node bigint, other bigint"), steps
            )
        )
    component_ids = brute_force.components(range(70), edges)
    assert result == [
        (node, root) for node, root in component_ids.items() if node != root
    ]


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    partial_sketches = set_sketch.sketch(
        np.append(elements, elements[:50]), np.array([400, 0, 550])
    )
    union_sketch = set_sketch.sketch(elements, np.array([900]))
    assert np.array_equal(
        set_sketch.merge(partial_sketches, np.array([0])), union_sketch
    )


@pytest.mark.parametrize(
    ("left", "right", "shared"), [(90, 90, 80), (100, 80, 80), (60, 90, 50)]
)
def test_jaccard_estimate_is_accurate_with_no_false_negatives(left, right, shared):
    union_size, n_pairs = left + right - shared, 2000
    elements = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, union_size), np.uint64
    )
    sizes = np.repeat([left, right], n_pairs)
    registers = set_sketch.sketch(
        np.append(elements[:, :left], elements[:, -right:]), sizes
    )
    left_fraction = np.full(n_pairs, left / (left + right))
    estimates = set_sketch.JointLikelihood(
        *np.split(registers, 2), left_fraction
    ).estimate()
    assert estimates.mean() == pytest.approx(shared / union_size, abs=0.005)
    assert estimates.std() < 0.05

    is_candidate = set_sketch.may_reach(
        registers, sizes, *np.arange(2 * n_pairs).reshape(2, -1), 0.8
    )
    assert (
        is_candidate.all() if shared / union_size >= 0.8 else is_candidate.mean() < 0.01
    )
