"""Test duplicate span removal and its suffix index against brute-force substring counting."""

import random

import pytest

from footfall.llm import repeats
from footfall.llm.corpus import select_texts
from footfall.llm.steps import StepStore
from footfall.llm.suffix_index import Level, SuffixIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def generate_letters(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=length))


def test_span_removal_matches_brute_force_on_edge_cases(documents_of):
    at_threshold = generate_letters(1, 200)
    below_threshold = generate_letters(2, 199)
    split_text = generate_letters(3, 300)
    texts = {
        -1: None,
        0: "",
        1: f"<{at_threshold}>",
        2: f"{at_threshold}!{below_threshold}",
        3: f"?{below_threshold}",
        4: split_text[:150],
        5: split_text[150:],
        6: split_text,
        7: "a" * 200,
        8: "b" * 201,
        9: "\0" * 90 + "c" * 300_000 + "\0" * 400,
        10: "é" + "spam eggs " * 150 + generate_text(1, 50) + "spam eggs " * 21,
        11: generate_letters(4, 180) * 7 + "|" + generate_letters(5, 450) * 3,
        12: "😀" + generate_text(2, 80) + "é",
        13: "😁" + generate_text(2, 80) + "è",
        14: generate_text(3, 40_000) + at_threshold,
    }
    rows = [*texts.items(), (14, texts[14]), (6, "a lesser text"), (None, split_text)]
    result = repeats.remove_repeats(with_conflicting_columns(documents_of(rows)))
    assert collect_sorted_rows(result) == brute_force.remove_duplicate_spans(texts, 200)


def test_frequent_passages_split_across_tasks_match_brute_force(
    documents_of, monkeypatch
):
    monkeypatch.setattr(repeats, "SHARE_ROWS", 24)
    rng = random.Random(0)

    def generate_padding() -> str:
        return "".join(rng.choices("ht", k=rng.randrange(30)))

    line = generate_letters(1, 36)
    passage = generate_letters(2, 60)
    texts = {
        n: generate_padding() + line + generate_padding() + passage * (n % 2)
        for n in range(200)
    }
    result = repeats.remove_repeats(documents_of(texts), min_bytes=44, batches=1)
    assert collect_sorted_rows(result) == brute_force.remove_duplicate_spans(texts, 44)


def test_index_merges_equal_sized_levels_and_matches_across_runs(
    spark, documents_of, tmp_path
):
    texts = {n: generate_letters(n, 900) for n in range(4)} | {
        4: generate_letters(9, 99) + generate_letters(0, 900)[300:700]
    }
    level_sizes = []
    with StepStore(spark, "test") as steps:
        for doc_id, text in texts.items():
            index = SuffixIndex(spark, str(tmp_path))
            matches = index.add(select_texts(documents_of({doc_id: text})), steps)
            level_sizes.append([level.batches for level in index.levels()])
        spans = repeats.confirm_matches(matches, select_texts(documents_of(texts)))

    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert collect_sorted_rows(spans) == [
        (0, [{"start": 300, "stop": 700}]),
        (4, [{"start": 99, "stop": 499}]),
    ]
    prefixes = [row.prefix for row in index.read(Level(0, 4)).collect()]
    assert prefixes == sorted(prefixes) and 20 < len(prefixes) < 60


def test_trimming_preserves_utf8_boundaries_and_schema(spark):
    shared_text = generate_letters(1, 250)
    rows = [
        (1, f"one é{shared_text}é end", "en", "web", 260),
        (2, f"two ǩ{shared_text}è fin", None, None, None),
        (3, shared_text, "en", "web", 250),
        (4, None, "en", "web", 7),
        (5, "", None, None, 0),
    ]
    documents = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    trimmed = repeats.trim_repeats_from_documents(documents, batches=1)
    assert trimmed.dtypes == documents.dtypes
    assert collect_sorted_rows(trimmed, "doc_id", "text", "n_chars", "spans") == [
        (1, "one  end", 8, "spans"),
        (2, "two  fin", 8, "spans"),
        (4, None, 7, "spans"),
        (5, "", 0, "spans"),
    ]


def test_rejects_min_bytes_below_indexed_prefix_length(spark, tmp_path):
    with pytest.raises(ValueError, match="32 or more"):
        SuffixIndex(spark, str(tmp_path), min_bytes=31)
