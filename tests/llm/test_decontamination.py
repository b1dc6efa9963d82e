"""Finding benchmark items. The items are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from footfall.llm import latent_space
from footfall.llm.corpus import select_texts
from footfall.llm.decontamination import LeakCriteria, lcs_lengths, find_contamination
from footfall.llm.queries import benchmark_leaks
from footfall.llm.words import split_words
from tests.llm.corpora import (
    create_df,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string, answer string"
CLEAN_DOCUMENTS = {n: generate_text(n, 400) for n in range(100, 250)}


def pad_with_random_text(seed: int, text: str) -> str:
    return f"{generate_text(seed, 50 + seed)} {text} {generate_text(5000 + seed, 70)}"


def test_detects_copies_and_paraphrases_without_false_positives(spark, documents_of):
    short_item = generate_text(901, 8)
    long_item = generate_text(902, 200)
    question = generate_text(903, 40)
    answer = "forty two"
    paraphrase = replace_random_words(question, 1, 16)
    items = [
        (1, short_item, None),
        (1, short_item, None),
        (2, long_item, None),
        (3, question, answer),
        (4, None, None),
        (5, "of the", None),
        (None, generate_text(904, 20), ""),
    ]
    texts = {
        1: short_item,
        2: pad_with_random_text(
            2, short_item.title().replace("É", "é").replace(" ", ",\n")
        ),
        3: f"{generate_text(3, 100_000)} {short_item} {long_item}",
        4: pad_with_random_text(4, replace_random_words(long_item, 2, 50)),
        5: pad_with_random_text(5, f"{paraphrase} {answer}"),
        6: pad_with_random_text(6, paraphrase),
        7: pad_with_random_text(7, " ".join(reversed(question.split()))),
        8: pad_with_random_text(8, generate_text(904, 20)),
        9: None,
        10: "",
        11: pad_with_random_text(11, " ".join(long_item.split()[70:90])),
    }
    rows = [
        *texts.items(),
        *CLEAN_DOCUMENTS.items(),
        (1, short_item),
        (None, short_item),
    ]
    documents = with_conflicting_columns(documents_of(rows))
    benchmark = with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
    result = collect_sorted_rows(
        find_contamination(documents, benchmark, LeakCriteria(block_chars=1000))
    )

    assert [row[0] for row in result] == sorted(texts | CLEAN_DOCUMENTS)
    assert {
        doc_id: (ids, overlap)
        for doc_id, contaminated, ids, overlap, _ in result
        if contaminated
    } == {
        1: ([1], 1.0),
        2: ([1], 1.0),
        3: ([1, 2], 1.0),
        4: ([2], 0.75),
        5: ([3], 0.6),
        8: ([], 1.0),
        11: ([2], pytest.approx(0.2, abs=0.1)),
    }


def test_recall_stays_high_with_far_more_items_than_dimensions(spark, documents_of):
    items = [(n, generate_text(1000 + n, 15 + n % 45), None) for n in range(400)]
    contaminated_texts = {
        n: pad_with_random_text(n, replace_random_words(text, n, text.count(" ") // 4))
        for n, text, _ in items[:100]
    }
    result = find_contamination(
        documents_of(contaminated_texts | CLEAN_DOCUMENTS),
        create_df(spark, items, ITEMS_SCHEMA),
    )
    leaks = collect_sorted_rows(result.filter("contaminated"), "doc_id", "item_ids")
    assert all(item_ids == [doc_id] for doc_id, item_ids in leaks)
    assert len(leaks) >= 97


def find_max_overlap(item: str, text: str) -> tuple[float, bool] | None:
    """Scan every window and return the best (overlap, has_answer), or None if none qualifies."""
    question = item.split()
    words = text.split()
    leaks = []
    answer = question[-max(len(question) // 4, 4) :]
    if max(lcs_lengths(question, [words])) < 0.5 * len(question):
        return None
    for start in range(len(words)):
        [question_lcs] = lcs_lengths(question, [words[start:][: 2 * len(question)]])
        [answer_lcs] = lcs_lengths(
            answer, [words[start:][: 2 * len(question + answer)]]
        )
        overlap = question_lcs / len(question)
        has_answer = answer_lcs >= 0.65 * len(answer)
        if overlap >= (0.5 if has_answer else 0.7):
            leaks.append((overlap, has_answer))
    return max(leaks, default=None)


def test_detects_paraphrases_with_rare_words_replaced_or_filler_inserted(
    spark, documents_of
):
    items = [(n, generate_text(1000 + n, 10 + n % 45), None) for n in range(90)]
    texts = {}
    for n, item, _ in items:
        words = item.split()
        positions_by_rarity = sorted(
            range(len(words)), key=lambda pos: -len(words[pos])
        )
        replaced_positions = positions_by_rarity[
            : len(words) * (25, 30, 45)[n % 3] // 100
        ]
        paraphrase = [
            f"x{n}y{pos}" if pos in replaced_positions else word
            for pos, word in enumerate(words)
        ]
        texts[n] = pad_with_random_text(
            n, (" " if n % 4 else " well ").join(paraphrase)
        )
    expected = [
        (n, [n], *leak)
        for n, item, _ in items
        if (leak := find_max_overlap(item, texts[n]))
    ]
    assert 60 < len(expected) < 90
    # Item 2's paraphrase retains only common words, and a clean document also matches it by chance.
    assert any(find_max_overlap(items[2][1], text) for text in CLEAN_DOCUMENTS.values())
    expected.remove((2, [2], 7 / 12, True))

    result = find_contamination(
        documents_of(texts | CLEAN_DOCUMENTS), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert (
        collect_sorted_rows(result.filter("contaminated").drop("contaminated"))
        == expected
    )


def test_detects_answer_when_only_common_question_words_match(spark, documents_of):
    items = [(n, generate_text(1000 + n, 30), None) for n in range(1, 100)]
    items.append((0, "is the quorl of a blint in the vesk frumious", "forty two"))
    paraphrase = "is the one of a kind in the end good"
    texts = {
        1: pad_with_random_text(1, f"{paraphrase} forty two"),
        2: pad_with_random_text(2, paraphrase),
    }
    result = find_contamination(
        documents_of(texts | CLEAN_DOCUMENTS), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result.filter("contaminated")) == [
        (1, True, [0], 0.6, True)
    ]


def test_flags_13_grams_but_not_12_grams_at_every_offset(spark, documents_of):
    items = [(n, generate_text(1000 + n, 80), None) for n in range(100)]
    texts, expected = {}, []
    for n, item, _ in items[:4]:
        for offset in range(80 - 12):
            doc_id = 1000 * (n + 1) + 3 * offset
            ngram = item.split()[offset : offset + 13]
            texts[doc_id], texts[doc_id + 1] = pad_with_random_text(
                offset, " ".join(ngram)
            ), " ".join(ngram)
            texts[doc_id + 2] = pad_with_random_text(
                offset, " ".join(["so", *ngram[1:], "so"])
            )
            expected += [(doc_id, [n]), (doc_id + 1, [n])]
    result = find_contamination(
        documents_of(texts | CLEAN_DOCUMENTS), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert (
        collect_sorted_rows(result.filter("contaminated"), "doc_id", "item_ids")
        == expected
    )


def test_detects_items_present_in_a_third_of_documents(spark, documents_of):
    items = [(n, generate_text(1000 + n, 8 + n % 40), None) for n in range(200)]
    exact_copies = dict.fromkeys(range(1000, 1150), items[22][1])
    padded_copies = {
        n: pad_with_random_text(n - 2000, items[0][1]) for n in range(2000, 2150)
    }
    result = find_contamination(
        documents_of(CLEAN_DOCUMENTS | exact_copies | padded_copies),
        create_df(spark, items, ITEMS_SCHEMA),
    )
    leaks = dict(
        collect_sorted_rows(result.filter("contaminated"), "doc_id", "item_ids")
    )
    assert leaks == dict.fromkeys(exact_copies, [22]) | dict.fromkeys(
        padded_copies, [0]
    )


def test_sample_contamination_matches_substring_search(spark, samples):
    documents, items = (
        collect_sorted_rows(
            spark.read.parquet(str(samples / f"sf0.001/{name}.parquet"))
        )
        for name in ("documents", "benchmark")
    )
    expected = [
        (row[0], [n for n, item in items if item in row[1]]) for row in documents
    ]
    assert any(item_ids for _, item_ids in expected)
    result = benchmark_leaks(spark, str(samples / "sf0.001"))
    assert collect_sorted_rows(result, "doc_id", "item_ids") == expected


def test_empty_benchmark_flags_no_documents(spark, documents_of):
    result = find_contamination(
        documents_of({1: "a"}), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result) == [(1, False, [], 0.0, False)]


def test_idf_counts_passages_across_all_partitions(documents_of):
    texts = {n: "often " * 64 + "seldom" * (n == 0) for n in range(50)}
    weights = latent_space.compute_idf(select_texts(documents_of(texts)))
    terms = split_words(pa.array(["often seldom never"])).hashes % np.uint64(
        len(weights)
    )
    assert np.allclose(weights[terms], np.log(103 / np.array([102, 2, 1])) ** 2)


@settings(deadline=None, database=None, derandomize=True)
@given(*[strategies.lists(strategies.integers(0, 3), max_size=80)] * 2)
def test_lcs_length_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for word in pattern:
        prev_row, row = row, [0]
        for pos, text_word in enumerate(text):
            row.append(
                prev_row[pos] + 1
                if word == text_word
                else max(prev_row[pos + 1], row[-1])
            )
    assert list(lcs_lengths(pattern, [text])) == [row[-1]]
