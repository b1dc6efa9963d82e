"""Tests that token counts match the Hugging Face tokenizers library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from footfall.llm.token_counts import BytePairCounter, count_tokens
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

NAME = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\x1c\x85'sStdm1٣½é字😀!-_\0",
    "re",
    "ve",
    "ll",
    "  ",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def counter(folder) -> BytePairCounter:
    return BytePairCounter(folder / NAME)


@pytest.fixture(scope="module")
def library_count(folder):
    tokenizer = Tokenizer.from_file(str(folder / NAME))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_library_on_edge_case_rows(documents_of, library_count):
    long_word = "".join(random.Random(0).choices("abcdefghij", k=20_000))
    texts = [
        None,
        "",
        " ",
        "a" * 100_001,
        long_word,
        "<|endoftext|>",
        generate_text(1, 100_000),
    ]
    rows = [*enumerate(texts), (2, " "), (None, "It's here")]
    counts_df = count_tokens(with_conflicting_columns(documents_of(rows)), NAME)
    expected = [
        (n, len((text or "").encode()), library_count(text)) for n, text in rows
    ]
    assert collect_sorted_rows(counts_df) == [expected.pop(), *sorted(expected)]


def test_counts_match_library_on_whitespace_apostrophes_and_special_tokens(
    counter, library_count
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    [counts] = counter.count([pa.array(texts)])
    assert counts.to_pylist() == list(map(library_count, texts))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.none() | strategies.text()))
def test_counts_match_library_on_arbitrary_unicode(counter, library_count, texts):
    [counts] = counter.count([pa.array(texts, pa.string())])
    assert counts.to_pylist() == list(map(library_count, texts))


def test_rejects_non_byte_level_tokenizer(folder):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairCounter(folder / "word_bpe_49k.json")
