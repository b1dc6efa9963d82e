"""Test license detection against brute-force template matching of every passage and window."""

import re

import pytest

from footfall.llm.license_templates import TEMPLATES
from footfall.llm.licenses import scan_licenses
from tests.llm.corpora import (
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def in_bigrams(text: str) -> list:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def bigrams(text: str) -> set:
    return set(in_bigrams(text))


def max_window_similarity(text: str, threshold: float) -> float:
    text_bigrams = in_bigrams(text)
    windows = []
    selected = []
    for name, variants in TEMPLATES.items():
        for variant in map(in_bigrams, variants):
            template, max_width = set(variant), int(
                len(variant) * (2 - threshold) / threshold + 1e-9
            )
            for start in (
                pos for pos, bigram in enumerate(text_bigrams) if bigram in template
            ):
                seen, n_shared = set(), 0
                for end, bigram in enumerate(
                    text_bigrams[start : start + max_width], start + 1
                ):
                    n_shared += bigram in template and bigram not in seen
                    seen.add(bigram)
                    dice = (
                        2 * n_shared / (max(len(seen), len(template)) + len(template))
                    )
                    if dice >= threshold:
                        windows.append((-dice * n_shared, name, start, end, dice))
    for _, _, start, end, dice in sorted(windows):
        if all(
            end <= other_start or other_end <= start
            for other_start, other_end, _ in selected
        ):
            selected.append((start, end, dice))
    return max((dice for *_, dice in selected), default=0)


def test_detects_notices_and_headers_in_edge_case_rows(documents_of):
    header = "".join(f"# {line}\n" for line in TEMPLATES["MIT"][1].upper().splitlines())
    rows = [
        (1, None),
        (2, ""),
        (3, "Licensed"),
        (
            4,
            f"{generate_text(1, 100_000)}\r\nLicenced under CC BY-NC 4.0\r\n{generate_text(2, 9)}",
        ),
        (5, f"{header}\n{generate_text(3, 300)}"),
        (6, "Released under the MIT License.\nAll rights reserved."),
        (6, "Released under the MIT License.\nAll rights reserved."),
        (7, TEMPLATES["BSD-3-Clause"][1]),
        (
            8,
            "The driving license was released under a false name, and all its rights were lost.",
        ),
        (None, "All rights reserved."),
    ]
    reserved = "LicenseRef-All-Rights-Reserved"
    assert collect_sorted_rows(
        scan_licenses(with_conflicting_columns(documents_of(rows)))
    ) == [
        (1, None, None, []),
        (2, None, None, []),
        (3, None, None, []),
        (4, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"]),
        (5, "MIT", 1.0, ["MIT"]),
        (6, "MIT", 1.0, [reserved, "MIT"]),
        (7, "BSD-3-Clause", 1.0, ["BSD-2-Clause", "BSD-3-Clause"]),
        (8, None, None, []),
    ]


def test_detects_licenses_embedded_in_other_text(documents_of):
    # The notices and the copyright holder are fictional.
    header = re.sub(r"\n(?=\d\.)", "\n\n", TEMPLATES["BSD-3-Clause"][1])
    custom_header = header.replace("the copyright holder nor", "Acme nor")
    texts = {
        1: "Copyright (c) 2020 Acme Inc. All rights reserved.",
        2: "You may copy this page freely. Released under the MIT License.",
        3: " ".join(
            [generate_text(1, 50), *TEMPLATES["MIT"][1].split(), generate_text(2, 50)]
        ),
        4: f"{generate_text(3, 2000)}\n{header}\n{generate_text(4, 150)}",
        5: f"{custom_header}\n{generate_text(5, 150)}",
        6: f"{generate_text(6, 30)} This work is licensed under CC BY-NC 4.0. All rights reserved.",
        7: f"This work is licensed under the terms below. {generate_text(7, 30)}",
    }
    reserved = "LicenseRef-All-Rights-Reserved"
    assert collect_sorted_rows(scan_licenses(documents_of(texts))) == [
        (1, reserved, 1.0, [reserved]),
        (2, "MIT", 1.0, ["MIT"]),
        (3, "MIT", 1.0, ["MIT"]),
        (4, "BSD-3-Clause", 1.0, ["BSD-3-Clause"]),
        (5, "BSD-3-Clause", pytest.approx(0.99, abs=0.01), ["BSD-3-Clause"]),
        (6, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0", reserved]),
        (7, None, None, []),
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruning_preserves_all_matches(documents_of, threshold):
    variants = [text.split() for texts in TEMPLATES.values() for text in texts]
    texts = []
    for seed, words in enumerate(variants):
        line, third = " ".join(words), len(words) // 3
        texts += [" ".join(words[third:]), f"{line} {generate_text(seed, third)}"]
        texts += [
            replace_random_words(line, seed, len(words) // divisor)
            for divisor in (3, 5, 9)
        ]

    templates = [bigrams(" ".join(words)) for words in variants]
    best_scores = [
        max(
            2 * len(text_bigrams & template) / (len(text_bigrams) + len(template))
            for template in templates
        )
        for text_bigrams in map(bigrams, texts)
    ]
    best_scores = [
        max(dice, max_window_similarity(text, threshold))
        for dice, text in zip(best_scores, texts)
    ]
    expected = [
        (n, dice if dice >= threshold else None) for n, dice in enumerate(best_scores)
    ]
    result = scan_licenses(documents_of(enumerate(texts)), threshold=threshold)
    assert collect_sorted_rows(result, "doc_id", "dice") == expected
