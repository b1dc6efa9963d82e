"""Vectorized token counting for byte-level BPE tokenizers.

Texts are split into pre-tokens, which are deduplicated and stored as one ragged array of symbols.
In each iteration, every pre-token merges all occurrences of its own lowest-ranked pair. A pre-token
with no mergeable pair left is finished, and its remaining symbols are its tokens.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from footfall.llm.arrays import (
    to_binary_array,
    flatten,
    ranges,
    find_runs,
    row_offsets,
    slice_texts,
)
from footfall.llm.corpus import repartition_if_small

_CHUNK_BYTES = 3 << 20
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Printable non-spaces map to themselves."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


class _PreTokenizer:
    """A vectorized byte-level pre-tokenizer."""

    def __init__(self):
        self._kinds = np.zeros(0x110000, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` once each to match its Unicode version."""
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            probes = zip("a1!", (_LETTER, _NUMBER, _OTHER))
            matches = (
                category
                for probe, category in probes
                if len(pre_tokenize(probe + chr(code))) == 1
            )
            self._kinds[code] = next(matches, _SPACE)
        return self._kinds[code_points]

    def beginnings(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Flag the bytes that start a pre-token in concatenated UTF-8 texts of the given sizes."""
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        categories = self._kinds_of(code_points)
        is_lead_byte = (data & 0xC0) != 0x80
        byte_mask = np.zeros(len(data), bool)
        byte_mask[row_offsets(sizes)[sizes > 0]] = True
        is_text_start = np.append(byte_mask[is_lead_byte], [True] * 3)

        is_start = is_text_start.copy()
        is_start[1 : len(categories)] |= categories[1:] != categories[:-1]
        # Split off the last whitespace character before a word; if a space, attach it to the word.
        last_spaces = np.flatnonzero(
            (categories[:-1] == _SPACE) & (categories[1:] != _SPACE)
        )
        last_spaces = last_spaces[~is_text_start[last_spaces + 1]]
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            positions = apostrophes[is_start[apostrophes]]
            for offset, letter in enumerate(suffix, start=1):
                positions = positions[~is_text_start[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        byte_mask[is_lead_byte] = is_start[: len(categories)]
        return byte_mask


class BytePairCounter:
    """Counts tokens using the merge rules of a byte-level BPE ``tokenizers`` file."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex"),
        ]
        unsupported += map(
            model.get, ("dropout", "end_of_word_suffix", "ignore_merges")
        )
        unsupported += (
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        )
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab, alphabet = model["vocab"], _byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._symbols = np.array([vocab[character] for character in alphabet])
        self._radix = max(vocab.values()) + 1
        self._pairs = pd.Index(
            [vocab[left] * self._radix + vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])
        # Adjacent bytes that no merge rule joins always end up in different tokens.
        self._apart = np.ones((256, 256), bool)
        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        for left, right in merges:
            self._apart[char_to_byte[left[-1]], char_to_byte[right[0]]] = False
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._specials = "|".join(map(re.escape, special_tokens))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Unmergeable pairs rank after all mergeable ones."""
        return self._pairs.get_indexer(left * self._radix + right).astype(np.uint32)

    def _surviving_symbols(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each pre-token after applying all merges."""
        counts = np.zeros(len(sizes), np.int64)
        active_indices = np.arange(len(sizes))
        symbols = self._symbols[data]
        no_merge_rank = len(self._merged)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(sizes):
            starts = row_offsets(sizes)
            ranks[starts + sizes - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks < no_merge_rank
            counts[active_indices] = sizes
            keep_mask = np.repeat(can_merge, sizes)
            positions = np.flatnonzero(
                keep_mask & (ranks == np.repeat(min_ranks, sizes))
            )
            # When pairs overlap, as in a run of the same symbol, merge every other pair.
            _, run_lengths = find_runs(positions - np.arange(len(positions)))
            positions = positions[ranges(0, run_lengths) % 2 == 0]
            symbols[positions] = self._merged[ranks[positions]]
            keep_mask[positions + 1] = False

            sizes = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            is_merged = np.zeros(len(keep_mask), bool)
            is_merged[positions] = True
            keep_indices = np.flatnonzero(keep_mask)
            active_indices = active_indices[can_merge]
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            is_merged = is_merged[keep_indices]
            stale = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])
        return counts

    def _count_plain(self, texts: pa.Array, pre_tokenizer: _PreTokenizer) -> np.ndarray:
        data, sizes = flatten(texts)
        is_start = pre_tokenizer.beginnings(data, sizes)
        is_start[1:] |= self._apart.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        starts = np.flatnonzero(is_start)
        pre_tokens = to_binary_array(
            data, np.diff(starts, append=len(data))
        ).dictionary_encode()
        counts = self._surviving_symbols(*flatten(pre_tokens.dictionary))
        cumulative_counts = np.append(
            0, np.cumsum(counts[pre_tokens.indices.to_numpy()])
        )
        return np.diff(
            cumulative_counts[np.searchsorted(starts, np.append(0, np.cumsum(sizes)))]
        )

    def count(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield per-text token counts for each batch. A special token string counts as one."""
        pre_tokenizer = _PreTokenizer()
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for chunk_slice in slice_texts(texts, _CHUNK_BYTES):
                if not self._specials:
                    counts[chunk_slice] = self._count_plain(
                        texts[chunk_slice], pre_tokenizer
                    )
                    continue
                parts = pc.split_pattern_regex(
                    texts[chunk_slice].fill_null(""), self._specials
                )
                num_parts = parts.value_lengths().to_numpy()
                tokens_per_part = self._count_plain(parts.flatten(), pre_tokenizer)
                counts[chunk_slice] = (
                    np.add.reduceat(tokens_per_part, row_offsets(num_parts))
                    + num_parts
                    - 1
                )
            yield pa.array(counts)


def token_count(text: Column | str, tokenizer_file: str | Path) -> Column:
    """Count the tokens in ``text``. Relative tokenizer paths resolve against ``TOKENIZER_DIR``."""
    counter = BytePairCounter(Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file))

    @F.arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return counter.count(batches)

    return n_tokens(F.make_valid_utf8(text))


def count_tokens(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching ``tokenizers`` counts.

    No special tokens are added and no text is truncated. Null text is treated as empty, and invalid
    UTF-8 bytes count as replacement characters. Rows with null or duplicate IDs are counted like
    any other. Other columns are ignored, and empty input gives empty output.
    """
    return repartition_if_small(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", tokenizer_file).alias("n_tokens"),
    )
