"""Brute-force reference implementations of the operators, used as test oracles."""

import itertools
import math
import re
import string
from collections import Counter, defaultdict

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def components(ids, edges) -> dict:
    """Map each id to the minimum id in its connected component."""
    parent = {node: node for node in ids}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in ids}


def near_duplicate_groups(texts: dict, width: int, percent: int = 80) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words(text)
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {tuple(ids) for ids in inverted_index.values()}
    pairs = {pair for ids in groups for pair in itertools.combinations(ids, 2)}
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    component_ids = components(texts, edges)
    return sorted(
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i) for i in texts
    )


def remove_duplicate_spans(texts: dict, size: int) -> list[tuple]:
    """Remove duplicate byte spans and return (doc_id, n_bytes, spans, kept) for each text."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    substring_counts = Counter(
        data[start : start + size]
        for data in encoded.values()
        for start in range(len(data) - size + 1)
    )
    rows = []
    for doc_id, data in sorted(encoded.items()):
        mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if substring_counts[data[start : start + size]] > 1:
                mask[start : start + size] = b"\x01" * size
        spans = [
            {"start": m.start(), "stop": m.end()} for m in re.finditer(b"\x01+", mask)
        ]
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        rows.append((doc_id, len(data), spans, remaining_bytes))
    return rows


class NgramModel:
    """Smoothed n-gram model implemented directly from its recursive definition."""

    def __init__(self, training_texts: list, order: int, smoothing):
        self.order, self.smoothing = order, smoothing
        self.counts, self.histories = Counter(), Counter()
        for text in training_texts:
            for history, token in self._events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = {token for history, token in self.counts if not history}

    def _events(self, text):
        tokens = ["START", *words(text), "END"]
        for pos in range(1, len(tokens)):
            yield tuple(tokens[max(0, pos - self.order + 1) : pos]), tokens[pos]

    def chance(self, history: tuple, token: str) -> float:
        history_count = self.histories[history]
        count = self.counts[history, token]
        if not history:
            pseudocount = self.smoothing.added
            return (count + pseudocount) / (
                history_count + pseudocount * (len(self.vocabulary) + 1)
            )
        backoff_prob = self.chance(history[1:], token)
        if not history_count:
            return backoff_prob
        backoff_mass = self.smoothing.scale * history_count**self.smoothing.exponent
        return (count + backoff_mass * backoff_prob) / (history_count + backoff_mass)

    def describe(self, text) -> tuple:
        """Return (n_tokens, n_known, base_score, score) for the text."""
        ngrams = list(self._events(text))
        return (
            len(ngrams),
            sum(token in self.vocabulary for _, token in ngrams),
            sum(math.log10(self.chance((), token)) for _, token in ngrams),
            sum(math.log10(self.chance(*ngram)) for ngram in ngrams),
        )
