"""Detect verbatim or paraphrased benchmark items in a corpus.

Latent semantic retrieval generates candidate positions, and word overlap and n-gram matching add
those it misses. Candidates are verified with two word-level checks: the longest common subsequence
(LCS) with the item, and whether the item's answer also appears.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from footfall.llm.arrays import iter_chunks, row_offsets
from footfall.llm.corpus import deduplicate_by_key, select_texts, exclude_documents
from footfall.llm.latent_space import PASSAGE_WORDS, LatentIndex, compute_idf
from footfall.llm.steps import store
from footfall.llm.stretches import NGramMatcher, WordOverlapMatcher, merge_intervals
from footfall.llm.words import SPLIT_ON_PUNCTUATION, Words, split_words
from footfall.storage.table import create_small_df

_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, overlap double, answered boolean"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds and search parameters for leak detection.

    A document leaks an item if a single window contains any of the following:

    - a ``copied`` fraction of the item's words, in order;
    - a ``paraphrased`` fraction of them and an ``answered`` fraction of the answer's words;
    - ``quoted_words`` consecutive words of the item.

    A window is twice the length of the item, or for the answer check, twice the combined length of
    item and answer. Items shorter than ``min_words`` match by chance and are never reported.

    Half of an item, including its ending, can be stop words such as "is" and "the". When the ending
    substitutes for a missing answer, ``paraphrased`` therefore applies only if the shared words are
    jointly as rare as the corpus's rarest term, or near passages whose similarity is at least
    ``cosine`` times that of an exact copy.

    The benchmark is processed in blocks of ``block_chars`` characters to limit the data sent to
    tasks. Each block uses a latent space of ``rank`` dimensions, fitted in ``passes`` passes over
    the corpus.
    """

    copied: float = 0.7
    paraphrased: float = 0.5
    answered: float = 0.65
    quoted_words: int = 13
    min_words: int = 5
    cosine: float = 0.4
    rank: int = 64
    passes: int = 1
    block_chars: int = 250_000


def lcs_lengths(
    pattern: Sequence[int], texts: Iterable[Sequence[int]]
) -> Iterator[int]:
    """Yield the length of the longest common subsequence of ``pattern`` and each text.

    Uses a bit-parallel algorithm that packs each dynamic programming row into one integer.
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    for text in texts:
        row = full_mask = (1 << len(pattern)) - 1
        for mask in filter(None, map(position_masks.get, text)):
            matched = row & mask
            row = (row + matched | row - matched) & full_mask
        yield len(pattern) - row.bit_count()


def _tokenize(texts: Iterable[str | None]) -> Words:
    return split_words(pa.array(texts, pa.string()), SPLIT_ON_PUNCTUATION)


def _hashes_per_text(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes, row_offsets(words.counts)[1:])


def _runs(words: list, length: int) -> Iterator[tuple]:
    return zip(*(words[start:] for start in range(length)))


def _find_worst_leak(
    item: list,
    answer: list,
    text: np.ndarray,
    starts: range,
    alike: bool,
    rarity: dict[int, float],
    criteria: LeakCriteria,
) -> tuple[float, bool] | None:
    """Return (overlap, answered) for the worst leak starting at any of ``starts``, or None.

    Overlap is the fraction of the item's words that appear in order in a window. A region's overlap
    is an upper bound for every window in it, so a branch-and-bound search bisects the
    highest-scoring region until it is a single window.
    """
    ngram_size, heap = criteria.quoted_words, []
    skip_rarity_check = alike or bool(answer)
    answer = answer or item[-max(len(item) // 4, 4) :]

    def push_if_candidate(first: int, last: int) -> None:
        end = last + 2 * len(item)
        region = text[first:end].tolist()
        [item_lcs] = lcs_lengths(item, [region])
        overlap = item_lcs / len(item)
        is_copy = overlap >= criteria.copied or (
            item_lcs >= ngram_size
            and not set(_runs(item, ngram_size)).isdisjoint(_runs(region, ngram_size))
        )
        is_paraphrase = overlap >= criteria.paraphrased and (
            skip_rarity_check
            or sum(map(rarity.get, (Counter(item) & Counter(region)).elements())) >= 1
        )
        if is_copy or is_paraphrase:
            [answer_lcs] = lcs_lengths(
                answer, [text[first : end + 2 * len(answer)].tolist()]
            )
            answered = answer_lcs >= criteria.answered * len(answer)
            if is_copy or answered:
                heapq.heappush(heap, (-overlap, not answered, last - first, first))

    push_if_candidate(starts[0], starts[-1])
    while heap:
        neg_overlap, unanswered, width, first = heapq.heappop(heap)
        if not width:
            return -neg_overlap, not unanswered
        push_if_candidate(first, first + width // 2)
        push_if_candidate(first + width // 2 + 1, first + width)
    return None


def _find_latent_candidates(
    index: LatentIndex, item_words: Words, doc_words: Words, threshold: float
) -> np.ndarray:
    """Return intervals of candidate item start positions near passages similar to an item's."""
    doc_hits, item_hits = index.search(doc_words, threshold)
    aligned_starts = doc_hits.starts - (
        item_hits.starts - row_offsets(item_words.counts)[item_hits.owners]
    )
    bounds = (
        row_offsets(doc_words.counts)[doc_hits.owners],
        np.cumsum(doc_words.counts)[doc_hits.owners] - 1,
    )
    margin = PASSAGE_WORDS + item_words.counts[item_hits.owners] // 2
    first = aligned_starts - margin
    last = np.maximum(aligned_starts + PASSAGE_WORDS, bounds[0]) + margin
    intervals = np.array(
        [item_hits.owners, np.clip(first, *bounds), np.clip(last, *bounds)]
    )
    return merge_intervals(intervals[:, doc_hits.lengths > 0])


def _find_leaks(
    batches: Iterable[pa.RecordBatch],
    items: list[Row],
    index: LatentIndex,
    shared: WordOverlapMatcher,
    criteria: LeakCriteria,
) -> Iterator[pa.RecordBatch]:
    item_words = _tokenize(item.text for item in items)
    questions = _hashes_per_text(item_words)
    answers = _hashes_per_text(_tokenize(item.answer for item in items))
    find_leak = partial(_find_worst_leak, rarity=shared.rarity, criteria=criteria)
    ngram_matcher = NGramMatcher(item_words, criteria.quoted_words)
    for chunk in iter_chunks(batches):
        doc_words = split_words(chunk["text"], SPLIT_ON_PUNCTUATION)
        semantic_candidates = _find_latent_candidates(
            index, item_words, doc_words, criteria.cosine
        )
        lexical_candidates = merge_intervals(
            *shared.search(doc_words), *ngram_matcher.search(doc_words)
        )
        texts, worst_leaks = _hashes_per_text(doc_words), {}
        for intervals, is_semantic in (semantic_candidates, True), (
            lexical_candidates,
            False,
        ):
            rows = np.searchsorted(
                np.cumsum(doc_words.counts), intervals[1], side="right"
            )
            intervals[1:] -= row_offsets(doc_words.counts)[rows]
            for row, item, first, last in zip(rows.tolist(), *intervals.tolist()):
                question = questions[item].tolist()
                answer = answers[item].tolist()
                if leak := find_leak(
                    question, answer, texts[row], range(first, last + 1), is_semantic
                ):
                    worst_leaks[row, item] = max(
                        leak, worst_leaks.get((row, item), leak)
                    )
        leaks = [
            (chunk["doc_id"][row].as_py(), items[item].item_id, *leak)
            for (row, item), leak in worst_leaks.items()
        ]
        if leaks:
            types = pa.int64(), pa.int64(), pa.float64(), pa.bool_()
            names = ["doc_id", "item_id", "overlap", "answered"]
            yield pa.record_batch(list(map(pa.array, zip(*leaks), types)), names)


def _iter_item_blocks(
    benchmark: DataFrame, criteria: LeakCriteria
) -> Iterator[list[Row]]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = (
        benchmark.select("item_id", "text", answer.cast("string").alias("answer"))
        .filter(
            F.regexp_count("text", F.lit(r"[^\s\p{Punct}]+"))
            >= max(criteria.min_words, 1)
        )
        .distinct()
        .orderBy("item_id", "text", "answer")
    )
    block, num_chars = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        num_chars += len(item.text) + len(item.answer or "")
        if num_chars >= criteria.block_chars:
            yield block
            block, num_chars = [], 0
    if block:
        yield block


def _search_benchmark_leaks(
    texts: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    idf = compute_idf(texts)
    leak_dfs = [create_small_df(texts.sparkSession, [], _LEAKS_SCHEMA)]
    for items in _iter_item_blocks(benchmark, criteria):
        item_words = _tokenize(item.text for item in items)
        index = LatentIndex(item_words, texts, idf, criteria.rank, criteria.passes)
        matcher = WordOverlapMatcher(
            item_words, idf, min(criteria.paraphrased, criteria.copied)
        )
        search = partial(
            _find_leaks, items=items, index=index, shared=matcher, criteria=criteria
        )
        leak_dfs.append(store(texts.mapInArrow(search, _LEAKS_SCHEMA), "leaks"))
    return reduce(DataFrame.union, leak_dfs)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Search full documents for ``benchmark`` items: (item_id, text) and an optional ``answer``.

    Returns one row per document: ``doc_id``, ``contaminated``, the sorted ``item_ids`` it leaks,
    the maximum ``overlap`` with any of them (0 if none), and whether any is ``answered``.

    If an item has no answer, its last quarter is used instead. Matching ignores ASCII case and
    punctuation. Null or blank documents and items never match, and duplicate items count once. An
    item with a null ID still flags a document but is omitted from ``item_ids``. Null and duplicate
    document IDs are handled by ``deduplicate_by_key``, and other columns are ignored. If the
    benchmark is empty, all documents are clean.
    """
    documents = deduplicate_by_key(documents)
    leaks_by_document = (
        _search_benchmark_leaks(select_texts(documents), benchmark, criteria)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
            F.bool_or("answered").alias("answered"),
        )
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_document, "doc_id", "left")
        .select(
            "doc_id",
            F.col("overlap").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
            F.coalesce("answered", F.lit(False)).alias("answered"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the documents that ``find_contamination`` reports as clean, keeping all columns."""
    documents = deduplicate_by_key(documents)
    return exclude_documents(
        documents, _search_benchmark_leaks(select_texts(documents), benchmark, criteria)
    )
