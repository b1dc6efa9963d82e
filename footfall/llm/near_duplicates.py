"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Summarize each document's shingles in a SetSketch and deduplicate identical shingle sets.
2. Compare documents that share an LSH band of registers using the joint likelihood of their
   sketches, and cluster possible matches into *candidate groups*. This does not shuffle any text.
3. Verify matches within each candidate group against the full shingle sets.

A passage shared by many documents puts them all in one hot bucket. Before comparing such a bucket,
documents with too many unique shingles to match any of the others are filtered out.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    binary_array_to_matrix,
    factorize,
    iter_chunks,
    mix64,
    ranges,
    matrix_to_binary_array,
    find_runs,
    slice_by_size,
    row_offsets,
)
from footfall.llm.corpus import deduplicate_by_key, select_texts, exclude_documents
from footfall.llm.linking import connect_within_groups, mark_exact_duplicates
from footfall.llm.set_sketch import NUM_REGISTERS, band_keys, may_reach, merge, sketch
from footfall.llm.steps import StepStore, store
from footfall.llm.words import split_words, sliding_windows
from footfall.operators.skew import broadcast_or_salted_join

# Maximum probability that two documents exactly at the similarity threshold share no band.
_MAX_MISS_PROBABILITY = 1e-6
# Sets are sketched in chunks that fit in the CPU cache, and the partial sketches are then merged.
_PART_SIZE = 1 << 15

_SKETCH_SCHEMA = (
    "id bigint, n_shingles bigint, digest binary, registers binary, bands array<bigint>"
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes."""
    words = split_words(texts)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ranges(row_offsets(words.counts), counts)
    lengths = np.repeat(words.counts, counts)
    shingles = words.hashes[starts]
    for offset in range(1, width):
        shingles = mix64(shingles) + words.hashes.take(starts + offset, mode="clip") * (
            offset < lengths
        )
    sorted_shingles = map(np.sort, np.split(mix64(shingles), row_offsets(counts)[1:]))
    return [hashes[find_runs(hashes)[0]] for hashes in sorted_shingles]


def _sketch_sets(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    elements = np.concatenate(sets)
    parts = sliding_windows(sizes, _PART_SIZE, _PART_SIZE)
    sketches = [
        sketch(
            elements[ranges(parts.starts[batch], parts.lengths[batch])],
            parts.lengths[batch],
        )
        for batch in slice_by_size(parts.lengths, _PART_SIZE)
    ]
    return merge(np.concatenate(sketches), find_runs(parts.owners)[0])


def _sketch_documents(
    batches: Iterable[pa.RecordBatch], width: int, band_width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        registers = _sketch_sets(sets, sizes)
        keys = band_keys(registers, band_width)
        digests = [
            hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "registers": matrix_to_binary_array(registers),
                "bands": pa.array(list(keys), pa.list_(pa.int64())),
            }
        )


def _band_width(threshold: float) -> int:
    """Return the largest band width that satisfies ``_MAX_MISS_PROBABILITY``, or 1 if none does."""
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = (
        w
        for w in widths
        if (1 - threshold**w) ** (NUM_REGISTERS // w) <= _MAX_MISS_PROBABILITY
    )
    return max(valid_widths, default=1)


def _sketch_linker(rows: pa.RecordBatch, percent: int) -> Callable:
    registers = binary_array_to_matrix(rows["registers"], np.uint16)
    return partial(
        may_reach, registers, rows["n_shingles"].to_numpy(), least=percent / 100
    )


def _exact_jaccard_linker(rows: pa.RecordBatch, percent: int, width: int) -> Callable:
    is_candidate = _sketch_linker(rows, percent)
    sizes = rows["n_shingles"].to_numpy()
    shingle_ids, vocabulary = factorize(
        np.concatenate(shingle_sets(rows["text"], width))
    )
    sets = np.split(shingle_ids, row_offsets(sizes)[1:])
    in_left_set = np.zeros(len(vocabulary), bool)

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        candidate_pairs = np.flatnonzero(is_candidate(left, right))
        overlap = np.zeros(len(left), np.int64)
        for start, count in zip(*find_runs(left[candidate_pairs])):
            pair_indices = candidate_pairs[start : start + count]
            left_set, right_rows = sets[left[pair_indices[0]]], right[pair_indices]
            in_left_set[left_set] = True
            hits = in_left_set.take(np.concatenate([sets[row] for row in right_rows]))
            in_left_set[left_set] = False
            overlap[pair_indices] = np.add.reduceat(
                hits, row_offsets(sizes[right_rows]), dtype=np.int32
            )
        return 100 * overlap >= percent * (sizes[left] + sizes[right] - overlap)

    return is_match


def _list_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = [
            shingles.view(np.int64) for shingles in shingle_sets(chunk["text"], width)
        ]
        shingle_lists = pa.array(sets, pa.list_(pa.int64()))
        yield chunk.select(["id", "label"]).append_column("shingles", shingle_lists)


def _find_high_overlap_ids(
    labels: DataFrame, texts: DataFrame, percent: int, width: int, steps: StepStore
) -> DataFrame:
    """Return the ids for which at least ``percent`` of shingles also occur under another label."""
    sets = texts.join(labels.hint("shuffle_hash"), "id").mapInArrow(
        partial(_list_shingles, width=width),
        "id bigint, label bigint, shingles array<bigint>",
    )
    doc_shingles = steps.materialize(
        sets.withColumn("size", F.size("shingles"))
    ).select("id", "label", "size", F.explode("shingles").alias("shingle"))
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("shared")
    )
    return (
        broadcast_or_salted_join(
            doc_shingles,
            steps.materialize(shingle_flags.filter("shared")),
            ["shingle"],
            ["id"],
            "semi",
        )
        .groupBy("id", "size")
        .count()
        .filter(100 * F.col("count") >= percent * F.col("size").cast("bigint"))
        .select("id")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component) and ``kept`` (whether the document has that id).

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle. Null or blank text has no shingles and never
    matches. Long texts are not truncated. Null and duplicate ids are handled by
    ``deduplicate_by_key``. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word at least, and percent must be from 1 to 100"
        )
    texts = select_texts(deduplicate_by_key(documents)).withColumnRenamed(
        "doc_id", "id"
    )
    sketch_partition = partial(
        _sketch_documents, width=shingle_words, band_width=_band_width(percent / 100)
    )
    with StepStore(documents.sparkSession, "near-duplicates") as steps:
        rows = mark_exact_duplicates(
            steps.materialize(texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA)), steps
        )
        deduplicated = rows.filter("id = original AND n_shingles > 0")
        sketches = deduplicated.select("id", "n_shingles", "registers")

        band_members = deduplicated.select(
            F.explode("bands").alias("group"),
            "id",
            F.lit(2 * NUM_REGISTERS).alias("bytes"),
        )
        prefilter = partial(
            _find_high_overlap_ids,
            texts=texts,
            percent=percent,
            width=shingle_words,
            steps=steps,
        )
        candidate_linker = partial(_sketch_linker, percent=percent)
        candidates = connect_within_groups(
            band_members, candidate_linker, prefilter, steps, items=sketches
        )

        candidate_members = (
            candidates.select(
                F.explode(F.array("id", "component")).alias("id"), "component"
            )
            .groupBy("id")
            .agg(F.min("component").alias("group"))
            .join(sketches, "id")
        )
        with_texts = texts.join(candidate_members.hint("shuffle_hash"), "id")
        verified = connect_within_groups(
            steps.materialize(with_texts.withColumn("bytes", F.octet_length("text"))),
            partial(_exact_jaccard_linker, percent=percent, width=shingle_words),
            prefilter,
            steps,
        ).withColumnRenamed("id", "original")

        component = F.coalesce("component", "original")
        result = broadcast_or_salted_join(
            rows, verified, ["original"], ["id"], "left"
        ).select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
        return store(result, "near-duplicate-groups")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id document in each of the ``near_duplicate_groups``, with all columns."""
    duplicates = near_duplicate_groups(documents, shingle_words, percent).filter(
        "NOT kept"
    )
    return exclude_documents(deduplicate_by_key(documents), duplicates)
