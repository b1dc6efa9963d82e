"""Score a corpus with a distributed n-gram model that is as large as the corpus itself.

No task loads the full model. Documents are packed into *blocks*. For each n-gram length, a block
sends its distinct n-grams and their training counts to hash-partitioned *shards* and receives the
global counts. It then builds and traverses only the part of the backoff automaton that it needs.
Each n-gram is sent at most once per block, which keeps frequent n-grams from skewing their shards.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    factorize,
    flatten,
    iter_chunks,
    ranges,
    rank_hashes,
    find_runs,
    row_offsets,
)
from footfall.llm.automaton import (
    END,
    NO_NGRAM,
    BackoffAutomaton,
    Smoothing,
    hash_ngrams,
    extract_ngrams,
)
from footfall.llm.corpus import repartition_if_small
from footfall.llm.steps import StepStore, get_shuffle_partitions, store
from footfall.llm.words import split_words

BLOCK_BYTES = 3 << 20

_BLOCKS_SCHEMA = "block bigint, doc_ids array<bigint>, trained array<boolean>, tokens binary, vocabulary binary"
_COUNT_REQUESTS_SCHEMA = "shard int, block bigint, keys binary, counts binary"
# ``distinct`` and ``total`` count the shard's training n-grams and are set on one row per shard.
_COUNT_RESPONSES_SCHEMA = (
    "shard int, block bigint, counts binary, distinct bigint, total bigint"
)
_SCORES_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base_score double, "
    "score double"
)


def _pack(tokens: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffling them first to produce long runs of zeros."""
    byte_planes = tokens.view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view(np.int32)
        .ravel()
    )


def _encode_varints(counts: np.ndarray, group_sizes: np.ndarray) -> pa.Array:
    """Encode ``counts`` as varints, producing one binary value per entry in ``group_sizes``.

    Each byte holds seven data bits, with the high bit as the continuation flag.
    """
    multibyte_indices = np.flatnonzero(counts >= 128)
    extra_bytes = (np.frexp(counts[multibyte_indices])[1] - 1) // 7
    value_indices = np.repeat(multibyte_indices, extra_bytes)
    byte_positions = ranges(1, extra_bytes)
    high_bits = counts[value_indices] >> 7 * byte_positions
    leading_bytes, trailing_bytes = (
        (values & 127).astype(np.uint8) for values in (counts, high_bits)
    )
    leading_bytes[multibyte_indices] |= 128
    trailing_bytes[high_bits >= 128] |= 128
    group_extra_bytes = np.diff(
        np.searchsorted(value_indices, np.cumsum(group_sizes)), prepend=0
    )
    return to_binary_array(
        np.insert(leading_bytes, value_indices + 1, trailing_bytes),
        group_sizes + group_extra_bytes,
    )


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode varint-encoded binary values into one flat array of counts."""
    data, _ = flatten(encoded.combine_chunks())
    trailing_indices = np.flatnonzero(data >= 128) + 1
    counts = (np.delete(data, trailing_indices) & 127).astype(np.int64)
    value_indices = trailing_indices - np.arange(1, len(trailing_indices) + 1)
    byte_positions = ranges(1, find_runs(value_indices)[1])
    np.add.at(
        counts,
        value_indices,
        (data[trailing_indices] & 127).astype(np.int64) << 7 * byte_positions,
    )
    return counts


def _make_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for chunk_index, chunk in enumerate(iter_chunks(batches, limit)):
        words = split_words(chunk["text"])
        doc_boundaries = np.append(row_offsets(words.counts), len(words.hashes))
        # The sequence starts with an end-of-document marker, so it is assigned token id END.
        hashes = np.insert(words.hashes, doc_boundaries, GOLDEN_RATIO)
        tokens, vocabulary = factorize(hashes << np.uint64(1))
        list_offsets = [0, len(chunk)]
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | chunk_index],
                "doc_ids": pa.ListArray.from_arrays(list_offsets, chunk["doc_id"]),
                "trained": pa.ListArray.from_arrays(list_offsets, chunk["trained"]),
                "tokens": [_pack(tokens)],
                "vocabulary": [vocabulary.tobytes()],
            }
        )


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's token ids, vocabulary hashes and per-document token counts."""
    tokens = _unpack(block["tokens"])
    doc_lengths = np.diff(np.flatnonzero(tokens == END))
    return tokens, np.frombuffer(block["vocabulary"], np.uint64), doc_lengths


def _build_count_requests(
    batches: Iterable[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            [block] = batch.slice(row_index, 1).to_pylist()
            tokens, vocabulary, doc_lengths = _decode_block(block)
            keys = next(
                itertools.islice(hash_ngrams(tokens, vocabulary), length - 1, None)
            )
            # Keys are even, so the lowest bit is free to flag training occurrences.
            is_training = np.append(False, np.repeat(block["trained"], doc_lengths)) & (
                keys != NO_NGRAM
            )
            flagged_keys = np.sort(keys | is_training)
            flags = flagged_keys & np.uint64(1)
            starts, _ = find_runs(keys := flagged_keys - flags)
            keys = keys[starts]
            counts = np.add.reduceat(flags, starts).view(np.int64)
            shard_ids = (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            starts, keys_per_shard = find_runs(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts].astype(np.int32),
                    "block": np.full(len(starts), block["block"]),
                    "keys": to_binary_array(keys, keys.itemsize * keys_per_shard),
                    "counts": _encode_varints(counts, keys_per_shard),
                }
            )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    key_bytes, byte_lengths = flatten(questions["keys"].combine_chunks())
    key_ranks, _ = rank_hashes(key_bytes.view(np.uint64))
    global_counts = np.bincount(key_ranks, _decode_varints(questions["counts"])).astype(
        np.int64
    )
    is_first_row = np.arange(len(questions)) == 0
    return pa.table(
        {
            "shard": questions["shard"],
            "block": questions["block"],
            "counts": _encode_varints(global_counts.take(key_ranks), byte_lengths // 8),
            "distinct": is_first_row * np.count_nonzero(global_counts),
            "total": is_first_row * global_counts.sum(),
        }
    )


def _score_block(
    blocks: pa.Table,
    responses: pa.Table,
    order: int,
    smoothing: Smoothing,
    smoothed_total: float,
) -> pa.Table:
    [block] = blocks.to_pylist()
    tokens, vocabulary, doc_lengths = _decode_block(block)
    ngrams = extract_ngrams(tokens, vocabulary, order)
    encoded_counts = responses.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )["counts"]
    counts = np.split(
        _decode_varints(encoded_counts),
        np.cumsum([len(level.token) for level in ngrams])[:-1],
    )
    counts[0] = counts[0][rank_hashes(vocabulary)[0]]
    unigram_probs = (counts[0] + smoothing.added) / smoothed_total
    log_probs = BackoffAutomaton(ngrams, counts, unigram_probs, smoothing).traverse(
        tokens
    )
    doc_offsets = row_offsets(doc_lengths)
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "trained": block["trained"],
            "n_tokens": doc_lengths,
            "n_known": np.add.reduceat(
                (counts[0] > 0)[tokens[1:]], doc_offsets, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[tokens[1:]], doc_offsets
            ),
            "score": np.add.reduceat(log_probs, doc_offsets),
        }
    )


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train an n-gram model on the documents matching ``is_training``, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-document token is appended.
    N-grams are identified by 63-bit hashes and are never pruned. Returns, for each input row:

    - ``doc_id`` and ``trained``, whether it was used for training (false if ``is_training`` is null);
    - ``n_tokens``, its token count, and ``n_known``, how many of those occur in the training data;
    - ``score``, the log10 probability of the text, and ``base_score``, its unigram equivalent;
    - ``train_tokens``, the total number of training tokens.

    Null or blank text yields only the end-of-document token, and long text is not truncated. Rows
    with null or duplicate ids are scored like any other. Other columns are ignored, and empty input
    produces empty output.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    texts_df = repartition_if_small(documents).select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(is_training, F.lit(False)).alias("trained"),
    )
    with StepStore(documents.sparkSession, "language-model") as steps:
        make_blocks = partial(_make_blocks, limit=BLOCK_BYTES)
        blocks_df = steps.materialize(texts_df.mapInArrow(make_blocks, _BLOCKS_SCHEMA))
        # Use one shard per three blocks to keep shard size constant as the corpus grows.
        num_shards = blocks_df.count() // 3 + 1
        num_partitions = min(3 * num_shards, get_shuffle_partitions(documents))
        response_dfs = [
            steps.materialize(
                blocks_df.mapInArrow(
                    partial(_build_count_requests, length=length, shards=num_shards),
                    _COUNT_REQUESTS_SCHEMA,
                )
                .repartitionById(min(num_shards, num_partitions), "shard")
                .groupBy("shard")
                .applyInArrow(_aggregate_shard_counts, _COUNT_RESPONSES_SCHEMA)
            ).withColumn("length", F.lit(length))
            for length in range(1, order + 1)
        ]
        unigram_totals = response_dfs[0].agg(F.sum("total"), F.sum("distinct")).first()
        train_tokens, vocabulary_size = (value or 0 for value in unigram_totals)
        smoothed_total = train_tokens + smoothing.added * (vocabulary_size + 1)

        def score_cogroup(block: pa.Table, counts: pa.Table) -> pa.Table:
            return _score_block(block, counts, order, smoothing, smoothed_total)

        grouped_responses = (
            reduce(DataFrame.union, response_dfs)
            .repartition(num_partitions, "block")
            .groupBy("block")
        )
        cogrouped = (
            blocks_df.repartition(num_partitions, "block")
            .groupBy("block")
            .cogroup(grouped_responses)
        )
        scores_df = store(
            cogrouped.applyInArrow(score_cogroup, _SCORES_SCHEMA),
            "language-model-scores",
        )
    return scores_df.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
