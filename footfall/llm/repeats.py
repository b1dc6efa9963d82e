"""Removing every long string of bytes that a corpus holds more than once.

The suffix index tells which anchors may belong to a repeat. Only around those is text fetched, as
*pieces*. Pieces that agree on their *core*, the bytes that all their strings hold, meet in a task
and are compared byte for byte. A core that too many pieces share is dealt to several tasks. Each
settles the repeats among its own share and passes one of every string on, under a longer core.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_array,
    flatten,
    iter_chunks,
    parent_indices,
    row_offsets,
    rebatch_by_key,
)
from footfall.llm.corpus import deduplicate_by_key, select_texts
from footfall.llm.steps import StepStore, partition_by_key, store
from footfall.llm.suffix_index import PREFIX_BYTES, SuffixIndex
from footfall.llm.words import hash_spans
from footfall.operators.skew import broadcast_or_salted_join

SHARE_ROWS = 4096
_SNIPPET_BATCH_SIZE = 1 << 14

# A piece holds the strings that begin ``least`` to ``most`` bytes before ``position``. Without
# ``text``, it says instead that repeated strings cover all those bytes.
_SNIPPETS_SCHEMA = (
    "core bigint, doc_id bigint, position int, least int, most int, text binary"
)


class _AlignedSnippets:
    """Pieces as the rows of a matrix of bytes, with all their anchors in one column."""

    def __init__(
        self, places: pa.RecordBatch, data: np.ndarray, anchors: np.ndarray, size: int
    ):
        """``data`` has each row's anchor at ``anchors``, and ``size`` bytes make a string."""
        self._places = places
        self._size = size
        self._lead = size - PREFIX_BYTES
        self.least = places["least"].to_numpy()
        self.most = places["most"].to_numpy()
        padded = np.pad(data, (self._lead, size))
        self._bytes = sliding_window_view(padded, self._lead + size)[anchors]

    def _rows(self, rows: np.ndarray, least: np.ndarray, most: np.ndarray, core, text):
        return pa.record_batch(
            {
                "core": core,
                "doc_id": self._places["doc_id"].take(rows),
                "position": self._places["position"].take(rows),
                "least": least.astype(np.int32),
                "most": most.astype(np.int32),
                "text": text,
            }
        )

    def pieces(self, rows: np.ndarray, low: int, high: int) -> pa.RecordBatch:
        """Pieces with the strings of ``rows`` that begin ``low`` to ``high`` bytes early."""
        least = np.maximum(self.least[rows], low)
        most = np.minimum(self.most[rows], high)
        matrix = self._bytes[rows]
        columns = np.arange(self._bytes.shape[1], dtype=np.int32)
        begin = self._lead - most
        end = self._lead - least + self._size
        text = to_binary_array(
            matrix[(columns >= begin[:, None]) & (columns < end[:, None])], end - begin
        )
        core_starts = np.arange(len(rows)) * len(columns) + self._lead - low
        core = hash_spans(
            matrix.ravel(), core_starts, np.full(len(rows), self._size - high + low)
        )
        return self._rows(rows, least, most, core.view(np.int64) ^ low, text)

    def spans(self, repeated: np.ndarray) -> pa.RecordBatch:
        """What the ``repeated`` strings cover. Those of a row all overlap, at its anchor."""
        rows = np.flatnonzero(repeated.any(axis=0))
        flags = repeated[:, rows]
        least = flags.argmax(axis=0)
        most = self._lead - flags[::-1].argmax(axis=0)
        nothing = pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.binary())
        return self._rows(rows, least, most, *nothing)

    def compare(self) -> tuple[np.ndarray, np.ndarray]:
        """Which strings come twice, and which are the first of their kind, by lead and row."""
        ahead = _rank_rows_with_lcp(self._bytes[:, self._lead :])
        behind = _rank_rows_with_lcp(self._bytes[:, self._lead :: -1])
        repeated = np.zeros((self._lead + 1, len(self.least)), bool)
        first = np.zeros_like(repeated)
        for lead in range(self.least.min(), self.most.max() + 1):
            rows = np.flatnonzero((self.least <= lead) & (lead <= self.most))
            kinds = _kinds(*ahead, self._size - lead, rows) << 32 | _kinds(
                *behind, lead + 1, rows
            )
            order = np.argsort(kinds, kind="stable")
            rows, kinds = rows[order], kinds[order]
            again = np.flatnonzero(kinds[1:] == kinds[:-1])
            repeated[lead, rows[again]] = repeated[lead, rows[again + 1]] = True
            first[lead, np.delete(rows, again + 1)] = True
        return repeated, first


def _rank_rows_with_lcp(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's rank, and by rank the length of its common prefix with the row before."""
    matrix = np.ascontiguousarray(matrix)
    order = np.argsort(matrix.view(f"S{matrix.shape[1]}").ravel(), kind="stable")
    ordered = matrix[order]
    differs = ordered[1:] != ordered[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), matrix.shape[1])
    return np.argsort(order), np.append(0, common).astype(np.int32)


def _kinds(
    ranks: np.ndarray, common: np.ndarray, length: int, rows: np.ndarray
) -> np.ndarray:
    """Numbers that are equal just for the ``rows`` whose first ``length`` bytes are."""
    return np.cumsum(common < length)[ranks[rows]]


def _extract_snippets(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, sizes = flatten(chunk["text"])
        owners = parent_indices(chunk["anchors"].value_lengths().to_numpy())
        places = pa.RecordBatch.from_struct_array(chunk["anchors"].flatten())
        places = places.append_column("doc_id", chunk["doc_id"].take(owners))
        anchors = row_offsets(sizes)[owners] + places["position"].to_numpy()
        for start in range(0, len(places), _SNIPPET_BATCH_SIZE):
            some = slice(start, start + _SNIPPET_BATCH_SIZE)
            aligned = _AlignedSnippets(places[some], data, anchors[some], size)
            yield aligned.pieces(np.arange(len(aligned.least)), 0, size - PREFIX_BYTES)


def _compare_snippets(
    batches: Iterable[pa.RecordBatch], size: int, next_width: int
) -> Iterator[pa.RecordBatch]:
    """The spans of repeats, and narrower pieces for the cores that other tasks have a share of."""
    for rows, _ in rebatch_by_key(batches, ("core", "share")):
        data, sizes = flatten(rows["text"])
        aligned = _AlignedSnippets(
            rows, data, row_offsets(sizes) + rows["most"].to_numpy(), size
        )
        repeated, first = aligned.compare()
        yield aligned.spans(repeated)
        unsettled = first & (rows["share"].to_numpy() >= 0)
        for low in range(0, len(unsettled), next_width):
            cell = unsettled[low : low + next_width]
            if cell.any():
                yield aligned.pieces(
                    np.flatnonzero(cell.any(axis=0)), low, low + len(cell) - 1
                )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Join each document's spans that overlap or touch, and list them in order."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("begins", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("run", F.sum("begins").over(in_order))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def confirm_matches(
    matches: DataFrame, texts: DataFrame, min_bytes: int = 200
) -> DataFrame:
    """Turn what ``SuffixIndex.add`` returned into (doc_id, spans), given the indexed ``texts``.

    ``spans`` lists the maximal runs of repeated bytes as (start, stop), counted from zero.
    """
    places = F.collect_set(F.struct("position", "least", "most"))
    anchors = (
        matches.repartition("doc_id").groupBy("doc_id").agg(places.alias("anchors"))
    )
    with StepStore(texts.sparkSession, "repeats") as steps:
        pieces = steps.materialize(
            texts.join(anchors.hint("shuffle_hash"), "doc_id").mapInArrow(
                partial(_extract_snippets, size=min_bytes), _SNIPPETS_SCHEMA
            )
        )
        found, width = [], min_bytes - PREFIX_BYTES + 1
        while True:
            width = -(-width // 4)
            crowded = steps.materialize(
                pieces.groupBy("core")
                .agg(F.ceil(F.count("*") / SHARE_ROWS).alias("shares"))
                .filter("shares > 1")
            )
            share = F.pmod(
                F.xxhash64("doc_id", "position", F.lit(len(found))), "shares"
            )
            dealt = broadcast_or_salted_join(
                pieces, crowded, ["core"], ["doc_id", "position"], "left"
            ).withColumn("share", F.coalesce(share, F.lit(-1)))
            compare = partial(_compare_snippets, size=min_bytes, next_width=width)
            results = steps.materialize(
                partition_by_key(dealt, "core", "share").mapInArrow(
                    compare, _SNIPPETS_SCHEMA
                )
            )
            found.append(results.filter("core IS NULL"))
            pieces = results.filter("core IS NOT NULL")
            if crowded.count() == 0:
                break
        # The index itself has compared the strings of periodic text.
        echoed = matches.filter("echo > 0").withColumn(
            "least", F.col("least") - F.col("echo")
        )
        covered = (
            rows.select("doc_id", "position", "least", "most")
            for rows in [*found, echoed]
        )
        spans = reduce(DataFrame.union, covered).selectExpr(
            "doc_id",
            "position - most AS start",
            f"position - least + {min_bytes} AS stop",
        )
        return store(_merge_spans(spans), "repeated-spans")


def repeated_spans(
    texts: DataFrame, min_bytes: int = 200, batches: int = 3
) -> DataFrame:
    """Pass ``texts`` through a new index in so many batches, and confirm what it matches."""
    batch_number = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    with StepStore(texts.sparkSession, "matches") as steps:
        with StepStore(texts.sparkSession, "suffix-index") as home:
            index = SuffixIndex(texts.sparkSession, home.path, min_bytes)
            matches = [
                index.add(texts.filter(batch_number == n), steps)
                for n in range(batches)
            ]
        return confirm_matches(reduce(DataFrame.union, matches), texts, min_bytes)


def _with_spans(documents: DataFrame, min_bytes: int, batches: int) -> DataFrame:
    """(doc_id, row, bytes, spans), where ``row`` has all columns, but null for the text."""
    documents = deduplicate_by_key(documents)
    spans = repeated_spans(select_texts(documents), min_bytes, batches)
    rows = documents.select(
        F.col("doc_id").cast("bigint"),
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row"),
        F.col("text").cast("binary").alias("bytes"),
    )
    return rows.join(spans.hint("shuffle_hash"), "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _bytes_outside_spans(spans: str) -> Column:
    """The ``bytes`` that no span covers, as a string that need not be valid UTF-8."""
    begins = F.array_prepend(F.col(spans)["stop"], 0)
    ends = F.array_append(F.col(spans)["start"], F.length("bytes"))
    gaps = F.zip_with(
        begins, ends, lambda begin, end: F.substr("bytes", begin + 1, end - begin)
    )
    return F.array_join(gaps.cast("array<string>"), "")


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, batches: int = 3
) -> DataFrame:
    """Remove each byte that lies in a string of ``min_bytes`` which also starts elsewhere.

    Returns a row per document: ``doc_id``, ``n_bytes``, the removed ``spans`` as (start, stop)
    and the ``kept`` bytes. Texts of any length count in full, as UTF-8, and null as empty. All
    occurrences go, also overlapping ones within a document, and no string crosses documents. Null
    and repeated ids are settled by ``one_per_id``, so a repeated row is no repeat. Other columns
    are ignored, and no rows give no rows. The number of ``batches`` does not change the result.
    """
    return _with_spans(documents, min_bytes, batches).select(
        "doc_id",
        F.coalesce(F.length("bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "spans",
        _bytes_outside_spans("spans").cast("binary").alias("kept"),
    )


def _character_boundary(position: Column, direction: int) -> Column:
    """The nearest position, going in ``direction``, that is not inside a character."""
    boundary = position + 3 * direction
    for step in (2, 1, 0):
        place = position + step * direction
        inside = F.substr("bytes", place + 1, F.lit(1)).between(b"\x80", b"\xbf")
        boundary = F.when(inside, boundary).otherwise(place)
    return boundary


def trim_repeats_from_documents(
    documents: DataFrame, min_bytes: int = 200, batches: int = 3
) -> DataFrame:
    """As ``remove_repeats``, but returns the documents with all their columns and shorter texts.

    A character goes if any of its bytes does, and a document if all of them do. Texts without
    repeats stay as they are, null and empty ones too. ``n_chars``, if there, follows a cut.
    """
    widened = F.transform(
        "spans",
        lambda span: F.struct(
            _character_boundary(span["start"], -1).alias("start"),
            _character_boundary(span["stop"], 1).alias("stop"),
        ),
    )
    is_cut = F.size("spans") > 0
    text = F.when(is_cut, _bytes_outside_spans("whole")).otherwise(
        F.col("bytes").cast("string")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_cut, length).otherwise(F.col("row.n_chars"))
        )
    return (
        _with_spans(documents, min_bytes, batches)
        .withColumn("whole", widened)
        # As the output of a generator, the text is not computed again for the filter.
        .select("row", "spans", F.explode(F.array(text)).alias("text"))
        .filter(~is_cut | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )
