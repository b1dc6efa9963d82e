"""Groups of embeddings that point nearly the same way.

1. Equal vectors count as one. The others get binary codes, and a bucket in each of several *bands*
   by the signs of random projections. Bands grow longer with the table, so buckets do not grow.
2. Within buckets, cut into tiles where large, the codes' estimates and confidence bounds rule out
   nearly all pairs. Only codes move for this.
3. Vectors are fetched for the pairs that remain, and their cosines computed exactly. A task passes
   on each row's number of links and one link, not the pairs.

A mass of near copies would make that quadratic. So a bounded sample is searched for such masses,
and each gets a *ball* of half the threshold's angle. Any two rows in a ball are certain to be
linked, so they are counted instead of compared, and only meet the rows outside it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    binary_array_to_matrix,
    mix64,
    matrix_to_binary_array,
    row_offsets,
    rebatch_by_key,
)
from footfall.llm.binary_codes import Codec
from footfall.llm.corpus import deduplicate_by_key, repartition_if_small
from footfall.llm.linking import (
    SLICE_ROWS,
    components,
    in_tiles,
    assign_slice,
    union_sets,
    mark_exact_duplicates,
)
from footfall.llm.steps import StepStore, partition_by_key, store
from footfall.operators.skew import broadcast_or_salted_join

SAMPLE_ROWS = 2048

_NO_BALL = -1
_BUCKET_ROWS = 256
_CONFIDENCE_DEVIATIONS = 4.5

_TILE_KEY = ("group", "low", "high")
_ENCODED_SCHEMA = (
    "id bigint, copies bigint, size int, ball int, codes binary, factors binary, "
    "buckets array<bigint>"
)
_CANDIDATES_SCHEMA = (
    "group bigint, low bigint, high bigint, slice bigint, band int, id bigint"
)


@dataclass
class _SearchContext:
    """The random choices and thresholds that all tasks share."""

    threshold: float
    band_bits: int
    bands: int
    seed: int
    centres: list[np.ndarray]
    _codecs: dict[int, Codec] = field(default_factory=dict)

    @classmethod
    def among(
        cls, vectors: DataFrame, threshold: float, miss_chance: float, seed: int
    ) -> Self:
        rows = vectors.count()
        bits = math.ceil(math.log2(max(rows / _BUCKET_ROWS, 1)))
        agree = (1 - math.acos(threshold) / math.pi) ** bits
        bands = (
            1 if agree == 1 else math.ceil(math.log(miss_chance) / math.log(1 - agree))
        )
        return cls(
            threshold, bits, bands, seed, _estimate_centroids(vectors, rows, threshold)
        )

    def codec(self, size: int) -> Codec:
        if size not in self._codecs:
            self._codecs[size] = Codec(size, self.seed)
        return self._codecs[size]

    def buckets(self, units: np.ndarray) -> np.ndarray:
        size = units.shape[1]
        planes = np.random.default_rng(self.seed).normal(
            size=(size, self.bands * self.band_bits)
        )
        signs = (units @ planes > 0).reshape(len(units), self.bands, self.band_bits)
        patterns = (signs << np.arange(self.band_bits)).sum(axis=2).astype(np.uint64)
        band_names = mix64(
            np.arange(self.bands, dtype=np.uint64) + np.uint64(size << 32)
        )
        return mix64(patterns + band_names).view(np.int64)

    def balls(self, units: np.ndarray) -> np.ndarray:
        balls = np.full(len(units), _NO_BALL, np.int32)
        for ball, centre in enumerate(self.centres):
            if len(centre) == units.shape[1]:
                balls[
                    units @ centre > math.cos(math.acos(self.threshold) / 2) + 1e-9
                ] = ball
        return balls

    def undecided(self, tile: pa.RecordBatch) -> np.ndarray:
        """The pairs of a tile, lower id first, whose upper confidence bound reaches the goal."""
        codec = self.codec(tile["size"][0].as_py())
        factors = binary_array_to_matrix(tile["factors"], np.float32)
        bounds = codec.estimates(
            binary_array_to_matrix(tile["codes"], np.uint8), factors
        )
        bounds += _CONFIDENCE_DEVIATIONS * codec.deviations(factors, self.threshold)
        ids, slices, balls = (tile[name].to_numpy() for name in ("id", "slice", "ball"))
        pairs = (bounds >= self.threshold - 1e-4) & (ids[:, None] < ids)
        pairs &= (balls[:, None] != balls) | (balls == _NO_BALL)
        return (
            pairs
            if tile["low"][0] == tile["high"][0]
            else pairs & (slices[:, None] != slices)
        )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, each times a power of two that keeps its squares in range."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    rows = _rescale_vectors(vectors)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = batch["vector"].value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        yield size, batch.filter(sizes == size)


def _estimate_centroids(
    vectors: DataFrame, rows: int, threshold: float
) -> list[np.ndarray]:
    """The middles of the groups that, going by a sample, are larger than a slice."""
    sample = (
        vectors.select("id", "vector")
        .orderBy(F.xxhash64("id"))
        .limit(SAMPLE_ROWS)
        .toArrow()
    )
    fewest = max(SLICE_ROWS * len(sample) / max(rows, 1), 8)
    centres = []
    for batch in sample.combine_chunks().to_batches():
        for _, some in _group_by_dimension(batch):
            units = _normalize_vectors(some["vector"])
            near = units @ units.T >= threshold
            while (group := near[near.sum(axis=1).argmax()].copy()).sum() >= fewest:
                middle = units[group].sum(axis=0)
                centres.append(middle / np.linalg.norm(middle))
                near[:, group] = False
    return centres


def _encode(
    batches: Iterable[pa.RecordBatch], search: _SearchContext
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, rows in _group_by_dimension(batch):
            units = _normalize_vectors(rows["vector"])
            codes, factors = search.codec(size).encode(units)
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "copies": rows["copies"],
                    "size": np.full(len(rows), size, np.int32),
                    "ball": search.balls(units),
                    "codes": matrix_to_binary_array(codes),
                    "factors": matrix_to_binary_array(factors),
                    "buckets": pa.array(
                        list(search.buckets(units)), pa.list_(pa.int64())
                    ),
                }
            )


def _assign_tiles(coded: DataFrame, steps: StepStore) -> DataFrame:
    """Tiles with every pair of each bucket, but those inside a large bucket's fullest ball."""
    members = coded.select(
        F.posexplode("buckets").alias("band", "group"),
        "id",
        "size",
        "ball",
        "codes",
        "factors",
    )
    fullest = F.max(F.when(F.col("ball") != _NO_BALL, F.struct("count", "ball")))
    inside = F.coalesce(fullest["count"], F.lit(0))
    large = steps.materialize(
        members.groupBy("group", "ball")
        .count()
        .groupBy("group")
        .agg(
            fullest["ball"].alias("fullest"),
            F.ceil(inside / SLICE_ROWS).alias("inner"),
            F.greatest(F.ceil((F.sum("count") - inside) / SLICE_ROWS), F.lit(1)).alias(
                "outer"
            ),
        )
        .filter(F.col("inner") + F.col("outer") > 1)
    )
    rows = broadcast_or_salted_join(members, large, ["group"], ["id"], "left").fillna(
        {"inner": 0, "outer": 1}
    )
    in_ball = F.col("ball") == F.col("fullest")
    outer = F.col("outer")
    place = F.when(in_ball, outer + assign_slice("inner")).otherwise(
        assign_slice(outer)
    )
    partners = F.when(in_ball, outer).otherwise(outer + F.col("inner"))
    return in_tiles(rows.withColumn("slice", place), partners).drop(
        "fullest", "inner", "outer"
    )


def _links_in_balls(coded: DataFrame) -> DataFrame:
    inside = coded.filter(F.col("ball") != _NO_BALL)
    # The sample bounds the number of balls.
    balls = inside.groupBy("ball").agg(
        F.min("id").alias("other"), F.sum("copies").alias("all")
    )
    return inside.join(F.broadcast(balls), "ball").select(
        "id", "other", F.col("all") - F.col("copies")
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, sizes in rebatch_by_key(batches, _TILE_KEY):
        for start, size in zip(row_offsets(sizes)[sizes > 1], sizes[sizes > 1]):
            yield rows.slice(start, size)


def _screen_candidates(
    batches: Iterable[pa.RecordBatch], search: _SearchContext
) -> Iterator[pa.RecordBatch]:
    for tile in _iter_tiles(batches):
        pairs = search.undecided(tile)
        if (suspects := pairs.any(axis=0) | pairs.any(axis=1)).any():
            yield tile.select([*_TILE_KEY, "slice", "band", "id"]).filter(suspects)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], search: _SearchContext
) -> Iterator[pa.RecordBatch]:
    for tile in _iter_tiles(batches):
        pairs = search.undecided(tile)
        # A pair counts in the first band that brings it together.
        buckets = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
        for earlier in buckets.T[: tile["band"][0].as_py()]:
            pairs &= earlier[:, None] != earlier
        vectors = _rescale_vectors(tile["vector"])
        products = vectors @ vectors.T
        left, right = np.nonzero(pairs)
        lengths = np.sqrt(products.diagonal()[left] * products.diagonal()[right])
        linked = products[left, right] / lengths >= search.threshold
        left, right = left[linked], right[linked]

        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        rows = len(tile)
        links = np.bincount(left, copies[right], rows) + np.bincount(
            right, copies[left], rows
        )
        lowest = ids[union_sets(np.arange(rows), left, right)]
        found = pa.record_batch(
            {"node": ids, "other": lowest, "links": links.astype(np.int64)}
        )
        yield found.filter(links > 0)


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_chance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Link the vectors of (vec_id, embedding) whose cosine is ``threshold`` or more.

    Returns a row per vector: ``vec_id``, ``n_links``, ``component_id`` (the lowest id that links
    lead to) and ``kept`` (whether that is its own). No link is false. One right at the threshold is
    missed with ``miss_chance``, closer ones far less often. Vectors that are null, empty or zero,
    or hold a null or non-finite number, link with nothing, nor do vectors of unequal length. Null
    and repeated ids are settled by ``one_per_id``, other columns are ignored, and no rows give no
    rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # NaN is greater than any number, so the extremes tell whether all components are finite.
    reach = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    whole = F.array_size(F.array_compact("embedding")) == F.array_size("embedding")
    usable = whole & (reach > 0) & (reach < float("inf"))
    digest = F.array(*(F.xxhash64(F.lit(half), "embedding") for half in range(2)))
    vectors = repartition_if_small(
        deduplicate_by_key(embeddings, "vec_id", "embedding")
    ).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").alias("vector"),
        F.when(usable, digest).alias("digest"),
    )
    with StepStore(embeddings.sparkSession, "embedding-duplicates") as steps:
        rows = mark_exact_duplicates(vectors, steps)
        distinct = rows.filter("id = original AND digest IS NOT NULL")
        search = _SearchContext.among(distinct, threshold, miss_chance, seed)
        coded = steps.materialize(
            distinct.select("id", "copies", "vector").mapInArrow(
                partial(_encode, search=search), _ENCODED_SCHEMA
            )
        )

        tiles = _assign_tiles(coded, steps)
        suspects = partition_by_key(tiles, *_TILE_KEY).mapInArrow(
            partial(_screen_candidates, search=search), _CANDIDATES_SCHEMA
        )

        filled = vectors.drop("digest").join(coded, "id").join(suspects, "id")
        found = partition_by_key(filled, *_TILE_KEY).mapInArrow(
            partial(_verify_candidates, search=search),
            "node bigint, other bigint, links bigint",
        )
        found = steps.materialize(
            found.union(_links_in_balls(coded)) if search.centres else found
        )
        linked = steps.materialize(
            found.groupBy(F.col("node").alias("id"))
            .agg(F.sum("links").alias("links"))
            .join(components(found.drop("links"), steps), "id", "left")
            .withColumnRenamed("id", "original")
        )
        component = F.coalesce("component", "original")
        result = broadcast_or_salted_join(
            rows.drop("vector"), linked, ["original"], ["id"], "left"
        ).select(
            F.col("id").alias("vec_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
        return store(result, "embedding-groups")
