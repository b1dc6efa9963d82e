"""Mix sources according to target weights, using only built-in DataFrame operations.

Each source is allocated a word budget, which is filled with full epochs of that source first. The
remainder is filled by weighted sampling without replacement, following Efraimidis and Spirakis
("Weighted Random Sampling with a Reservoir", 2006): documents are selected in ascending order of
an exponential random key divided by their quality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import WORD, deduplicate_by_key, repartition_if_small
from footfall.llm.steps import store
from footfall.operators.ordering import with_exclusive_prefix_sum
from footfall.operators.skew import broadcast_or_salted_join


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return weight


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources that hit their cap."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_budget, uncapped_weight = sources.agg(
            budget_share * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = remaining_budget / uncapped_weight


def _sampling_key(seed: int) -> Column:
    """Return an exponential variate divided by quality, hashed from the id for reproducibility."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    quality = F.nanvl(F.coalesce("quality", F.lit(1.0)), F.lit(1.0))
    return F.when(quality > 0, -F.log(uniform) / quality).otherwise(float("inf"))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    qualities: DataFrame | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is ``budget_share`` times the total word count. It is split across sources by
    ``weight``, with each source capped at ``max_epochs`` times its own word count.

    Returns one row per document: ``doc_id``, its ``size`` in words, its source's ``source_size``
    and ``target``, the number of words ``taken``, ``source`` and ``copies``. Documents are never
    split, so a source can miss its target by up to half a document.

    ``qualities`` has (doc_id, quality); the maximum per document is used. A missing, null or NaN
    quality defaults to 1, and documents with a quality of zero or less are sampled last. Null text
    has zero words, a null source is treated as its own source, and null or negative weights count
    as zero. Ties are broken by id. Null and duplicate ids are handled by ``deduplicate_by_key``.
    Other columns are ignored, and empty input produces empty output.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
        "bigint"
    )
    doc_stats = repartition_if_small(deduplicate_by_key(documents)).select(
        "doc_id", "source", word_count.alias("size")
    )
    if qualities is None:
        doc_stats = doc_stats.withColumn("quality", F.lit(1.0))
    else:
        max_quality = F.max(F.col("quality").cast("double")).alias("quality")
        doc_stats = doc_stats.join(
            qualities.groupBy("doc_id").agg(max_quality), "doc_id", "left"
        )
    doc_stats = store(doc_stats, "mix-sizes")

    totals = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_exclusive_prefix_sum(
        totals, [], [F.asc_nulls_last("source")], F.lit(1), "source_no"
    )
    sources = store(
        sources.withColumn("weight", F.greatest(weight, F.lit(0.0))), "mix-sources"
    )
    targets = _allocate_budget(sources, budget_share, max_epochs)

    # Wrap the join key in a struct for a null-safe join: structs containing null compare equal.
    keyed = broadcast_or_salted_join(
        doc_stats.withColumns({"name": F.struct("source"), "key": _sampling_key(seed)}),
        targets.select(
            F.struct("source").alias("name"), "source_no", "source_size", "target"
        ),
        ["name"],
        spread_by=["doc_id"],
    )
    with_offsets = with_exclusive_prefix_sum(
        keyed.drop("name"), ["source_no"], ["key", "doc_id"], "size", "before"
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (F.col("before") + F.col("size") / 2 < remainder).cast(
        "bigint"
    )
    return with_offsets.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as ``plan`` specifies.

    Copies are numbered from 0 in ``epoch``, overwriting any existing column of that name.
    """
    rows = deduplicate_by_key(documents).select("doc_id", F.struct("*").alias("row"))
    selected = plan.filter("copies > 0").select("doc_id", "copies")
    return (
        rows.join(selected.hint("shuffle_hash"), "doc_id")
        .select(
            "row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
        )
        .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
    )
