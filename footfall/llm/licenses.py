"""License detection for documents, using only built-in DataFrame operations.

Each line, each paragraph and the full text of a document is a *passage*. Passages and templates
are normalized to sets of word bigrams and compared by the Dice coefficient 2 |A & B| / (|A| + |B|).
To reach a threshold t, each set must be at least t / (2 - t) times the size of the other, and the
passage must contain that fraction of the template's bigrams. Both bounds prune candidates without
false negatives.

A license embedded in other text is matched by a *window*: a run of bigrams that starts and ends
with a template bigram and is at most (2 - t) / t times the template's length. A window's size is
clamped to at least the template's, so that a fragment like "This work is licensed under the" cannot
match on its own. A window therefore needs at least a fraction t of the template's bigrams.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import MAX_BROADCAST_IDS, deduplicate_by_key, select_texts
from footfall.llm.license_templates import TEMPLATES
from footfall.llm.steps import store

# Templates are broadcast, so their size is capped. The limit fits the full SPDX license list.
MAX_TEMPLATE_CHARS = 8 << 20


def _normalize_words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens, normalizing "licence" to "license".

    Punctuation such as comment markers and bullets is dropped.
    """
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[a-z\p{L}\p{N}]+"), 0)


def _to_bigrams(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an ordered array of its ``bigrams``."""
    length = F.greatest(F.size("words") - 1, F.lit(0))
    first_words = F.slice("words", 1, length)
    second_words = F.slice("words", 2, length)
    bigrams = F.zip_with(first_words, second_words, lambda a, b: F.concat_ws(" ", a, b))
    tokenized = df.withColumn("words", _normalize_words("text"))
    return tokenized.withColumn("bigrams", bigrams).drop("text", "words")


def _explode_bigrams(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct ``bigram``.

    ``size`` is the distinct bigram count and ``length`` is the total count.
    """
    return (
        _to_bigrams(df)
        .withColumns(
            {"length": F.size("bigrams"), "bigrams": F.array_distinct("bigrams")}
        )
        .withColumn("size", F.size("bigrams"))
        .withColumn("bigram", F.explode_outer("bigrams"))
        .drop("bigrams")
    )


def _template_bigrams(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = [
        (name, text) for name, texts in sorted(templates.items()) for text in texts
    ]
    if not entries or sum(len(text) for _, text in entries) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have from 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    exploded = spark.range(0, 1, 1, 1).select(
        F.posexplode(F.lit([list(pair) for pair in entries]))
    )
    templates_df = exploded.selectExpr(
        "pos AS template", "col[0] AS license", "col[1] AS text"
    )
    return (
        _explode_bigrams(templates_df)
        .dropna()
        .withColumnRenamed("size", "template_size")
    )


def _cue_words(index: DataFrame, min_overlap: float) -> list[str]:
    """Return keywords for prefiltering texts.

    Any text with a fraction ``min_overlap`` of a template's bigrams contains at least one keyword,
    because they are taken from one more bigram than a match may omit. Longer words are preferred
    because they are rarer.
    """
    keywords = set()
    for _, bigrams in index.groupBy("template").agg(F.collect_list("bigram")).collect():
        longest_words = [max(bigram.split(), key=len) for bigram in bigrams]
        max_missing = len(bigrams) - math.ceil(min_overlap * len(bigrams))
        keywords.update(sorted(longest_words, key=len, reverse=True)[: max_missing + 1])
    return sorted(keywords)


def _best_match() -> Column:
    """Select the match with the highest Dice score, then most shared bigrams, then first name."""
    sort_key = F.struct(-F.col("dice"), -F.col("shared"), "license")
    return F.min_by(F.struct("license", "dice", "shared"), sort_key).alias("closest")


def _match_passages(texts: DataFrame, index: DataFrame, threshold: float) -> DataFrame:
    """Return the best match, if any, for each passage as (doc_id, license, dice, shared)."""
    min_overlap = threshold / (2 - threshold) - 1e-9
    lines = F.split("text", r"\R")
    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*\n")
    all_passages = F.array_union(F.concat(lines, paragraphs), F.array("text"))
    passages = (
        texts.filter(
            F.arrays_overlap(
                _normalize_words("text"), F.lit(_cue_words(index, min_overlap))
            )
        )
        .select("doc_id", F.posexplode(all_passages))
        .toDF("doc_id", "passage", "text")
    )
    size = F.col("size")
    template_size = F.col("template_size")
    return (
        _explode_bigrams(passages)
        .join(F.broadcast(index), "bigram")
        .filter(
            (size >= min_overlap * template_size)
            & (template_size >= min_overlap * size)
        )
        .groupBy("doc_id", "passage", "template", "license")
        .agg(F.count("*").alias("shared"), F.max(size + template_size).alias("sizes"))
        .withColumn("dice", 2 * F.col("shared") / F.col("sizes"))
        .filter(F.col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(_best_match())
        .select("doc_id", "closest.*")
    )


def _find_window_starts(
    texts: DataFrame, index: DataFrame, templates_df: DataFrame, threshold: float
) -> DataFrame:
    """Find each ``start`` with enough ``template`` bigrams in the next ``reach`` positions."""
    min_overlap = threshold - 1e-9
    min_matches = F.ceil(min_overlap * F.col("template_size")).cast("int")

    def has_enough_matches(position: Column, i: Column) -> Column:
        return F.get("places", i + min_matches - 1) < position + F.col("reach")

    candidates = texts.filter(
        F.arrays_overlap(
            _normalize_words("text"), F.lit(_cue_words(index, min_overlap))
        )
    )
    starts = F.explode(F.filter("places", has_enough_matches))
    return (
        _to_bigrams(candidates)
        .select("doc_id", F.posexplode_outer("bigrams").alias("place", "bigram"))
        .join(F.broadcast(index), "bigram")
        .groupBy("doc_id", "template")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .join(F.broadcast(templates_df), "template")
        .select("doc_id", "template", "reach", starts.alias("start"))
    )


def _match_windows(texts: DataFrame, index: DataFrame, threshold: float) -> DataFrame:
    """Return the matching window with the highest ``strength`` per template and ``start``.

    ``strength`` is the Dice score times the shared bigram count, so a full license with a name
    filled in outranks a shorter license that it contains verbatim.
    """
    max_window_length = F.floor(
        F.max("length") * (2 - threshold) / threshold + 1e-9
    ).cast("int")
    templates_df = index.groupBy("template", "license", "template_size").agg(
        F.collect_list("bigram").alias("wording"), max_window_length.alias("reach")
    )
    starts = store(
        _find_window_starts(texts, index, templates_df, threshold), "license_starts"
    )
    starts_by_doc = (
        starts.groupBy("doc_id")
        .agg(F.collect_list(F.struct("template", "start", "reach")).alias("starts"))
        .hint("broadcast" if starts.count() <= MAX_BROADCAST_IDS else "shuffle_hash")
    )

    def with_span(entry: Column) -> Column:
        return entry.withField(
            "span", F.slice("bigrams", entry["start"] + 1, entry["reach"])
        )

    # Both arrays preserve first-occurrence order, so a position is a running distinct bigram count.
    distinct_bigrams = F.array_distinct("span")
    shared_bigrams = F.array_intersect("seen", "wording")
    size = F.greatest(F.array_position("seen", F.col("last")), "template_size")
    end = F.col("start") + F.array_position("span", F.col("last"))
    strength = F.col("dice") * F.col("shared")
    window = F.struct(strength.alias("strength"), "dice", "shared", end.alias("end"))
    return (
        _to_bigrams(texts.join(starts_by_doc, "doc_id"))
        .select("doc_id", F.inline(F.transform("starts", with_span)))
        .join(F.broadcast(templates_df.drop("reach")), "template")
        .withColumn("seen", distinct_bigrams)
        .select("*", F.posexplode(shared_bigrams).alias("earlier", "last"))
        .withColumn("shared", F.col("earlier") + 1)
        .filter(F.col("shared") >= (threshold - 1e-9) * F.col("template_size"))
        .withColumn("dice", 2 * F.col("shared") / (size + F.col("template_size")))
        .filter(F.col("dice") >= threshold)
        .groupBy("doc_id", "template", "license", "start")
        .agg(F.max(window).alias("window"))
        .select("doc_id", "license", "start", "window.*")
    )


def _suppress_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Greedily select non-overlapping windows by descending strength (non-maximum suppression)."""

    def append_if_disjoint(acc: Column, window: Column) -> Column:
        is_disjoint = F.forall(
            acc, lambda x: (x.end <= window.start) | (window.end <= x.start)
        )
        return F.when(is_disjoint, F.concat(acc, F.array(window))).otherwise(acc)

    ranked = F.struct(-F.col("strength"), "license", "start", "end", "dice", "shared")
    return (
        windows.groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(ranked)).alias("ranked"))
        .select(
            "doc_id",
            F.inline(
                F.aggregate("ranked", F.slice("ranked", 1, 0), append_if_disjoint)
            ),
        )
        .select("doc_id", "license", "dice", "shared")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licenses that match a passage or window with a Dice score of at least ``threshold``.

    Returns one row per document: ``doc_id``, the best-matching ``license`` and its ``dice`` score
    (both null if nothing matches), and a sorted array of all matched ``licenses``. Ties are broken
    by most shared bigrams, then by license name.

    Null, blank and single-word texts never match, and long texts are not truncated. Null and
    duplicate ids are handled by ``deduplicate_by_key``. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    documents = deduplicate_by_key(documents)
    index = _template_bigrams(documents.sparkSession, templates)
    texts = select_texts(documents)
    matches = (
        _match_passages(texts, index, threshold)
        .unionByName(
            _suppress_overlapping_windows(_match_windows(texts, index, threshold))
        )
        .groupBy("doc_id")
        .agg(_best_match(), F.sort_array(F.collect_set("license")).alias("licenses"))
        .select("doc_id", "closest.license", "closest.dice", "licenses")
    )
    return (
        documents.select("doc_id")
        .join(matches, "doc_id", "left")
        .withColumn("licenses", F.coalesce("licenses", F.array()))
    )
