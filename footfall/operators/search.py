"""Full-text search over documents with a ``doc_id``, a ``name`` and a ``score``.

A document matches a phrase if its name contains any of the phrase's terms. Hits are ordered by
score rather than relevance, with missing scores last and ties broken by ``doc_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.defaults import HIGHLIGHT_TAGS, PAGE_SIZE
from footfall.functions.terms import highlight, count_shared_terms, terms
from footfall.operators.ordering import (
    MAX_PRUNED_TOP_N,
    add_row_numbers,
    get_top_n,
    get_top_n_per_key,
)
from footfall.operators.skew import (
    broadcast_or_salted_join,
    salted_join,
    with_group_aggregates,
)
from footfall.storage.scratch import materialize

HIT_FIELDS = ("doc_id", "name", "score")


def _build_hit_order(ascending: Column | bool) -> list[Column]:
    score = F.when(~F.isnan("score"), F.col("score"))
    return [
        F.when(F.lit(ascending), score).otherwise(-score).asc_nulls_last(),
        F.asc("doc_id"),
    ]


def _extract_distinct_terms(text_col: str) -> Column:
    return F.sort_array(F.array_distinct(terms(F.col(text_col))))


def match(documents: DataFrame, phrase: str) -> DataFrame:
    """Return the documents that match ``phrase``, with a ``matched_terms`` count."""
    with_match_counts = documents.withColumn(
        "matched_terms", count_shared_terms(F.col("name"), F.lit(phrase))
    )
    return with_match_counts.filter(F.col("matched_terms") > 0)


def get_hits_page(
    documents: DataFrame,
    phrase: str,
    ascending: bool = False,
    offset: int = 0,
    size: int = PAGE_SIZE,
    fields: Sequence[str] = HIT_FIELDS,
) -> DataFrame:
    """Return up to ``size`` hits after the first ``offset``, with their rank as ``hit``.

    ``fields`` selects the output columns. In addition to the document fields it may include
    ``highlighted``, the name with its matching terms highlighted.
    """
    if offset < 0 or size < 0:
        raise ValueError("a page cannot have a negative start or size")
    hits = match(documents, phrase).select(*HIT_FIELDS)
    return (
        get_top_n(hits, _build_hit_order(ascending), offset + size, "hit")
        .filter(F.col("hit") > offset)
        .withColumn("highlighted", highlight(F.col("name"), F.lit(phrase)))
        .select(F.col("hit").cast("int"), *fields)
    )


def _rank_hits(
    documents: DataFrame, phrase: str, ascending: bool
) -> tuple[DataFrame, int]:
    # Materialize first: range partitioning samples its input, which would run the match twice.
    hits = materialize(match(documents, phrase).select(*HIT_FIELDS), "hits")
    return add_row_numbers(hits, _build_hit_order(ascending), "hit")


def paginate_hits(
    documents: DataFrame, phrase: str, ascending: bool = False, size: int = PAGE_SIZE
) -> DataFrame:
    """Return all hits with their rank, page number and the total hit count."""
    hits, total_hits = _rank_hits(documents, phrase, ascending)
    page_no = F.ceil(F.col("hit") / size).alias("page_no")
    return hits.select(
        "hit",
        page_no,
        F.lit(total_hits).cast("bigint").alias("total_hits"),
        *HIT_FIELDS
    )


def highlight_hits(
    documents: DataFrame,
    phrase: str,
    ascending: bool = False,
    tags: tuple[str, str] = HIGHLIGHT_TAGS,
) -> DataFrame:
    """Return all ranked hits, adding each name with its matching terms wrapped in ``tags``."""
    hits, _ = _rank_hits(documents, phrase, ascending)
    return hits.withColumn("highlighted", highlight(F.col("name"), F.lit(phrase), tags))


def postings(documents: DataFrame) -> DataFrame:
    """Build an inverted index with one row per term and document.

    Each row has the term frequency, the term's first position and its document frequency.
    """
    term_stats = (
        documents.select(
            "doc_id", F.posexplode(terms(F.col("name"))).alias("place", "term")
        )
        .groupBy("term", "doc_id")
        .agg(
            F.count("*").cast("int").alias("occurrences"),
            (F.min("place") + 1).alias("first_place"),
        )
    )
    term_stats = materialize(term_stats, "postings")
    return with_group_aggregates(
        term_stats, ["term"], spread_by=["doc_id"], term_movies=(F.sum, F.lit(1))
    )


def _with_search_id(requests: DataFrame) -> DataFrame:
    """Drop invalid requests and give equivalent ones their lowest request ID as ``search_id``.

    ``depth`` is the last rank on the requested page.
    """
    offset = F.coalesce("page_from", F.lit(0)).cast("bigint")
    size = F.coalesce("page_size", F.lit(PAGE_SIZE))
    valid_requests = requests.filter(
        (offset >= 0) & (size > 0) & F.col("query_text").isNotNull()
    ).select(
        "request_id",
        _extract_distinct_terms("query_text").alias("terms"),
        F.col("sort_order").eqNullSafe("asc").alias("ascending"),
        offset.alias("skip"),
        (offset + size).alias("depth"),
    )
    search_key = ["terms", "ascending", "skip", "depth"]
    return with_group_aggregates(
        valid_requests, search_key, ["request_id"], search_id=(F.min, "request_id")
    )


def _get_top_hits_per_search(searches: DataFrame, documents: DataFrame) -> DataFrame:
    """Return (search_id, hit, doc_id) for the requested page of each search.

    A document in a search's top N must be in the top N for one of its terms. Each term's documents
    are therefore ranked once, and a search joins only as many as its pagination depth requires,
    regardless of how common its terms are.
    """
    shallow_depth = F.when(F.col("depth") <= MAX_PRUNED_TOP_N, F.col("depth"))
    max_shallow_depth, max_depth = (
        depth or 0
        for depth in searches.agg(F.max(shallow_depth), F.max("depth")).first()
    )
    order = _build_hit_order(F.col("ascending"))

    def rank_to_depth(
        rows: DataFrame, key: list[str], depth_col: str, rank_col: str
    ) -> DataFrame:
        """Return each key's top rows up to its ``depth_col``. Only deep pages need a full sort."""
        top_rows = get_top_n_per_key(
            rows.filter(F.col(depth_col) <= max_shallow_depth),
            key,
            order,
            max_shallow_depth,
            rank_col,
        )
        if max_depth > max_shallow_depth:
            deep_rows = get_top_n_per_key(
                rows.filter(F.col(depth_col) > max_shallow_depth),
                key,
                order,
                max_depth,
                rank_col,
            )
            top_rows = top_rows.unionByName(deep_rows)
        return top_rows.filter(F.col(rank_col) <= F.col(depth_col))

    search_terms = searches.withColumn("term", F.explode("terms")).drop("terms")

    term_depths = search_terms.groupBy("term", "ascending").agg(
        F.max("depth").alias("wanted")
    )
    term = F.explode(_extract_distinct_terms("name")).alias("term")
    matched_postings = broadcast_or_salted_join(
        documents.select("doc_id", "score", term), term_depths, ["term"], ["doc_id"]
    )

    # Join on rank tiers that double in size, so that one deep search does not force shallow
    # searches for the same term to scan its entire posting list.
    def get_tier(rank_col: str) -> Column:
        return F.length(F.bin(rank_col))

    top_postings = rank_to_depth(
        matched_postings, ["term", "ascending"], "wanted", "place"
    ).select(
        "term", "ascending", get_tier("place").alias("tier"), "place", "doc_id", "score"
    )
    search_tiers = search_terms.withColumn(
        "tier", F.explode(F.sequence(F.lit(1), get_tier("depth")))
    )
    candidates = (
        broadcast_or_salted_join(
            search_tiers,
            materialize(top_postings, "heads"),
            ["term", "ascending", "tier"],
            ["search_id"],
        )
        .filter(F.col("place") <= F.col("depth"))
        .select("search_id", "ascending", "skip", "depth", "doc_id", "score")
        .distinct()
    )
    hits = rank_to_depth(candidates, ["search_id"], "depth", "hit")
    return hits.filter(F.col("hit") > F.col("skip")).select(
        "search_id", "hit", "doc_id"
    )


def execute_search_requests(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return a page of hits for each request, using its phrase, sort order and pagination.

    Equivalent requests are deduplicated and run once, then the results are joined back to each.
    """
    valid_requests = materialize(_with_search_id(requests), "requests")
    searches = valid_requests.filter(F.col("request_id") == F.col("search_id")).drop(
        "request_id"
    )
    pages = materialize(_get_top_hits_per_search(searches, documents), "pages")
    request_hits = broadcast_or_salted_join(
        valid_requests.select("request_id", "search_id"),
        pages,
        ["search_id"],
        ["request_id"],
    )
    # Salt the join because doc_id is skewed: a common term's top movie appears in many searches.
    results = salted_join(
        request_hits, documents.select(*HIT_FIELDS), ["doc_id"], ["request_id"]
    )
    return results.select("request_id", "hit", *HIT_FIELDS)


def find_zero_hit_phrases(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Find phrases that match no document, with a ``requests`` count for each.

    Each query is normalized to its distinct terms in alphabetical order. A query with no terms
    becomes the empty phrase.
    """
    phrase = F.coalesce(
        F.array_join(_extract_distinct_terms("query_text"), " "), F.lit("")
    )
    phrases = requests.groupBy(phrase.alias("phrase")).agg(
        F.min("request_id").alias("phrase_id"), F.count("*").alias("requests")
    )
    phrases = materialize(phrases, "phrases")
    phrase_terms = phrases.select(
        "phrase_id", F.explode(F.split("phrase", " ")).alias("term")
    )
    vocabulary = documents.select(
        F.explode(terms(F.col("name"))).alias("term")
    ).distinct()
    matched_terms = broadcast_or_salted_join(
        phrase_terms,
        materialize(vocabulary, "terms"),
        ["term"],
        ["phrase_id"],
        "left_semi",
    )
    return phrases.join(matched_terms, "phrase_id", "left_anti").drop("phrase_id")
