"""Queries that search movies and append submissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import PAGE_SIZE, SEARCH_PHRASE
from footfall.operators import search
from footfall.sinks.documents import SubmissionTable, InvertedIndex
from footfall.sinks.request_files import SearchRequestFiles
from footfall.sources.catalog import read_table
from footfall.storage.scratch import materialize, new_scratch_path


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_search_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    phrase: str = SEARCH_PHRASE,
    ascending: bool = False,
    offset: int = 0,
    size: int = PAGE_SIZE,
    fields: Sequence[str] = search.HIT_FIELDS,
) -> DataFrame:
    """Search for a page of movies sorted by score, append the submissions and return the hits."""
    page = search.get_hits_page(
        _read_movies(spark, data_dir), phrase, ascending, offset, size, fields
    )
    hits = materialize(page, "hits")
    movie_append(spark, data_dir, output)
    return hits


def movie_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each submission to the output table with a new ID and return the table."""
    table = SubmissionTable(spark, output or new_scratch_path(spark, "submissions"))
    table.append(read_table(spark, data_dir, "movie_submissions"))
    return table.read()


def movie_match(
    spark: SparkSession, data_dir: str, phrase: str = SEARCH_PHRASE
) -> DataFrame:
    """Return movies whose name matches any term in the phrase, with the matched term count."""
    matches = search.match(_read_movies(spark, data_dir), phrase)
    return matches.select(*search.HIT_FIELDS, "matched_terms")


def movie_search_pages(
    spark: SparkSession, data_dir: str, phrase: str = SEARCH_PHRASE
) -> DataFrame:
    """Return all hits for the phrase by descending score, with page numbers."""
    return search.paginate_hits(_read_movies(spark, data_dir), phrase)


def movie_highlight(
    spark: SparkSession, data_dir: str, phrase: str = SEARCH_PHRASE
) -> DataFrame:
    """Return all hits for the phrase by ascending score, with matching terms highlighted."""
    return search.highlight_hits(_read_movies(spark, data_dir), phrase, ascending=True)


def movie_term_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an inverted index of movie names so that searches avoid a full scan."""
    index = InvertedIndex(spark, output or new_scratch_path(spark, "terms"))
    index.build(_read_movies(spark, data_dir))
    return index.read()


def movie_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of hits for each stored search request."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.execute_search_requests(requests, _read_movies(spark, data_dir))


def movie_search_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search phrases with no hits and count the requests for each."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.find_zero_hit_phrases(requests, _read_movies(spark, data_dir))


def search_request_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    search_field: str = "name",
    sort_field: str = "score",
    returned_fields: Sequence[str] = ("name", "score"),
) -> DataFrame:
    """Export each search in the search cluster's request format and return the file contents."""
    files = SearchRequestFiles(spark, output or new_scratch_path(spark, "requests"))
    requests = read_table(spark, data_dir, "search_requests")
    files.write(requests, search_field, sort_field, returned_fields)
    return files.read()
