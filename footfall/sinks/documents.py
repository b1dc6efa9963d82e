"""Search tables: submitted documents and the inverted index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.terms import terms
from footfall.operators import search
from footfall.schemas import MOVIE_SUBMISSIONS_SCHEMA
from footfall.storage.table import ParquetTable


class SubmissionTable:
    """Documents submitted without an id. Each is assigned a UUID that is stable once written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = MOVIE_SUBMISSIONS_SCHEMA
    ):
        self._table = ParquetTable(spark, path, f"doc_id string, {schema}")

    def append(self, submissions: DataFrame) -> None:
        self._table.append(submissions.withColumn("doc_id", F.uuid()))

    def read(self) -> DataFrame:
        return self._table.read()


class InvertedIndex:
    """Term-to-document postings, laid out to minimize the data scanned per lookup.

    Terms are hash-partitioned for partition pruning and sorted within files so that statistics
    can skip most row groups. A table must be read with the ``shards`` value it was built with.
    """

    _SCHEMA = (
        "term string, doc_id bigint, occurrences int, first_place int, term_movies bigint, "
        "shard int"
    )

    def __init__(self, spark: SparkSession, path: str, shards: int = 32):
        self._shards = shards
        self._table = ParquetTable(
            spark, path, self._SCHEMA, split_by=("shard",), sort_by=("term",)
        )

    def _shard(self, term: Column) -> Column:
        return F.pmod(F.hash(term), F.lit(self._shards))

    def build(self, documents: DataFrame) -> None:
        """Build the index table, which must not already exist."""
        postings = search.postings(documents)
        self._table.create(postings.withColumn("shard", self._shard(F.col("term"))))

    def read(self) -> DataFrame:
        return self._table.read().drop("shard")

    def find(self, phrase: str) -> DataFrame:
        """Return the postings for each term in ``phrase``."""
        query_terms = self._table.spark.range(1).select(terms(F.lit(phrase))).first()[0]
        shards = [self._shard(F.lit(term)) for term in query_terms]
        postings = self._table.read().filter(
            F.col("shard").isin(shards) & F.col("term").isin(query_terms)
        )
        return postings.drop("shard")
