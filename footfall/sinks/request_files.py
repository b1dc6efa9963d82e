"""Read and write Elasticsearch search requests as JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import PAGE_SIZE
from footfall.schemas import SEARCH_REQUESTS_SCHEMA
from footfall.storage.table import ParquetTable

_REQUEST_BODY_SCHEMA = (
    "query struct<match map<string, string>>, sort array<map<string, struct<order string>>>, "
    "`from` int, size int"
)


class SearchRequestFiles:
    """Search requests that specify match, sort, pagination and fields to limit the response."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._lines = f"{folder}/requests"
        self.quarantine = ParquetTable(
            spark, f"{folder}/quarantine", f"{SEARCH_REQUESTS_SCHEMA}, reason string"
        )

    def write(
        self,
        requests: DataFrame,
        match_field: str = "name",
        sort_field: str = "score",
        source_fields: Sequence[str] = ("name", "score"),
    ) -> None:
        """Write new files, quarantining requests with null query text or negative pagination."""
        reason = (
            F.when(F.col("query_text").isNull(), "no_text")
            .when(F.col("page_from") < 0, "negative_from")
            .when(F.col("page_size") < 0, "negative_size")
        )
        self.quarantine.create(
            requests.withColumn("reason", reason).dropna(subset="reason")
        )

        order = F.when(F.col("sort_order") == "asc", "asc").otherwise("desc")
        match = F.create_map(F.lit(match_field), "query_text")
        body = F.struct(
            F.struct(match.alias("match")).alias("query"),
            F.array(
                F.create_map(F.lit(sort_field), F.struct(order.alias("order")))
            ).alias("sort"),
            F.coalesce("page_from", F.lit(0)).alias("from"),
            F.coalesce("page_size", F.lit(PAGE_SIZE)).alias("size"),
            F.lit(list(source_fields)).alias("_source"),
        )
        line = F.to_json(F.struct("request_id", body.alias("body")))
        requests.filter(reason.isNull()).select(line).write.text(self._lines)

    def read(self) -> DataFrame:
        """Return one row per request with its parsed parameters and raw JSON ``body``."""
        requests = self._spark.read.schema("request_id bigint, body string").json(
            self._lines
        )
        parsed_body = F.from_json("body", _REQUEST_BODY_SCHEMA)
        return requests.select(
            "request_id",
            F.map_values(parsed_body["query"]["match"])[0].alias("query_text"),
            F.map_values(parsed_body["sort"][0])[0]["order"].alias("sort_order"),
            parsed_body["from"].alias("page_from"),
            parsed_body["size"].alias("page_size"),
            "body",
        )
