"""Read from and write to Elasticsearch through its Spark connector."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import INDEX_PREFIX
from footfall.operators.indexing import count_documents_per_day
from footfall.storage.scratch import cached


@dataclass(frozen=True)
class ElasticsearchCluster:
    """An Elasticsearch cluster that each task accesses directly using bulk requests.

    Requires ``elasticsearch-spark`` on the classpath. ``options`` are passed to the connector.
    """

    nodes: str
    index_prefix: str = INDEX_PREFIX
    options: Mapping[str, str] = field(default_factory=dict)

    def upsert(self, documents: DataFrame, write_id: int) -> Mapping[str, int]:
        """Upsert documents into daily indexes. ``write_id`` is unused; the cluster orders writes.

        The device id is the document id, so task retries and batch replays overwrite their
        earlier writes.
        """
        mapping_options = {"es.mapping.id": "mid", "es.mapping.exclude": "index_day"}
        with cached(documents):
            self._write(documents, self.index_prefix + "{index_day}", mapping_options)
            return count_documents_per_day(documents)

    def next_write_id(self) -> int:
        return 0

    def append(self, documents: DataFrame, index: str) -> None:
        """Append documents to an index, generating an id for each.

        Cluster-generated ids would create duplicates on task retry. Spark's UUIDs are seeded at
        planning time, so a retry that reads the same rows produces the same ids.
        """
        mapping_options = {"es.mapping.id": "doc_id", "es.mapping.exclude": "doc_id"}
        self._write(documents.withColumn("doc_id", F.uuid()), index, mapping_options)

    def matching(
        self, spark: SparkSession, index: str, phrase: str, score_field: str = "score"
    ) -> DataFrame:
        """Run a match query for ``phrase`` on the name field and return (doc_id, name, score).

        The connector scrolls each shard independently, so sorting and pagination are unsupported.
        """
        query = json.dumps({"query": {"match": {"name": phrase}}})
        query_options = {
            "es.query": query,
            "es.read.field.include": f"name,{score_field}",
        }
        options = self._options(query_options | {"es.read.metadata": "true"})
        hits = spark.read.format("es").options(**options).load(index)
        score = F.col(score_field).cast("double").alias("score")
        return hits.select(F.col("_metadata")["_id"].alias("doc_id"), "name", score)

    def _write(
        self, documents: DataFrame, index: str, mapping_options: Mapping[str, str]
    ) -> None:
        options = self._options({"es.write.operation": "index", **mapping_options})
        documents.write.format("es").options(**options).mode("append").save(index)

    def _options(self, operation_options: Mapping[str, str]) -> dict[str, str]:
        return {"es.nodes": self.nodes, **operation_options, **self.options}
