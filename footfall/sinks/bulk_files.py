"""Read and write newline-delimited JSON files for the Elasticsearch bulk API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import INDEX_PREFIX
from footfall.schemas import ACTIVITY_SCHEMA, ACTIVITY_COLUMNS

# About 12 MB per file, which fits in a single bulk request.
DOCUMENTS_PER_FILE = 50_000

_DOCUMENT_TYPE = "_doc"
_ACTION_PREFIX = '{"index":'


def write_bulk_files(
    documents: DataFrame,
    path: str,
    index_prefix: str = INDEX_PREFIX,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> None:
    """Write bulk files to a new directory, partitioned by index, with two lines per document.

    The action and document lines share one row, so they are never split across files.
    """
    index_name = F.concat(F.lit(index_prefix), "index_day")
    action_metadata = F.struct(
        index_name.alias("_index"),
        F.lit(_DOCUMENT_TYPE).alias("_type"),
        F.col("mid").alias("_id"),
    )
    lines = F.concat_ws(
        "\n",
        F.to_json(F.struct(action_metadata.alias("index"))),
        F.to_json(F.struct(*ACTIVITY_COLUMNS)),
    )
    (
        documents.select(index_name.alias("index_name"), lines.alias("value"))
        .hint("rebalance", "index_name")
        .write.partitionBy("index_name")
        .option("maxRecordsPerFile", documents_per_file)
        .text(path)
    )


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read bulk files as one row per document: ``index_name``, ``doc_id`` and its fields."""
    # Quotes inside JSON strings are escaped, so the separator only matches at an action line.
    line_pairs = spark.read.text(path, lineSep=_ACTION_PREFIX, recursiveFileLookup=True)
    lines = F.split("value", "\n")
    return (
        line_pairs.filter(F.col("value") != "")
        .select(
            F.from_json(F.get(lines, 0), "_index string, _id string").alias("target"),
            F.from_json(F.get(lines, 1), ACTIVITY_SCHEMA).alias("document"),
        )
        .select(
            F.col("target._index").alias("index_name"),
            F.col("target._id").alias("doc_id"),
            "document.*",
        )
    )
