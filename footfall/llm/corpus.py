"""The word pattern and document helpers shared by the corpus operators."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Broadcast up to this many IDs; above that, shuffle the documents instead.
MAX_BROADCAST_IDS = 1_000_000

# Spark's minimum file split is 4 MB, which takes some operators minutes to process.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for its scan to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if not _MIN_TASK_BYTES < size_bytes < cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(min(cores, math.ceil(size_bytes / _MIN_TASK_BYTES)))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return repartition_if_small(documents).select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Deduplicate on ``key``, for operators that use it as a unique row identifier.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_by`` value
    is kept. Only the key column is shuffled unless duplicates exist.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(F.col(key).alias("id")).count().filter("count > 1").count() == 0:
        return df
    max_row = F.max_by("row", F.struct(F.col("row")[order_by], F.to_json("row")))
    return (
        df.select(F.col(key).alias("id"), F.struct("*").alias("row"))
        .groupBy("id")
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join documents to a materialized ``exclusions`` table on ``doc_id``, keeping all columns."""
    ids = exclusions.select(F.col("doc_id").alias("unwanted_id"))
    ids = ids.hint("broadcast" if ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash")
    return documents.join(ids, documents["doc_id"] == ids["unwanted_id"], "left_anti")
