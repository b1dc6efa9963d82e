"""Catalog of input tables, stored as NAME.parquet in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.defaults import TOPIC

TABLE_SCHEMAS = {
    "app_log": schemas.APP_LOG_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMITS_SCHEMA,
    "subscriptions": schemas.SUBSCRIPTIONS_SCHEMA,
    "seen_devices": schemas.SEEN_DEVICES_SCHEMA,
    "index_writes": schemas.INDEX_WRITES_SCHEMA,
    "device_labels": schemas.DEVICE_LABELS_SCHEMA,
    "movies": schemas.MOVIES_SCHEMA,
    "movie_submissions": schemas.MOVIE_SUBMISSIONS_SCHEMA,
    "search_requests": schemas.SEARCH_REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_topic(spark: SparkSession, data_dir: str, topic: str = TOPIC) -> DataFrame:
    """Read the app log messages for a single topic."""
    return read_table(spark, data_dir, "app_log").filter(F.col("topic") == topic)
