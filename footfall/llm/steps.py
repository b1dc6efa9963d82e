"""Materialization of intermediate results between the steps of an operator."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.storage.scratch import ScratchDirectory

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and shuffle file cleanup after each write.

    Shuffle outputs, each as large as the corpus, would otherwise accumulate until the next
    garbage collection.
    """
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    try:
        for key, value in _WRITE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class StepStore(ScratchDirectory):
    """A scratch directory that materializes each step's result and frees its shuffle files."""

    def materialize(self, df: DataFrame) -> DataFrame:
        with freeing_shuffles(df.sparkSession):
            return super().materialize(df)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a table that persists for the lifetime of the application."""
    return StepStore(df.sparkSession, label).materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition and sort by key so that each task can stream through complete groups.

    The partition count is fixed because AQE would size partitions by bytes, not by compute cost.
    """
    return df.repartition(get_shuffle_partitions(df), *key_cols).sortWithinPartitions(
        *key_cols
    )
