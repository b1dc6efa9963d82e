"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor, so a lost machine costs only its running tasks.
"""

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from footfall.storage.files import ManagedDirectories


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/footfall/{label}-{uuid.uuid4().hex}"


class ScratchDirectory:
    """A directory for intermediate tables, deleted on ``close`` or on application exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._own = ManagedDirectories(spark)
        self._numbers = itertools.count()
        self.path = self._own.make(new_scratch_path(spark, label))
        self._own.remove_on_exit(self.path)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back to truncate their lineage."""
        path = f"{self.path}/{next(self._numbers)}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def close(self) -> None:
        self._own.remove(self.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in a scratch table that is kept until the application exits."""
    return ScratchDirectory(rows.sparkSession, label).materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
