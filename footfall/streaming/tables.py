"""Streaming output tables with idempotent micro-batch writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage.scratch import cached
from footfall.storage.snapshots import SnapshotStore
from footfall.storage.table import ParquetTable


class BatchTable:
    """An append-only table. Each batch writes its own partitions, which a retry overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.columns = StructType.fromDDL(schema).names
        schema = f"batch_id bigint, {schema}"
        split_by = (*split_by, "batch_id")
        self._table = ParquetTable(
            spark, path, schema, split_by, compression=compression
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._table.replace_splits(df, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.by_batch().drop("batch_id")

    def by_batch(self, beside: DataFrame | None = None) -> DataFrame:
        """Read rows with their ``batch_id``, pruning any date partitions to ``beside`` if given."""
        if beside is None or self._table.split_by == ("batch_id",):
            return self._table.read()
        return self._table.read_days(self._table.days_in(beside))


class CountTable:
    """Running ``devices`` counts, one row per key, partitioned by the first key column (a date).

    A batch's new totals are staged in a snapshot before overwriting the affected partitions. A
    retry republishes that snapshot, so the batch is never double-counted.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        schema = f"{key_schema}, devices bigint"
        self._key = StructType.fromDDL(key_schema).names
        self._table = ParquetTable(spark, path, schema, split_by=(self._key[0],))
        self._pending = SnapshotStore(spark, f"{path}_pending", schema)

    def add(self, devices: DataFrame, batch_id: int) -> None:
        """Add the per-key row counts of ``devices`` to the running totals."""
        with cached(
            devices.groupBy(*self._key).agg(F.count("*").alias("devices"))
        ) as increments:
            affected_days = self._table.days_in(increments)
            if affected_days:
                totals = (
                    self._table.read_days(affected_days)
                    .unionByName(increments)
                    .groupBy(*self._key)
                    .agg(F.sum("devices").alias("devices"))
                )
                self._table.replace_splits(self._pending.write_once(batch_id, totals))
        self._pending.release(before=batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
