"""Parquet tables with a declared schema."""

import io
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from footfall.storage import files


def _to_arrow(rows: Iterable[Mapping], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or metrics. Arrow avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow(rows, spark_schema), spark_schema)


def to_parquet_bytes(rows: Iterable[Mapping], schema: str) -> bytes:
    """Serialize a few metadata rows to Parquet bytes."""
    buffer = io.BytesIO()
    pq.write_table(_to_arrow(rows, StructType.fromDDL(schema)), buffer)
    return buffer.getvalue()


@dataclass
class ParquetTable:
    """A directory of Parquet files, partitioned by the ``split_by`` columns.

    Partition columns must not contain nulls. Rows are sorted by ``sort_by`` within each file.
    A table that was never written reads as empty. ``compression`` defaults to the session's codec.
    """

    spark: SparkSession
    path: str
    schema: str
    split_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    compression: str | None = None

    def __post_init__(self) -> None:
        self._fields = StructType.fromDDL(self.schema)
        self.columns = self._fields.names

    def read(self) -> DataFrame:
        return self._read([self.path] if files.exists(self.spark, self.path) else [])

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Read the given date partitions without listing files in the others.

        The first partition column must be the date.
        """
        requested_partitions = {f"{self.split_by[0]}={day}" for day in days}
        existing_partitions = requested_partitions.intersection(
            files.list_directory(self.spark, self.path)
        )
        return self._read(
            [f"{self.path}/{name}" for name in sorted(existing_partitions)]
        )

    def days_in(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition dates in ``rows``. One row per day is safe to collect."""
        return [day for (day,) in rows.select(self.split_by[0]).distinct().collect()]

    def create(self, rows: DataFrame) -> None:
        """Write a new table, failing if the path already exists."""
        self._writer(rows).mode("errorifexists").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        self._writer(rows).mode("append").parquet(self.path)

    def append_few(self, rows: Iterable[Mapping]) -> None:
        """Atomically append a few metadata rows to an unpartitioned table without a Spark job."""
        file_path = f"{self.path}/part-{uuid.uuid4().hex}.parquet"
        files.write_bytes(self.spark, file_path, to_parquet_bytes(rows, self.schema))

    def replace_splits(
        self, rows: DataFrame, **static_partitions: str | int | None
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``static_partitions`` sets the partition columns that have the same value for every row.
        """
        if not self.split_by:
            raise ValueError(f"{self.path} has no splits to replace")
        writer = self._writer(rows, **static_partitions).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def _writer(
        self, rows: DataFrame, **static_partitions: str | int | None
    ) -> DataFrameWriter:
        rows = rows.withColumns(
            {name: F.lit(value) for name, value in static_partitions.items()}
        )
        rows = rows.selectExpr(*self.columns).to(self._fields)
        if dynamic_columns := [
            name for name in self.split_by if name not in static_partitions
        ]:
            # Rebalance so small partitions produce few files and large ones span many tasks.
            rows = rows.hint("rebalance", *dynamic_columns)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.split_by, *self.sort_by)
        writer = rows.write.partitionBy(*self.split_by)
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self._fields)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        # Partition paths encode empty strings and nulls identically, so restore the empty strings.
        string_columns = [
            name
            for name in self.split_by
            if self._fields[name].dataType == StringType()
        ]
        restored_columns = {
            name: F.coalesce(name, F.lit("")) for name in string_columns
        }
        return df.withColumns(restored_columns).select(*self.columns)
