"""Versioned table snapshots, so a replayed batch reads the same state as its original run."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.storage import files
from footfall.storage.table import create_small_df

_VERSION_PREFIX = "version="
_METADATA_FILE = "_note.json"


class SnapshotStore:
    """Stores each version in its own Parquet directory, published atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._own = files.ManagedDirectories(spark)

    def has(self, version: int) -> bool:
        return files.exists(self._spark, self.folder(version))

    def latest(self) -> int | None:
        return max(self.versions(), default=None)

    def read(self, *versions: int) -> DataFrame:
        """Return the union of the given versions, or an empty DataFrame if none are given."""
        if not versions:
            return create_small_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*map(self.folder, versions))

    def read_latest(self) -> DataFrame:
        version = self.latest()
        return self.read() if version is None else self.read(version)

    def stream(self, version: int) -> DataFrame:
        """Read a version as a stream that emits all its rows in the first micro-batch."""
        return self._spark.readStream.schema(self._schema).parquet(self.folder(version))

    def note(self, version: int) -> dict:
        """Return the metadata stored with a version."""
        return json.loads(
            files.read_text(self._spark, f"{self.folder(version)}/{_METADATA_FILE}")
        )

    def write_once(
        self,
        version: int,
        df: DataFrame,
        note: Mapping | None = None,
        split_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` and ``note`` metadata unless the version exists. Return the stored rows."""
        version_path = self.folder(version)
        if not self.has(version):
            with self._own.drafting(version_path) as staging_path:
                df.write.partitionBy(*split_by).mode("append").parquet(staging_path)
                if note is not None:
                    files.write_text(
                        self._spark,
                        f"{staging_path}/{_METADATA_FILE}",
                        json.dumps(note),
                    )
        return self._spark.read.schema(df.schema).parquet(version_path)

    def release(self, before: int) -> None:
        """Delete versions older than ``before``, except those written by other processes."""
        for version in self.versions():
            if version < before:
                self._own.remove(self.folder(version))

    def versions(self) -> list[int]:
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in files.list_directory(self._spark, self._path)
        ]

    def folder(self, version: int) -> str:
        return f"{self._path}/{_VERSION_PREFIX}{version}"
