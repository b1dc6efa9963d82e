"""Persistent device registry."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import registry
from footfall.storage.snapshots import SnapshotStore


class DeviceRegistry:
    """A versioned table with one lifetime summary row per device.

    Each merge writes a new snapshot alongside the current one, so a failed merge leaves the
    registry unchanged. Merges are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = SnapshotStore(spark, path, registry.REGISTRY_ENTRY_SCHEMA)

    def merge(self, activity: DataFrame) -> None:
        """Merge activity records into the registry."""
        entries = registry.build_registry_entries(activity)
        current_version = self._versions.latest()
        if current_version is None:
            self._versions.write_once(0, entries)
            return
        merged = registry.merge_registry_entries(
            self._versions.read(current_version), entries
        )
        self._versions.write_once(current_version + 1, merged)
        self._versions.release(before=current_version)

    def read(self) -> DataFrame:
        return registry.profiles(self._versions.read_latest())
