"""Offset store shared by consumer groups."""

import hashlib
import io
import json
import time
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.operators.offsets import stored_offsets
from footfall.schemas import OFFSET_COMMITS_SCHEMA
from footfall.storage import files
from footfall.storage.table import ParquetTable, to_parquet_bytes


class OffsetStore:
    """Offsets keyed by topic, group and partition, in one small Parquet file per topic and group.

    Each commit is a read-modify-write of the group's file, so the last writer wins, groups are
    isolated, and the store does not grow with the number of commits. Only concurrent commits to
    the same group can lose each other's partition updates.

    If ``journal`` is set, commits are also appended to it for the rewind and stall reports.
    """

    def __init__(self, spark: SparkSession, path: str, journal: str | None = None):
        self._spark = spark
        self._entries = ParquetTable(spark, path, OFFSET_COMMITS_SCHEMA)
        self._journal = (
            ParquetTable(spark, journal, OFFSET_COMMITS_SCHEMA) if journal else None
        )

    def entries(self) -> DataFrame:
        """Return the latest commit for each topic, group and partition."""
        return self._entries.read()

    def seed(self, commits: DataFrame) -> None:
        """Initialize groups that have no stored offsets from a journal's latest commits."""
        entries_by_group = defaultdict(list)
        # Safe to collect: there is only one row per partition and consumer group.
        for entry in stored_offsets(commits).toArrow().to_pylist():
            entries_by_group[entry["topic"], entry["group_id"]].append(entry)
        for (topic, group), entries in entries_by_group.items():
            if not self._read(topic, group):
                self._write(topic, group, entries)

    def load(self, topic: str, group: str) -> dict[int, int]:
        """Return a group's offsets by topic partition, or an empty dict if it has no commits."""
        return {
            partition: entry["until_offset"]
            for partition, entry in self._read(topic, group).items()
        }

    def save(self, topic: str, group: str, offsets: Mapping[int, int]) -> None:
        """Atomically overwrite a group's offsets for the given topic partitions."""
        if not offsets:
            return
        entries = self._read(topic, group)
        # Ids increase within a group despite clock skew. The clock only avoids cross-group clashes.
        first_id = max(
            [time.time_ns(), *(entry["commit_id"] + 1 for entry in entries.values())]
        )
        common_fields = {
            "topic": topic,
            "group_id": group,
            "committed_at": datetime.now(UTC),
        }
        commits = {
            partition: common_fields
            | {
                "commit_id": commit_id,
                "partition_id": partition,
                "until_offset": offset,
            }
            for commit_id, (partition, offset) in enumerate(offsets.items(), first_id)
        }
        self._write(topic, group, (entries | commits).values())
        if self._journal:
            self._journal.append_few(commits.values())

    def _file(self, topic: str, group: str) -> str:
        digest = hashlib.sha256(json.dumps([topic, group]).encode()).hexdigest()[:32]
        return f"{self._entries.path}/group-{digest}.parquet"

    def _read(self, topic: str, group: str) -> dict[int, dict]:
        path = self._file(topic, group)
        if not files.exists(self._spark, path):
            return {}
        entries = pq.ParquetFile(io.BytesIO(files.read_bytes(self._spark, path))).read()
        return {entry["partition_id"]: entry for entry in entries.to_pylist()}

    def _write(self, topic: str, group: str, entries: Iterable[Mapping]) -> None:
        content = to_parquet_bytes(entries, OFFSET_COMMITS_SCHEMA)
        files.overwrite_bytes(self._spark, self._file(topic, group), content)
