"""Audit log of the batches processed by a consumer job."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from footfall.operators.offsets import offset_range_aggs
from footfall.sources.streams import Offsets
from footfall.storage import files

BATCH_REPORT_SCHEMA = (
    "batch_id bigint, messages bigint, rejected bigint, openings bigint, "
    "saved map<string, bigint>, "
    "ranges array<struct<partition_id bigint, from_offset bigint, until_offset bigint>>, "
    "reached map<string, bigint>"
)

log = logging.getLogger(__name__)


def range_summary_aggs() -> tuple[Column, ...]:
    """Return aggregate expressions for ``from_offset``, ``until_offset`` and ``messages``."""
    return *offset_range_aggs(), F.count("*").alias("messages")


def collect_partition_ranges(
    df: DataFrame, subtotals: bool = False, **extra_aggs: Column
) -> list[Row]:
    """Collect the offset range, ``messages`` count and ``extra_aggs`` per partition of a batch.

    ``df`` holds messages or, with ``subtotals``, partial aggregates from ``range_summary_aggs``.
    """
    range_aggs = range_summary_aggs()
    if subtotals:
        merge_fns = {"from_offset": F.min, "until_offset": F.max, "messages": F.sum}
        range_aggs = (
            merge_fn(name).alias(name) for name, merge_fn in merge_fns.items()
        )
    aliased_aggs = (agg.alias(name) for name, agg in extra_aggs.items())
    return df.groupBy("partition_id").agg(*range_aggs, *aliased_aggs).collect()


class BatchLedger:
    """Stores one JSON line per processed batch with its offset ranges, counts and end offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        files.make_directory(spark, path)

    def reports(self) -> DataFrame:
        return self._spark.read.schema(BATCH_REPORT_SCHEMA).json(self._path)

    def batches(self) -> int:
        return len(files.list_directory(self._spark, self._path))

    def reached_before(self, batch_id: int) -> Offsets:
        """Return the next offset to read for each partition as of the previous batch."""
        if files.exists(self._spark, self._file(batch_id + 1)):
            raise RuntimeError(
                f"{self._path} is ahead of the job's checkpoint; use a new folder"
            )
        if batch_id == 0:
            return {}
        report = json.loads(files.read_text(self._spark, self._file(batch_id - 1)))
        return {
            int(partition): offset for partition, offset in report["reached"].items()
        }

    def record(
        self,
        batch_id: int,
        ranges: Sequence[Row],
        counts: Mapping,
        assigned_offsets: Offsets,
    ) -> Offsets:
        """Record a batch, unless it is already recorded, and return its end offsets.

        The result covers every partition in ``assigned_offsets``, including those never read from.
        """
        end_offsets = self.reached_before(batch_id)
        consumed_offsets = ((row.partition_id, row.until_offset) for row in ranges)
        for partition, offset in (*assigned_offsets.items(), *consumed_offsets):
            end_offsets[partition] = max(end_offsets.get(partition, offset), offset)

        counts = {"messages": sum(row.messages for row in ranges), **counts}
        log.info("batch %d: %s", batch_id, counts)
        range_fields = ("partition_id", "from_offset", "until_offset")
        report = {
            "batch_id": batch_id,
            **counts,
            "ranges": [
                {name: row[name] for name in range_fields} for row in sorted(ranges)
            ],
            "reached": end_offsets,
        }
        if not files.exists(self._spark, self._file(batch_id)):
            files.write_text(self._spark, self._file(batch_id), json.dumps(report))
        return end_offsets

    def _file(self, batch_id: int) -> str:
        return f"{self._path}/{batch_id:010d}.json"
