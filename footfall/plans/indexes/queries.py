"""Queries that maintain and audit the daily indexes."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.index_merge import merge_log
from footfall.operators import indexing
from footfall.schemas import INDEX_DOCUMENT_SCHEMA
from footfall.sinks.bulk_files import read_bulk_files, write_bulk_files
from footfall.sinks.daily_index import DailyIndexes, compact
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.scratch import new_scratch_path
from footfall.storage.table import ParquetTable


def _read_index_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_writes")


def index_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the write journal into a table of the latest documents, partitioned by index."""
    return compact(
        _read_index_writes(spark, data_dir),
        output or new_scratch_path(spark, "compacted"),
    )


def index_upsert_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the log's daily active devices into the stored indexes and return all documents."""
    output = output or new_scratch_path(spark, "merged-indexes")
    indexes = DailyIndexes(spark, f"{output}/indexes")
    if indexes.documents().isEmpty():
        indexes.replace_days(
            indexing.get_latest_documents(_read_index_writes(spark, data_dir))
        )
    outcomes = merge_log(read_topic(spark, data_dir), indexes, f"{output}/quarantine")
    return indexes.with_outcomes(outcomes)


def index_bulk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items saved and the documents created or replaced by each bulk write."""
    return indexing.build_bulk_report(_read_index_writes(spark, data_dir))


def index_bulk_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest documents as bulk-load files and return the file contents."""
    output = output or new_scratch_path(spark, "bulk-files")
    write_bulk_files(
        indexing.get_latest_documents(_read_index_writes(spark, data_dir)), output
    )
    return read_bulk_files(spark, output)


def index_reroute_event_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reindex by event day into new indexes with one document per device and active day."""
    schema = f"{INDEX_DOCUMENT_SCHEMA}, old_index_day string, old_indexes bigint"
    table = ParquetTable(
        spark,
        output or new_scratch_path(spark, "rerouted"),
        schema,
        split_by=("index_day",),
    )
    table.create(indexing.reroute_by_event_day(_read_index_writes(spark, data_dir)))
    return table.read()


def index_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the devices misrouted, duplicated or lost each day due to indexing by write date."""
    return indexing.audit_routing(_read_index_writes(spark, data_dir))


def seen_index_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily seen sets with the indexes and return mismatched device-days."""
    return indexing.reconcile(
        read_table(spark, data_dir, "seen_devices"), _read_index_writes(spark, data_dir)
    )


def seen_set_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily seen sets after state loss to avoid indexing a device-day twice."""
    return indexing.rebuild_seen_sets(_read_index_writes(spark, data_dir))
