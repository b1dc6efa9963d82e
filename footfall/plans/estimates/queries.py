"""Approximate queries that trade some accuracy for bounded-size sketches and filters."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import records, seen_filter, sketches
from footfall.schemas import DEVICE_DAY_KEY
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.scratch import new_scratch_path
from footfall.storage.table import ParquetTable


def approx_dau_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active devices per channel and in total."""
    return sketches.estimate_devices_by_channel(
        records.openings(read_topic(spark, data_dir))
    )


def approx_rolling_actives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and merge them to estimate weekly, monthly and all-time devices."""
    table = ParquetTable(
        spark,
        output or new_scratch_path(spark, "daily-sketches"),
        sketches.DAILY_SKETCH_SCHEMA,
    )
    table.create(sketches.daily_sketches(read_table(spark, data_dir, "index_writes")))
    return sketches.estimate_rolling_active_devices(table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency between event time and arrival time."""
    return sketches.estimate_delay_quantiles(
        records.get_valid_records(read_topic(spark, data_dir))
    )


def approx_seen_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of known device-days and probe it with the log's device-days."""
    seen_keys = read_table(spark, data_dir, "seen_devices").select(*DEVICE_DAY_KEY)
    indexed_keys = read_table(spark, data_dir, "index_writes").select(*DEVICE_DAY_KEY)
    path = output or new_scratch_path(spark, "seen-filter")
    table = ParquetTable(
        spark, path, seen_filter.BLOOM_FILTER_SCHEMA, sort_by=("word",)
    )
    table.create(seen_filter.build(seen_keys.unionByName(indexed_keys)))
    return seen_filter.probe_bloom_filter(
        table.read(), records.openings(read_topic(spark, data_dir))
    )
