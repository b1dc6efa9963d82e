"""Approximate aggregations using bounded-size sketches instead of per-device state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.operators.history import MONTH_DAYS, WEEK_DAYS, parse_event_date

DAILY_SKETCH_SCHEMA = "dt string, sketch binary"

# 2 ** 14 HyperLogLog registers take at most 16 KB and give a relative standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _build_device_sketch() -> Column:
    # Hash the ID first: the sketch ignores empty strings, which are valid device IDs.
    return F.hll_sketch_agg(F.xxhash64("mid"), HLL_PRECISION).alias("sketch")


def _estimate_cardinality(sketch_col: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def estimate_devices_by_channel(session_starts: DataFrame) -> DataFrame:
    """Estimate daily active devices per channel, with daily totals flagged ``all_channels``."""
    return (
        session_starts.groupBy("dt", "ch")
        .agg(_build_device_sketch())
        .groupingSets([["dt", "ch"], ["dt"]], "dt", "ch")
        .agg(
            (F.grouping("ch") == 1).alias("all_channels"),
            _estimate_cardinality("sketch").alias("devices"),
        )
        .select("dt", "all_channels", "ch", "devices")
    )


def daily_sketches(index_writes: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active devices per day."""
    daily_df = parse_event_date(index_writes).groupBy("day").agg(_build_device_sketch())
    return daily_df.select(clock.format_date(F.col("day")).alias("dt"), "sketch")


def estimate_rolling_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate 7-day, 30-day and all-time active devices for each day that has a sketch."""
    daily_df = parse_event_date(sketches)
    rolling_counts = (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(MONTH_DAYS - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            _estimate_cardinality(
                F.when(F.col("age") < WEEK_DAYS, F.col("sketch"))
            ).alias("wau"),
            _estimate_cardinality("sketch").alias("mau"),
        )
    )
    # An unpartitioned window is safe here: one bounded-size row per day, at any device count.
    cumulative_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ever_active = F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(cumulative_window)
    )
    return (
        daily_df.select("day", ever_active.alias("ever_active"))
        .join(rolling_counts, "day")
        .select(
            clock.format_date(F.col("day")).alias("dt"), "wau", "mau", "ever_active"
        )
    )


def estimate_delay_quantiles(valid_records: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of delivery delay per UTC arrival day."""
    delay_ms = F.unix_millis("arrived_at") - F.col("ts")
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = F.approx_percentile(
        delay_ms, list(percentiles.values()), QUANTILE_ACCURACY
    )
    return valid_records.groupBy(
        clock.format_date(clock.arrival_day()).alias("arrival_day")
    ).agg(
        F.count("*").alias("records"),
        F.min(delay_ms).alias("min_ms"),
        *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        F.max(delay_ms).alias("max_ms"),
    )
