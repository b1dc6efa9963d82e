"""Data quality reports for the raw log: validity, schema drift, completeness and load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import BATCH_SECONDS, ZONE
from footfall.functions import clock, json_text, offset_bits
from footfall.operators import records
from footfall.operators.dedup import first_per_key
from footfall.operators.ordering import get_top_n_per_key, with_previous_value
from footfall.operators.skew import broadcast_or_salted_join
from footfall.schemas import TOPIC_PARTITION_KEY, MESSAGE_POSITION_KEY
from footfall.storage.scratch import materialize


def compute_daily_quality(messages: DataFrame, zone: str = ZONE) -> DataFrame:
    """Count deliveries and distinct records per arrival day, with record counts by category."""
    is_valid = records.is_valid()
    arrival_day = clock.arrival_day(zone)
    event_day = clock.to_local_date(F.col("ts"), zone)
    conditions = {
        "records": F.lit(True),
        "invalid": ~is_valid,
        "earlier_day": is_valid & (event_day < arrival_day),
        "later_day": is_valid & (event_day > arrival_day),
        "openings": is_valid & records.is_session_start(),
    }
    counts = (
        offset_bits.count(condition).alias(name)
        for name, condition in conditions.items()
    )
    return (
        records.parse(messages, zone)
        .groupBy(*TOPIC_PARTITION_KEY, offset_bits.word(), arrival_day.alias("day"))
        .agg(F.count("*").alias("deliveries"), *counts)
        .groupBy(clock.format_date(F.col("day")).alias("arrival_day"))
        .agg(*(F.sum(name).alias(name) for name in ("deliveries", *conditions)))
    )


def estimate_reject_impact(messages: DataFrame, zone: str = ZONE) -> DataFrame:
    """Count daily active ``devices`` and estimate the undercount caused by ``rejects``.

    A rejected payload cannot be trusted, so ``msg_key`` is used as its device and the arrival day
    as its day. ``hidden_devices`` sent a rejected record but no session start for that day.
    ``unkeyed_rejects`` have no message key, so each may represent one more uncounted device.
    """
    is_valid = records.is_valid()
    events = (
        records.parse(records.prefilter_messages(messages), zone)
        .filter(~is_valid | records.is_session_start())
        .select(
            F.when(is_valid, F.col("dt")).otherwise(
                clock.format_date(clock.arrival_day(zone))
            ),
            F.when(is_valid, F.col("mid")).otherwise(F.col("msg_key")),
            F.when(~is_valid, F.struct(*MESSAGE_POSITION_KEY)),
        )
        .toDF("dt", "mid", "reject")
    )
    is_active = F.col("active")
    has_key = F.col("mid").isNotNull()
    return (
        events.distinct()
        .groupBy("dt", "mid")
        .agg(
            F.bool_or(F.col("reject").isNull()).alias("active"),
            F.count("reject").alias("sent"),
        )
        .groupBy("dt")
        .agg(
            F.count_if(is_active).alias("devices"),
            F.sum("sent").alias("rejects"),
            F.count_if(has_key & ~is_active).alias("hidden_devices"),
            F.sum(F.when(has_key, 0).otherwise(F.col("sent"))).alias("unkeyed_rejects"),
        )
    )


def find_strict_stop_offsets(messages: DataFrame) -> DataFrame:
    """Find the offset at which a fail-fast consumer would stop in each partition.

    ``stop_offset`` and ``reason`` describe the first invalid record and are null if there is none.
    The partition's distinct offsets are split into ``records_before`` it, ``invalid_records`` and
    the valid ``blocked_records`` after it.
    """
    invalid = records.rejects(messages).select(*MESSAGE_POSITION_KEY, "reason")
    stop_offsets = first_per_key(
        invalid.distinct(), TOPIC_PARTITION_KEY, ["msg_offset"], invalid=F.count("*")
    )
    stop_offsets = materialize(
        stop_offsets.withColumnRenamed("msg_offset", "stop_offset"), "stops"
    )

    group_columns = [*TOPIC_PARTITION_KEY, "stop_offset", "reason", "invalid"]
    is_unconsumed = F.col("msg_offset") >= F.col("stop_offset")
    invalid_count = F.coalesce("invalid", F.lit(0))
    return (
        broadcast_or_salted_join(
            messages.select(*MESSAGE_POSITION_KEY),
            stop_offsets,
            TOPIC_PARTITION_KEY,
            spread_by=["msg_offset"],
            how="left",
        )
        .groupBy(*group_columns, offset_bits.word())
        .agg(
            offset_bits.count().alias("all"),
            offset_bits.count(is_unconsumed).alias("stopped"),
        )
        .groupBy(*group_columns)
        .agg(
            (F.sum("all") - F.sum("stopped")).alias("records_before"),
            invalid_count.alias("invalid_records"),
            (F.sum("stopped") - invalid_count).alias("blocked_records"),
        )
        .drop("invalid")
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile JSON fields two levels deep, reporting their types, counts and arrival time range.

    Messages are grouped by JSON structure first, so each distinct shape is parsed only once.
    """
    aggregates = (
        F.sum("records").alias("records"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    shapes = (
        messages.withColumn("shape", json_text.outline(F.col("msg_value")))
        .groupBy("shape", *TOPIC_PARTITION_KEY, offset_bits.word())
        .agg(
            offset_bits.count().alias("records"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .groupBy("shape")
        .agg(*aggregates)
    )

    def build_path(name, field):
        return F.struct(name.alias("path"), field["json_type"].alias("json_type"))

    def expand_paths(field):
        parent = F.array(build_path(field["name"], field))
        children = F.transform(
            json_text.outline_fields(field["outline"]),
            lambda child: build_path(
                F.concat(field["name"], F.lit("."), child["name"]), child
            ),
        )
        return F.when(
            field["json_type"] == "object", F.concat(parent, children)
        ).otherwise(parent)

    shape = F.col("shape")
    fields = F.when(json_text.is_object(shape), json_text.outline_fields(shape))
    paths = F.array_distinct(F.flatten(F.transform(fields, expand_paths)))
    return (
        shapes.select("*", F.inline(paths))
        .groupBy("path", "json_type")
        .agg(*aggregates)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of offsets missing between consecutive messages in each partition."""
    present_ranges = (
        messages.groupBy(*TOPIC_PARTITION_KEY, offset_bits.word())
        .agg(offset_bits.bits().alias("bits"))
        .select(
            *TOPIC_PARTITION_KEY,
            F.inline(offset_bits.offset_ranges(F.col("word"), F.col("bits")))
        )
        .toDF(*TOPIC_PARTITION_KEY, "start", "end")
    )
    return (
        with_previous_value(
            present_ranges, TOPIC_PARTITION_KEY, "start", "end", "from_offset"
        )
        .select(
            *TOPIC_PARTITION_KEY, "from_offset", F.col("start").alias("until_offset")
        )
        .withColumn("missing", F.col("until_offset") - F.col("from_offset"))
        .filter(F.col("missing") > 0)
    )


def compute_hourly_load(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute record count, bytes, peak batch size and topic share per partition and hour."""
    batch_key = [*TOPIC_PARTITION_KEY, "hour_start", "batch_start"]
    batches = (
        messages.withColumn(
            "hour_start", clock.interval_start(F.col("arrived_at"), 3600)
        )
        .withColumn(
            "batch_start", clock.interval_start(F.col("arrived_at"), batch_seconds)
        )
        .groupBy(*batch_key, offset_bits.word())
        .agg(
            offset_bits.count().alias("records"),
            offset_bits.total(F.octet_length("msg_value")).alias("value_bytes"),
        )
        .groupBy(*batch_key)
        .agg(
            F.sum("records").alias("batch_records"),
            F.sum("value_bytes").alias("value_bytes"),
        )
    )
    hourly_load = batches.groupBy(*TOPIC_PARTITION_KEY, "hour_start").agg(
        F.sum("batch_records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.max("batch_records").alias("peak_batch"),
    )
    topic_records = F.sum("records").over(Window.partitionBy("topic", "hour_start"))
    return hourly_load.withColumn("share", F.col("records") / topic_records)


def get_top_devices(valid_records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` devices by record count, with their share of the daily total."""
    counts = (
        valid_records.select(*MESSAGE_POSITION_KEY, "dt", "mid")
        .distinct()
        .groupBy("dt", "mid")
        .agg(F.count("*").alias("records"))
    )
    counts = materialize(counts, "device-counts")
    daily_totals = counts.groupBy("dt").agg(F.sum("records").alias("day_records"))
    top_devices = get_top_n_per_key(
        counts, ["dt"], [F.desc("records"), "mid"], top_n, "place"
    )
    share = (F.col("records") / F.col("day_records")).alias("share")
    return top_devices.join(daily_totals, "dt").select(
        "dt", F.col("place").cast("int"), "mid", "records", share
    )
