"""Operators for daily index documents, keyed by (index_day, mid), and their write journal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import SET_TTL_SECONDS
from footfall.functions import clock
from footfall.operators.dedup import first_per_key, last_per_key
from footfall.operators.skew import broadcast_or_salted_join
from footfall.schemas import (
    ACTIVITY_COLUMNS,
    ARRIVAL_ORDER,
    DEVICE_DAY_KEY,
    DOCUMENT_KEY,
)
from footfall.storage.scratch import materialize

DOCUMENT_COLUMNS = ("index_day", *ACTIVITY_COLUMNS)


def route_to_daily_index(session_starts: DataFrame, day: Column) -> DataFrame:
    """Route session starts to the index for ``day``, keeping the last arrival per index and device.

    Unless ``day`` is the event day, late and on-time records can collide on the same document key.
    """
    routed = session_starts.withColumn("index_day", clock.format_compact_date(day))
    candidates = routed.select(*DOCUMENT_COLUMNS, *ARRIVAL_ORDER)
    return last_per_key(candidates, DOCUMENT_KEY, ARRIVAL_ORDER).select(
        *DOCUMENT_COLUMNS
    )


def with_event_index_day(activity: DataFrame) -> DataFrame:
    """Prepend an ``index_day`` column derived from each record's event day."""
    return activity.select(
        clock.format_compact_date(F.col("dt")).alias("index_day"), "*"
    )


def get_latest_documents(writes: DataFrame) -> DataFrame:
    """Return the latest state of each document, with its ``write_id`` and ``version``."""
    journal = writes.select(*DOCUMENT_COLUMNS, "write_id")
    return last_per_key(
        journal, DOCUMENT_KEY, ["write_id"], version=F.count_distinct("write_id")
    )


def count_documents_per_day(documents: DataFrame) -> dict[str, int]:
    return dict(sorted(documents.groupBy("index_day").count().collect()))


def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` into ``target``, replacing documents with matching keys."""
    unchanged = target.join(source, list(DOCUMENT_KEY), "left_anti")
    return unchanged.unionByName(source.select(*DOCUMENT_COLUMNS))


def outcomes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return each source document's key and upsert ``outcome``: ``inserted`` or ``replaced``."""
    target_keys = target.select(*DOCUMENT_KEY, F.lit("replaced").alias("outcome"))
    source_keys = source.select(*DOCUMENT_KEY)
    return source_keys.join(target_keys, list(DOCUMENT_KEY), "left").fillna(
        {"outcome": "inserted"}
    )


def build_bulk_report(writes: DataFrame) -> DataFrame:
    """Count the writes per batch and index, and how many created or replaced a document."""
    bulk_key = ["batch_id", "index_day"]
    saved = writes.groupBy(*bulk_key).agg(F.count_distinct("write_id").alias("saved"))
    created = (
        writes.groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("batch_id", "write_id").alias("batch_id"))
        .groupBy(*bulk_key)
        .agg(F.count("*").alias("created"))
    )
    return (
        saved.join(created, bulk_key, "left")
        .fillna({"created": 0})
        .withColumn("replaced", F.col("saved") - F.col("created"))
    )


def reroute_by_event_day(writes: DataFrame) -> DataFrame:
    """Deduplicate writes by device-day and route by event day, recording the original index."""
    old_index_day = F.col("index_day").alias("old_index_day")
    journal = writes.select(*ACTIVITY_COLUMNS, "write_id", old_index_day)
    old_index_count = F.count_distinct("old_index_day")
    earliest_writes = first_per_key(
        journal, DEVICE_DAY_KEY, ["ts", "write_id"], old_indexes=old_index_count
    )
    return with_event_index_day(earliest_writes.drop("write_id"))


def audit_routing(writes: DataFrame) -> DataFrame:
    """Count correctly routed, misrouted, overwritten and duplicated devices per event day."""
    latest_writes = writes.groupBy(*DOCUMENT_KEY, "dt").agg(
        F.max("write_id").alias("write_id")
    )
    # Each window partition holds one row per event day written to the document.
    is_current = F.col("write_id") == F.max("write_id").over(
        Window.partitionBy(*DOCUMENT_KEY)
    )
    is_event_day_index = F.col("index_day") == clock.format_compact_date(F.col("dt"))
    devices = (
        latest_writes.withColumn("current", is_current)
        .groupBy(*DEVICE_DAY_KEY)
        .agg(
            F.count_if("current").alias("copies"),
            F.bool_or(F.col("current") & is_event_day_index).alias("at_home"),
        )
    )
    copies = F.col("copies")
    return devices.groupBy("dt").agg(
        F.count("*").alias("devices"),
        F.count_if("at_home").alias("in_place"),
        F.count_if((copies > 0) & ~F.col("at_home")).alias("misplaced"),
        F.count_if(copies == 0).alias("overwritten"),
        F.count_if(copies > 1).alias("doubled"),
    )


def reconcile(seen: DataFrame, writes: DataFrame) -> DataFrame:
    """Find device-days marked as seen but never written, or vice versa, for days in ``seen``."""
    days = seen.select("dt").distinct()
    written = broadcast_or_salted_join(
        writes, days, ["dt"], spread_by=["write_id"], how="left_semi"
    )
    combined = seen.select(*DEVICE_DAY_KEY, F.lit(True).alias("marked")).unionByName(
        written.select(*DEVICE_DAY_KEY, F.lit(False).alias("marked"))
    )
    problem = F.when(F.bool_and("marked"), "not_written").when(
        ~F.bool_or("marked"), "not_marked"
    )
    return (
        combined.groupBy(*DEVICE_DAY_KEY)
        .agg(problem.alias("problem"))
        .dropna(subset="problem")
    )


def rebuild_seen_sets(
    writes: DataFrame, ttl_seconds: int = SET_TTL_SECONDS
) -> DataFrame:
    """Rebuild lost daily seen sets from the write journal as (dt, mid, expires_at) rows.

    Indexes must be named by UTC write date. Arrival times are only known to the day, so a set's
    TTL runs from the end of its last write date. Sets that had expired by the start of the latest
    index day are dropped.
    """
    index_day = clock.parse_compact_date(F.col("index_day"))
    written_on = F.unix_date(index_day).cast("bigint") * clock.DAY_SECONDS
    days = materialize(
        writes.groupBy("dt").agg(F.max(written_on).alias("written_on")), "days"
    )
    (latest_index_start,) = days.agg(F.max("written_on")).first()
    expiry = F.col("written_on") + clock.DAY_SECONDS + ttl_seconds
    unexpired = days.filter(expiry > F.lit(latest_index_start)).select(
        "dt", F.timestamp_seconds(expiry)
    )
    members = broadcast_or_salted_join(
        writes, unexpired.toDF("dt", "expires_at"), ["dt"], spread_by=["write_id"]
    )
    return members.select(*DEVICE_DAY_KEY, "expires_at").distinct()
