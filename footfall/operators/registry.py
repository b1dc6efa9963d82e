"""Device registry with one entry of lifetime aggregates per device.

Each entry stores the state needed to merge it with another: the timestamp of each tracked value
and the set of active days rather than a count. Merging is therefore idempotent and independent of
record order. Entry size is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.records import get_account_id

REGISTRY_ENTRY_SCHEMA = (
    "mid string, first_ts bigint, last_ts bigint, days array<string>, "
    "first_ch string, first_ch_ts bigint, last_vc string, last_vc_ts bigint, "
    "last_uid string, last_uid_ts bigint"
)


def _first_or_last_value_aggs(col_name: str, latest: bool) -> tuple[Column, Column]:
    """Return aggregates for a column's earliest or latest non-null value and its timestamp.

    Ties are broken by the lowest value.
    """
    value = F.col(col_name)
    ts = F.col(f"{col_name}_ts")
    sort_key = F.bitwise_not(ts) if latest else ts
    selected = F.min(
        F.when(
            value.isNotNull(), F.struct(sort_key.alias("rank"), value, ts.alias("ts"))
        )
    )
    return selected[col_name].alias(col_name), selected["ts"].alias(f"{col_name}_ts")


def _aggregate_by_device(entries: DataFrame, days_agg: Column) -> DataFrame:
    return entries.groupBy("mid").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sort_array(days_agg).alias("days"),
        *_first_or_last_value_aggs("first_ch", latest=False),
        *_first_or_last_value_aggs("last_vc", latest=True),
        *_first_or_last_value_aggs("last_uid", latest=True),
    )


def build_registry_entries(activity_records: DataFrame) -> DataFrame:
    """Aggregate activity records into one registry entry per device."""
    timestamp_cols = ("first_ts", "last_ts", "first_ch_ts", "last_vc_ts", "last_uid_ts")
    value_cols = {
        "first_ch": F.col("ch"),
        "last_vc": F.col("vc"),
        "last_uid": get_account_id(),
    }
    entries = activity_records.withColumns(
        {**dict.fromkeys(timestamp_cols, F.col("ts")), **value_cols}
    )
    return _aggregate_by_device(entries, F.collect_set("dt"))


def merge_registry_entries(entries: DataFrame, other_entries: DataFrame) -> DataFrame:
    """Merge two sets of registry entries into one entry per device."""
    return _aggregate_by_device(
        entries.unionByName(other_entries),
        F.array_distinct(F.flatten(F.collect_list("days"))),
    )


def profiles(entries: DataFrame) -> DataFrame:
    """Convert registry entries to device profiles, dropping the merge state."""
    active_days = F.array_size("days").cast("bigint").alias("active_days")
    return entries.select(
        "mid", "first_ts", "last_ts", active_days, "first_ch", "last_vc", "last_uid"
    )
