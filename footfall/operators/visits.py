"""Sessionization, page transitions, conversion funnels and error rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.dedup import first_per_key
from footfall.operators.ordering import split_into_runs
from footfall.operators.records import is_session_start
from footfall.schemas import DEVICE_DAY_KEY, EVENT_ORDER

SESSION_TIMEOUT_MINUTES = 30
CHECKOUT_STEPS = ("product", "cart", "checkout", "payment", "receipt")


def _deduplicate_page_views(
    valid_records: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate page views by payload, keeping ``columns`` at the lowest (partition, offset)."""
    position_cols = ["partition_id", "msg_offset"]
    # Shuffle the digest instead of the payload, which can be tens of kilobytes.
    digest = F.unhex(F.sha2("msg_value", 256)).alias("_digest")
    views = valid_records.filter("has_page").select(digest, *position_cols, *columns)
    return first_per_key(views, ["_digest"], position_cols).drop("_digest")


def sessions(
    valid_records: DataFrame, idle_minutes: int = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Sessionize each device's views, splitting on session starts or gaps over ``idle_minutes``."""
    views = _deduplicate_page_views(
        valid_records, "mid", "ts", "page_id", is_session_start().alias("opens")
    )

    def is_session_boundary(previous_view: Column, view: Column) -> Column:
        return view["opens"] | (
            view["ts"] - previous_view["ts"] > idle_minutes * 60_000
        )

    return split_into_runs(views, ["mid"], EVENT_ORDER, is_session_boundary).select(
        "mid",
        F.col("run_no").alias("session_no"),
        F.col("first.ts").alias("start_ts"),
        F.col("last.ts").alias("end_ts"),
        F.col("size").alias("views"),
        F.col("first.page_id").alias("entry_page"),
        F.col("last.page_id").alias("exit_page"),
    )


def count_page_transitions(valid_records: DataFrame) -> DataFrame:
    """Count daily views and devices per page transition. Null page IDs become empty strings."""
    views = _deduplicate_page_views(
        valid_records,
        "dt",
        "mid",
        F.coalesce("last_page_id", F.lit("")).alias("from_page"),
        F.coalesce("page_id", F.lit("")).alias("to_page"),
    )
    transitions = views.groupBy("dt", "from_page", "to_page").agg(
        F.count("*").alias("views"), F.count_distinct("mid").alias("devices")
    )
    outgoing_views = F.sum("views").over(Window.partitionBy("dt", "from_page"))
    return transitions.withColumn("share", F.col("views") / outgoing_views)


def compute_funnel(
    valid_records: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS
) -> DataFrame:
    """Count the devices per day that reached each funnel step after all earlier steps, in order.

    Views with equal timestamps count as in order. Days with no views of any step are omitted.
    ``kept`` is the conversion rate from the previous step.

    Each device-minute is reduced to a transition table from starting step to ending step, and a
    day's tables are applied in order. This bounds array sizes by the number of distinct timestamps
    in a minute, even for high-volume devices.
    """
    step = F.array_position(F.lit(list(steps)), F.col("page_id")).cast("int")

    def advance_step(current_step: Column, view: Column) -> Column:
        return F.when(view["step"] == current_step + 1, current_step + 1).otherwise(
            current_step
        )

    transitions = F.array(
        *(F.aggregate("views", F.lit(n), advance_step) for n in range(len(steps) + 1))
    )
    minute_transitions = F.sort_array(
        F.collect_list(F.struct("minute", transitions.alias("leads_to")))
    )
    furthest_step = F.aggregate(
        minute_transitions, F.lit(0), lambda acc, minute: minute["leads_to"][acc]
    )
    step_conditions = [F.col("furthest") >= n for n in range(1, len(steps) + 1)]
    daily_counts = (
        valid_records.filter(step > 0)
        .groupBy(*DEVICE_DAY_KEY, F.floor(F.col("ts") / 60_000).alias("minute"))
        .agg(
            F.sort_array(F.collect_set(F.struct("ts", step.alias("step")))).alias(
                "views"
            )
        )
        .groupBy(*DEVICE_DAY_KEY)
        .agg(furthest_step.alias("furthest"))
        .groupBy("dt")
        .agg(F.array(*map(F.count_if, step_conditions)).alias("counts"))
    )
    step_index = F.col("place")
    return daily_counts.select(
        "*", F.posexplode("counts").alias("place", "devices")
    ).select(
        "dt",
        (step_index + 1).alias("step"),
        F.get(F.lit(list(steps)), step_index).alias("page_id"),
        "devices",
        F.try_divide("devices", F.get("counts", step_index - 1)).alias("kept"),
    )


def compute_error_rates(valid_records: DataFrame) -> DataFrame:
    """Count devices, devices reporting an ``err`` and error reports per day and app version."""
    error_report_key = F.when(
        F.col("err").isNotNull(), F.struct("partition_id", "msg_offset")
    )
    return (
        valid_records.groupBy("dt", "vc", "mid")
        .agg(F.count_distinct(error_report_key).alias("reports"))
        .groupBy("dt", "vc")
        .agg(
            F.count("*").alias("devices"),
            F.count_if(F.col("reports") > 0).alias("failing_devices"),
            F.sum("reports").alias("reports"),
        )
        .withColumn("error_free_share", 1 - F.col("failing_devices") / F.col("devices"))
    )
