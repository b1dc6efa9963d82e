"""Device activity analytics over the journal of index writes.

Writes are deduplicated to one row per device and day before any window is applied, so a device's
window partition holds at most one row per calendar day, regardless of its write volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.functions.versions import parse_version
from footfall.operators.dedup import first_per_key
from footfall.operators.ordering import split_into_runs
from footfall.schemas import DEVICE_DAY_KEY

WEEK_DAYS = 7
MONTH_DAYS = 30


def device_days(writes: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per (dt, mid), with the ``attributes`` of its earliest write."""
    projected = writes.select(*DEVICE_DAY_KEY, "ts", "write_id", *attributes)
    return first_per_key(projected, DEVICE_DAY_KEY, ["ts", "write_id"]).select(
        *DEVICE_DAY_KEY, *attributes
    )


def parse_event_date(df: DataFrame) -> DataFrame:
    """Replace ``dt`` with the date column ``day``, dropping rows that fail to parse."""
    return (
        df.withColumn("day", clock.parse_iso_date(F.col("dt")))
        .dropna(subset="day")
        .drop("dt")
    )


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive ``dt`` range, comparing strings to allow predicate pushdown."""
    return df.filter(F.col("dt").between(start_date.isoformat(), end_date.isoformat()))


def active_days(writes: DataFrame) -> DataFrame:
    """Return the distinct (mid, day) pairs."""
    return parse_event_date(writes.select(*DEVICE_DAY_KEY)).distinct()


def build_dimension_cube(writes: DataFrame) -> DataFrame:
    """Count daily devices by every subset of area, channel and version.

    ``rolled_up`` is a bitmask that distinguishes subtotals from real nulls: 4 if aggregated over
    all areas, plus 2 if over all channels, plus 1 if over all versions.
    """
    dimensions = ("ar", "ch", "vc")
    grouping_sets = [
        ["dt", *(name for bit, name in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(2 ** len(dimensions))
    ]
    # Pre-aggregate at the finest grain so only the counts are expanded into eight grouping sets.
    base_counts = device_days(writes, *dimensions).groupBy("dt", *dimensions).count()
    return (
        base_counts.groupingSets(grouping_sets, "dt", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("devices"),
        )
        .select("dt", "rolled_up", *dimensions, "devices")
    )


def compute_rolling_active_devices(writes: DataFrame) -> DataFrame:
    """Compute exact DAU, 7-day WAU, 30-day MAU and DAU/MAU for each day with activity.

    On any date, a device is counted only through its most recent active day. This avoids a
    distinct count, and only the aggregated counts are exploded across the rolling windows.
    """
    next_day = F.lead("day").over(Window.partitionBy("mid").orderBy("day"))
    span_days = F.least(F.datediff(next_day, "day"), F.lit(MONTH_DAYS))
    spans = (
        active_days(writes).withColumn("span", span_days).groupBy("day", "span").count()
    )

    def count_active(days: int):
        return F.sum(F.when(F.col("age") < days, F.col("count")))

    return (
        spans.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .groupBy(clock.format_date(F.date_add("day", "age")).alias("dt"))
        .agg(
            count_active(1).alias("dau"),
            count_active(WEEK_DAYS).alias("wau"),
            F.sum("count").alias("mau"),
        )
        .dropna(subset="dau")
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def compute_growth_accounting(writes: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned devices per Monday-to-Sunday week."""
    weeks = (
        parse_event_date(writes)
        .select("mid", F.trunc("day", "week").alias("week"))
        .distinct()
    )
    gap_days = F.datediff(
        "week", F.lag("week").over(Window.partitionBy("mid").orderBy("week"))
    )
    counts = {
        "active": F.count("*"),
        "new_devices": F.count_if(F.col("pause").isNull()),
        "retained": F.count_if(F.col("pause") == WEEK_DAYS),
        "returned": F.count_if(F.col("pause") > WEEK_DAYS),
    }
    totals = (
        weeks.withColumn("pause", gap_days)
        .groupBy("week")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )

    def sum_metric(name: str, days_ago: int = 0):
        return F.sum(F.when(F.col("days_ago") == days_ago, F.col(name)).otherwise(0))

    return (
        totals.withColumn("days_ago", F.explode(F.lit([0, WEEK_DAYS])))
        .groupBy(clock.format_date(F.date_add("week", "days_ago")).alias("week_start"))
        .agg(
            *(sum_metric(name).alias(name) for name in counts),
            (sum_metric("active", WEEK_DAYS) - sum_metric("retained")).alias("lapsed"),
        )
    )


def compute_cohort_retention(writes: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by first active day and first channel."""
    device_window = Window.partitionBy("mid").orderBy("day")
    first_day = F.first("day").over(device_window)
    retained = (
        parse_event_date(device_days(writes, "ch"))
        .select(
            clock.format_date(first_day).alias("cohort_dt"),
            F.first("ch").over(device_window).alias("ch"),
            F.datediff("day", first_day).alias("days_since"),
        )
        .groupBy("cohort_dt", "ch", "days_since")
        .agg(F.count("*").alias("retained"))
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_dt", "ch"))
    return retained.withColumns(
        {"cohort_size": cohort_size, "rate": F.col("retained") / cohort_size}
    )


def streaks(writes: DataFrame) -> DataFrame:
    """Summarize each device's streaks of consecutive active days and its longest absence."""
    device_window = Window.partitionBy("mid").orderBy("day")
    runs = (
        active_days(writes)
        .withColumn("run", F.unix_date("day") - F.row_number().over(device_window))
        .withColumn("absence", F.datediff("day", F.lag("day").over(device_window)) - 1)
        .groupBy("mid", "run")
        .agg(
            F.count("*").alias("days"),
            F.unix_date(F.min("day")).alias("start"),
            F.max("absence").alias("absence"),
        )
    )
    longest_run = F.min(F.struct(-F.col("days"), "start"))
    return runs.groupBy("mid").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        clock.format_date(F.date_from_unix_date(longest_run["start"])).alias(
            "longest_from"
        ),
        F.coalesce(F.max("absence"), F.lit(0)).cast("bigint").alias("longest_absence"),
    )


def compute_version_shares(writes: DataFrame) -> DataFrame:
    """Compute each version's daily share of devices, and the share on that version or newer."""
    counts = (
        device_days(writes, "vc").groupBy("dt", "vc").agg(F.count("*").alias("devices"))
    )
    parsed_version = parse_version(F.col("vc"))
    day_window = Window.partitionBy("dt")
    total = F.sum("devices").over(day_window)
    running_total = F.sum("devices").over(
        day_window.orderBy(parsed_version.desc_nulls_last())
    )
    return counts.withColumns(
        {
            "share": F.col("devices") / total,
            "share_at_least": F.when(parsed_version.isNotNull(), running_total / total),
        }
    )


def build_version_history(writes: DataFrame) -> DataFrame:
    """Build each device's app version history (SCD type 2); the last ``until_ts`` is null."""
    observations = (
        writes.filter(F.col("vc") != "")
        .select("mid", "ts", "write_id", "vc")
        .distinct()
    )
    periods = split_into_runs(
        observations,
        ["mid"],
        ["ts", "write_id"],
        lambda prev, curr: prev["vc"] != curr["vc"],
    )

    def get_period_field(offset: int, field: str):
        return F.max(F.when(F.col("step") == offset, F.col("first")[field]))

    # Emulate lag/lead with explode, since a device can have too many periods for a window.
    return (
        periods.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            "mid", (F.col("run_no") - F.col("step")).cast("int").alias("period_no")
        )
        .agg(
            get_period_field(0, "vc").alias("vc"),
            get_period_field(-1, "vc").alias("previous_vc"),
            get_period_field(0, "ts").alias("from_ts"),
            get_period_field(1, "ts").alias("until_ts"),
        )
        .dropna(subset="vc")
    )


def detect_channel_anomalies(writes: DataFrame) -> DataFrame:
    """Compare each channel's daily device count with its median over the previous seven days."""
    counts = parse_event_date(device_days(writes, "ch")).groupBy("ch", "day").count()
    age, count = F.col("age"), F.col("count")
    # Missing days count as 0 and would sort last, so the median is the fourth highest.
    prior_week_counts = F.sort_array(F.collect_list(F.when(age > 0, count)), asc=False)
    devices = F.col("devices")
    baseline = F.col("baseline")
    anomaly_type = F.when(devices * 2 < baseline, "drop").when(
        devices > baseline * 2, "spike"
    )
    return (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS))))
        .groupBy(clock.format_date(F.date_add("day", age)).alias("dt"), "ch")
        .agg(
            F.sum(F.when(age == 0, count).otherwise(0)).alias("devices"),
            F.get(prior_week_counts, WEEK_DAYS // 2).alias("baseline"),
        )
        .filter(baseline > 0)
        .withColumn("verdict", anomaly_type.otherwise("normal"))
    )
