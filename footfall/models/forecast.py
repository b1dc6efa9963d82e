"""Forecast next week's daily active devices per area and channel from trend and seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.operators.history import (
    WEEK_DAYS,
    filter_date_range,
    device_days,
    parse_event_date,
)

# Forecasts below this threshold are numerical noise or negative, and are set to 0.
_MIN_FORECAST = 1e-6


def forecast_next_week(
    writes: DataFrame, start_date: date, num_weeks: int
) -> DataFrame:
    """Forecast the seven days following ``num_weeks`` full weeks of history from ``start_date``.

    Each series is fitted by least squares with an intercept per weekday and a shared slope. Over
    full weeks the fit has a closed form (the weekday mean plus the weekly trend), so a single
    aggregation fits every series and days with no active devices need no rows.
    """
    if num_weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    mean_week = (num_weeks - 1) / 2
    sum_of_squares = WEEK_DAYS * sum(
        (week - mean_week) ** 2 for week in range(num_weeks)
    )

    elapsed_days = F.datediff("day", F.lit(start_date))
    week = F.floor(elapsed_days / WEEK_DAYS)
    weekday = elapsed_days % WEEK_DAYS
    training_df = filter_date_range(
        writes, start_date, start_date + timedelta(num_weeks * WEEK_DAYS - 1)
    )
    coefficients = (
        parse_event_date(device_days(training_df, "ar", "ch"))
        .groupBy("ar", "ch")
        .agg(
            (F.sum(week - mean_week) / sum_of_squares).alias("weekly_slope"),
            F.array(
                *(F.count_if(weekday == n) / num_weeks for n in range(WEEK_DAYS))
            ).alias("means"),
        )
    )
    forecast = F.col("mean") + F.col("weekly_slope") * (num_weeks - mean_week)
    forecast_date = F.date_add(
        F.lit(start_date), F.col("weekday") + num_weeks * WEEK_DAYS
    )
    return coefficients.select(
        "*", F.posexplode("means").alias("weekday", "mean")
    ).select(
        "ar",
        "ch",
        clock.format_date(forecast_date).alias("dt"),
        F.when(forecast >= _MIN_FORECAST, forecast).otherwise(0.0).alias("forecast"),
    )
