"""Predict the probability that a recently active device returns within a week."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models import classifier
from footfall.operators.history import active_days, filter_date_range

RECENT_DAYS = 28
HORIZON_DAYS = 7
TRAINING_WEEKS = 3

_FEATURES = (
    "log_silence",
    "last_week",
    "log_days",
    "momentum",
    "tenure",
    "rate",
    "missed_visits",
)


def histories(activity: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build features and a ``returned`` label per cutoff and device active in its last four weeks.

    ``activity`` is any table with ``dt`` and ``mid``. Only ``returned`` uses data after the cutoff.
    """
    start_date = min(cutoffs) - timedelta(RECENT_DAYS - 1)
    end_date = max(cutoffs) + timedelta(HORIZON_DAYS)
    age = F.col("age")
    lookback_age = F.when(age >= 0, age)
    device_stats = (
        active_days(filter_date_range(activity, start_date, end_date))
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("age", F.datediff("cutoff", "day"))
        .filter(age.between(-HORIZON_DAYS, RECENT_DAYS - 1))
        .groupBy("mid", "cutoff")
        .agg(
            F.bool_or(age < 0).alias("returned"),
            F.min(lookback_age).alias("silence"),
            (F.max(lookback_age) + 1).alias("tenure"),
            F.count(lookback_age).alias("days"),
            F.count_if(lookback_age < HORIZON_DAYS).alias("last_week"),
            F.log1p(F.sum(RECENT_DAYS - lookback_age) / RECENT_DAYS).alias("momentum"),
        )
        .filter(F.col("days") > 0)
    )
    days_active = F.col("days")
    recency = F.col("silence")
    tenure = F.col("tenure")
    # Inactivity is a stronger signal for a device that was active daily than for an occasional one.
    rate_while_active = days_active / (tenure - recency + 2)
    return device_stats.withColumns(
        {
            "log_silence": F.log1p(recency),
            "log_days": F.log(days_active),
            "rate": days_active / (tenure + 2),
            "missed_visits": rate_while_active * recency,
        }
    )


def train(
    activity: DataFrame, cutoff: date, num_weeks: int = TRAINING_WEEKS
) -> PipelineModel:
    """Train on the last ``num_weeks`` weekly cutoffs whose label window has ended by ``cutoff``.

    Each cutoff yields one labelled row per recently active device. More weeks add rows but reflect
    older behaviour, and cutoffs near the start of the history have less than four weeks of data.
    """
    training_cutoffs = [
        cutoff - timedelta(days=HORIZON_DAYS * n) for n in range(1, num_weeks + 1)
    ]
    return classifier.fit(histories(activity, training_cutoffs), "returned", _FEATURES)


def predict(model: PipelineModel, activity: DataFrame, cutoff: date) -> DataFrame:
    """Return ``p_return`` and the ``returned`` label per recently active device at ``cutoff``."""
    scored = classifier.score(model, histories(activity, [cutoff]), "p_return")
    return scored.select("mid", "p_return", "returned")
