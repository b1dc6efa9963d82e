"""Bot detection based on device behaviour."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import clock
from footfall.models import classifier
from footfall.operators.records import (
    get_account_id,
    is_session_start,
    get_valid_records,
)
from footfall.schemas import MESSAGE_POSITION_KEY

QUALITY_SCHEMA = "bots bigint, people bigint, area_under_roc double"

_FEATURES = (
    "log_records",
    "opening_share",
    "pageless_share",
    "log_stay",
    "routine",
    "several_accounts",
)

# Feature priors and their weight, in records. Smoothing towards them prevents extreme feature
# values for devices with only two or three records.
_PRIOR_SESSION_START_SHARE = 0.25
_PRIOR_PAGELESS_SHARE = 0.1
_PRIOR_DWELL_MS = 6000
_PRIOR_REGULARITY = 0.3
_PRIOR_PSEUDOCOUNT = 3

# Labels are scarce and noisy, so use stronger regularisation than the default.
_SHRINKAGE = 0.05


def _smoothed_mean(value: Column, prior: Column | float) -> Column:
    total = F.coalesce(F.sum(value.cast("double")), F.lit(0.0))
    return (total + _PRIOR_PSEUDOCOUNT * prior) / (F.count(value) + _PRIOR_PSEUDOCOUNT)


def _time_of_day_regularity() -> Column:
    """Measure time-of-day similarity of a device's session starts: 1 if equal, about 0 if random.

    This is the mean cosine over all pairs of session starts, computed from two sums.
    """
    angle = F.when(
        F.col("opens"), F.col("ts") % clock.DAY_MS * (2 * F.pi() / clock.DAY_MS)
    )
    count = F.count(angle)
    cosine_sum = F.coalesce(
        F.sum(F.cos(angle)) ** 2 + F.sum(F.sin(angle)) ** 2 - count, F.lit(0.0)
    )
    prior_pairs = _PRIOR_PSEUDOCOUNT * (_PRIOR_PSEUDOCOUNT - 1)
    return (cosine_sum + prior_pairs * _PRIOR_REGULARITY) / (
        count * (count - 1) + prior_pairs
    )


def behaviour(messages: DataFrame) -> DataFrame:
    """Build one feature row per device with at least one valid record."""
    dwell_ms = F.col("stay_ms").try_cast("bigint")
    parsed = get_valid_records(messages, also=["page.stay_ms"])
    deduplicated = parsed.select(
        *MESSAGE_POSITION_KEY,
        "mid",
        "ch",
        "ts",
        "has_page",
        get_account_id().alias("uid"),
        is_session_start().alias("opens"),
        F.log1p(dwell_ms).alias("log_stay"),
    ).distinct()
    first_channel = F.min(F.when(F.col("ch").isNotNull(), F.struct("ts", "ch")))["ch"]
    return deduplicated.groupBy("mid").agg(
        F.log(F.count("*")).alias("log_records"),
        _smoothed_mean(F.col("opens"), _PRIOR_SESSION_START_SHARE).alias(
            "opening_share"
        ),
        _smoothed_mean(~F.col("has_page"), _PRIOR_PAGELESS_SHARE).alias(
            "pageless_share"
        ),
        _smoothed_mean(F.col("log_stay"), F.log1p(F.lit(_PRIOR_DWELL_MS))).alias(
            "log_stay"
        ),
        _time_of_day_regularity().alias("routine"),
        (~F.min("uid").eqNullSafe(F.max("uid"))).cast("int").alias("several_accounts"),
        first_channel.alias("channel"),
    )


def get_latest_verdicts(labels: DataFrame, holdout_start: datetime) -> DataFrame:
    """Return each labelled device's latest ``verdict`` (true on ties) and a ``held_out`` flag.

    ``known_verdict`` is the latest label before ``holdout_start``, the only one used in training.
    """
    label = F.struct("reviewed_at", "is_bot")
    training_label = F.max(F.when(F.col("reviewed_at") < holdout_start, label))[
        "is_bot"
    ]
    return (
        labels.dropna(subset="is_bot")
        .groupBy("mid")
        .agg(
            F.max(label)["is_bot"].alias("verdict"),
            training_label.alias("known_verdict"),
        )
        .withColumn("held_out", F.col("known_verdict").isNull())
    )


def train(devices: DataFrame, verdicts: DataFrame) -> PipelineModel:
    examples = devices.join(verdicts.filter(~F.col("held_out")), "mid")
    return classifier.fit(examples, "known_verdict", _FEATURES, ["channel"], _SHRINKAGE)


def predict(model: PipelineModel, devices: DataFrame) -> DataFrame:
    return classifier.score(model, devices, "bot_score").select("mid", "bot_score")


def evaluate_holdout(scored: DataFrame) -> dict:
    """Return holdout counts of ``bots`` and ``people``, and ROC AUC if both classes are present."""
    holdout = scored.filter("held_out").withColumn(
        "label", F.col("verdict").cast("double")
    )
    num_bots, num_people = holdout.agg(
        F.count_if("verdict"), F.count_if(~F.col("verdict"))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score", numBins=0)
    auc = evaluator.evaluate(holdout) if num_bots and num_people else None
    return {"bots": num_bots, "people": num_people, "area_under_roc": auc}
