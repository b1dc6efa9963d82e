"""Queries that train, save and apply models."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.models import bots, forecast, returns, segments
from footfall.sources.catalog import read_table, read_topic
from footfall.storage.scratch import materialize, new_scratch_path
from footfall.storage.table import ParquetTable, create_small_df

log = logging.getLogger(__name__)


def device_return_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = date(2024, 2, 18),
    training_weeks: int = returns.TRAINING_WEEKS,
) -> DataFrame:
    """Predict each recent device's probability of returning within a week, as of ``cutoff``.

    The model is trained on outcomes from the last ``training_weeks`` weeks.
    """
    index_writes = read_table(spark, data_dir, "index_writes")
    model = returns.train(index_writes, cutoff, training_weeks)
    model.save(output or new_scratch_path(spark, "return-model"))
    return returns.predict(model, index_writes, cutoff)


def bot_device_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_start: datetime = datetime(2024, 3, 7, tzinfo=UTC),
) -> DataFrame:
    """Score each device's bot likelihood, holding out labels from ``holdout_start`` onward."""
    output = output or new_scratch_path(spark, "bot-model")
    features = materialize(bots.behaviour(read_topic(spark, data_dir)), "behaviour")
    labels = bots.get_latest_verdicts(
        read_table(spark, data_dir, "device_labels"), holdout_start
    )
    model = bots.train(features, labels)
    model.save(f"{output}/model")

    predictions = (
        bots.predict(model, features)
        .join(labels, "mid", "left")
        .fillna({"held_out": False})
    )
    predictions = materialize(
        predictions.select("mid", "bot_score", "verdict", "held_out"), "bot-scores"
    )
    metrics = bots.evaluate_holdout(predictions)
    log.info("bot model on held-out devices: %s", metrics)
    create_small_df(spark, [metrics], bots.QUALITY_SCHEMA).write.json(
        f"{output}/quality"
    )
    return predictions


def device_usage_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster devices by the time of their first daily session start and save the segments."""
    profiles = segments.usage_profiles(read_table(spark, data_dir, "index_writes"))
    assignments = materialize(
        segments.assign_segments(materialize(profiles, "profiles")), "segments"
    )
    table = ParquetTable(
        spark, output or new_scratch_path(spark, "segments"), segments.SEGMENT_SCHEMA
    )
    table.create(segments.describe_segments(assignments))
    return segments.with_centroid_distance(assignments, table.read())


def dau_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    weeks: int = 8,
) -> DataFrame:
    """Forecast the next week's DAU by area and channel using ``weeks`` weeks from ``first_day``."""
    return forecast.forecast_next_week(
        read_table(spark, data_dir, "index_writes"), first_day, weeks
    )
