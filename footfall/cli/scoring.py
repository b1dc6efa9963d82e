"""Subcommands that score new data with a saved model."""

from argparse import Namespace
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from footfall.cli.options import add_command, add_log_options, read_messages
from footfall.models import bots, returns


def add_commands(subparsers) -> None:
    score_bots = add_command(subparsers, "score-bots", _score_bots)
    add_log_options(score_bots)

    score_returns = add_command(subparsers, "score-returns", _score_returns)
    score_returns.add_argument(
        "--activity", required=True, metavar="TABLE", help="any table of dt and mid"
    )
    score_returns.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, metavar="DATE"
    )

    for parser in (score_bots, score_returns):
        parser.add_argument("--model", required=True, metavar="FOLDER")
        parser.add_argument("--output", required=True, metavar="TABLE")


def _score_bots(spark: SparkSession, args: Namespace) -> None:
    """Predict the bot probability of each device in a log, using a model from bot_device_model."""
    features = bots.behaviour(read_messages(spark, args))
    bots.predict(PipelineModel.load(args.model), features).write.parquet(args.output)


def _score_returns(spark: SparkSession, args: Namespace) -> None:
    """Predict each recent device's return probability, using a model from device_return_model."""
    activity = spark.read.schema("dt string, mid string").parquet(args.activity)
    model = PipelineModel.load(args.model)
    predictions = returns.predict(model, activity, args.cutoff)
    predictions.select("mid", "p_return").write.parquet(args.output)
