"""Options and helpers shared by the ``footfall`` subcommands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall import defaults, schemas

Command = Callable[[SparkSession, Namespace], None]


def add_command(subparsers, name: str, handler: Command) -> ArgumentParser:
    """Register a subcommand that runs ``handler`` and uses its docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_log_options(parser: ArgumentParser) -> None:
    parser.add_argument("--log", required=True, metavar="TABLE")
    parser.add_argument("--topic", default=defaults.TOPIC)


def read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the ``--log`` table filtered to ``--topic``; see ``add_log_options``."""
    log_df = spark.read.schema(schemas.APP_LOG_SCHEMA).parquet(args.log)
    return log_df.filter(log_df.topic == args.topic)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def add_key_value_option(parser, flag: str, help_text: str) -> None:
    """Add a repeatable KEY=VALUE option for settings passed through to a connector."""
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )
