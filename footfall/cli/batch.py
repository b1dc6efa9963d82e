"""Batch ``footfall`` subcommands that build tables from a stored log or run a query."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from footfall import defaults, schemas
from footfall.cli.options import add_command, add_log_options, read_messages
from footfall.jobs import daily_table
from footfall.jobs.days import ALL_DAYS, DayRange
from footfall.jobs.incremental import IncrementalLoad
from footfall.plans import get_all_queries
from footfall.sources.archive import write_archive


def add_commands(subparsers) -> None:
    backfill = add_command(subparsers, "backfill", _backfill)
    add_log_options(backfill)
    _add_output_options(backfill, "event day")
    backfill.add_argument("--zone", default=defaults.ZONE)

    load = add_command(subparsers, "load", _load)
    add_log_options(load)
    load.add_argument("--output", required=True, metavar="FOLDER")
    load.add_argument(
        "--through", required=True, type=date.fromisoformat, metavar="DATE"
    )
    load.add_argument(
        "--seen-devices", metavar="TABLE", help="device-days to count as seen"
    )
    load.add_argument("--zone", default=defaults.ZONE)

    archive = add_command(subparsers, "archive", _archive)
    add_log_options(archive)
    _add_output_options(archive, "UTC arrival date")

    replay = add_command(subparsers, "replay-archive", _replay_archive)
    replay.add_argument("--archive", required=True, metavar="FOLDER")
    _add_output_options(replay, "event day")
    replay.add_argument("--zone", default=defaults.ZONE)

    query = add_command(subparsers, "query", _query)
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--data", required=True, metavar="FOLDER")
    query.add_argument(
        "--output", metavar="FOLDER", help="for the tables that the query stores"
    )
    result_group = query.add_mutually_exclusive_group()
    result_group.add_argument(
        "--save", metavar="TABLE", help="write the result instead of showing it"
    )
    result_group.add_argument(
        "--discard", action="store_true", help="compute the result and drop it"
    )


def _add_output_options(parser: ArgumentParser, day: str) -> None:
    parser.add_argument("--output", required=True, metavar="FOLDER")
    for bound, default in vars(ALL_DAYS).items():
        help_text = f"the {bound} {day} to replace (default: no limit)"
        parser.add_argument(
            f"--{bound}-day",
            type=date.fromisoformat,
            default=default,
            metavar="DATE",
            help=help_text,
        )


def _days(args: Namespace) -> DayRange:
    return DayRange(args.first_day, args.last_day)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily active devices from a stored log."""
    daily_table.backfill(
        read_messages(spark, args), args.output, args.zone, _days(args)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Add the new device-days of the arrival dates that are not loaded yet."""
    loader = IncrementalLoad(spark, args.output, args.zone)
    if args.seen_devices:
        loader.seed(
            spark.read.schema(schemas.SEEN_DEVICES_SCHEMA).parquet(args.seen_devices)
        )
    loader.run(read_messages(spark, args), args.through)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a stored log as JSON lines, one folder per arrival date."""
    write_archive(
        read_messages(spark, args).filter(_days(args).holds_arrival()), args.output
    )


def _replay_archive(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily active devices from an archive."""
    daily_table.replay_archive(spark, args.archive, args.output, args.zone, _days(args))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    query = get_all_queries()[args.name]
    if args.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} stores no tables; use --save to keep its result")
    result_df = (
        query(spark, args.data, args.output) if args.output else query(spark, args.data)
    )
    if args.save:
        result_df.write.parquet(args.save)
    elif args.discard:
        result_df.write.format("noop").mode("append").save()
    else:
        result_df.show(truncate=False)
