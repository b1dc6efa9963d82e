"""The ``footfall stream JOB`` subcommands, which run the streaming jobs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import SparkSession

from footfall import defaults, schemas
from footfall.cli.options import add_key_value_option
from footfall.sinks.search_cluster import ElasticsearchCluster
from footfall.sources.broker import KafkaLogSource
from footfall.sources.folder import FileLogSource
from footfall.sources.streams import LogSource
from footfall.streaming.consumer import OffsetCommitJob, RecordJob
from footfall.streaming.dau_jobs import BatchCountJob, EmitJob, IndexJob, SeenStateJob
from footfall.streaming.handover import CopyJob
from footfall.streaming.job import StreamJob, StreamSettings
from footfall.streaming.landing import LandingJob, SplitJob
from footfall.streaming.stateful_jobs import (
    BoundedStateJob,
    DashboardJob,
    LateCutoffJob,
    NewDevicesJob,
    OnlineDevicesJob,
)

# Builds a job's extra constructor kwargs (beyond the settings) from its job-specific options.
_JobArguments = Callable[[SparkSession, Namespace], dict]


def add_commands(subparsers) -> None:
    stream = subparsers.add_parser("stream", help="run a streaming job")
    job_subparsers = stream.add_subparsers(metavar="JOB", required=True)

    def add_job(
        name: str,
        job: type[StreamJob],
        help_text: str,
        get_kwargs: _JobArguments | None = None,
    ):
        parser = job_subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=_run, job=job, job_arguments=get_kwargs)
        _add_source_options(parser)
        _add_job_options(parser, job)
        return parser

    index = add_job(
        "index", IndexJob, "upsert first openings into daily indexes", _index_arguments
    )
    index.add_argument(
        "--index-day",
        choices=["event", "arrival", "clock"],
        default="event",
        help="whose day names a document's index (default: %(default)s)",
    )
    index.add_argument(
        "--search-cluster", metavar="NODES", help="write there, not to Parquet"
    )
    index.add_argument("--index-prefix", default=defaults.INDEX_PREFIX)
    add_key_value_option(
        index, "--cluster-option", "an option of the search cluster's connector"
    )

    emit = add_job(
        "emit",
        EmitJob,
        "emit first openings as lines of JSON",
        lambda spark, args: {"to_console": args.console},
    )
    emit.add_argument("--console", action="store_true", help="print the lines")

    add_job("seen-state", SeenStateJob, "keep the day sets and discard the records")
    add_job("batch-counts", BatchCountJob, "count openings and new devices per batch")
    add_job("offsets", OffsetCommitJob, "follow the log and save the group's offsets")
    add_job("landing", LandingJob, "land each valid message once in a typed table")
    add_job(
        "split", SplitJob, "land launches, views, errors, actions and shown items apart"
    )
    add_job("copy", CopyJob, "store each message once as it is")
    add_job(
        "dashboard", DashboardJob, "keep device counts by day, hour, area and channel"
    )
    add_job("online", OnlineDevicesJob, "count devices in sliding ten-minute windows")

    cutoff = add_job(
        "late-cutoff",
        LateCutoffJob,
        "list daily devices with bounded state, diverting late openings",
        lambda spark, args: {"wait_days": args.wait_days},
    )
    cutoff.add_argument(
        "--wait-days", type=int, default=1, help="how long a day stays open"
    )

    new_devices = add_job(
        "new-devices",
        NewDevicesJob,
        "announce devices that were never active before",
        lambda spark, args: {
            "known": spark.read.schema("mid string").parquet(args.known)
        },
    )
    new_devices.add_argument(
        "--known", required=True, metavar="TABLE", help="any table of known mids"
    )


def _add_source_options(parser: ArgumentParser) -> None:
    options = parser.add_argument_group("source")
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", metavar="SERVERS", help="read from Kafka")
    source.add_argument(
        "--log-folder", metavar="FOLDER", help="read Parquet files as they land"
    )
    source.add_argument(
        "--replay", metavar="TABLE", help="play a stored log back in arrival order"
    )
    options.add_argument(
        "--partitions",
        type=int,
        help="with --brokers: how many, if the topic has grown",
    )
    options.add_argument(
        "--slices", type=int, default=2, help="with --replay: how many batches"
    )
    add_key_value_option(
        options, "--source-option", "an option of Spark's Kafka or file source"
    )


def _add_job_options(parser: ArgumentParser, job: type[StreamJob]) -> None:
    add = parser.add_argument_group("job").add_argument
    add(
        "--folder",
        required=True,
        help="where the job keeps its checkpoint, state and tables",
    )
    add("--topic", default=defaults.TOPIC)
    add("--group", default=defaults.GROUP)
    add(
        "--zone",
        default=defaults.ZONE,
        help="time zone of days and hours (default: %(default)s)",
    )
    add(
        "--offset-store", metavar="TABLE", help="the offsets that consumer groups share"
    )
    add(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="ignore the stored offsets",
    )
    add(
        "--reset",
        choices=["earliest", "latest"],
        default="latest",
        help="where to start without a stored offset (default: %(default)s)",
    )
    add("--batch-seconds", type=int, default=defaults.BATCH_SECONDS)
    add("--drain", action="store_true", help="stop at the end of the log")
    add("--monitor", action="store_true", help="record the health of each batch")
    if issubclass(job, OffsetCommitJob):
        add(
            "--offset-journal",
            metavar="TABLE",
            help="keep every save, for the offset reports",
        )
    if issubclass(job, BoundedStateJob):
        add(
            "--partition-lag-hours",
            type=int,
            default=defaults.PARTITION_LAG_HOURS,
            help="how long state waits for a trailing partition (default: %(default)s)",
        )
    if issubclass(job, RecordJob):
        add("--strict", action="store_true", help="fail on an invalid record")
    if issubclass(job, SeenStateJob):
        add(
            "--seen-devices",
            metavar="TABLE",
            help="day sets for a new job to start with",
        )
        add("--set-ttl-seconds", type=int, default=defaults.SET_TTL_SECONDS)


def _index_arguments(spark: SparkSession, args: Namespace) -> dict:
    if not args.search_cluster:
        return {"index_day": args.index_day}
    cluster = ElasticsearchCluster(
        args.search_cluster, args.index_prefix, dict(args.cluster_option)
    )
    return {"index_day": args.index_day, "index": cluster}


def _source(job: StreamJob, args: Namespace) -> LogSource:
    spark = job.spark
    options = dict(args.source_option)
    if args.replay:
        return job.replay_of(
            spark.read.schema(schemas.APP_LOG_SCHEMA).parquet(args.replay), args.slices
        )
    if args.log_folder:
        return FileLogSource(spark, args.log_folder, options)
    return KafkaLogSource(spark, args.brokers, args.partitions, options)


def _run(spark: SparkSession, args: Namespace) -> None:
    setting_names = [
        field.name for field in fields(StreamSettings) if field.name in args
    ]
    settings = StreamSettings(**{name: getattr(args, name) for name in setting_names})
    job_kwargs = args.job_arguments(spark, args) if args.job_arguments else {}
    job = args.job(spark, settings, **job_kwargs)
    if getattr(args, "seen_devices", None):
        job.day_sets.seed(
            spark.read.schema(schemas.SEEN_DEVICES_SCHEMA).parquet(args.seen_devices)
        )
    if args.drain:
        job.drain(_source(job, args))
    else:
        job.serve(_source(job, args))
