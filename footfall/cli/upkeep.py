"""Maintenance subcommands for a streaming job's tables and offsets."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from footfall import defaults, schemas
from footfall.cli.options import add_command, add_log_options, read_messages
from footfall.operators.offsets import get_first_offsets_since
from footfall.sinks import daily_index
from footfall.sinks.offset_store import OffsetStore
from footfall.storage.snapshots import SnapshotStore
from footfall.streaming.day_sets import DailySeenSets


def add_commands(subparsers) -> None:
    compact = add_command(subparsers, "compact", _compact)
    compact.add_argument("--journal", required=True, metavar="TABLE")
    compact.add_argument("--output", required=True, metavar="TABLE")
    compact.add_argument("--days", nargs="+", metavar="YYYYMMDD", help="default: all")

    offsets = add_command(subparsers, "import-offsets", _import_offsets)
    offsets.add_argument("--offset-journal", required=True, metavar="TABLE")
    offsets.add_argument("--offset-store", required=True, metavar="TABLE")

    superseded = add_command(subparsers, "list-superseded", _list_superseded)
    superseded.add_argument("--folder", help="a streaming job's")
    superseded.add_argument("--registry", metavar="FOLDER")

    dump = add_command(subparsers, "dump-day-sets", _dump_day_sets)
    dump.add_argument("--day-sets", required=True, metavar="FOLDER")
    dump.add_argument("--output", required=True, metavar="TABLE")

    rewind = add_command(subparsers, "rewind", _rewind)
    add_log_options(rewind)
    rewind.add_argument("--group", default=defaults.GROUP)
    rewind.add_argument("--offset-store", required=True, metavar="TABLE")
    rewind.add_argument("--to", required=True, type=date.fromisoformat, metavar="DATE")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the index job's journal into a plain table of current documents."""
    journal = daily_index.IndexJournal(spark, args.journal)
    daily_index.compact(journal.writes(args.days), args.output)


def _import_offsets(spark: SparkSession, args: Namespace) -> None:
    """Import the latest journal commits for consumer groups missing from an offset store."""
    commits = spark.read.schema(schemas.OFFSET_COMMITS_SCHEMA).parquet(
        args.offset_journal
    )
    OffsetStore(spark, args.offset_store).seed(commits)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List obsolete state directories from earlier runs that will not be read again."""
    stale_paths = []
    snapshot_roots = [args.registry] if args.registry else []
    if args.folder:
        stale_paths += DailySeenSets(spark, f"{args.folder}/day_sets").superseded()
        stale_paths += daily_index.IndexJournal(
            spark, f"{args.folder}/index"
        ).superseded()
        snapshot_roots.append(f"{args.folder}/counts_pending")
    for store in (SnapshotStore(spark, root, schema="") for root in snapshot_roots):
        stale_paths += map(store.folder, sorted(store.versions())[:-2])
    for path in stale_paths:
        print(path)


def _dump_day_sets(spark: SparkSession, args: Namespace) -> None:
    """Export a drained job's daily seen-device sets to a table that can seed a new job."""
    DailySeenSets(spark, args.day_sets).dump().write.parquet(args.output)


def _rewind(spark: SparkSession, args: Namespace) -> None:
    """Reset a consumer group's offsets so that a new job replays the log from an arrival date."""
    first_offsets_df = get_first_offsets_since(read_messages(spark, args), args.to)
    start_offsets = dict(
        first_offsets_df.select("partition_id", "from_offset").collect()
    )
    OffsetStore(spark, args.offset_store).save(args.topic, args.group, start_offsets)
