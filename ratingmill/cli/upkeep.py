"""Table maintenance commands. Each is safe to rerun after an interruption."""

from argparse import Namespace

from pyspark.sql import SparkSession

from ratingmill.cli.arguments import (
    ParserFactory,
    add_command,
    add_destination,
    add_folder,
    add_run_time,
    add_source,
    get_destination,
    print_json,
    run_time,
    read_source,
)
from ratingmill.plans import cleaning
from ratingmill.plans.arrivals import MonthlyArchive, RunningSummary
from ratingmill.plans.backfill import backfill_summaries
from ratingmill.plans.edits import ReviewReplica
from ratingmill.plans.game_ids import GameIdRegistry
from ratingmill.plans.snapshot_history import SnapshotHistory
from ratingmill.schema import ARRIVAL_SCHEMA, EDIT_SCHEMA, SNAPSHOT_FILE_SCHEMA
from ratingmill.sources.dataset import read_collection
from ratingmill.sources.tables import Table


def add_commands(add_parser: ParserFactory) -> None:
    """Register the table maintenance subcommands."""
    common_groups = (add_source, add_folder)
    add_arg = add_command(
        add_parser, merge_arrivals, add_run_time, *common_groups
    ).add_argument
    add_arg("--arrivals", required=True, help="Parquet files of the arrived reviews")
    add_arg(
        "--delivery",
        required=True,
        help="a name for these files; each name is merged once",
    )

    add_arg = add_command(add_parser, merge_edits, *common_groups).add_argument
    add_arg("--edits", required=True, help="Parquet files of the edits")

    add_arg = add_command(
        add_parser, archive, add_run_time, *common_groups
    ).add_argument
    add_arg(
        "--origin", required=True, help="a label that is stored with the added reviews"
    )

    add_command(add_parser, register_games, add_run_time, *common_groups)

    add_arg = add_command(add_parser, backfill, *common_groups).add_argument
    add_arg(
        "--runs", type=run_time, nargs="+", required=True, help="the past run times"
    )

    add_arg = add_command(add_parser, compact_snapshots, add_folder).add_argument
    add_arg("--snapshot-files", required=True, help="Parquet table of the staged files")

    add_arg = add_command(add_parser, clean, add_source, add_destination).add_argument
    add_arg(
        "--quarantine",
        required=True,
        help="folder of the table for reviews beyond repair",
    )


def merge_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Merge new reviews into a product summary. Only the first run scans the source collection."""
    summary = RunningSummary(spark, args.destination, args.as_of)
    summary.start(read_source(spark, args))
    summary.merge(
        read_collection(spark, args.arrivals, declared=ARRIVAL_SCHEMA), args.delivery
    )


def merge_edits(spark: SparkSession, args: Namespace) -> None:
    """Apply updates and deletes to a replica of the collection, created on the first run."""
    replica = ReviewReplica(spark, args.destination)
    replica.start(read_source(spark, args))
    replica.merge(read_collection(spark, args.edits, declared=EDIT_SCHEMA))


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add unarchived reviews to the archive, partitioned by review month."""
    MonthlyArchive(spark, args.destination, args.as_of).add(
        read_source(spark, args), args.origin
    )


def register_games(spark: SparkSession, args: Namespace) -> None:
    """Register a run's new products with sequential IDs. Existing IDs never change."""
    registry = GameIdRegistry(spark, args.destination)
    print_json(
        {"new_products": registry.register(read_source(spark, args), [args.as_of])}
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill product summaries for the given run times in a single pass over the reviews."""
    backfill_summaries(
        read_source(spark, args), sorted(set(args.runs)), args.destination
    )


def compact_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Compact newly staged snapshots into a history table that stores unchanged ratings once."""
    snapshot_files = read_collection(
        spark, args.snapshot_files, declared=SNAPSHOT_FILE_SCHEMA
    )
    print_json(
        SnapshotHistory(spark, args.destination).extend(snapshot_files)._asdict()
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Write deduplicated reviews with repaired keys and timestamps, quarantining invalid rows."""
    quarantine = Table(spark, args.quarantine)
    cleaning.clean_reviews(
        read_source(spark, args), get_destination(spark, args), quarantine
    )
