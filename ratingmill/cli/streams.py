"""Commands that start a streaming query or resume it from its checkpoint.

Parquet files arrive under the inbox in one directory per feed, such as review_arrivals. Streams
that maintain a second table store it in a subdirectory of the destination.
"""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from ratingmill.cli.arguments import (
    ParserFactory,
    add_command,
    add_folder,
    add_run_time,
    add_source,
    read_source,
)
from ratingmill.operators.selection import filter_rated_before
from ratingmill.plans.arrivals import RunningSummary
from ratingmill.plans.enrichment import product_catalog
from ratingmill.sources.dataset import TABLE_SCHEMAS
from ratingmill.sources.tables import KeyedTable, Table
from ratingmill.streaming import edits, intake, ratings, sittings
from ratingmill.streaming.runner import StreamOptions, read_file_stream


def add_commands(add_parser: ParserFactory) -> None:
    """Register the `stream` command with one subcommand per streaming job."""
    help_text = "Take in the files that have arrived, or keep doing so with --interval."
    parser = add_parser("stream", help=help_text, description=help_text)
    add_stream_parser = parser.add_subparsers(required=True, metavar="NAME").add_parser
    common_groups = (_add_stream_args, add_folder)
    for handler in (product_summary, daily_ratings, stage_arrivals):
        add_command(add_stream_parser, handler, *common_groups, add_run_time)
    for handler in (top_products, enrich_arrivals):
        add_command(
            add_stream_parser, handler, *common_groups, add_run_time, add_source
        )
    for handler in (document_intake, latest_edits, quick_edits, reviewer_sittings):
        add_command(add_stream_parser, handler, *common_groups)


def product_summary(spark: SparkSession, args: Namespace) -> None:
    """Maintain each product's review count, mean rating and time span from game_reviews."""
    reviews = _read_input_stream(spark, args, "game_reviews")
    sink = KeyedTable(spark, args.destination, ratings.SUMMARY_KEYS)
    ratings.maintain_product_summary(
        reviews, sink, args.as_of, _build_stream_options(args)
    ).awaitTermination()


def daily_ratings(spark: SparkSession, args: Namespace) -> None:
    """Maintain each product's daily review count and mean rating from review_arrivals."""
    arrivals = _read_input_stream(spark, args, "review_arrivals")
    sink = KeyedTable(spark, args.destination, ratings.DAILY_KEYS)
    ratings.maintain_daily_ratings(
        arrivals, sink, args.as_of, _build_stream_options(args)
    ).awaitTermination()


def stage_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Stage review_arrivals as JSON Lines, partitioned by day."""
    arrivals = _read_input_stream(spark, args, "review_arrivals")
    intake.stage_arrivals(
        arrivals, args.destination, args.as_of, _build_stream_options(args)
    ).awaitTermination()


def top_products(spark: SparkSession, args: Namespace) -> None:
    """Maintain the top 15 products across the source collection and review_arrivals."""
    summary = RunningSummary(spark, f"{args.destination}/summary", args.as_of)
    summary.start(read_source(spark, args))
    arrivals = _read_input_stream(spark, args, "review_arrivals")
    sink = Table(spark, args.destination)
    ratings.maintain_best_products(
        arrivals, summary, sink, _build_stream_options(args)
    ).awaitTermination()


def enrich_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Enrich review_arrivals with the full load's product IDs and statistics as of the run time."""
    catalog = product_catalog(filter_rated_before(read_source(spark, args), args.as_of))
    arrivals = _read_input_stream(spark, args, "review_arrivals")
    sink = Table(spark, args.destination)
    ratings.enrich_arrivals(
        arrivals, catalog, sink, _build_stream_options(args)
    ).awaitTermination()


def document_intake(spark: SparkSession, args: Namespace) -> None:
    """Ingest review_documents into a typed table, quarantining invalid lines in a subdirectory."""
    lines = _read_input_stream(spark, args, "review_documents")
    sink = Table(spark, args.destination)
    quarantine = Table(spark, f"{args.destination}/quarantine")
    intake.route_documents(
        lines, sink, quarantine, _build_stream_options(args)
    ).awaitTermination()


def latest_edits(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest edit for each review from review_edits."""
    review_edits = _read_input_stream(spark, args, "review_edits")
    sink = KeyedTable(spark, args.destination, edits.LATEST_EDIT_KEYS)
    edits.maintain_latest_edits(
        review_edits, sink, _build_stream_options(args)
    ).awaitTermination()


def quick_edits(spark: SparkSession, args: Namespace) -> None:
    """Join review_arrivals to the review_edits that occur within a day of each review."""
    arrivals = _read_input_stream(spark, args, "review_arrivals")
    review_edits = _read_input_stream(spark, args, "review_edits")
    sink = Table(spark, args.destination)
    edits.join_arrivals_to_edits(
        arrivals, review_edits, sink, _build_stream_options(args)
    ).awaitTermination()


def reviewer_sittings(spark: SparkSession, args: Namespace) -> None:
    """Maintain each reviewer's sessions from review_arrivals."""
    arrivals = _read_input_stream(spark, args, "review_arrivals")
    sink = KeyedTable(spark, args.destination, sittings.SESSION_KEYS)
    sittings.maintain_sessions(
        arrivals, sink, _build_stream_options(args)
    ).awaitTermination()


def _add_stream_args(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg("--inbox", required=True, help="folder with one folder per feed")
    add_arg("--checkpoint", required=True, help="folder for the saved progress")
    add_arg(
        "--interval",
        help="keep running and look for files this often, like '5 minutes'",
    )
    add_arg(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    add_arg(
        "--state-partitions",
        type=int,
        help="tasks that share the state; fixed at the first start",
    )


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(args.checkpoint, args.interval, args.state_partitions)


def _read_input_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    read_options = (
        {"maxFilesPerTrigger": str(args.files_per_batch)}
        if args.files_per_batch
        else None
    )
    return read_file_stream(
        spark, f"{args.inbox}/{name}", TABLE_SCHEMAS[name], options=read_options
    )
