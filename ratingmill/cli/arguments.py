"""Shared CLI argument groups and helpers that build sources and destinations from them."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ratingmill.run_time import to_epoch
from ratingmill.sources.dataset import read_collection, read_collection_with_all_fields
from ratingmill.sources.named_tables import CatalogTable, ConnectorTable
from ratingmill.sources.tables import Destination, Table

Command = Callable[[SparkSession, Namespace], object]
ArgumentGroup = Callable[[ArgumentParser], None]
ParserFactory = Callable[..., ArgumentParser]


def key_and_value(text: str) -> tuple[str, str]:
    """Parse KEY=VALUE into a (key, value) tuple."""
    key, value = text.split("=", 1)
    return key, value


KEY_VALUE_ARG_OPTIONS = {
    "type": key_and_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}


def run_time(text: str) -> int:
    """Parse an ISO 8601 or numeric string into epoch seconds."""
    # Treat eight digits as a YYYYMMDD date rather than an epoch timestamp in the early 1970s.
    return int(text) if text.isdigit() and len(text) != 8 else to_epoch(text)


def add_command(
    add_parser: ParserFactory, handler: Command, *groups: ArgumentGroup
) -> ArgumentParser:
    """Register a subcommand using its handler's name and docstring."""
    description = inspect.getdoc(handler)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = add_parser(handler.__name__, help=summary, description=description)
    parser.set_defaults(run=handler)
    for add_group in groups:
        add_group(parser)
    return parser


def add_run_time(parser: ArgumentParser) -> None:
    """Add the required --as-of argument. Commands never read the system clock."""
    help_text = (
        "run time, from which on reviews don't count: ISO 8601 (UTC) or epoch seconds"
    )
    parser.add_argument("--as-of", type=run_time, required=True, help=help_text)


def add_source(parser: ArgumentParser) -> None:
    """Add the arguments that configure the review source."""
    add_arg = parser.add_argument_group("source").add_argument
    add_arg(
        "--source",
        help="path of the collection; a database connector takes options instead",
    )
    add_arg(
        "--source-format",
        default="parquet",
        help="any Spark data source (default: parquet)",
    )
    add_arg(
        "--source-option", help="an option of that data source", **KEY_VALUE_ARG_OPTIONS
    )
    add_arg(
        "--infer-schema",
        action="store_true",
        help="let the source say the types of all fields",
    )


def read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read all fields of the collection specified by the `add_source` arguments."""
    source_args = (args.source, args.source_format, dict(args.source_option))
    if args.infer_schema:
        return read_collection(spark, *source_args, declared=None)
    return read_collection_with_all_fields(spark, *source_args)


def add_destination(parser: ArgumentParser) -> None:
    """Add the arguments that specify the destination table to overwrite."""
    group = parser.add_argument_group("destination")
    add_arg = group.add_argument
    add_exclusive_arg = group.add_mutually_exclusive_group().add_argument
    add_arg("--destination", required=True, help="table folder, or a connector's table")
    add_exclusive_arg(
        "--table-name", "--view", help="also publish it under this name in the catalog"
    )
    add_exclusive_arg(
        "--sink-format", help="write through this Spark data source instead"
    )
    add_arg(
        "--sink-option", help="an option of that data source", **KEY_VALUE_ARG_OPTIONS
    )


def get_destination(spark: SparkSession, args: Namespace) -> Destination:
    """Return the table specified by the `add_destination` arguments."""
    if args.sink_format:
        return ConnectorTable(
            spark, args.destination, args.sink_format, dict(args.sink_option)
        )
    if args.table_name:
        return CatalogTable(spark, args.table_name, args.destination)
    return Table(spark, args.destination)


def add_folder(parser: ArgumentParser) -> None:
    """Add the --destination directory argument for a table that persists across runs."""
    parser.add_argument(
        "--destination", required=True, help="folder of the table to keep"
    )


def print_json(result: Mapping[str, object]) -> None:
    """Print a result as a single JSON line for schedulers and scripts to parse."""
    print(json.dumps(result, default=str))
