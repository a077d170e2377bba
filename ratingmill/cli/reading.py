"""Commands for querying data and exporting stored tables."""

import inspect
from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from ratingmill.cli.arguments import (
    ParserFactory,
    add_command,
    add_destination,
    add_source,
    get_destination,
    print_json,
    run_time,
    read_source,
)
from ratingmill.ready_made import QUERIES, Query
from ratingmill.reports import lookups
from ratingmill.schema import PREVIEW_LENGTH
from ratingmill.sources.tables import KeyedTable, Table

# Optional parameters that built-in queries may accept besides the session and data directory.
_QUERY_OPTIONS = {
    "as_of": {
        "type": run_time,
        "help": "run time: ISO 8601 or seconds (default: %(default)s)",
    },
    "asin": {"help": "the product key (default: %(default)s)"},
}


def add_commands(add_parser: ParserFactory) -> None:
    """Register this module's subcommands, with the built-in queries nested under `query`."""
    add_arg = add_command(add_parser, inspect_product, add_source).add_argument
    add_arg("asin", help="the product key")
    add_arg(
        "--show",
        type=int,
        default=PREVIEW_LENGTH,
        help="reviews to show (default: %(default)s)",
    )

    add_arg = add_command(add_parser, export, add_destination).add_argument
    add_arg("table", help="folder of the stored table")
    add_arg("--key", nargs="+", help="its key columns, if it is updated by key")

    add_command(add_parser, superseded).add_argument(
        "table", help="folder of the stored table"
    )

    help_text = "Write the result of a ready-made query."
    parser = add_parser("query", help=help_text, description=help_text)
    add_query_parser = parser.add_subparsers(required=True, metavar="NAME").add_parser
    for query in QUERIES.values():
        _add_query_command(add_query_parser, query)


def inspect_product(spark: SparkSession, args: Namespace) -> None:
    """Show a product's review count and latest reviews."""
    preview = lookups.inspect(read_source(spark, args), args.asin, args.show)
    for row in preview.orderBy("sample_no").collect():
        print_json(row.asDict(recursive=True))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a stored table's current rows for consumers that don't use this library."""
    table = (
        KeyedTable(spark, args.table, args.key)
        if args.key
        else Table(spark, args.table)
    )
    get_destination(spark, args).replace(table.read())


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List a stored table's superseded directories without deleting them."""
    print_json({"superseded": Table(spark, args.table).superseded()})


def _add_query_command(add_parser: ParserFactory, query: Query) -> None:
    parser = add_command(add_parser, query, add_destination)
    parser.add_argument(
        "--data", required=True, help="folder with the input tables as Parquet"
    )
    for name, default in _get_query_defaults(query).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=default, **_QUERY_OPTIONS[name]
        )
    parser.set_defaults(run=partial(_write_result, query))


def _write_result(query: Query, spark: SparkSession, args: Namespace) -> None:
    options = {name: getattr(args, name) for name in _get_query_defaults(query)}
    get_destination(spark, args).replace(query(spark, args.data, **options))


def _get_query_defaults(query: Query) -> dict[str, object]:
    parameters = inspect.signature(query).parameters
    return {
        name: parameters[name].default for name in _QUERY_OPTIONS if name in parameters
    }
