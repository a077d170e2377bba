"""Stage, publish, maintain and analyse a collection of video-game reviews."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ratingmill.cli import loads, reading, streams, upkeep
from ratingmill.cli.arguments import KEY_VALUE_ARG_OPTIONS
from ratingmill.plans.loads import LoadRejectedError
from ratingmill.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command.

    The exit code is 1 for a rejected load or missing stored input, and 2 for invalid arguments.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratingmill").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(settings=dict(args.conf)), args)
    except (LoadRejectedError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratingmill", description=__doc__)
    parser.add_argument("--conf", help="a Spark setting", **KEY_VALUE_ARG_OPTIONS)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (loads, upkeep, streams, reading):
        module.add_commands(subparsers.add_parser)
    return parser
