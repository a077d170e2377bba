"""Commands for staging and publishing snapshots."""

from argparse import ArgumentParser, Namespace
from dataclasses import asdict, fields

from pyspark.sql import SparkSession

from ratingmill.cli.arguments import (
    KEY_VALUE_ARG_OPTIONS,
    ParserFactory,
    add_command,
    add_destination,
    add_run_time,
    add_source,
    get_destination,
    print_json,
    read_source,
)
from ratingmill.plans import jobs, loads, raw_loads
from ratingmill.schema import JOB_RUN_SCHEMA, LIST_LENGTH
from ratingmill.sources.dataset import read_collection
from ratingmill.sources.documents import read_json_lines
from ratingmill.sources.snapshots import StagingArea
from ratingmill.sources.tables import Table


def add_commands(add_parser: ParserFactory) -> None:
    """Register the batch load subcommands."""
    run_groups = (add_run_time, _add_staging)
    load_groups = (_add_extraction, _add_validation_args, _add_resume)
    add_command(add_parser, first_load, *run_groups, *load_groups, add_destination)
    daily_parser = add_command(
        add_parser,
        daily_refresh,
        *run_groups,
        *load_groups,
        add_destination,
        _add_limit,
    )
    daily_parser.set_defaults(limit=LIST_LENGTH)
    add_command(add_parser, stage, *run_groups, _add_extraction, _add_resume)
    publish_groups = (*run_groups, _add_validation_args, add_destination)
    add_command(
        add_parser, publish, *publish_groups, _add_min_age, _add_resume, _add_limit
    )

    add_arg = add_command(
        add_parser, run_latest, _add_staging, *load_groups
    ).add_argument
    add_arg("--job-runs", required=True, help="Parquet table of the requested runs")
    add_arg(
        "--job",
        required=True,
        help="a job's name and the folder of its table",
        **KEY_VALUE_ARG_OPTIONS,
    )

    add_arg = add_command(add_parser, stage_documents, *run_groups).add_argument
    add_arg("--export", required=True, help="path of the JSON Lines files")

    add_arg = add_command(
        add_parser, load_documents, *run_groups, add_destination
    ).add_argument
    add_arg("--export", required=True, help="path of the JSON Lines files")
    add_arg("--quarantine", required=True, help="folder of the table for refused lines")

    add_arg = add_command(add_parser, publish_arrays, *publish_groups).add_argument
    add_arg(
        "--quarantine", required=True, help="folder for the lists of what is left out"
    )


def first_load(spark: SparkSession, args: Namespace) -> None:
    """Publish all reviews before the cutoff with their product's ID, mean rating and time span."""
    _run_job("first_load", spark, args)


def daily_refresh(spark: SparkSession, args: Namespace) -> None:
    """Publish the first reviews of the top-rated products.

    Rereads the full history to pick up late-arriving reviews.
    """
    _run_job("daily_refresh", spark, args, limit=args.limit or None)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Stage a run's snapshot, for workflows that publish it in a separate task."""
    staging = _get_staging_area(spark, args)
    policy = _build_load_policy(args)
    print_json(
        {
            "snapshot": loads.stage(
                read_source(spark, args), staging, args.as_of, policy
            ).path
        }
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a run's completed snapshot without reading the source collection."""
    staging = _get_staging_area(spark, args)
    policy = _build_load_policy(args)
    cutoff = policy.cutoff(args.as_of)
    snapshot = staging.finished(args.as_of, cutoff)
    if snapshot is None:
        snapshot_dir = staging.folder(args.as_of)
        raise FileNotFoundError(
            f"{snapshot_dir} holds no finished snapshot with the cutoff {cutoff}"
        )
    destination = get_destination(spark, args)
    print_json(
        _summarize_result(
            loads.publish_snapshot(snapshot, destination, policy, args.limit or None)
        )
    )


def run_latest(spark: SparkSession, args: Namespace) -> None:
    """Run each specified load job for its latest requested run time."""
    results = jobs.run_latest(
        read_collection(spark, args.job_runs, declared=JOB_RUN_SCHEMA),
        read_source(spark, args),
        _get_staging_area(spark, args),
        {job_name: Table(spark, table_dir) for job_name, table_dir in args.job},
        _build_load_policy(args),
    )
    for job_name, result in results.items():
        print_json(
            {
                "job": job_name,
                "as_of": result.as_of,
                **_summarize_result(result.validation),
            }
        )
    for result in results.values():
        if result.refusal:
            raise result.refusal


def stage_documents(spark: SparkSession, args: Namespace) -> None:
    """Stage a run's snapshot from a raw JSON export, preserving all document fields."""
    lines = read_json_lines(spark, args.export)
    print_json(
        {
            "snapshot": _get_staging_area(spark, args)
            .stage_documents(lines, args.as_of)
            .path
        }
    )


def load_documents(spark: SparkSession, args: Namespace) -> None:
    """Run a full load from a raw JSON export, quarantining malformed lines and type mismatches."""
    validation = raw_loads.load_documents(
        read_json_lines(spark, args.export),
        _get_staging_area(spark, args),
        get_destination(spark, args),
        Table(spark, args.quarantine),
        args.as_of,
    )
    print_json(_summarize_result(validation))


def publish_arrays(spark: SparkSession, args: Namespace) -> None:
    """Publish an externally staged run whose files each contain one JSON array."""
    staging = _get_staging_area(spark, args)
    destination = get_destination(spark, args)
    policy = _build_load_policy(args)
    result = raw_loads.publish_arrays(
        staging, args.as_of, destination, args.quarantine, policy
    )
    print_json(
        {
            "unreadable_files": result.unreadable_files,
            **_summarize_result(result.validation),
        }
    )


def _run_job(
    job_name: str, spark: SparkSession, args: Namespace, **settings: int | None
) -> None:
    source = read_source(spark, args)
    destination = get_destination(spark, args)
    staging = _get_staging_area(spark, args)
    policy = _build_load_policy(args)
    validation = jobs.run_job(
        job_name, args.as_of, source, staging, destination, policy, **settings
    )
    print_json(_summarize_result(validation))


def _summarize_result(validation: loads.ValidationResult | None) -> dict[str, object]:
    return asdict(validation) if validation else {"already_published": True}


def _add_staging(parser: ArgumentParser) -> None:
    parser.add_argument("--staging", required=True, help="folder of the snapshots")
    parser.add_argument(
        "--compression", default="none", help="codec for snapshots, such as gzip"
    )


def _get_staging_area(spark: SparkSession, args: Namespace) -> StagingArea:
    return StagingArea(spark, args.staging, args.compression)


def _add_extraction(parser: ArgumentParser) -> None:
    add_source(parser)
    _add_min_age(parser)


def _add_min_age(parser: ArgumentParser) -> None:
    help_text = "load only reviews that are more than this many calendar months old"
    parser.add_argument("--min-age-months", type=int, help=help_text)


def _add_validation_args(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg(
        "--strict",
        action="store_true",
        help="refuse to publish if any record is invalid",
    )
    add_arg(
        "--allow-empty", action="store_true", help="publish even a table without rows"
    )


def _add_resume(parser: ArgumentParser) -> None:
    help_text = "reuse what an earlier start of this run finished"
    parser.add_argument("--resume", action="store_true", help=help_text)


def _build_load_policy(args: Namespace) -> loads.LoadPolicy:
    """Build a load policy from CLI arguments. Each command exposes only the relevant fields."""
    field_names = (
        field.name for field in fields(loads.LoadPolicy) if field.name in args
    )
    return loads.LoadPolicy(**{name: getattr(args, name) for name in field_names})


def _add_limit(parser: ArgumentParser) -> None:
    help_text = "rows to publish, best-rated products first, or 0 for all (default: %(default)s)"
    parser.add_argument("--limit", type=int, default=0, help=help_text)
