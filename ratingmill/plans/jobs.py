"""Run load jobs by name and derive run times from a table of requested runs."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.times import epoch_seconds, subtract_months, run_label
from ratingmill.plans.loads import (
    DEFAULT_POLICY,
    LoadPolicy,
    LoadRejectedError,
    ValidationResult,
    daily_load,
    full_load,
)
from ratingmill.sources.snapshots import StagingArea
from ratingmill.sources.tables import Destination

JOBS = {"first_load": full_load, "daily_refresh": daily_load}


class JobResult(NamedTuple):
    """The outcome of a job run. `refusal` is None unless the load was rejected."""

    as_of: int
    validation: ValidationResult | None
    refusal: LoadRejectedError | None = None


def run_job(
    job_name: str,
    as_of: int,
    source: DataFrame,
    staging: StagingArea,
    destination: Destination | None,
    policy: LoadPolicy = DEFAULT_POLICY,
    **settings: int | None,
) -> ValidationResult | None:
    """Run a job from JOBS for a run time, forwarding job-specific `settings` such as a limit.

    There is no default destination, to prevent accidental overwrites.
    """
    _check_job(job_name, destination)
    return JOBS[job_name](source, staging, destination, as_of, policy, **settings)


def run_latest(
    job_runs: DataFrame,
    source: DataFrame,
    staging: StagingArea,
    destinations: Mapping[str, Destination],
    policy: LoadPolicy = DEFAULT_POLICY,
) -> dict[str, JobResult]:
    """Run each job in `destinations` once, for its latest requested run time.

    Earlier requests aren't backfilled, as each run would overwrite the previous run's output.
    A rejected load doesn't prevent the other jobs from running.
    """
    for job_name, destination in destinations.items():
        _check_job(job_name, destination)
    if len({destination.name for destination in destinations.values()}) < len(
        destinations
    ):
        raise ValueError("Each job needs a destination of its own")
    latest_runs = (
        job_runs.filter(F.col("job_name").isin(*destinations))
        .groupBy("job_name")
        .agg(epoch_seconds(F.max("logical_date")))
    )
    results = {}
    for job_name, as_of in sorted(latest_runs.collect()):
        try:
            validation = run_job(
                job_name, as_of, source, staging, destinations[job_name], policy
            )
            results[job_name] = JobResult(as_of, validation)
        except LoadRejectedError as error:
            results[job_name] = JobResult(as_of, error.validation, error)
    return results


def run_times(job_runs: DataFrame, job_name: str) -> list[int]:
    """Collect a job's sorted, distinct run times. The result doesn't grow with review volume."""
    requested = job_runs.filter(F.col("job_name") == job_name)
    times = requested.select(epoch_seconds(F.col("logical_date"))).distinct()
    return sorted(as_of for (as_of,) in times.collect())


def with_run_parameters(job_runs: DataFrame) -> DataFrame:
    """Add each requested run's cutoff (as_of), six_months_back boundary and snapshot run_label."""
    as_of = epoch_seconds(F.col("logical_date"))
    return job_runs.withColumns(
        {
            "as_of": as_of,
            "six_months_back": subtract_months(as_of),
            "run_label": run_label(as_of),
        }
    )


def _check_job(job_name: str, destination: Destination | None) -> None:
    if job_name not in JOBS:
        raise ValueError(f"Unknown job {job_name!r}; choose from {', '.join(JOBS)}")
    if destination is None or not destination.name:
        raise ValueError(f"The job {job_name} needs a destination")
