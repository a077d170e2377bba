"""Load jobs that stage a snapshot, validate it, and overwrite a published table from it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.ratings import validation_errors
from ratingmill.operators.statistics import totals
from ratingmill.plans.enrichment import (
    build_published_rows,
    build_top_published_rows,
    user_note,
)
from ratingmill.run_time import months_before
from ratingmill.schema import LIST_LENGTH
from ratingmill.sources.scratch import Stored, scratch_scope, store
from ratingmill.sources.snapshots import (
    JSON_WRITE_OPTIONS,
    Journal,
    Snapshot,
    StagingArea,
)
from ratingmill.sources.tables import Destination, Table

log = logging.getLogger(__name__)

# States recorded in a load's journal.
_STARTED, _PUBLISHED = "started", "published"


@dataclass(frozen=True)
class LoadPolicy:
    """Options that control how a load handles its input.

    strict: reject the whole load if any record is invalid, instead of only quarantining it.
    allow_empty: publish an empty table instead of rejecting the load.
    resume: reuse the steps completed by a previous attempt of this run instead of restaging.
    min_age_months: load only reviews that are at least this many calendar months old.
    """

    strict: bool = False
    allow_empty: bool = False
    resume: bool = False
    min_age_months: int | None = None

    def cutoff(self, as_of: int) -> int:
        """Return the exclusive upper bound on the timestamps of reviews to load."""
        return (
            as_of
            if self.min_age_months is None
            else months_before(as_of, self.min_age_months)
        )


DEFAULT_POLICY = LoadPolicy()


@dataclass(frozen=True)
class ValidationResult:
    """Row counts from validating a snapshot. An invalid row can fail several checks."""

    staged_rows: int
    invalid_rows: int
    missing_key: int
    bad_rating: int

    @property
    def valid_rows(self) -> int:
        return self.staged_rows - self.invalid_rows


class LoadRejectedError(Exception):
    """A load stopped before it touched its destination."""

    def __init__(self, validation: ValidationResult):
        super().__init__(f"{self.__doc__} {validation}")
        self.validation = validation


class EmptySnapshotError(LoadRejectedError):
    """The snapshot holds nothing to publish."""


class InvalidSnapshotError(LoadRejectedError):
    """The snapshot of a strict load holds invalid records."""


def full_load(
    reviews: DataFrame,
    staging: StagingArea,
    destination: Destination,
    as_of: int,
    policy: LoadPolicy = DEFAULT_POLICY,
) -> ValidationResult | None:
    """Overwrite `destination` with one enriched row for every review before `as_of`.

    Returns the validation result, or None if a resumed run had already completed. Raises
    LoadRejectedError, leaving the destination unchanged, if the policy rejects the snapshot.
    """
    return _stage_and_publish(reviews, staging, destination, as_of, policy, None)


def daily_load(
    reviews: DataFrame,
    staging: StagingArea,
    destination: Destination,
    as_of: int,
    policy: LoadPolicy = DEFAULT_POLICY,
    limit: int | None = LIST_LENGTH,
) -> ValidationResult | None:
    """Overwrite `destination` with the first `limit` reviews of the top-rated products.

    The full history is rescanned, so late-arriving reviews are included. Use a dedicated table
    unless `limit` is None, which publishes every review. Otherwise behaves like `full_load`.
    """
    return _stage_and_publish(reviews, staging, destination, as_of, policy, limit)


def stage(
    reviews: DataFrame,
    staging: StagingArea,
    as_of: int,
    policy: LoadPolicy = DEFAULT_POLICY,
) -> Snapshot:
    """Run a load's first step: write the run's snapshot, or reuse a completed one when resuming."""
    cutoff = policy.cutoff(as_of)
    if policy.resume and (completed_snapshot := staging.finished(as_of, cutoff)):
        return completed_snapshot
    return staging.stage(reviews, as_of, cutoff)


def publish_snapshot(
    snapshot: Snapshot,
    destination: Destination,
    policy: LoadPolicy = DEFAULT_POLICY,
    limit: int | None = None,
) -> ValidationResult | None:
    """Run a load's second step: `publish` the snapshot, unless a resumed run already did so."""
    journal = _get_load_journal(
        snapshot.staging, snapshot.as_of, snapshot.cutoff, destination, limit
    )
    published_state = f"{_PUBLISHED} {snapshot.attempt}"
    if policy.resume and journal.state() == published_state:
        log.info("%s is already published to %s", snapshot.path, destination.name)
        return None
    validation = publish(
        snapshot.read(), destination, snapshot.quarantine(), policy, limit
    )
    journal.note(published_state)
    return validation


def publish(
    records: DataFrame,
    destination: Destination,
    quarantine: Table,
    policy: LoadPolicy = DEFAULT_POLICY,
    limit: int | None = None,
) -> ValidationResult:
    """Validate all staged records, then overwrite `destination` from the valid ones.

    Invalid records are written to `quarantine` as JSON with their failure reasons and number of
    copies, even if the load is then rejected, so that the source data can be fixed.
    """
    with scratch_scope(records.sparkSession):
        aggregated = _aggregate_records(records)
        validation = ValidationResult(
            **{name: count or 0 for name, count in aggregated.metrics.items()}
        )
        log.info("Validated the snapshot for %s: %s", destination.name, validation)
        if validation.invalid_rows or quarantine.exists():
            invalid = aggregated.frame.filter("reasons != ''")
            quarantine.replace(
                invalid.selectExpr("record", "reasons", "review_count AS copies")
            )
        if policy.strict and validation.invalid_rows:
            raise InvalidSnapshotError(validation)
        if not validation.valid_rows and not policy.allow_empty:
            raise EmptySnapshotError(validation)

        valid = aggregated.frame.filter("reasons = ''")
        if limit is None:
            destination.replace(build_published_rows(valid, validation.valid_rows))
        else:
            destination.replace(
                build_top_published_rows(
                    valid, records.filter(validation_errors() == ""), limit
                )
            )
    return validation


def _stage_and_publish(
    reviews: DataFrame,
    staging: StagingArea,
    destination: Destination,
    as_of: int,
    policy: LoadPolicy,
    limit: int | None,
) -> ValidationResult | None:
    """Stage and publish a snapshot. A load stays complete even if other jobs restage its run time."""
    journal = _get_load_journal(
        staging, as_of, policy.cutoff(as_of), destination, limit
    )
    if (journal.state() or "").startswith(_PUBLISHED):
        if policy.resume:
            log.info("The run is already published to %s", destination.name)
            return None
        journal.note(_STARTED)
    return publish_snapshot(
        stage(reviews, staging, as_of, policy), destination, policy, limit
    )


def _get_load_journal(
    staging: StagingArea,
    as_of: int,
    cutoff: int,
    destination: Destination,
    limit: int | None,
) -> Journal:
    return staging.journal(
        as_of, f"load {limit} rows before {cutoff} into {destination.name}"
    )


def _aggregate_records(records: DataFrame) -> Stored:
    """Aggregate by product and integer rating, grouping invalid records separately by their JSON.

    Parsing the snapshot is the expensive part of a load, so this single pass feeds validation, the
    quarantine and the full published table.
    """
    reasons = validation_errors()
    record_json = F.to_json(F.struct("*"), JSON_WRITE_OPTIONS)
    validated = records.select(
        "asin",
        "overall",
        "unixReviewTime",
        user_note(),
        reasons.alias("reasons"),
        F.when(reasons != "", record_json).alias("record"),
    )
    return store(
        validated.groupBy("asin", "user_note", "reasons", "record").agg(*totals()),
        {
            "staged_rows": F.expr("sum(review_count)"),
            "invalid_rows": F.expr("sum(if(reasons != '', review_count, 0))"),
            "missing_key": F.expr(
                "sum(if(contains(reasons, '_key'), review_count, 0))"
            ),
            "bad_rating": F.expr(
                "sum(if(contains(reasons, '_rating'), review_count, 0))"
            ),
        },
    )
