from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.statistics import totals
from ratingmill.plans import enrichment, jobs
from ratingmill.plans.loads import (
    EmptySnapshotError,
    InvalidSnapshotError,
    LoadPolicy,
    ValidationResult,
    daily_load,
    full_load,
)
from ratingmill.schema import JOB_RUN_SCHEMA, PUBLISHED_COLUMNS, PUBLISHED_SCHEMA
from ratingmill.sources.snapshots import STAGED_MARKER, StagingArea
from ratingmill.sources.tables import Table
from tests.builders import NAN, RATINGS_SCHEMA, with_task_failure, frame
from tests.comparison import assert_rows

AS_OF = 1704067200

REVIEWS = [
    ("B000000002", 5.0, 1500000000),
    ("B000000002", 2.0, 1400000000),
    ("0000000010", 4.0, 1450000000),
    ("0000000010", 4.0, 1450000000),
    ("0000000010", 1.0, 1300000000),
    ("A000000007", 4.5, AS_OF - 1),
    ("A000000007", 1.0, AS_OF),
    ("0000000001", 5.0, 1710000000),
    ("B000000002", 1.0, None),
]
EXPECTED_PUBLISHED_ROWS = [
    (1, 3.0, 1, 1450000000, 1300000000),
    (1, 3.0, 4, 1450000000, 1300000000),
    (1, 3.0, 4, 1450000000, 1300000000),
    (2, 4.5, 4, AS_OF - 1, AS_OF - 1),
    (3, 3.5, 2, 1500000000, 1400000000),
    (3, 3.5, 5, 1500000000, 1400000000),
]
EXPECTED_TOP_TWO = [
    (1, 4.5, 4, AS_OF - 1, AS_OF - 1),
    (2, 3.5, 5, 1500000000, 1400000000),
]
INVALID_REVIEWS = [(None, NAN, 1), (None, NAN, 1), ("0000000000", None, 1)]


@pytest.fixture
def reviews(spark):
    return frame(spark, RATINGS_SCHEMA, REVIEWS)


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staging"))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "published"), PUBLISHED_SCHEMA)


def test_enrichment_strategies_match_without_broadcast(reviews, as_if_huge):
    rated_df = filter_rated_before(reviews, AS_OF)
    assert_rows(enrichment.enrich_ratings(rated_df), EXPECTED_PUBLISHED_ROWS)
    assert_rows(
        enrichment.with_product_statistics(rated_df).select(*PUBLISHED_COLUMNS),
        EXPECTED_PUBLISHED_ROWS,
    )


def test_best_ratings_can_all_come_from_one_product(spark):
    rows = [("best", 5.0, time) for time in range(20)] + [
        (f"p{n}", 4.0, 0) for n in range(19)
    ]
    assert_rows(
        enrichment.best_ratings(frame(spark, RATINGS_SCHEMA, rows)),
        [(1, 5.0, 5, 19, 0)] * 15,
    )


@pytest.mark.parametrize(
    ("limit", "user_notes"),
    [(2, [5, 3]), (3, [5, 3, 1]), (4, [5, 3, 1, 4]), (9, [5, 3, 1, 4])],
)
def test_best_ratings_breaks_ties_at_limit_by_recency_then_rating(
    spark, limit, user_notes
):
    reviews = frame(
        spark,
        RATINGS_SCHEMA,
        [("best", 5.0, 0), ("", 4.0, 1), ("", 1.0, 2), ("", 3.5, 2)],
    )
    assert_rows(
        enrichment.best_ratings(reviews, limit).select("user_note"), zip(user_notes)
    )


def test_top_rows_skip_second_scan_when_no_tie_break_is_needed(spark):
    reviews = frame(
        spark,
        RATINGS_SCHEMA,
        [("A", 5.0, 1), ("A", 4.0, 2), ("B", 4.0, 3), ("B", 4.5, 4)],
    )
    totals_df = reviews.groupBy("asin", enrichment.user_note()).agg(*totals())
    top_df = enrichment.build_top_published_rows(
        totals_df, with_task_failure(reviews), limit=3
    )
    assert_rows(top_df, [(1, 4.5, 5, 2, 1), (1, 4.5, 4, 2, 1), (2, 4.25, 4, 4, 3)])


def test_full_load_quarantines_invalid_rows(spark, staging, table):
    result = full_load(
        frame(spark, RATINGS_SCHEMA, REVIEWS + INVALID_REVIEWS), staging, table, AS_OF
    )
    assert result == ValidationResult(
        staged_rows=9, invalid_rows=3, missing_key=2, bad_rating=3
    )
    assert_rows(table.read(), EXPECTED_PUBLISHED_ROWS)
    combined_errors = "missing_key,non_finite_rating"
    assert_rows(
        staging.finished(AS_OF).quarantine().read(),
        [
            ('{"asin":null,"overall":"NaN","unixReviewTime":1}', combined_errors, 2),
            (
                '{"asin":"0000000000","overall":null,"unixReviewTime":1}',
                "missing_rating",
                1,
            ),
        ],
    )
    assert staging.finished(AS_OF).read().count() == 9


def test_daily_load_numbers_products_after_applying_limit(reviews, staging, table):
    daily_load(reviews, staging, table, AS_OF, limit=2)
    assert_rows(table.read(), EXPECTED_TOP_TWO)


def test_rejected_and_failed_loads_leave_table_unchanged(
    spark, reviews, staging, table
):
    full_load(reviews, staging, table, AS_OF, LoadPolicy(strict=True))
    invalid_df = frame(spark, RATINGS_SCHEMA, INVALID_REVIEWS)
    with pytest.raises(InvalidSnapshotError):
        daily_load(
            reviews.union(invalid_df), staging, table, AS_OF, LoadPolicy(strict=True)
        )
    with pytest.raises(EmptySnapshotError):
        full_load(invalid_df, staging, table, AS_OF)
    with pytest.raises(EmptySnapshotError):
        full_load(reviews, staging, table, 0)
    with pytest.raises(PySparkException):
        full_load(with_task_failure(reviews), staging, table, AS_OF)
    assert_rows(staging.finished(AS_OF).read(), INVALID_REVIEWS)
    assert_rows(table.read(), EXPECTED_PUBLISHED_ROWS)

    full_load(reviews, staging, table, 0, LoadPolicy(allow_empty=True))
    assert_rows(table.read(), [])


def test_resume_reuses_only_completed_steps(spark, reviews, staging, table):
    resume_policy = LoadPolicy(resume=True)
    staging.stage(reviews, AS_OF)
    assert (
        full_load(
            with_task_failure(reviews), staging, table, AS_OF, resume_policy
        ).staged_rows
        == 6
    )
    assert (
        full_load(with_task_failure(reviews), staging, table, AS_OF, resume_policy)
        is None
    )
    assert len(table.versions()) == 1

    Path(staging.folder(AS_OF), STAGED_MARKER).unlink()
    other_table = Table(spark, f"{table.path}-other")
    full_load(
        frame(spark, RATINGS_SCHEMA, [("A", 2.0, 7)]),
        staging,
        other_table,
        AS_OF,
        resume_policy,
    )
    assert_rows(other_table.read(), [(1, 2.0, 2, 7, 7)])


def test_jobs_with_same_run_time_are_isolated(spark, reviews, staging, table):
    resume_policy = LoadPolicy(resume=True)
    other_table = Table(spark, f"{table.path}-other")
    full_load(reviews, staging, other_table, AS_OF, LoadPolicy(min_age_months=6))
    assert other_table.read().count() == 5
    full_load(reviews, staging, table, AS_OF, resume_policy)
    assert_rows(table.read(), EXPECTED_PUBLISHED_ROWS)

    daily_load(reviews, staging, other_table, AS_OF)
    assert full_load(reviews, staging, table, AS_OF, resume_policy) is None
    assert len(table.versions()) == 1


def test_resume_completes_aborted_rerun(spark, reviews, staging, table):
    full_load(frame(spark, RATINGS_SCHEMA, [("A", 2.0, 7)]), staging, table, AS_OF)
    rerun_df = reviews.union(frame(spark, RATINGS_SCHEMA, INVALID_REVIEWS))
    with pytest.raises(InvalidSnapshotError):
        full_load(rerun_df, staging, table, AS_OF, LoadPolicy(strict=True))
    full_load(
        with_task_failure(reviews), staging, table, AS_OF, LoadPolicy(resume=True)
    )
    assert_rows(table.read(), EXPECTED_PUBLISHED_ROWS)


def test_job_requires_known_name_and_unique_destination(spark, reviews, staging, table):
    with pytest.raises(ValueError, match="Unknown job"):
        jobs.run_job("First_Load", AS_OF, reviews, staging, table)
    with pytest.raises(ValueError, match="needs a destination"):
        jobs.run_job("first_load", AS_OF, reviews, staging, None)
    requests = frame(spark, JOB_RUN_SCHEMA, [])
    with pytest.raises(ValueError, match="of its own"):
        jobs.run_latest(requests, reviews, staging, dict.fromkeys(jobs.JOBS, table))
    assert not Path(staging.root).exists()


def test_latest_request_per_job_runs_even_if_one_is_rejected(
    spark, reviews, staging, tmp_path
):
    run_times = [
        ("first_load", 1400000000),
        ("first_load", AS_OF + 0.5),
        ("daily_refresh", 5),
    ]
    requests = [
        (0, job, "manual", datetime.fromtimestamp(time, UTC)) for job, time in run_times
    ]
    tables = {job: Table(spark, str(tmp_path / job)) for job in jobs.JOBS}
    results = jobs.run_latest(
        frame(spark, JOB_RUN_SCHEMA, requests), reviews, staging, tables
    )
    assert isinstance(results["daily_refresh"].refusal, EmptySnapshotError)
    assert staging.finished(1400000000) is None
    assert_rows(tables["first_load"].read(), EXPECTED_PUBLISHED_ROWS)
