"""Tests that incremental table updates match a full recomputation and are idempotent."""

import shutil
from datetime import UTC, datetime
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.statistics import summarise_products
from ratingmill.plans import backfill
from ratingmill.plans.arrivals import MonthlyArchive, RunningSummary
from ratingmill.plans.edits import ReviewReplica, correct_summary
from ratingmill.plans.game_ids import GameIdRegistry
from ratingmill.run_time import to_epoch
from ratingmill.schema import EDIT_SCHEMA, REVIEW_SCHEMA
from ratingmill.sources.tables import KeyedTable
from tests.builders import (
    NAN,
    RATINGS_SCHEMA,
    REVIEWS_SCHEMA,
    with_task_failure,
    frame,
    get_physical_plan,
)
from tests.comparison import assert_rows


def edits(spark, *rows):
    timestamped_rows = [
        (edit_id, datetime.fromtimestamp(epoch_seconds, UTC), *rest)
        for edit_id, epoch_seconds, *rest in rows
    ]
    return frame(spark, EDIT_SCHEMA, timestamped_rows)


def test_running_summary_counts_each_review_once_after_failed_merge(
    spark, tmp_path, monkeypatch
):
    summary = RunningSummary(spark, str(tmp_path), as_of=100)
    history = [("a", "P", 4.0, 50), ("b", "Q", 1.0, 5), ("c", "P", NAN, 1)]
    summary.start(frame(spark, REVIEWS_SCHEMA, history))
    first_batch = frame(
        spark,
        REVIEWS_SCHEMA,
        [("d", "P", 2.0, 9), ("d", "P", 2.0, 9), ("c", "P", 5.0, 1)],
    )
    second_batch = frame(
        spark,
        REVIEWS_SCHEMA,
        [("d", "P", 2.0, 9), ("e", "R", 3.0, 7), ("f", "Q", 3.0, 100)],
    )

    with monkeypatch.context() as patch:
        patch.setattr(
            summary.totals,
            "upsert",
            lambda rows, delivery: with_task_failure(rows).count(),
        )
        with pytest.raises(PySparkException):
            summary.merge(first_batch, "first")
    assert_rows(summary.read().select("asin", "review_count"), [("P", 1), ("Q", 1)])

    restarted_summary = RunningSummary(spark, str(tmp_path), as_of=100)
    restarted_summary.merge(second_batch, "second")
    restarted_summary.merge(first_batch, "first")
    assert_rows(
        restarted_summary.read(),
        [
            ("P", 2, 3.0, 50, 9, "updated"),
            ("Q", 1, 1.0, 5, 5, "unchanged"),
            ("R", 1, 3.0, 7, 7, "inserted"),
        ],
    )


def test_replayed_batches_are_not_double_counted_after_expiring_old_versions(
    spark, tmp_path
):
    summary = RunningSummary(spark, str(tmp_path), as_of=100)
    summary.totals.max_changes = 1
    history_df, first_batch, second_batch = (
        frame(spark, REVIEWS_SCHEMA, [(review_id, "P", 4.0, 1)]) for review_id in "abc"
    )
    summary.start(history_df)
    summary.merge(first_batch, "first")
    for version_dir in summary.totals.superseded():
        shutil.rmtree(urlparse(version_dir).path)

    summary.start(history_df)
    summary.merge(second_batch, "second")
    assert_rows(summary.read().select("asin", "review_count"), [("P", 3)])
    for version_dir in summary.totals.superseded():
        shutil.rmtree(urlparse(version_dir).path)
    summary.merge(first_batch, "first")
    assert_rows(summary.read().select("asin", "review_count"), [("P", 3)])


def test_out_of_order_edit_does_not_overwrite_newer_edit(spark, tmp_path):
    replica = ReviewReplica(spark, str(tmp_path))
    initial_rows = [(review_id, "P", 1.0, 1, "R") for review_id in "abcd"]
    replica.start(frame(spark, f"{REVIEWS_SCHEMA}, reviewerID string", initial_rows))
    first_batch = edits(
        spark,
        (1, 20, "delete", "a"),
        (2, 20, "replace", "b", "Q", 2.0, 2),
        (3, 10, "delete", "c"),
        (4, 20, "delete", "x"),
    )
    second_batch = edits(
        spark,
        (5, 10, "replace", "a", "Q", 3.0, 3),
        (0, 20, "delete", "b"),
        (6, 10, "replace", "c", None, 4.0, None),
        (7, 30, "flag", "d"),
        (8, 10, "replace", "x", "Q", 5.0, 5),
        (9, 10, "replace", "y", "Q", 5.0, 5),
    )
    replica.merge(first_batch)
    with pytest.raises(PySparkException):
        replica.merge(with_task_failure(second_batch))
    replica.merge(second_batch)
    replica.merge(first_batch)
    assert replica.table.scan(replica.table.versions()[-1:]).isEmpty()
    assert_rows(
        replica.read(),
        [
            ("b", "Q", 2.0, 2, "R", "replaced"),
            ("c", None, 4.0, None, "R", "replaced"),
            ("d", "P", 1.0, 1, "R", "kept"),
            ("y", "Q", 5.0, 5, None, "inserted"),
        ],
    )


def test_correct_summary_writes_only_affected_products(spark, tmp_path):
    rows = [
        ("a", "P", 1.0, 1),
        ("b", "P", 5.0, 9),
        ("c", "gone", 2.0, 2),
        ("d", "calm", 3.0, 3),
    ]
    reviews_df = frame(spark, REVIEWS_SCHEMA, rows)
    summary = KeyedTable(spark, str(tmp_path), ["asin"])
    summary.replace(summarise_products(filter_rated_before(reviews_df, 100)))
    edits_df = edits(
        spark, (1, 1, "delete", "b"), (2, 1, "replace", "c", "new", 4.0, 4)
    )
    correct_summary(summary, reviews_df, edits_df, 100)
    expected = [("P", 1, 1.0, 1, 1), ("new", 1, 4.0, 4, 4), ("calm", 1, 3.0, 3, 3)]
    assert_rows(summary.read(), expected)
    assert summary.scan(summary.versions()[-1:]).filter("asin = 'calm'").isEmpty()


def test_archive_writes_only_month_partitions_with_new_reviews(spark, tmp_path):
    def make_reviews_df(**times_by_id):
        rows = [
            {"_id": review_id, "unixReviewTime": iso_time and to_epoch(iso_time)}
            for review_id, iso_time in times_by_id.items()
        ]
        return frame(spark, REVIEW_SCHEMA, rows * 2)

    def list_data_files():
        return set(tmp_path.rglob("*.parquet"))

    archive = MonthlyArchive(
        spark, str(tmp_path / "archive"), horizon=to_epoch("2024-01-01")
    )
    archive.add(
        make_reviews_df(
            a="2023-07-01", b="2023-06-30T23:59:59", c=None, d="1969-01-01"
        ),
        "first",
    )
    initial_files = list_data_files()
    for _ in range(2):
        archive.add(make_reviews_df(a="2023-01-01", e="2023-06-01"), "late")
    assert [path.parent.name for path in list_data_files() ^ initial_files] == [
        "review_month=2023-06"
    ]
    assert archive.read().count() == 5

    before_cutoff_df = archive.read_before(to_epoch("2023-06-15"))
    assert_rows(
        before_cutoff_df.select("_id", "review_month"),
        [("d", "undated"), ("e", "2023-06")],
    )
    assert (
        "<= 2023-06"
        in get_physical_plan(before_cutoff_df)
        .partition("PartitionFilters")[2]
        .splitlines()[0]
    )


def test_registered_ids_never_change(spark, tmp_path):
    reviews_df = frame(
        spark,
        RATINGS_SCHEMA,
        [("M", 1.0, 0), ("Z", 1.0, 10), ("B", 1.0, 19), ("A", 1.0, 25)],
    )
    assert GameIdRegistry(spark, str(tmp_path)).register(reviews_df, [20, 10]) == 3
    registry = GameIdRegistry(spark, str(tmp_path))
    assert [
        registry.register(reviews_df, run_times) for run_times in ([30], [30], [])
    ] == [1, 0, 0]
    assert_rows(
        registry.read(), [("M", 1, 10), ("B", 2, 20), ("Z", 3, 20), ("A", 4, 30)]
    )


def test_backfill_rerun_overwrites_only_requested_partitions(spark, tmp_path):
    path = str(tmp_path / "runs")
    reviews_df = frame(spark, RATINGS_SCHEMA, [("B", 2.0, 5), ("A", 4.0, 15)])
    backfill.backfill_summaries(reviews_df, [10, 20, 30], path)
    rerun_df = backfill.backfill_summaries(
        reviews_df.filter("asin = 'A'"), [10, 20], path
    )
    assert_rows(rerun_df, [(20, "A", 1, 1, 4.0, 15, 15)])
    all_runs_df = spark.read.parquet(path).select("as_of", "asin", "game_id")
    assert_rows(all_runs_df, [(20, "A", 1), (30, "A", 1), (30, "B", 2)])


def test_expired_rating_does_not_affect_rolling_mean(spark):
    ratings_by_date = {
        "2023-01-10": 1e18,
        "2023-02-10": 0.1,
        "2023-06-10": 5.0,
        "2023-07-20": 5.0,
    }
    reviews_df = frame(
        spark,
        RATINGS_SCHEMA,
        [("P", rating, to_epoch(day)) for day, rating in ratings_by_date.items()],
    )
    run_times = [
        to_epoch(day)
        for day in ("2023-07-01", "2023-08-01", "2023-09-01", "2025-01-01")
    ]
    stats_df = backfill.six_month_statistics(reviews_df, run_times)
    assert_rows(stats_df.filter("last_run >= 2"), [("P", 2, 2, 2, 5.0)])
