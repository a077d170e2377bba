"""Streaming sessionization: group each reviewer's reviews into sessions split by an inactivity gap.

Spark's session windows either need a watermark, which drops late reviews, or rewrite all sessions in
every batch. Instead, each micro-batch is merged into the stored sessions for the reviewers and days
it covers, and only the changed sessions are written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingmill.functions.ratings import is_finite
from ratingmill.sources.scratch import Stored, store
from ratingmill.sources.tables import KeyedTable
from ratingmill.streaming.periods import overlaps_batch_times
from ratingmill.streaming.runner import (
    StreamOptions,
    deduplicate_arrivals,
    process_batches,
)

SESSION_KEYS = ("reviewerID", "first_at")
SESSION_GAP = timedelta(minutes=30)


def maintain_sessions(
    arrivals: DataFrame,
    sessions: KeyedTable,
    options: StreamOptions,
    session_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Continuously upsert sessions into a table keyed by SESSION_KEYS. Read it with `read_sessions`.

    A late review can extend a session backward or merge two sessions; their old rows are then deleted.
    """
    gap_micros = session_gap // timedelta(microseconds=1)

    def upsert_batch(batch: Stored, batch_id: str) -> None:
        partial_sessions = _pieces(batch.frame, gap_micros).withColumn(
            "is_new", F.lit(True)
        )
        if not sessions.exists():
            sessions.upsert(
                _merge_sessions(_assign_sessions(partial_sessions, gap_micros)),
                batch_id,
            )
            return
        reviewers = batch.bounding(batch.frame.select("reviewerID").distinct())
        event_time, start, end = map(
            F.unix_micros, ("stored_at", "first_at", "last_at")
        )
        existing = sessions.read(reviewers).filter(
            overlaps_batch_times(batch.frame, event_time, gap_micros, start, end)
        )
        changed = store(
            _assign_sessions(
                partial_sessions.unionByName(
                    existing.withColumn("is_new", F.lit(False))
                ),
                gap_micros,
            )
            .selectExpr(
                "*",
                "bool_or(is_new) OVER (PARTITION BY reviewerID, sitting) AS changes",
            )
            .filter("changes")
        ).frame
        sessions.upsert(
            _merge_sessions(changed), batch_id, removed=changed.filter("NOT is_new")
        )

    arrivals_with_reviewer = arrivals.filter("reviewerID IS NOT NULL")
    new_reviews = deduplicate_arrivals(
        arrivals_with_reviewer, "reviewerID", "stored_at", "overall"
    )
    return process_batches(new_reviews, upsert_batch, sessions, options)


def read_sessions(sessions: KeyedTable) -> DataFrame:
    """Return each session's start and end time, review count and mean of its finite ratings."""
    avg_rating = F.try_divide("rating_sum", "rating_count").alias("avg_note")
    return sessions.read().select(
        "reviewerID", "first_at", "last_at", "review_count", avg_rating
    )


def _pieces(reviews: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate reviews into partial sessions by reviewer and gap-sized time bucket.

    A reviewer's reviews in one bucket always belong to the same session. This limits skew: even a
    very active reviewer contributes only one row per bucket to the window that detects gaps.
    """
    finite_rating = F.when(is_finite(F.col("overall")), F.col("overall"))
    return (
        reviews.groupBy(
            "reviewerID",
            F.floor(F.unix_micros("stored_at") / gap_micros).alias("stretch"),
        )
        .agg(
            F.min("stored_at").alias("first_at"),
            F.max("stored_at").alias("last_at"),
            F.count("*").alias("review_count"),
            F.count(finite_rating).alias("rating_count"),
            F.sum(finite_rating).alias("rating_sum"),
        )
        .drop("stretch")
    )


def _assign_sessions(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Assign one session ID (`sitting`) to a reviewer's rows that overlap or are at most the gap apart."""
    reviewer_window = Window.partitionBy("reviewerID").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        reviewer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        F.unix_micros("first_at") - F.unix_micros(max_previous_end) > gap_micros
    )
    flagged = partial_sessions.withColumn("after_pause", exceeds_gap)
    return flagged.withColumn(
        "sitting", F.count_if("after_pause").over(reviewer_window)
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("review_count", "rating_count", "rating_sum")
    )
    bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    return (
        partial_sessions.groupBy("reviewerID", "sitting")
        .agg(*bounds, *sums)
        .drop("sitting")
    )
