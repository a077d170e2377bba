"""Test reports on synthetic review datasets small enough to verify by hand."""

from datetime import UTC, date, datetime

from ratingmill.reports import audits, editions, guarded
from ratingmill.schema import ARRIVAL_SCHEMA
from tests.builders import frame, make_reviews
from tests.comparison import assert_rows

SECONDS_PER_DAY = 86_400


def test_rate_games_deduplicates_reviews_shared_across_editions(spark):
    first = {"reviewerID": "R1", "reviewText": "Fine", "overall": 5.0}
    second = {"reviewerID": "R2", "reviewText": "Fine", "overall": 2.0}
    at_cutoff = {"reviewerID": "R3", "reviewText": "Fine", "unixReviewTime": 9}
    empty_text = {"reviewerID": "R4", "reviewText": "", "overall": 2.0}
    review_asins = [
        (first, "AB"),
        (second, "BCC"),
        (at_cutoff, "CD"),
        (empty_text, "AD"),
    ]
    rows = [review | {"asin": asin} for review, asins in review_asins for asin in asins]
    games = editions.rate_games(make_reviews(spark, rows), as_of=9)
    assert_rows(games, [("A", 3, 3, 3.0), ("D", 1, 1, 2.0)])


def test_robust_ranking_ignores_invalid_ratings_duplicates_and_review_bombing(spark):
    def make_ratings(asin, overall, reviewers, day=0):
        review = {
            "asin": asin,
            "overall": overall,
            "unixReviewTime": day * SECONDS_PER_DAY,
        }
        return [review | {"reviewerID": reviewer} for reviewer in reviewers]

    rows = [
        *make_ratings("raided", 5.0, "ab"),
        *make_ratings("raided", 1.0, "avwxyz", day=50),
        *make_ratings("honest", 5.0, "ab"),
        *make_ratings("honest", 2.0, "b", day=50),
        *make_ratings("junk", 50.0, "abc"),
        *make_ratings("stuffed", 5.0, ["a", "a", None, None]),
    ]
    top_df = guarded.robust_best_products(
        make_reviews(spark, rows), 99 * SECONDS_PER_DAY, min_votes=2
    )
    assert_rows(top_df, [(1, "raided", 2, 5.0), (2, "honest", 2, 3.5)])


def test_feed_audit_deduplicates_reviews_and_groups_by_utc_date(spark):
    stored_at = datetime(1970, 1, 11, 0, 30, tzinfo=UTC)
    review_times = {
        "prompt": 10 * SECONDS_PER_DAY,
        "late": 10 * SECONDS_PER_DAY - 1,
        "old": SECONDS_PER_DAY,
        "early": 11 * SECONDS_PER_DAY,
        "odd": -1,
    }
    rows = [
        {"_id": review_id, "unixReviewTime": ts, "stored_at": stored_at}
        for review_id, ts in review_times.items()
    ]
    audit = audits.audit_feed(frame(spark, ARRIVAL_SCHEMA, rows + [rows[2]] * 3))
    assert_rows(audit, [(date(1970, 1, 11), 5, 3, 1, 1, 2, 5.0, 9)])
