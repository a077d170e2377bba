"""Filters and projections for reviews. Bounds are literals to allow predicate pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.ratings import is_rated
from ratingmill.run_time import months_before
from ratingmill.schema import EXCLUDED_FIELDS, RECENT_MONTHS


def filter_before(
    reviews: DataFrame, as_of: int, since: int | None = None
) -> DataFrame:
    """Keep reviews strictly before `as_of` and, if given, at or after `since`. Drop null times."""
    time = F.col("unixReviewTime")
    return reviews.filter(
        time < as_of if since is None else (time >= since) & (time < as_of)
    )


def filter_rated_before(
    reviews: DataFrame, as_of: int, since: int | None = None
) -> DataFrame:
    """Keep reviews before `as_of` that have a product key and a finite rating."""
    return filter_before(reviews, as_of, since).filter(is_rated())


def split_by_age(
    reviews: DataFrame, as_of: int, months: int = RECENT_MONTHS
) -> DataFrame:
    """Label reviews before `as_of` as older or recent in `side`. The cutoff counts as recent."""
    is_older = F.col("unixReviewTime") < months_before(as_of, months)
    return filter_before(reviews, as_of).withColumn(
        "side", F.when(is_older, "older").otherwise("recent")
    )


def filter_by_product(reviews: DataFrame, asin: str) -> DataFrame:
    """Return a product's reviews with all columns, using an exact string match on `asin`."""
    return reviews.filter(F.col("asin") == asin)


def filter_known_product_and_reviewer(reviews: DataFrame) -> DataFrame:
    """Keep reviews where both asin and reviewerID are non-null."""
    return reviews.filter("asin IS NOT NULL AND reviewerID IS NOT NULL")


def without_excluded_fields(reviews: DataFrame) -> DataFrame:
    """Drop the columns that a snapshot doesn't need. Missing columns are ignored."""
    return reviews.drop(*EXCLUDED_FIELDS)
