"""Rating statistics, kept as partial aggregates that can be merged without rereading reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ("asin", "review_count", "avg_note", "latest_note", "oldest_note")


def count_and_sum() -> list[Column]:
    """Return aggregate expressions for review_count and rating_sum."""
    return [F.expr("count(*) AS review_count"), F.expr("sum(overall) AS rating_sum")]


def totals() -> list[Column]:
    """Return aggregate expressions for review_count, rating_sum, latest_note and oldest_note."""
    return [
        *count_and_sum(),
        F.expr("max(unixReviewTime) AS latest_note"),
        F.expr("min(unixReviewTime) AS oldest_note"),
    ]


def merged_count_and_sum() -> list[Column]:
    """Return aggregate expressions that merge partial results from `count_and_sum`."""
    return [
        F.expr("sum(review_count) AS review_count"),
        F.expr("sum(rating_sum) AS rating_sum"),
    ]


def merged_totals() -> list[Column]:
    """Return aggregate expressions that merge partial results from `totals`."""
    return [
        *merged_count_and_sum(),
        F.expr("max(latest_note) AS latest_note"),
        F.expr("min(oldest_note) AS oldest_note"),
    ]


def mean_rating() -> Column:
    """Return the mean rating for a row of totals, or null if review_count is zero."""
    return F.try_divide("rating_sum", "review_count")


def as_summary(product_totals: DataFrame) -> DataFrame:
    """Convert per-product totals to a summary, replacing the rating sum with the mean."""
    return product_totals.withColumn("avg_note", mean_rating()).select(*SUMMARY_COLUMNS)


def summarise_products(reviews: DataFrame) -> DataFrame:
    """Return each product's review count, mean rating, and latest and oldest review times."""
    return as_summary(reviews.groupBy("asin").agg(*totals()))
