"""Rating trends over time.

Calendar reports pre-aggregate reviews to one row per product and day or month since 1970, so even
the most reviewed product has only thousands of rows in its window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingmill.functions.times import review_day
from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.statistics import count_and_sum, mean_rating
from ratingmill.operators.timeline import with_statistics_before
from ratingmill.schema import RATING_FIELDS

# Minimum and maximum number of days in six calendar months.
_SHORTEST_HALF_YEAR, _LONGEST_HALF_YEAR = 181, 184

# A day is flagged as review bombing if it has at least BOMBING_MINIMUM ratings of POOR_RATING or
# less, and over BOMBING_FACTOR times their daily rate in the previous BOMBING_LOOKBACK days.
POOR_RATING = 2
BOMBING_MINIMUM = 5
BOMBING_FACTOR = 5
BOMBING_LOOKBACK = 30


def with_prior_statistics(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return each review with its product's statistics before the review time and final mean."""
    rated = filter_rated_before(reviews, as_of).select("_id", *RATING_FIELDS)
    enriched = with_statistics_before(rated)
    return enriched.select(
        "_id", "asin", "prior_count", "prior_avg", "prior_latest", "avg_note"
    )


def trailing_ratings(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return count and mean over the trailing six calendar months, per product and review date."""
    daily_totals = (
        filter_rated_before(reviews, as_of, since=0)
        .groupBy("asin", review_day().alias("review_day"))
        .agg(*count_and_sum())
        .withColumns(
            {
                "from_day": F.add_months("review_day", -6),
                "day": F.unix_date("review_day"),
            }
        )
    )
    product_window = Window.partitionBy("asin").orderBy("day")
    period_days = F.datediff("review_day", "from_day")

    def trailing_sum(column: str) -> Column:
        # Window frames have a fixed length, so add the extra days of longer periods individually.
        total = F.sum(column).over(product_window.rangeBetween(-_SHORTEST_HALF_YEAR, 0))
        for offset in range(_SHORTEST_HALF_YEAR + 1, _LONGEST_HALF_YEAR + 1):
            day_total = F.sum(column).over(
                product_window.rangeBetween(-offset, -offset)
            )
            total += F.coalesce(F.when(period_days >= offset, day_total), F.lit(0))
        return total

    trailing_totals = daily_totals.withColumns(
        {
            "trailing_count": trailing_sum("review_count"),
            "trailing_sum": trailing_sum("rating_sum"),
        }
    )
    return trailing_totals.selectExpr(
        "asin",
        "review_day",
        "review_count AS day_count",
        "from_day",
        "trailing_count",
        "trailing_sum / trailing_count AS trailing_avg",
    )


def monthly_ratings(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return each product's monthly count and mean, with previous-month and running means."""
    monthly_totals = (
        filter_rated_before(reviews, as_of, since=0)
        .groupBy("asin", F.trunc(review_day(), "month").alias("month_start"))
        .agg(*count_and_sum())
        .withColumn("month_avg", mean_rating())
    )
    product_window = Window.partitionBy("asin").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    running_avg = F.sum("rating_sum").over(product_window) / F.sum("review_count").over(
        product_window
    )
    return monthly_totals.select(
        "asin",
        "month_start",
        "review_count",
        "month_avg",
        F.when(is_consecutive_month, F.lag("month_avg").over(product_window)).alias(
            "previous_avg"
        ),
        running_avg.alias("running_avg"),
    )


def detect_review_bombing(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return the dates on which a product had a spike in poor ratings, with its prior mean."""
    daily_totals = (
        filter_rated_before(reviews, as_of, since=0)
        .groupBy("asin", review_day().alias("review_day"))
        .agg(
            *count_and_sum(),
            F.expr(f"count_if(overall <= {POOR_RATING}) AS poor_count"),
        )
        .withColumn("day", F.unix_date("review_day"))
    )
    product_window = Window.partitionBy("asin").orderBy("day")
    lookback_window = product_window.rangeBetween(-BOMBING_LOOKBACK, -1)
    history_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    avg_before = F.sum("rating_sum").over(history_window) / F.sum("review_count").over(
        history_window
    )
    return daily_totals.select(
        "asin",
        "review_day",
        F.col("review_count").alias("day_count"),
        "poor_count",
        F.coalesce(F.sum("poor_count").over(lookback_window), F.lit(0)).alias(
            "prior_poor"
        ),
        avg_before.alias("avg_before"),
    ).filter(
        f"poor_count >= {BOMBING_MINIMUM} "
        f"AND poor_count * {BOMBING_LOOKBACK} > prior_poor * {BOMBING_FACTOR}"
    )


def review_bombing_dates(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return asin and review_day from `detect_review_bombing`. Only poor ratings affect these."""
    poor_reviews = reviews.filter(F.col("overall") <= POOR_RATING)
    return detect_review_bombing(poor_reviews, as_of).select("asin", "review_day")
