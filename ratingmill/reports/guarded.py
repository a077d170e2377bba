"""A product ranking that is robust to invalid ratings, duplicate reviews and review bombing.

The basic ranking counts every rating unfiltered, so a single rating of 50 puts a product first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.ratings import is_on_scale
from ratingmill.functions.times import review_day
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.ranking import top
from ratingmill.operators.selection import (
    filter_rated_before,
    filter_known_product_and_reviewer,
)
from ratingmill.reports.trends import POOR_RATING, review_bombing_dates
from ratingmill.schema import LIST_LENGTH


def robust_best_products(
    reviews: DataFrame, as_of: int, k: int = LIST_LENGTH, min_votes: int = 5
) -> DataFrame:
    """Return the top k products with at least `min_votes` votes (place, asin, vote_count, vote_avg).

    Only in-range ratings with a reviewer id count, excluding low ratings from dates when the
    product was review-bombed. A reviewer's latest remaining rating of a product is their vote.
    Ties go to the product with more votes.
    """
    ratings = filter_known_product_and_reviewer(
        filter_rated_before(reviews, as_of, since=0)
    ).filter(is_on_scale(F.col("overall")))
    dated_ratings = ratings.withColumn("review_day", review_day())
    is_low = F.col("overall") <= POOR_RATING
    bombing_dates = review_bombing_dates(reviews, as_of)
    valid_low_ratings = join_lookup(
        dated_ratings.filter(is_low),
        bombing_dates,
        bombing_dates.columns,
        "left_anti",
        spread_by="_id",
    )
    product_votes = (
        dated_ratings.filter(~is_low)
        .unionByName(valid_low_ratings)
        .groupBy("asin", "reviewerID")
        .agg(F.expr("max_by(overall, struct(unixReviewTime, _id)) AS vote"))
        .groupBy("asin")
        .agg(F.expr("count(*) AS vote_count"), F.expr("avg(vote) AS vote_avg"))
        .filter(F.col("vote_count") >= min_votes)
    )
    return top(product_votes, [F.desc("vote_avg"), F.desc("vote_count"), "asin"], k)
