"""Product recommendations based on collaborative filtering and global popularity.

Rare products are the most informative, so reviewers are grouped into cohorts (the `circle` column)
by their rarest shared product. Every review by a member, however old, contributes to the cohort's
product ranking. Cost is linear in the number of reviews: no step generates all pairs of a
reviewer's products, and each ranking is read only as deep as needed to determine their top k.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.times import SECONDS_PER_DAY
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.numbering import add_row_numbers
from ratingmill.operators.ranking import top_per_group
from ratingmill.operators.selection import (
    filter_before,
    filter_known_product_and_reviewer,
)
from ratingmill.operators.spreading import repeat_rows
from ratingmill.schema import LIST_LENGTH
from ratingmill.sources.scratch import Sized, store

# Half-lives of a review's weight, in days. Preferences decay more slowly than popularity.
PREFERENCE_HALF_LIFE = 365
POPULARITY_HALF_LIFE = 60

# Global popularity has the same weight as this many new reviews from within a cohort.
POPULARITY_WEIGHT = 50.0


def recommend(reviews: DataFrame, as_of: int, k: int = LIST_LENGTH) -> DataFrame:
    """For each reviewer active before `as_of`, rank the top k products they haven't reviewed."""
    age = (F.lit(float(as_of)) - F.max("unixReviewTime")) / SECONDS_PER_DAY
    reviewed = store(
        filter_known_product_and_reviewer(filter_before(reviews, as_of))
        .groupBy("reviewerID", "asin")
        .agg(age.alias("age")),
        {"demand": _decayed_count(POPULARITY_HALF_LIFE)},
    )
    popularity = (
        POPULARITY_WEIGHT
        * _decayed_count(POPULARITY_HALF_LIFE)
        / (reviewed.metrics["demand"] or 1.0)
    )
    products = store(
        reviewed.frame.groupBy("asin").agg(
            F.expr("count(*) AS reach"), popularity.alias("demand")
        )
    )
    interactions = join_lookup(
        reviewed.frame, products, ["asin"], spread_by="reviewerID"
    )
    reviewers = store(
        interactions.groupBy("reviewerID").agg(
            F.expr("min(if(reach > 1, struct(reach, asin), NULL)).asin AS circle"),
            # Fetch enough candidates to leave k after excluding already reviewed products.
            F.expr(f"count(*) + {k:d} AS depth"),
        )
    )
    candidates = _generate_candidates(
        reviewers.frame,
        _rank_products(interactions, reviewers, products),
        reviewed.rows * k,
    )
    excluded = reviewed.frame.select("reviewerID", "asin", F.lit(None).alias("score"))
    scores = (
        candidates.union(excluded)
        .groupBy("reviewerID", "asin")
        .agg(
            F.expr("max(score) AS score"),
            F.expr("bool_and(score IS NOT NULL) AS is_new"),
        )
        .filter("is_new")
    )
    top_k = top_per_group(scores, ["reviewerID"], [F.desc("score"), "asin"], k)
    return top_k.select("reviewerID", "place", "asin")


def _decayed_count(half_life: int) -> Column:
    return F.expr(f"sum(pow(0.5, age / {half_life}))")


def _rank_products(interactions: DataFrame, reviewers: Sized, products: Sized) -> Sized:
    """Rank products per cohort and by popularity (null cohort) in one row number sequence."""
    cohort_scores = (
        join_lookup(interactions, reviewers, ["reviewerID"], spread_by="asin")
        .filter("circle IS NOT NULL")
        .groupBy("circle", "asin")
        .agg((_decayed_count(PREFERENCE_HALF_LIFE) + F.max("demand")).alias("score"))
    )
    scores = cohort_scores.union(products.frame.selectExpr("NULL", "asin", "demand"))
    # Cast to single precision to drop low-order digits that depend on summation order.
    rounded = store(scores.withColumn("score", F.col("score").cast("float")))
    return add_row_numbers(rounded.frame, ["circle", F.desc("score"), "asin"], "rank")


def _generate_candidates(
    reviewers: DataFrame, rankings: Sized, estimated_rows: int
) -> DataFrame:
    """Return each reviewer's top cohort and popularity candidates, about `estimated_rows` total."""
    rank_ranges = rankings.frame.groupBy(F.expr("struct(circle) AS ranking")).agg(
        F.expr("min(rank) - 1 AS skipped"), F.expr("count(*) AS length")
    )
    ranking_keys = "array(struct(circle), struct(string(NULL) AS circle))"
    keyed = reviewers.selectExpr(
        "reviewerID", "depth", f"explode({ranking_keys}) AS ranking"
    )
    slices = join_lookup(
        keyed, rank_ranges, ["ranking"], spread_by="reviewerID"
    ).selectExpr("reviewerID", "skipped", "least(depth, length) AS place")
    ranks = repeat_rows(slices, "place", estimated_rows).selectExpr(
        "reviewerID", "skipped + place AS rank"
    )
    ranked = join_lookup(ranks, rankings, ["rank"], spread_by="reviewerID")
    return ranked.select("reviewerID", "asin", "score")
