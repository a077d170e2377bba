"""Reviewer profiles and reports on the reviewer-product graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.operators.graphs import k_core_edges
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.overlap import top_similar_items
from ratingmill.operators.selection import (
    filter_before,
    filter_rated_before,
    filter_known_product_and_reviewer,
)
from ratingmill.operators.statistics import (
    count_and_sum,
    mean_rating,
    merged_count_and_sum,
    merged_totals,
    totals,
)
from ratingmill.schema import LIST_LENGTH
from ratingmill.sources.scratch import store

# Rating sums beyond this are outliers, large enough to lose precision when added to normal sums.
_MAX_PLAUSIBLE_SUM = 1e12


def with_peer_statistics(reviewer_totals: DataFrame) -> DataFrame:
    """Add leave-one-out peer_count and peer_mean to totals per reviewer and product.

    Reviews with a null reviewerID count as peers but are excluded from the output. The peer sum is
    the product's sum minus the reviewer's. Outlier sums are accumulated separately to avoid
    catastrophic cancellation in that subtraction.
    """
    reviewer_totals = store(reviewer_totals).frame.selectExpr(
        "*",
        f"if(abs(rating_sum) < {_MAX_PLAUSIBLE_SUM}, rating_sum, 0) AS plain",
        f"if(abs(rating_sum) < {_MAX_PLAUSIBLE_SUM}, 0, rating_sum) AS absurd",
    )
    product_totals = reviewer_totals.groupBy("asin").agg(
        F.expr("sum(review_count) AS all_count"),
        F.expr("sum(plain) AS all_plain"),
        F.expr("sum(absurd) AS all_absurd"),
    )
    peer_sum = F.expr("(all_plain - plain) + (all_absurd - absurd)")
    return (
        join_lookup(
            filter_known_product_and_reviewer(reviewer_totals),
            product_totals,
            ["asin"],
            spread_by="reviewerID",
        )
        .withColumn("peer_count", F.expr("all_count - review_count"))
        .withColumn("peer_mean", F.try_divide(peer_sum, "peer_count"))
        .drop("plain", "absurd", "all_count", "all_plain", "all_absurd")
    )


def profile_reviewers(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return each reviewer's activity, mean and peer mean for the same products (peer_avg)."""
    reviewer_totals = (
        filter_rated_before(reviews, as_of).groupBy("reviewerID", "asin").agg(*totals())
    )
    count_with_peers = F.expr("sum(review_count) FILTER (WHERE peer_count > 0)")
    profiles = (
        with_peer_statistics(reviewer_totals)
        .groupBy("reviewerID")
        .agg(
            *merged_totals(),
            F.expr("count(*) AS product_count"),
            (F.expr("sum(peer_mean * review_count)") / count_with_peers).alias(
                "peer_avg"
            ),
        )
    )
    return profiles.select(
        "reviewerID",
        "review_count",
        "product_count",
        mean_rating().alias("avg_note"),
        "latest_note",
        "oldest_note",
        "peer_avg",
    )


def co_reviewed(
    reviews: DataFrame, as_of: int, k: int = LIST_LENGTH, min_shared: int = 2
) -> DataFrame:
    """Return each product's k most similar products by Jaccard similarity of their reviewers."""
    memberships = filter_known_product_and_reviewer(
        filter_before(reviews, as_of)
    ).selectExpr("asin AS item", "reviewerID AS member")
    similar_products = top_similar_items(memberships, k, min_shared)
    return similar_products.withColumnsRenamed({"item": "asin", "other": "other_asin"})


def k_core_ratings(reviews: DataFrame, as_of: int, min_degree: int = 5) -> DataFrame:
    """Return mean product ratings within the k-core of the reviewer-product graph."""
    edges = store(
        filter_known_product_and_reviewer(filter_rated_before(reviews, as_of))
        .groupBy("asin", "reviewerID")
        .agg(*count_and_sum())
    )
    return (
        k_core_edges(edges.frame, "asin", "reviewerID", min_degree)
        .groupBy("asin")
        .agg(F.expr("count(*) AS reviewer_count"), *merged_count_and_sum())
        .withColumn("avg_note", mean_rating())
        .drop("rating_sum")
    )
