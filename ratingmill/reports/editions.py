"""Group product keys that are editions of the same game, based on the reviews they share.

Reviews are matched on a SHA-256 digest of reviewer, timestamp and full text to avoid shuffling text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.operators.graphs import connected_components
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.selection import filter_before, filter_rated_before
from ratingmill.operators.statistics import (
    count_and_sum,
    mean_rating,
    merged_count_and_sum,
)
from ratingmill.schema import RATING_FIELDS
from ratingmill.sources.scratch import store


def group_editions(reviews: DataFrame) -> DataFrame:
    """Return each product key with its edition group's minimum key (group_asin) and group_size."""
    return _build_edition_groups(
        store(reviews.filter("asin IS NOT NULL").select("asin", _review_digest())).frame
    )


def rate_games(reviews: DataFrame, as_of: int) -> DataFrame:
    """Compute each game's mean rating across its editions, deduplicating shared reviews.

    Returns group_asin, group_size, review_count and avg_note. If duplicates of a review have
    different ratings, their mean is used.
    """
    before_cutoff = filter_before(reviews.filter("asin IS NOT NULL"), as_of)
    hashed_reviews = store(before_cutoff.select(*RATING_FIELDS, _review_digest())).frame
    ratings = filter_rated_before(hashed_reviews, as_of)
    # All duplicates of a review belong to the same game, so any of their keys works as the join key.
    deduplicated = (
        ratings.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.expr("min(asin) AS asin"), F.expr("avg(overall) AS overall"))
    )
    return (
        deduplicated.unionByName(
            ratings.filter("digest IS NULL").select(deduplicated.columns)
        )
        .groupBy("asin")
        .agg(*count_and_sum())
        .join(_build_edition_groups(hashed_reviews), "asin")
        .groupBy("group_asin", "group_size")
        .agg(*merged_count_and_sum())
        .withColumn("avg_note", mean_rating())
        .drop("rating_sum")
    )


def _review_digest() -> Column:
    """Return a review's digest, or null if it lacks the reviewer, timestamp or text to match on."""
    is_complete = F.expr(
        "isnotnull(reviewerID) AND isnotnull(unixReviewTime) AND reviewText != ''"
    )
    content = F.concat_ws(
        " ", F.length("reviewerID"), "reviewerID", "unixReviewTime", "reviewText"
    )
    return F.when(is_complete, F.unhex(F.sha2(content, 256))).alias("digest")


def _build_edition_groups(hashed_reviews: DataFrame) -> DataFrame:
    """Link each shared review's product keys to their minimum, then find connected components."""
    product_digests = hashed_reviews.filter("digest IS NOT NULL").select(
        "asin", "digest"
    )
    shared_digests = (
        product_digests.groupBy("digest")
        .agg(F.expr("min(asin) AS least_key"), F.expr("max(asin) AS greatest_key"))
        .filter("least_key < greatest_key")
        .drop("greatest_key")
    )
    edges = join_lookup(product_digests, shared_digests, ["digest"]).selectExpr(
        "asin AS a", "least_key AS b"
    )
    labels = connected_components(edges)
    group_sizes = labels.frame.groupBy(F.col("label").alias("group_asin")).count()
    product_groups = (
        hashed_reviews.select("asin")
        .distinct()
        .join(labels.joinable, F.col("asin") == F.col("node"), "left")
        .selectExpr("asin", "coalesce(label, asin) AS group_asin")
    )
    joined = join_lookup(
        product_groups,
        labels.bounding(group_sizes),
        ["group_asin"],
        "left",
        spread_by="asin",
    )
    return joined.selectExpr(
        "asin", "group_asin", "coalesce(count, 0) + 1 AS group_size"
    )
