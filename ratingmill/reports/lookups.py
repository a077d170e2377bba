"""Single and batch product lookups, and review selection for previews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.ratings import is_rated
from ratingmill.functions.text import helpful_votes
from ratingmill.functions.times import epoch_seconds
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.ranking import top, top_per_group
from ratingmill.operators.selection import filter_by_product, filter_rated_before
from ratingmill.operators.sieves import split_by_bloom_filter
from ratingmill.operators.timeline import with_statistics_before
from ratingmill.schema import PREVIEW_LENGTH, RATING_FIELDS
from ratingmill.sources.scratch import store


def inspect(reviews: DataFrame, asin: str, limit: int = PREVIEW_LENGTH) -> DataFrame:
    """Return a product's latest reviews, each with the product's total review count.

    An unknown product returns a single row with a count of 0.
    """
    matches = filter_by_product(reviews, asin).select(
        "_id", *RATING_FIELDS, "summary", "reviewText"
    )
    sample_numbers = F.expr(
        f"explode(sequence(1, int(greatest(1, least(review_count, {limit:d})))))"
    )
    count_rows = matches.agg(F.expr("count(*) AS review_count")).select(
        sample_numbers.alias("sample_no"), "*"
    )
    samples = top(matches, _newest_first(), limit).withColumnRenamed(
        "place", "sample_no"
    )
    return count_rows.join(samples, "sample_no", "left")


def inspect_products(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each request with its product's review count and two latest review IDs.

    Results are computed once per product, regardless of how many requests refer to it.
    """
    candidate_reviews = store(
        _prefilter_requested_products(
            reviews.select("asin", "_id", "unixReviewTime"), requests
        )
    ).frame
    latest_ids = (
        top_per_group(candidate_reviews, ["asin"], _newest_first(), 2)
        .groupBy("asin")
        .agg(
            F.expr("max(if(place = 1, _id, NULL)) AS first_id"),
            F.expr("max(if(place = 2, _id, NULL)) AS second_id"),
        )
    )
    product_summaries = _review_counts(candidate_reviews).join(latest_ids, "asin")
    return join_lookup(
        requests, product_summaries, ["asin"], "left", spread_by="request_id"
    ).selectExpr(
        "request_id",
        "asin",
        "coalesce(review_count, 0) AS review_count",
        "first_id",
        "second_id",
    )


def statistics_as_of(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return point-in-time product statistics for each request.

    Joining requests to earlier reviews would cause a row explosion for popular products. Instead,
    requests are unioned into each product's timeline and resolved with running totals.
    """
    cutoff = epoch_seconds(F.col("as_of")).alias("unixReviewTime")
    request_times = requests.select("request_id", "asin", cutoff)
    has_key_and_time = F.expr("asin IS NOT NULL AND unixReviewTime IS NOT NULL")
    rated = _prefilter_requested_products(
        reviews.filter(is_rated()).select(*RATING_FIELDS), requests
    )
    timeline = rated.unionByName(request_times, allowMissingColumns=True).filter(
        has_key_and_time
    )
    request_stats = with_statistics_before(timeline).filter("request_id IS NOT NULL")
    return request_stats.unionByName(
        request_times.filter(~has_key_and_time), allowMissingColumns=True
    ).selectExpr(
        "request_id",
        "asin",
        "coalesce(prior_count, 0) AS review_count",
        "prior_avg AS avg_note",
        "prior_latest AS latest_note",
        "prior_oldest AS oldest_note",
    )


def most_helpful(
    reviews: DataFrame, as_of: int, limit: int = PREVIEW_LENGTH
) -> DataFrame:
    """Return each product's top reviews by helpful votes, breaking ties by newest first."""
    reviews_with_votes = filter_rated_before(reviews, as_of).withColumn(
        "votes", helpful_votes(F.col("vote"))
    )
    top_reviews = top_per_group(
        reviews_with_votes, ["asin"], [F.desc("votes"), *_newest_first()], limit
    )
    return top_reviews.select("asin", "place", "_id", "votes", "overall", "summary")


def sample_previews(
    reviews: DataFrame, limit: int = PREVIEW_LENGTH, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of reviews for each product.

    The sort key is a hash of the seed and the review ID, so the sample doesn't depend on row
    order, partitioning or task retries.
    """
    keyed_reviews = reviews.filter("asin IS NOT NULL").select("_id", *RATING_FIELDS)
    samples = top_per_group(
        keyed_reviews, ["asin"], [F.xxhash64(F.lit(seed), "_id"), "_id"], limit
    )
    return samples.join(_review_counts(keyed_reviews), "asin").selectExpr(
        "asin", "place AS sample_no", "review_count", "_id", "overall", "unixReviewTime"
    )


def _review_counts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("asin").agg(F.expr("count(*) AS review_count"))


def _prefilter_requested_products(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter reviews to the requested products with a Bloom filter. False positives may remain."""
    return split_by_bloom_filter(
        reviews, store(requests.select("asin").dropna().distinct())
    )[0]


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("unixReviewTime"), F.asc("_id")]
