"""Approximate aggregates. Sketches are fixed-size and mergeable, so skew cannot overload a task."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.times import review_day
from ratingmill.operators.selection import filter_before, filter_rated_before

# HyperLogLog precision (log2 of the bucket count). The standard errors are about 1.1% and 0.4%.
_PRODUCT_SKETCH_BITS = 13
_MONTH_SKETCH_BITS = 16

# The error of a frequent-items sketch is bounded by this factor times rows / tracked items.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-task frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_reviewers(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return each product's exact review count and approximate distinct reviewer count."""
    reviewer_count = F.hll_sketch_estimate(
        _distinct_sketch("reviewerID", _PRODUCT_SKETCH_BITS)
    )
    return (
        filter_before(reviews.filter("asin IS NOT NULL"), as_of)
        .groupBy("asin")
        .agg(F.expr("count(*) AS review_count"), reviewer_count.alias("reviewers"))
    )


def estimate_reach(reviews: DataFrame, as_of: int, months: int = 6) -> DataFrame:
    """Estimate distinct reviewers and products over a trailing window of `months` months.

    Returns one row per month with reviews. Sketches are built once per month and merged per window.
    """
    monthly_sketches = (
        filter_before(reviews, as_of, since=0)
        .groupBy(F.trunc(review_day(), "month").alias("month"))
        .agg(
            F.expr("count(*) AS review_count"),
            _distinct_sketch("reviewerID", _MONTH_SKETCH_BITS).alias("reviewers"),
            _distinct_sketch("asin", _MONTH_SKETCH_BITS).alias("products"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "ahead", F.expr(f"explode(sequence(0, {months - 1}))")
        )
        .groupBy(F.expr("add_months(month, ahead) AS month_start"))
        .agg(
            F.expr("sum(review_count) AS review_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(reviewers)) AS reviewers"),
            F.expr("hll_sketch_estimate(hll_union_agg(products)) AS products"),
            F.expr("bool_or(ahead = 0) AS has_reviews"),
        )
        .filter("has_reviews")
        .drop("has_reviews")
    )


def estimate_review_time_quantiles(
    reviews: DataFrame, as_of: int, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each product's review timestamps."""
    quantiles = F.percentile_approx(
        "unixReviewTime", [0.1, 0.5, 0.9], math.ceil(1 / rank_error)
    )
    return (
        filter_rated_before(reviews, as_of)
        .groupBy("asin")
        .agg(F.expr("count(*) AS review_count"), quantiles.alias("times"))
        .selectExpr(
            "*", "times[0] AS time_p10", "times[1] AS time_p50", "times[2] AS time_p90"
        )
        .drop("times")
    )


def estimate_most_reviewed(
    reviews: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return approximate review counts for all products with at least `min_share` of the reviews.

    Counts are off by at most `error` times the total review count, so products within 2 * `error`
    of `min_share` may be false positives. Only sketches are shuffled, not per-product counts.
    """
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    max_results = math.ceil(1 / (min_share - 2 * error))
    partial_sketches = (
        reviews.filter("asin IS NOT NULL")
        .select("asin", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(asin, {max_tracked}) AS sketch"),
        )
    )
    # Combining zero sketches raises an error. Group by a constant so empty input yields no group.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(total) AS total"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {max_results}))"
        )
        .filter(F.col("count") >= F.col("total") * (min_share - error))
        .selectExpr("item AS asin", "count AS reviews")
    )


def _distinct_sketch(column: str, bits: int) -> Column:
    # Hash values first because the sketch ignores empty strings, which are valid keys.
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), bits)
