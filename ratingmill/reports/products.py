"""Product rating reports. Reviews are pre-aggregated before windows and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.times import review_day
from ratingmill.operators.joins import find_new_records
from ratingmill.operators.numbering import add_row_numbers
from ratingmill.operators.ranking import best_rated_order, top, top_per_group
from ratingmill.operators.selection import filter_rated_before, split_by_age
from ratingmill.operators.statistics import (
    count_and_sum,
    mean_rating,
    merged_count_and_sum,
    summarise_products,
)
from ratingmill.operators.timeline import Running, with_running
from ratingmill.run_time import months_before
from ratingmill.schema import LIST_LENGTH, RATING_FIELDS, STARS
from ratingmill.settings import HOT_KEY_ROWS

# Means within this tolerance are treated as equal.
STEADY_TOLERANCE = 1e-9


def best_products(
    reviews: DataFrame, as_of: int, k: int = LIST_LENGTH, months: int | None = None
) -> DataFrame:
    """Return the top k products by mean rating, over all history or the last calendar `months`."""
    since = None if months is None else months_before(as_of, months)
    return top(
        summarise_products(filter_rated_before(reviews, as_of, since)),
        best_rated_order(),
        k,
    )


def best_of_each_year(
    reviews: DataFrame, as_of: int, k: int = LIST_LENGTH, prior_weight: int = 10
) -> DataFrame:
    """Return each year's top k products by Bayesian average, which discounts small samples.

    The score is the product's mean after adding `prior_weight` ratings at the year's mean.
    """
    product_totals = (
        filter_rated_before(reviews, as_of, since=0)
        .groupBy(F.year(review_day()).alias("review_year"), "asin")
        .agg(*count_and_sum())
    )
    # Small enough to broadcast: at most one row per year from 1970 to the run time.
    yearly_means = product_totals.groupBy("review_year").agg(
        F.expr("sum(rating_sum) / sum(review_count) AS year_avg")
    )
    score = F.expr(
        f"(rating_sum + {prior_weight} * year_avg) / (review_count + {prior_weight})"
    )
    scored = product_totals.join(F.broadcast(yearly_means), "review_year").withColumns(
        {"avg_note": mean_rating(), "score": score}
    )
    ranked = top_per_group(
        scored, ["review_year"], [F.round("score", 9).desc(), "asin"], k
    )
    return ranked.select(
        "review_year", "place", "asin", "review_count", "avg_note", "score"
    )


def compare_recent_with_older(reviews: DataFrame, as_of: int) -> DataFrame:
    """Compare each product's ratings in the last six months with its earlier ratings.

    The trend is one of up, down, steady, new or dormant.
    """
    change = F.col("recent_avg") - F.col("older_avg")
    trend = (
        F.when(F.col("older_count") == 0, "new")
        .when(F.col("recent_count") == 0, "dormant")
        .when(F.abs(change) <= STEADY_TOLERANCE, "steady")
        .when(change > 0, "up")
        .otherwise("down")
    )
    return (
        split_by_age(filter_rated_before(reviews, as_of), as_of)
        .groupBy("asin")
        .agg(
            F.expr("count_if(side = 'older') AS older_count"),
            F.expr("count_if(side = 'recent') AS recent_count"),
            F.expr("avg(overall) FILTER (WHERE side = 'older') AS older_avg"),
            F.expr("avg(overall) FILTER (WHERE side = 'recent') AS recent_avg"),
        )
        .withColumn("trend", trend)
    )


def count_stars(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return each product's review count per star and its exact median rating.

    The median is computed from counts per distinct rating to avoid collecting a product's reviews.
    The counts are range-sorted, so a product with many distinct ratings is summed across tasks.
    """
    by_rating = filter_rated_before(reviews, as_of).groupBy("asin", "overall")
    counts = by_rating.agg(F.expr("count(*) AS reviews"))
    ordered = add_row_numbers(counts, ["asin", "overall"], "place")
    running_sums = {
        "below": Running(F.sum, F.col("reviews")),
        "total": Running(F.sum, F.col("reviews"), "all"),
    }
    span_bits = HOT_KEY_ROWS.of(reviews.sparkSession).bit_length()
    histogram = with_running(
        ordered.frame, "asin", "place", span_bits, running_sums
    ).withColumn("up_to", F.expr("coalesce(below, 0) + reviews"))
    star_counts = (
        F.expr(
            f"sum(if(overall >= {star} AND overall < {star + 1}, reviews, 0)) AS stars_{star}"
        )
        for star in STARS
    )
    out_of_range_count = F.expr(
        f"sum(if(overall < {STARS.start} OR overall >= {STARS.stop}, reviews, 0))"
    )
    lower_median = F.expr("min(overall) FILTER (WHERE 2 * up_to >= total)")
    upper_median = F.expr("min(overall) FILTER (WHERE 2 * up_to > total)")
    median = lower_median / 2 + upper_median / 2
    return histogram.groupBy("asin").agg(
        *star_counts,
        out_of_range_count.alias("stars_other"),
        median.alias("median_note"),
    )


def summarise_votes(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return each product's mean over all ratings and over each reviewer's latest rating.

    Each review with a null reviewerID counts as a separate vote.
    """
    by_reviewer = (
        filter_rated_before(reviews, as_of)
        .groupBy("asin", "reviewerID")
        .agg(
            *count_and_sum(),
            F.expr("max_by(overall, struct(unixReviewTime, _id)) AS latest"),
        )
    )
    by_product = by_reviewer.groupBy("asin").agg(
        *merged_count_and_sum(),
        F.expr("sum(if(reviewerID IS NULL, review_count, 1)) AS vote_count"),
        F.expr("sum(if(reviewerID IS NULL, rating_sum, latest)) AS vote_sum"),
    )
    return by_product.withColumn("avg_note", mean_rating()).selectExpr(
        "asin",
        "review_count",
        "avg_note",
        "vote_count",
        "vote_sum / vote_count AS vote_avg",
    )


def total_by_platform_and_year(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return review volume and mean rating by platform and year, with subtotals and a grand total.

    Reviews are pre-aggregated by product, platform and year before the cube is computed.
    """
    product_totals = (
        filter_rated_before(reviews, as_of, since=0)
        .groupBy(
            F.expr("coalesce(style.platform, '(unknown)') AS platform"),
            F.year(review_day()).alias("review_year"),
            "asin",
        )
        .agg(
            *count_and_sum(),
            F.expr("count_if(verified) AS verified_count"),
            F.expr("sum(overall) FILTER (WHERE verified) AS verified_sum"),
        )
    )
    cube = product_totals.cube("platform", "review_year").agg(
        F.expr(
            "array('platform_year', 'platform', 'year', 'total')[int(grouping_id())] AS grain"
        ),
        *merged_count_and_sum(),
        F.expr("count(DISTINCT asin) AS product_count"),
        F.expr("try_divide(sum(verified_sum), sum(verified_count)) AS verified_avg"),
    )
    return cube.withColumn("avg_note", mean_rating()).selectExpr(
        "grain",
        "coalesce(platform, '(all)') AS platform",
        "coalesce(string(review_year), '(all)') AS review_year",
        "review_count",
        "product_count",
        "avg_note",
        "verified_avg",
    )


def measure_late_reviews(
    reviews: DataFrame, arrivals: DataFrame, as_of: int
) -> DataFrame:
    """Measure how late-arriving reviews dated before a load change its mean ratings."""
    columns = ("_id", *RATING_FIELDS)
    published = filter_rated_before(reviews, as_of).select(
        *columns, F.lit(False).alias("late")
    )
    late_reviews = find_new_records(
        filter_rated_before(arrivals, as_of).select(*columns), reviews
    )
    return (
        published.unionByName(late_reviews.withColumn("late", F.lit(True)))
        .groupBy("asin")
        .agg(
            F.expr("count_if(NOT late) AS published_count"),
            F.expr("count_if(late) AS late_count"),
            F.expr("avg(overall) FILTER (WHERE NOT late) AS published_avg"),
            F.expr("avg(overall) AS corrected_avg"),
            F.expr("min(unixReviewTime) FILTER (WHERE late) AS oldest_late"),
        )
        .filter("late_count > 0")
    )
