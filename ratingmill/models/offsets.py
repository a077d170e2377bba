"""Baseline rating model: global mean + product bias + reviewer bias.

The reviewer bias absorbs a tendency to rate low or high, which makes the product bias a fairer
measure than the product's raw mean.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.ratings import clamp_to_scale, is_on_scale
from ratingmill.operators.joins import RepeatedJoin, join_lookup
from ratingmill.operators.selection import (
    filter_rated_before,
    filter_known_product_and_reviewer,
)
from ratingmill.operators.statistics import count_and_sum, mean_rating
from ratingmill.schema import MIDDLE_RATING
from ratingmill.sources.scratch import Sized, store

# The fit has converged when an iteration's RMS change in product biases is below this.
TOLERANCE = 0.005


@dataclass(frozen=True)
class BiasModel:
    """The global mean and a bias for each product (asin) and reviewer (reviewerID)."""

    mean: float
    products: Sized
    reviewers: Sized

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add predicted_note, clamped to 1-5. Unseen products and reviewers have zero bias."""
        reviews = reviews.withColumn("predicted_note", F.lit(self.mean))
        adjusted = F.expr("predicted_note + coalesce(offset, 0)")
        for key, biases in (("asin", self.products), ("reviewerID", self.reviewers)):
            reviews = join_lookup(reviews, biases, [key], "left")
            reviews = reviews.withColumn("predicted_note", adjusted).drop("offset")
        return reviews.withColumn(
            "predicted_note", clamp_to_scale(F.col("predicted_note"))
        )


def fit_bias_model(
    reviews: DataFrame, iterations: int | None = None, damping: float = 2
) -> BiasModel:
    """Fit biases by alternating updates. Reviews must have both keys and a finite rating.

    Each iteration sets the product biases, then the reviewer biases, to their mean residual.
    `damping` acts as that many zero-residual reviews, shrinking biases with little data toward 0.
    If `iterations` is None, run until convergence.
    """
    if iterations is not None and iterations < 1:
        raise ValueError("Fitting takes at least one sweep")
    # Aggregate to one row per pair so either key can salt a skewed join on the other.
    ratings = store(
        reviews.groupBy("asin", "reviewerID").agg(*count_and_sum()),
        {"mean": F.expr("sum(rating_sum) / sum(review_count)")},
    )
    mean = ratings.metrics["mean"] if ratings.rows else MIDDLE_RATING
    residual = F.col("rating_sum") - F.col("review_count") * (F.col("offset") + mean)
    new_bias = (F.sum(residual) / (F.sum("review_count") + damping)).alias("offset")

    with (
        RepeatedJoin(ratings.frame, ["asin"], spread_by="reviewerID") as by_product,
        RepeatedJoin(ratings.frame, ["reviewerID"], spread_by="asin") as by_reviewer,
    ):
        unadjusted = ratings.frame.withColumn("offset", F.lit(0.0))
        products = store(unadjusted.groupBy("asin").agg(new_bias))
        reviewers = store(by_product.to(products).groupBy("reviewerID").agg(new_bias))
        # One write per iteration truncates the lineage, and the reviewer count is already known.
        for _ in count() if iterations is None else range(iterations - 1):
            previous = products
            products = store(by_reviewer.to(reviewers).groupBy("asin").agg(new_bias))
            updated = by_product.to(products).groupBy("reviewerID").agg(new_bias)
            reviewers = reviewers.bounding(updated)
            has_converged = (
                iterations is None and _rms_change(previous, products) < TOLERANCE
            )
            previous.release()
            if has_converged:
                break
    return BiasModel(mean, products, reviewers)


def adjust_for_bias(reviews: DataFrame, as_of: int, iterations: int = 10) -> DataFrame:
    """Return each product's raw mean rating and an adjusted_note corrected for reviewer bias."""
    rated = filter_known_product_and_reviewer(filter_rated_before(reviews, as_of))
    model = fit_bias_model(rated, iterations)
    product_totals = rated.groupBy("asin").agg(*count_and_sum())
    return product_totals.join(model.products.joinable, "asin").select(
        "asin",
        "review_count",
        mean_rating().alias("avg_note"),
        (F.col("offset") + model.mean).alias("adjusted_note"),
    )


def predict_later_ratings(reviews: DataFrame, as_of: int) -> DataFrame:
    """Train on ratings before `as_of` and predict a rating for every review at or after it."""
    training = filter_known_product_and_reviewer(
        filter_rated_before(reviews, as_of)
    ).filter(is_on_scale(F.col("overall")))
    holdout = reviews.filter(F.col("unixReviewTime") >= as_of).select(
        "_id", "asin", "reviewerID"
    )
    return (
        fit_bias_model(training)
        .predict(holdout)
        .select(*holdout.columns, "predicted_note")
    )


def _rms_change(previous: Sized, current: Sized) -> float:
    joined = current.frame.join(
        previous.joinable.withColumnRenamed("offset", "earlier"), "asin"
    )
    return joined.agg(F.expr("sqrt(avg(pow(offset - earlier, 2)))")).first()[0] or 0.0
