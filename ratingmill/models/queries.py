"""Entry points that run the models on a data directory, training on reviews before `as_of`."""

from pyspark.sql import DataFrame, SparkSession

from ratingmill.models import (
    offsets,
    profiles,
    recommendations,
    suspicion,
    topics,
    volume,
    wording,
)
from ratingmill.sources.dataset import RUN_TIME, read_reviews


def bias_adjusted_ratings(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return product ratings adjusted for reviewers who consistently rate low or high."""
    return offsets.adjust_for_bias(read_reviews(spark, data_dir), as_of)


def predict_ratings(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Predict the rating of each review at or after `as_of` from its product and reviewer."""
    return offsets.predict_later_ratings(read_reviews(spark, data_dir), as_of)


def recommend_products(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """For each reviewer, recommend 15 products they haven't reviewed yet."""
    return recommendations.recommend(read_reviews(spark, data_dir), as_of)


def rating_from_text(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Predict ratings from text for reviews with an invalid rating and those from `as_of` on."""
    return wording.propose_ratings(read_reviews(spark, data_dir), as_of)


def cluster_rating_profiles(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Group products into five clusters by rating distribution."""
    return profiles.cluster_products(read_reviews(spark, data_dir), as_of)


def forecast_review_volume(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Forecast each product's review count for the quarter after `as_of`."""
    return volume.forecast_next_quarter(read_reviews(spark, data_dir), as_of)


def review_topics(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return sentiment per product and topic, and each topic's impact on the mean rating."""
    return topics.explain_ratings(read_reviews(spark, data_dir), as_of)


def suspicious_reviewer_scores(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return each reviewer's rating manipulation signals and their combined score."""
    return suspicion.score_reviewers(read_reviews(spark, data_dir), as_of)
