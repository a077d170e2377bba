"""Entry points for running reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ratingmill.operators.selection import (
    filter_by_product,
    filter_rated_before,
    split_by_age,
)
from ratingmill.operators.spreading import repartition_small_scan
from ratingmill.operators.statistics import summarise_products
from ratingmill.reports import (
    audits,
    editions,
    estimates,
    guarded,
    lookups,
    products,
    reviewers,
    trends,
)
from ratingmill.run_time import months_before, to_epoch
from ratingmill.schema import RATING_FIELDS
from ratingmill.sources.dataset import (
    COLLECTION_END,
    RUN_TIME,
    read_reviews,
    read_table,
)

# Default ASIN for single-product lookups.
INSPECTED_PRODUCT = "0000000042"

# A month-end run time whose day of month doesn't exist six months earlier.
MONTH_END_RUN_TIME = to_epoch("2023-08-31T15:30:00")


def product_summary(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return each product's review count, mean rating, and latest and earliest review times."""
    return summarise_products(filter_rated_before(read_reviews(spark, data_dir), as_of))


def top_products(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return the 15 highest-rated products of all time."""
    return products.best_products(read_reviews(spark, data_dir), as_of)


def guarded_top_products(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return the top 15 products, excluding invalid ratings, duplicates and review bombing."""
    return guarded.robust_best_products(read_reviews(spark, data_dir), as_of)


def weighted_top_products_by_year(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return each year's top 15 products by Bayesian average, with the yearly mean as the prior."""
    return products.best_of_each_year(read_reviews(spark, data_dir), as_of)


def six_month_split(
    spark: SparkSession, data_dir: str, as_of: int = MONTH_END_RUN_TIME
) -> DataFrame:
    """Label each review as older or recent relative to the six-month cutoff."""
    reviews = read_reviews(spark, data_dir).select("_id", *RATING_FIELDS)
    return split_by_age(reviews, as_of)


def recent_versus_older_rating(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Compare each product's ratings in the last six months with its earlier ratings."""
    return products.compare_recent_with_older(read_reviews(spark, data_dir), as_of)


def rating_distribution(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return each product's review count per star and its median rating."""
    return products.count_stars(read_reviews(spark, data_dir), as_of)


def one_vote_product_summary(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return mean product ratings, counting each reviewer once per product."""
    return products.summarise_votes(read_reviews(spark, data_dir), as_of)


def platform_year_totals(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return review volume and mean rating by platform and year, with subtotals."""
    return products.total_by_platform_and_year(read_reviews(spark, data_dir), as_of)


def late_review_impact(
    spark: SparkSession, data_dir: str, as_of: int = COLLECTION_END
) -> DataFrame:
    """Measure how late-arriving reviews dated before a load change its mean ratings."""
    arrivals = read_table(spark, data_dir, "review_arrivals")
    return products.measure_late_reviews(read_reviews(spark, data_dir), arrivals, as_of)


def point_in_time_enrichment(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Enrich each review with its product's statistics just before the review time."""
    return trends.with_prior_statistics(read_reviews(spark, data_dir), as_of)


def trailing_six_month_rating(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return the mean rating over the trailing six calendar months, per product and review date."""
    return trends.trailing_ratings(read_reviews(spark, data_dir), as_of)


def monthly_rating_trend(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return each product's monthly count and mean, with previous-month and running means."""
    return trends.monthly_ratings(read_reviews(spark, data_dir), as_of)


def review_bombing_days(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return the dates on which a product had a spike in poor ratings."""
    return trends.detect_review_bombing(read_reviews(spark, data_dir), as_of)


def product_lookup(
    spark: SparkSession, data_dir: str, asin: str = INSPECTED_PRODUCT
) -> DataFrame:
    """Return all reviews of one product, with all columns."""
    return filter_by_product(read_reviews(spark, data_dir), asin)


def inspect_product(
    spark: SparkSession, data_dir: str, asin: str = INSPECTED_PRODUCT
) -> DataFrame:
    """Return one product's review count and two latest reviews."""
    return lookups.inspect(read_reviews(spark, data_dir), asin)


def batch_product_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested product's review count and two latest review IDs."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.inspect_products(requests, read_reviews(spark, data_dir))


def product_rating_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time product statistics for each lookup request."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.statistics_as_of(requests, read_reviews(spark, data_dir))


def most_helpful_reviews(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return each product's top two reviews by helpful votes."""
    return lookups.most_helpful(read_reviews(spark, data_dir), as_of)


def sample_reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of two reviews per product."""
    return lookups.sample_previews(read_reviews(spark, data_dir))


def reviewer_profiles(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Summarise each reviewer's activity and compare their ratings with their peers'."""
    return reviewers.profile_reviewers(read_reviews(spark, data_dir), as_of)


def co_reviewed_products(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return each product's 15 most similar products by reviewer overlap."""
    return reviewers.co_reviewed(read_reviews(spark, data_dir), as_of)


def established_product_ratings(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return mean product ratings within the 5-core of the reviewer-product graph."""
    return reviewers.k_core_ratings(read_reviews(spark, data_dir), as_of)


def product_edition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product keys that are editions of the same game."""
    return editions.group_editions(read_reviews(spark, data_dir))


def game_ratings_across_editions(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return one rating per game across all its editions, deduplicating shared reviews."""
    return editions.rate_games(read_reviews(spark, data_dir), as_of)


def approx_reviewers_per_product(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Estimate the number of distinct reviewers per product."""
    return estimates.estimate_reviewers(read_reviews(spark, data_dir), as_of)


def approx_six_month_reach(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Estimate active reviewer and product counts over the trailing six months, for each month."""
    return estimates.estimate_reach(read_reviews(spark, data_dir), as_of)


def approx_review_time_quantiles(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of review time for each product."""
    return estimates.estimate_review_time_quantiles(
        read_reviews(spark, data_dir), as_of
    )


def approx_most_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of all reviews."""
    return estimates.estimate_most_reviewed(read_reviews(spark, data_dir))


def review_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by combination of validation errors, as a dry run before a strict load."""
    return audits.count_faults(read_reviews(spark, data_dir))


def review_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose date string conflicts with their epoch time or could backfill it."""
    return audits.audit_dates(read_reviews(spark, data_dir))


def feed_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review feed's daily volume, duplicate and lateness metrics."""
    return audits.audit_feed(read_table(spark, data_dir, "review_arrivals"))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each staged run."""
    return audits.audit_snapshots(
        repartition_small_scan(read_table(spark, data_dir, "snapshot_files"))
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return the ratings added or removed since the snapshot one month earlier."""
    staged_files = repartition_small_scan(read_table(spark, data_dir, "snapshot_files"))
    return audits.diff_snapshots(staged_files, months_before(as_of, 1), as_of)


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field path in the exported documents, with counts per JSON type."""
    lines = read_table(spark, data_dir, "review_documents").select("doc")
    return audits.profile_document_fields(repartition_small_scan(lines))
