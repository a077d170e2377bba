"""Build the published table by enriching each review with its product's id and statistics.

Published rows with the same product and integer rating (user_note) are identical, so reviews are
pre-aggregated by that pair. Joins run on the aggregated rows, which are then expanded to one row
per review, so individual reviews are never shuffled.

All functions expect reviews that have a product key and a finite rating.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingmill.functions.ratings import whole_rating
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.numbering import assign_game_ids
from ratingmill.operators.ranking import best_rated_order
from ratingmill.operators.selection import filter_by_product
from ratingmill.operators.spreading import repeat_rows
from ratingmill.operators.statistics import (
    mean_rating,
    merged_totals,
    summarise_products,
    totals,
)
from ratingmill.schema import LIST_LENGTH, PUBLISHED_COLUMNS
from ratingmill.sources.scratch import Sized, store


def user_note() -> Column:
    """Return a review's rating as published: truncated to an integer."""
    return whole_rating(F.col("overall")).alias("user_note")


def product_catalog(reviews: DataFrame) -> Sized:
    """Return one row per product with its statistics and the game_id a full load assigns it."""
    return assign_game_ids(summarise_products(reviews))


def with_product_statistics(reviews: DataFrame) -> DataFrame:
    """Add the five published columns to each review, preserving its existing columns."""
    catalog = product_catalog(reviews)
    enriched = join_lookup(
        reviews, catalog.bounding(catalog.frame.drop("review_count")), ["asin"]
    )
    return enriched.select("*", user_note())


def enrich_ratings(reviews: DataFrame) -> DataFrame:
    """Build the full published table: one row per review, with only the five published columns."""
    rating_totals = store(
        _aggregate_by_product_and_rating(reviews), {"reviews": F.sum("review_count")}
    )
    return build_published_rows(
        rating_totals.frame, rating_totals.metrics["reviews"] or 0
    )


def best_ratings(reviews: DataFrame, limit: int = LIST_LENGTH) -> DataFrame:
    """Build the top-N published table: the first `limit` reviews of the top-rated products."""
    return build_top_published_rows(
        store(_aggregate_by_product_and_rating(reviews)).frame, reviews, limit
    )


def build_published_rows(rating_totals: DataFrame, review_count: int) -> DataFrame:
    """Build the full published table from the aggregates of roughly `review_count` reviews."""
    products = _aggregate_by_product(rating_totals).select(
        "asin", "avg_note", "latest_note", "oldest_note"
    )
    catalog = assign_game_ids(products)
    counts = rating_totals.select("asin", "user_note", "review_count")
    return _expand_to_review_rows(
        join_lookup(counts, catalog, ["asin"], spread_by="user_note"), review_count
    )


def build_top_published_rows(
    rating_totals: DataFrame, reviews: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` published rows by product rank, then recency, then highest rating.

    Statistics cover all of a product's reviews, while ids are assigned only to the selected
    products. Only the last of those can be truncated, and the order of its reviews matters only if
    their integer ratings differ. Only in that case is `reviews` rescanned, for that one key.
    """
    needs_sort = F.expr("room < all_reviews AND whole_ratings > 1")
    top_products = store(
        _products_within_limit(rating_totals, limit),
        {name: F.max(F.when(needs_sort, F.col(name))) for name in ("asin", "room")},
    )
    counts = rating_totals.select("asin", "user_note", "review_count")
    if (truncated_asin := top_products.metrics["asin"]) is not None:
        ordered = filter_by_product(reviews, truncated_asin).orderBy(
            F.desc("unixReviewTime"), F.desc("overall")
        )
        latest_reviews = ordered.limit(top_products.metrics["room"]).select(
            "asin", user_note(), F.lit(1)
        )
        counts = counts.filter(F.col("asin") != truncated_asin).union(latest_reviews)
    enriched = join_lookup(counts, top_products, ["asin"], spread_by="user_note")
    return _expand_to_review_rows(
        enriched.withColumn("review_count", F.least("review_count", "room")), limit
    )


def _aggregate_by_product_and_rating(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("asin", user_note()).agg(*totals())


def _aggregate_by_product(rating_totals: DataFrame) -> DataFrame:
    """Compute each product's totals, mean and number of distinct integer ratings (whole_ratings)."""
    products = rating_totals.groupBy("asin").agg(
        *merged_totals(), F.expr("count(*) AS whole_ratings")
    )
    return products.withColumn("avg_note", mean_rating())


def _products_within_limit(rating_totals: DataFrame, limit: int) -> DataFrame:
    """Return the products that appear in the first `limit` rows.

    The room column is the number of rows remaining after all higher-ranked products.
    """
    preceding_window = Window.orderBy(*best_rated_order()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        _aggregate_by_product(rating_totals)
        .orderBy(*best_rated_order())
        .limit(limit)
        .withColumn(
            "room",
            limit - F.coalesce(F.sum("review_count").over(preceding_window), F.lit(0)),
        )
        .filter("room > 0")
        .withColumn("game_id", F.row_number().over(Window.orderBy("asin")).cast("long"))
        .withColumnRenamed("review_count", "all_reviews")
    )


def _expand_to_review_rows(aggregated: DataFrame, estimated_rows: int) -> DataFrame:
    rows = aggregated.select(*PUBLISHED_COLUMNS, "review_count")
    return repeat_rows(rows, "review_count", estimated_rows).drop("review_count")
