"""Streaming queries that maintain rating statistics. Results match a batch job over all files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingmill.functions.ratings import is_rated
from ratingmill.functions.times import review_day
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.ranking import best_rated_order, top
from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.statistics import summarise_products
from ratingmill.plans.arrivals import RunningSummary
from ratingmill.plans.enrichment import user_note
from ratingmill.schema import LIST_LENGTH, PUBLISHED_COLUMNS, RATING_FIELDS
from ratingmill.sources.scratch import Sized, Stored, ensure_sized
from ratingmill.sources.tables import KeyedTable, Table
from ratingmill.streaming.runner import (
    StreamOptions,
    deduplicate_arrivals,
    process_batches,
    write_changes,
)

SUMMARY_KEYS = ("asin",)
DAILY_KEYS = ("asin", "review_day")


def maintain_product_summary(
    reviews_df: DataFrame, output_table: KeyedTable, as_of: int, options: StreamOptions
) -> StreamingQuery:
    """Upsert each product's count, mean rating and time range into a table keyed by SUMMARY_KEYS.

    The state holds one row per product. Duplicates are counted, so pass the feed through
    `deduplicate_arrivals` first if it may contain any.
    """
    return write_changes(
        summarise_products(filter_rated_before(reviews_df, as_of)),
        output_table,
        options,
    )


def maintain_daily_ratings(
    arrivals_df: DataFrame, output_table: KeyedTable, as_of: int, options: StreamOptions
) -> StreamingQuery:
    """Upsert daily review counts and mean ratings into a table keyed by DAILY_KEYS.

    A late-arriving review updates the day on which it was written, with no limit on lateness.
    """
    daily_df = (
        deduplicate_arrivals(
            filter_rated_before(arrivals_df, as_of, since=0), *RATING_FIELDS
        )
        .groupBy("asin", review_day().alias("review_day"))
        .agg(F.expr("count(*) AS review_count"), F.expr("avg(overall) AS avg_note"))
    )
    return write_changes(daily_df, output_table, options)


def maintain_best_products(
    arrivals_df: DataFrame,
    summary: RunningSummary,
    output_table: Table,
    options: StreamOptions,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Merge each micro-batch into an initialized summary and overwrite the top k products.

    All products are re-ranked, since one can enter the top k when another's mean rating drops.
    """

    def refresh_top_products(batch: Stored, delivery_id: str) -> None:
        summary.merge(batch.frame, delivery_id)
        products_df = summary.read().select("asin", "review_count", "avg_note")
        output_table.replace(top(products_df, best_rated_order(), k), delivery_id)

    return process_batches(
        arrivals_df.select("_id", *RATING_FIELDS),
        refresh_top_products,
        output_table,
        options,
    )


def enrich_arrivals(
    arrivals_df: DataFrame,
    catalog: DataFrame | Sized,
    output_table: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Append each valid arrival, enriched with its product's ID and statistics from `catalog`.

    `catalog` is the `product_catalog` from the last full load. Unmatched products get nulls.
    """
    products = ensure_sized(catalog)

    def enrich_batch(batch: Stored, delivery_id: str) -> None:
        joined_df = join_lookup(
            batch.frame, products, ["asin"], "left", spread_by="_id"
        )
        enriched_df = joined_df.select("*", user_note())
        output_table.append(
            enriched_df.select("_id", "asin", *PUBLISHED_COLUMNS), delivery_id
        )

    deduplicated_df = deduplicate_arrivals(
        arrivals_df.filter(is_rated()), "asin", "overall"
    )
    return process_batches(deduplicated_df, enrich_batch, output_table, options)
