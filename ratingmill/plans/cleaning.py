"""Data cleaning that keeps invalid, duplicate and miskeyed reviews from distorting mean ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.planning import evaluate_once
from ratingmill.functions.ratings import validation_errors
from ratingmill.functions.text import normalize_product_key, written_date
from ratingmill.functions.times import MAX_EPOCH_EXCLUSIVE, date_to_epoch
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.sieves import split_by_bloom_filter
from ratingmill.run_time import to_epoch
from ratingmill.sources.scratch import scratch_scope, store
from ratingmill.sources.tables import Destination

# No review is older than this. An earlier timestamp is a placeholder, such as 0.
EARLIEST_REVIEW = to_epoch("1980-01-01")


def clean_reviews(
    reviews: DataFrame, destination: Destination, quarantine: Destination
) -> None:
    """Repair and deduplicate reviews, then write the valid ones and quarantine the rest."""
    with scratch_scope(reviews.sparkSession):
        deduplicated = store(deduplicate_reviews(repair(reviews).drop("repairs")))
        quarantine_invalid_reviews(deduplicated.frame, destination, quarantine)


def quarantine_invalid_reviews(
    reviews: DataFrame, destination: Destination, quarantine: Destination
) -> None:
    """Write valid reviews to `destination` and invalid ones, in full with reasons, to `quarantine`."""
    validated = reviews.withColumn("reasons", validation_errors())
    quarantine.replace(validated.filter("reasons != ''"))
    destination.replace(validated.filter("reasons = ''").drop("reasons"))


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews that differ only in _id, keeping the minimum _id and a count of copies.

    A content hash identifies candidate duplicates. Only those are shuffled and compared column by
    column. Partial aggregation merges duplicates within each task first, so a heavily duplicated
    review doesn't cause skew.
    """
    content_columns = [name for name in reviews.columns if name != "_id"]
    hashed = reviews.withColumn("_content", F.xxhash64(*content_columns))
    duplicate_hashes = store(
        hashed.groupBy("_content").count().filter("count > 1").select("_content")
    )
    candidates, unique_reviews = split_by_bloom_filter(hashed, duplicate_hashes)
    merged = candidates.groupBy(*content_columns).agg(
        F.min("_id").alias("_id"), F.count("*").alias("copies")
    )
    return (
        unique_reviews.drop("_content")
        .withColumn("copies", F.lit(1).cast("long"))
        .unionByName(merged)
    )


def repair(reviews: DataFrame) -> DataFrame:
    """Fix malformed product keys and invalid timestamps, listing the fixes in the repairs column.

    Loads treat a padded or lowercase key as a separate product, which a single good review can put
    in the top-rated list. Such a key is replaced only if other reviews have its normalized form. A
    timestamp that is null, 0 or otherwise implausible is read as milliseconds if that makes it
    plausible, and otherwise parsed from reviewTime. Values that can't be repaired are unchanged.
    """
    time = F.col("unixReviewTime")
    from_millis = F.expr("unixReviewTime DIV 1000")
    from_text = date_to_epoch(written_date(F.col("reviewTime")))
    time_repair = (
        F.when(_is_plausible_time(time), None)
        .when(_is_plausible_time(from_millis), "milliseconds")
        .when(_is_plausible_time(from_text), "written_date")
    )
    repaired_columns = {
        "asin": F.coalesce("meant", "asin"),
        "unixReviewTime": F.when(time_repair == "milliseconds", from_millis)
        .when(time_repair == "written_date", from_text)
        .otherwise(time),
        "repairs": F.concat_ws(",", F.when(F.isnotnull("meant"), "key"), time_repair),
    }
    joined = join_lookup(
        reviews, _find_key_corrections(reviews), ["asin"], "left", spread_by="_id"
    )
    return joined.withColumns(repaired_columns).select(*reviews.columns, "repairs")


def _find_key_corrections(reviews: DataFrame) -> DataFrame:
    """Map each malformed key (asin) to its normalized form (meant), if that exists in `reviews`."""
    keys = reviews.select("asin").dropna().distinct()
    malformed = keys.withColumn(
        "meant", evaluate_once(normalize_product_key(F.col("asin")))
    ).filter("asin != meant")
    return malformed.join(keys.toDF("meant"), "meant", "left_semi")


def _is_plausible_time(seconds: Column) -> Column:
    return seconds.between(EARLIEST_REVIEW, MAX_EPOCH_EXCLUSIVE - 1)
