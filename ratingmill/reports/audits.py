"""Data quality audits of the raw inputs: review dates, feed, exported documents and snapshots."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.functions import json_values
from ratingmill.functions.planning import evaluate_once
from ratingmill.functions.ratings import validation_errors
from ratingmill.functions.text import written_date
from ratingmill.functions.times import MAX_EPOCH_EXCLUSIVE, epoch_seconds, utc_date
from ratingmill.schema import EXCLUDED_FIELDS, RATING_FIELDS
from ratingmill.sources import documents
from ratingmill.sources.scratch import store

# Captures either a JSON string or the first 18 digits of a longer digit sequence.
_STRING_OR_LONG_NUMBER = r'("(?:[^"\\]++|\\.)*+"?)|([0-9]{18})[0-9]++'


def count_faults(reviews: DataFrame) -> DataFrame:
    """Count reviews per combination of validation errors. Valid reviews have empty `reasons`."""
    return reviews.groupBy(validation_errors().alias("reasons")).agg(
        F.expr("count(*) AS review_count")
    )


def audit_dates(reviews: DataFrame) -> DataFrame:
    """Find reviews whose text date and epoch timestamp (used by cutoffs) differ or are missing."""
    dates = reviews.select(
        "_id",
        evaluate_once(written_date(F.col("reviewTime"))).alias("text_date"),
        _epoch_date().alias("epoch_date"),
    )
    finding = (
        F.when(F.isnull("text_date") & F.isnull("epoch_date"), "no_date")
        .when(F.isnull("epoch_date"), "text_only")
        .when(F.isnull("text_date"), "epoch_only")
        .otherwise("differs")
    )
    return dates.filter("(text_date = epoch_date) IS NOT TRUE").withColumn(
        "finding", finding
    )


def audit_feed(arrivals: DataFrame) -> DataFrame:
    """Report review counts, duplicate deliveries and lateness per UTC ingestion date.

    A review is late if it was written before its ingestion date, so a daily load has already missed
    it, and postdated if it is dated after. It is undated if its timestamp is null or out of range.
    """
    ingestion_date = utc_date(epoch_seconds(F.col("stored_at")))
    days_late = F.datediff(ingestion_date, _epoch_date())
    return (
        arrivals.groupBy(
            "_id", ingestion_date.alias("stored_day"), days_late.alias("days_late")
        )
        .agg(F.expr("count(*) AS deliveries"))
        .groupBy("stored_day")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("sum(deliveries - 1) AS repeats"),
            F.expr("count_if(days_late IS NULL) AS undated"),
            F.expr("count_if(days_late < 0) AS postdated"),
            F.expr("count_if(days_late > 0) AS late"),
            F.expr("avg(days_late) FILTER (WHERE days_late > 0) AS avg_days_late"),
            F.expr("max(days_late) FILTER (WHERE days_late > 0) AS max_days_late"),
        )
    )


def audit_snapshots(staged_files: DataFrame) -> DataFrame:
    """Report data quality metrics for each run in `staged_files` (logical_date, body).

    Counts unreadable files and records that are past the cutoff, invalid or leak excluded fields.
    """
    run_files = staged_files.select(
        epoch_seconds(F.col("logical_date")).alias("as_of"), "body"
    )
    excluded_values = (
        json_values.field(F.col("record"), name) for name in EXCLUDED_FIELDS
    )
    return (
        documents.with_rating_fields(documents.explode_json_arrays(run_files))
        .groupBy("as_of")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS files"),
            F.expr("count_if(NOT readable) AS unreadable_files"),
            F.expr("count(record) AS records"),
            F.expr("count(record) FILTER (WHERE unixReviewTime IS NULL) AS bad_time"),
            F.expr("count_if(unixReviewTime >= as_of) AS past_cutoff"),
            F.expr(
                "count(record) FILTER (WHERE asin IS NULL OR overall IS NULL) AS bad_value"
            ),
            F.count(F.coalesce(*excluded_values)).alias("leaked_fields"),
        )
    )


def diff_snapshots(
    staged_files: DataFrame, old_as_of: int, new_as_of: int
) -> DataFrame:
    """Return ratings whose counts differ between two runs, labelled added, backdated or removed.

    Snapshots have no review ids, so they are compared as multisets in a single aggregation.
    """
    old_run, new_run = (
        F.timestamp_seconds(F.lit(as_of)) for as_of in (old_as_of, new_as_of)
    )
    logical_date = F.col("logical_date")
    run_files = staged_files.filter(logical_date.isin(old_run, new_run))
    change_type = (
        F.when(F.col("new_copies") < F.col("old_copies"), "removed")
        .when(F.col("unixReviewTime") < old_as_of, "backdated")
        .otherwise("added")
    )
    return (
        documents.with_rating_fields(documents.array_records(run_files))
        .dropna(subset=RATING_FIELDS)
        .groupBy("asin", "unixReviewTime", "overall")
        .agg(
            F.count_if(logical_date == old_run).alias("old_copies"),
            F.count_if(logical_date == new_run).alias("new_copies"),
        )
        .filter("old_copies != new_copies")
        .withColumn("change", change_type)
    )


def profile_document_fields(lines: DataFrame) -> DataFrame:
    """Count the documents (doc) per field path and JSON type.

    Nested objects are traversed to any depth, but arrays are not. `absent` counts the documents
    that lack a path entirely. There are few distinct schemas, so only one sample document per
    schema is traversed, one nesting level per pass.
    """
    samples = store(_sample_by_schema(lines), {"documents": F.sum("documents")})
    objects = samples.frame.withColumn("path", F.lit(None).cast("string"))
    levels = []
    while not levels or levels[-1].metrics["nested"]:
        levels.append(store(_explode_fields(objects), {"nested": F.count("fields")}))
        objects = levels[-1].frame

    # Field names containing dots can produce duplicate paths, so count each document only once.
    path_counts = (
        reduce(DataFrame.union, (level.frame for level in levels))
        .groupBy("shape", "documents", "path")
        .agg(F.collect_set("kind").alias("kinds"))
        .select("path", "documents", F.posexplode("kinds").alias("position", "kind"))
        .groupBy("path", "kind")
        .agg(
            F.expr("sum(documents) AS documents"),
            F.expr("sum(if(position = 0, documents, 0)) AS present"),
        )
    )
    total = samples.metrics["documents"] or 0
    return path_counts.selectExpr(
        "path",
        "kind",
        "documents",
        f"{total} - sum(present) OVER (PARTITION BY path) AS absent",
    )


def _epoch_date() -> Column:
    """Return the UTC date of the review timestamp, or null if the timestamp is out of range."""
    review_time = F.col("unixReviewTime")
    return F.when(
        review_time.between(0, MAX_EPOCH_EXCLUSIVE - 1), utc_date(review_time)
    )


def _sample_by_schema(lines: DataFrame) -> DataFrame:
    """Return one sample document's fields and the document count for each distinct schema."""
    doc, record = F.col("doc"), F.col("record")
    # Truncate long integers: beyond 64 bits they would parse as floats, and only the type matters.
    truncated = F.regexp_replace(doc, _STRING_OR_LONG_NUMBER, "$1$2")
    texts = lines.select(
        F.when(doc.rlike("[0-9]{19}"), truncated).otherwise(doc).alias("text")
    )
    return (
        documents.with_parsed_record(texts, "text")
        .filter(record.isNotNull())
        .groupBy(F.unhex(F.sha2(F.schema_of_variant(record), 256)).alias("shape"))
        .agg(
            F.expr("count(*) AS documents"),
            json_values.as_map(F.first(record)).alias("fields"),
        )
    )


def _explode_fields(objects: DataFrame) -> DataFrame:
    """Explode objects to one row per field, with any nested object's own fields in `fields`.

    Nested values stay parsed because a round trip through JSON would turn 2.0 into the integer 2.
    """
    value = F.col("value")
    return objects.select("*", F.explode("fields").alias("name", "value")).select(
        "shape",
        "documents",
        F.concat_ws(".", "path", "name").alias("path"),
        json_values.json_type(value).alias("kind"),
        json_values.as_map(value).alias("fields"),
    )
