"""Streaming ingestion of new reviews, as an alternative to a daily full extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingmill.functions.times import epoch_seconds, utc_date
from ratingmill.operators.selection import filter_before, without_excluded_fields
from ratingmill.schema import ARRIVAL_SCHEMA, RATING_FIELDS
from ratingmill.sources.documents import ACCEPTED, validate_documents
from ratingmill.sources.scratch import Stored
from ratingmill.sources.snapshots import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS
from ratingmill.sources.tables import Table
from ratingmill.streaming.runner import (
    StreamOptions,
    deduplicate_arrivals,
    process_batches,
    start,
)


def stage_arrivals(
    arrivals_df: DataFrame, path: str, as_of: int, options: StreamOptions
) -> StreamingQuery:
    """Append deduplicated reviews written before `as_of` as JSON Lines, partitioned by stored_day.

    As with snapshots, rows are not validated and only the excluded fields are dropped.
    """
    output_columns = without_excluded_fields(arrivals_df).columns
    stored_day = utc_date(epoch_seconds(F.col("stored_at"))).alias("stored_day")
    deduplicated_df = deduplicate_arrivals(
        filter_before(arrivals_df, as_of), *output_columns
    )
    staged_df = deduplicated_df.select(*output_columns, stored_day)
    writer = staged_df.writeStream.format("json").options(
        path=path, **JSON_WRITE_OPTIONS
    )
    return start(arrivals_df.sparkSession, writer.partitionBy("stored_day"), options)


def read_staged_arrivals(
    spark: SparkSession, path: str, schema_ddl: str = ARRIVAL_SCHEMA
) -> DataFrame:
    """Read the output of `stage_arrivals`. The sink's metadata log excludes uncommitted files."""
    reader = spark.read.schema(f"{schema_ddl}, stored_day date").options(
        **JSON_READ_OPTIONS
    )
    return without_excluded_fields(reader.json(path))


def route_documents(
    lines_df: DataFrame,
    accepted_table: Table,
    quarantine_table: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Append valid documents to a typed table and quarantine the other lines with their status.

    Expects line_id, file_name and doc columns. Each line is parsed once, and malformed lines never
    fail the query.
    """
    is_accepted = F.col("status") == ACCEPTED
    validated_df = validate_documents(lines_df).select(
        "line_id", "file_name", "doc", "status", *RATING_FIELDS
    )

    def route_batch(batch: Stored, delivery_id: str) -> None:
        quarantine_table.append(
            batch.frame.filter(~is_accepted).drop(*RATING_FIELDS), delivery_id
        )
        quarantine_table.compact()
        accepted_table.append(
            batch.frame.filter(is_accepted).select("line_id", *RATING_FIELDS),
            delivery_id,
        )

    return process_batches(validated_df, route_batch, accepted_table, options)
