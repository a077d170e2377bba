"""Readers that load the review collection and its feeds with their declared schemas."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingmill import schema
from ratingmill.run_time import to_epoch

TABLE_SCHEMAS = {
    "game_reviews": schema.REVIEW_SCHEMA,
    "review_arrivals": schema.ARRIVAL_SCHEMA,
    "review_edits": schema.EDIT_SCHEMA,
    "review_documents": schema.DOCUMENT_LINE_SCHEMA,
    "snapshot_files": schema.SNAPSHOT_FILE_SCHEMA,
    "lookup_requests": schema.LOOKUP_REQUEST_SCHEMA,
    "job_runs": schema.JOB_RUN_SCHEMA,
}

# Timestamps used by the built-in queries: the default run time, the time the collection was
# extracted, and the end of the subsequent feeds.
RUN_TIME = to_epoch("2024-01-01")
COLLECTION_END = to_epoch("2024-04-01")
FEED_END = to_epoch("2024-05-01")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in TABLE_SCHEMAS from `<data_dir>/<name>.parquet`."""
    return read_collection(
        spark, f"{data_dir}/{name}.parquet", declared=TABLE_SCHEMAS[name]
    )


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review collection from a data directory."""
    return read_table(spark, data_dir, "game_reviews")


def read_reviews_with_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review collection from a data directory, including undeclared fields."""
    return read_collection_with_all_fields(spark, f"{data_dir}/game_reviews.parquet")


def read_collection(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    declared: str | None = schema.REVIEW_SCHEMA,
) -> DataFrame:
    """Read a collection from any Spark data source, such as files or a database connector.

    Downstream filters and projections are pushed down where the source supports it. With
    `declared=None`, the source infers the schema, so undeclared fields are included.
    """
    return spark.read.load(
        path, format=source_format, schema=declared, **(options or {})
    )


def read_collection_with_all_fields(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    declared: str = schema.REVIEW_SCHEMA,
) -> DataFrame:
    """Read like `read_collection`, appending any undeclared source fields to the schema.

    Schema inference reads every file's footer or, for JSON, makes an extra pass over the records.
    """
    read_schema = StructType.fromDDL(declared)
    try:
        inference_options = {"mergeSchema": "true", **(options or {})}
        read_schema = _merge_schemas(
            read_schema,
            read_collection(spark, path, source_format, inference_options, None).schema,
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return spark.read.load(
        path, format=source_format, schema=read_schema, **(options or {})
    )


def _merge_schemas(declared: StructType, inferred: StructType) -> StructType:
    """Merge schemas recursively, keeping declared types and appending undeclared fields."""
    remaining_fields = {field.name.lower(): field for field in inferred}
    merged = StructType()
    for field in declared:
        declared_type = field.dataType
        inferred_type = remaining_fields.pop(field.name.lower(), field).dataType
        is_nested = isinstance(declared_type, StructType) and isinstance(
            inferred_type, StructType
        )
        merged.add(
            field.name,
            (
                _merge_schemas(declared_type, inferred_type)
                if is_nested
                else declared_type
            ),
        )
    return StructType([*merged, *remaining_fields.values()])
