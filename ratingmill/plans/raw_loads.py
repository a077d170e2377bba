"""Load jobs for raw JSON input, where any line, file or field may be malformed."""

import logging
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions import json_values
from ratingmill.functions.ratings import validation_errors
from ratingmill.plans.loads import (
    DEFAULT_POLICY,
    LoadPolicy,
    ValidationResult,
    full_load,
    publish,
)
from ratingmill.schema import RATING_FIELDS
from ratingmill.settings import holding
from ratingmill.sources import documents, files
from ratingmill.sources.scratch import scratch_scope, store
from ratingmill.sources.snapshots import StagingArea
from ratingmill.sources.tables import Destination, Table

log = logging.getLogger(__name__)

# Spark SQL type for a field whose values all have the same scalar JSON type.
_COLUMN_TYPES = {
    "string": "string",
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
}

# Spark adds a 4 MB open cost per file when packing partitions, so a task gets few small files.
# JSON is slow to parse, so the real open cost equals far fewer bytes, even in an object store.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_JSON_OPEN_COST = "128k"


class ArrayLoadResult(NamedTuple):
    """Unreadable file count and validation result of a load from JSON arrays."""

    unreadable_files: int
    validation: ValidationResult


def load_documents(
    lines: DataFrame,
    staging: StagingArea,
    destination: Destination,
    quarantine: Table,
    as_of: int,
) -> ValidationResult | None:
    """Run a full load from exported lines (file_name, doc), with one review document per line.

    Lines that are malformed or have an invalid timestamp, key or rating are written to
    `quarantine` with their raw text.
    """
    # Persist so both outputs share one parse. Partitions lost with an executor are recomputed.
    validated = documents.validate_documents(lines).persist(StorageLevel.DISK_ONLY)
    try:
        rejected = validated.filter(F.col("status") != documents.ACCEPTED)
        quarantine.replace(rejected.select("file_name", "doc", "status"))
        return full_load(
            documents.accepted_reviews(validated), staging, destination, as_of
        )
    finally:
        validated.unpersist()


def publish_arrays(
    staging: StagingArea,
    as_of: int,
    destination: Destination,
    report_dir: str,
    policy: LoadPolicy = DEFAULT_POLICY,
) -> ArrayLoadResult:
    """Publish a run staged by an external tool as one JSON array per file.

    The cutoff is not reapplied. Before publishing, any rejected input is recorded in the
    unreadable_files and invalid_records tables under `report_dir`.
    """
    spark = staging.spark
    staged_files = documents.read_json_arrays(
        spark, files.escape_glob(staging.folder(as_of))
    )
    entries = documents.explode_json_arrays(staged_files).filter(
        "record IS NOT NULL OR NOT readable"
    )
    raw_text = F.when(validation_errors() != "", F.to_json("record")).alias("raw_text")
    with scratch_scope(spark):
        with holding(spark, {_OPEN_COST: spark.conf.get(_OPEN_COST, _JSON_OPEN_COST)}):
            parsed = store(
                documents.with_rating_fields(entries).select(
                    "file_name", "readable", *RATING_FIELDS, raw_text
                ),
                {"unreadable": F.expr("count_if(NOT readable)")},
            )
        unreadable_count = parsed.metrics["unreadable"]
        log.info(
            "%s holds %d unreadable files", staging.folder(as_of), unreadable_count
        )
        report = Table(spark, f"{report_dir}/unreadable_files")
        if unreadable_count or report.exists():
            report.replace(parsed.frame.filter("NOT readable").select("file_name"))
        records = parsed.frame.filter("readable").drop("readable")
        quarantine = Table(spark, f"{report_dir}/invalid_records")
        return ArrayLoadResult(
            unreadable_count, publish(records, destination, quarantine, policy)
        )


def load_ragged_records(records: DataFrame, destination: Destination) -> dict[str, str]:
    """Write parsed records to a table, inferring one column per distinct field name.

    A field whose values share one scalar type is cast to that type. Other fields are stored as
    JSON strings to avoid data loss. Returns a mapping from field name to column name. Nothing is
    written if there are no fields.
    """
    json_type = F.nullif(json_values.json_type(F.col("value")), F.lit("null"))
    # Persist so schema inference and the write share one parse. Lost partitions are recomputed.
    field_maps = records.select(json_values.as_map(F.col("record")).alias("fields"))
    field_maps.persist(StorageLevel.DISK_ONLY)
    try:
        field_types = sorted(
            field_maps.select(F.explode("fields").alias("name", "value"))
            .select("name", json_type.alias("kind"))
            .distinct()
            .groupBy("name")
            .agg(F.collect_list("kind").alias("kinds"))
            .collect()
        )
        columns = _column_names(name for name, _ in field_types)
        if columns:
            exprs = (
                f"{_typed_column_sql(name, types)} AS `{columns[name]}`"
                for name, types in field_types
            )
            destination.replace(field_maps.selectExpr(*exprs))
    finally:
        field_maps.unpersist()
    return columns


def _typed_column_sql(name: str, json_types: list[str]) -> str:
    """Build the SQL expression for a field's column. The name is hex-encoded to avoid escaping."""
    value = f"fields[string(X'{name.encode().hex()}')]"
    if len(json_types) == 1 and json_types[0] in _COLUMN_TYPES:
        return f"CAST({value} AS {_COLUMN_TYPES[json_types[0]]})"
    return f"if(is_variant_null({value}), NULL, to_json({value}))"


def _column_names(field_names: Iterable[str]) -> dict[str, str]:
    """Map case-sensitive JSON field names to sanitised, case-insensitively unique column names."""
    columns: dict[str, str] = {}
    used_names: set[str] = set()
    for name in field_names:
        base_name = re.sub(r"\W", "_", name, flags=re.ASCII) or "unnamed"
        column, suffix = base_name, 1
        while column.lower() in used_names:
            suffix += 1
            column = f"{base_name}_{suffix}"
        used_names.add(column.lower())
        columns[name] = column
    return columns
