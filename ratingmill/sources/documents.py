"""Read and parse raw JSON: review exports in JSON Lines and snapshots staged as JSON arrays.

Spark's JSON reader is too permissive for a strict load. It coerces types, ignores trailing text
after a value and keeps the leading records of a truncated array. The text is therefore parsed into
variants, which preserve each value's original type.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingmill.functions import json_values
from ratingmill.functions.planning import evaluate_once
from ratingmill.schema import EXCLUDED_FIELDS, RATING_FIELDS
from ratingmill.sources.scratch import store

ACCEPTED = "accepted"

# Declared fields that pass through from a document to a snapshot with their original types.
PASSTHROUGH_FIELDS = ("reviewerID", "reviewerName", "vote", "style", "image")

# Allows duplicate keys in a JSON object, keeping the last value. Spark only exposes this as a
# session setting.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_LEVELS_PER_PASS = 4

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as file_name and doc columns. Large files are split across tasks."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name", "value AS doc"
    )


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array, possibly multiline, as file_name and body."""
    files = spark.read.text(path, wholetext=True)
    return files.selectExpr("_metadata.file_path AS file_name", "value AS body")


def with_parsed_record(df: DataFrame, text_col: str) -> DataFrame:
    """Parse a text column into `record`, which is null unless it is exactly one valid JSON object."""
    parsed = _with_parsed(df, text_col, "variant")
    return parsed.withColumn("record", _object_or_null("_parsed")).drop("_parsed")


def validate_documents(lines: DataFrame) -> DataFrame:
    """Add the parsed record, rating fields and validation status to each line (doc).

    The status is the first match among malformed, bad_time, bad_key and bad_rating, otherwise
    accepted. Rating fields of the wrong type are null. Only rejected lines keep their raw text.
    """
    status = (
        F.when(F.isnull("record"), "malformed")
        .when(F.isnull("unixReviewTime"), "bad_time")
        .when(F.isnull("asin"), "bad_key")
        .when(F.isnull("overall"), "bad_rating")
        .otherwise(ACCEPTED)
    )
    validated = with_rating_fields(with_parsed_record(lines, "doc")).withColumn(
        "status", status
    )
    return validated.withColumn(
        "doc", F.when(F.col("status") != ACCEPTED, F.col("doc"))
    )


def accepted_reviews(validated: DataFrame) -> DataFrame:
    """Return accepted documents in the declared schema, with undeclared fields in the `extra` map."""
    record = F.col("record")
    declared_fields = (*RATING_FIELDS, *PASSTHROUGH_FIELDS, *EXCLUDED_FIELDS)
    extra = F.map_filter(
        json_values.as_map(record), lambda name, _: ~name.isin(*declared_fields)
    )
    return validated.filter(F.col("status") == ACCEPTED).select(
        *RATING_FIELDS,
        *(json_values.field(record, name).alias(name) for name in PASSTHROUGH_FIELDS),
        extra.alias("extra"),
    )


def explode_json_arrays(files: DataFrame) -> DataFrame:
    """Explode each file's body into one row per element, adding readable, position and record.

    The record is null for non-object elements. A file that is empty, or isn't one complete array,
    produces a single row with null position and record.
    """
    return (
        _with_parsed(files, "body", "array<variant>")
        .withColumn("readable", F.isnotnull("_parsed"))
        .select("*", F.posexplode_outer("_parsed").alias("position", "record"))
        .withColumn("record", _object_or_null("record"))
        .drop("body", "_parsed")
    )


def array_records(files: DataFrame) -> DataFrame:
    """Return one row per JSON object in the files that parse successfully."""
    return explode_json_arrays(files).filter(F.isnotnull("record"))


def with_rating_fields(records: DataFrame) -> DataFrame:
    """Extract asin, overall and unixReviewTime from the record, using null on a type mismatch."""
    asin, overall, review_time = (
        json_values.field(F.col("record"), name) for name in RATING_FIELDS
    )
    typed_fields = F.struct(
        json_values.as_string(asin).alias("asin"),
        json_values.as_finite_number(overall).alias("overall"),
        json_values.as_integer(review_time).alias("unixReviewTime"),
    )
    return records.select("*", F.inline(F.array(typed_fields)))


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten each record into one row per leaf: scalar, null, empty object or empty array.

    Each leaf has a JSON type (kind), a value and a dotted path of field names and 0-based indices.
    """
    passthrough_cols = [name for name in records.columns if name != "record"]
    value = F.col("value")
    elements = F.transform(
        json_values.as_array(value), lambda x, i: F.struct(i.cast("string"), x)
    )
    children = F.coalesce(json_values.as_map(value), F.map_from_entries(elements))
    has_children = F.expr("children IS NOT NULL AND size(children) > 0")

    def explode_children(nodes: DataFrame) -> DataFrame:
        return (
            nodes.select("*", F.explode_outer("children").alias("step", "part"))
            .selectExpr(
                *passthrough_cols,
                "concat_ws('.', path, step) AS path",
                "nvl(part, value) AS value",
            )
            .withColumn("children", evaluate_once(children))
        )

    roots = records.withColumnRenamed("record", "value").withColumn(
        "children", evaluate_once(children)
    )
    nodes, pass_results = roots.withColumn("path", F.lit(None).cast("string")), []
    while not pass_results or pass_results[-1].metrics["open"]:
        nodes = nodes.filter(has_children)
        for _ in range(_LEVELS_PER_PASS):
            nodes = explode_children(nodes)
        pass_results.append(store(nodes, {"open": F.count_if(has_children)}))
        nodes = pass_results[-1].frame
    leaves = reduce(
        DataFrame.union, (result.frame.filter(~has_children) for result in pass_results)
    )
    return leaves.select(
        *passthrough_cols,
        "path",
        evaluate_once(json_values.json_type(value)).alias("kind"),
        "value",
    )


def _with_parsed(df: DataFrame, text_col: str, data_type: str) -> DataFrame:
    """Parse a text column into _parsed, null unless it is exactly one valid JSON value of the type.

    Enables ALLOW_DUPLICATE_KEYS_CONF if the session hasn't set it. The setting is not restored,
    because the DataFrame is evaluated lazily after this function returns.
    """
    conf = df.sparkSession.conf
    conf.set(ALLOW_DUPLICATE_KEYS_CONF, conf.get(ALLOW_DUPLICATE_KEYS_CONF, "true"))
    # The parser stops after the first value, so wrap the text in an array with its hash as a
    # sentinel. The sentinel is the second element only if the text is exactly one JSON value.
    sentinel = F.concat(F.lit("["), F.xxhash64(text_col), F.lit("]"))
    wrapped_json = F.concat(F.lit("["), text_col, F.lit(","), sentinel, F.lit("]"))
    parsed = F.from_json(wrapped_json, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    value = F.when(F.to_json(F.get("_sealed", 1)) == sentinel, F.get("_sealed", 0))
    df = df.withColumn("_sealed", evaluate_once(parsed))
    return df.withColumn("_parsed", evaluate_once(value)).drop("_sealed")


def _object_or_null(column: str) -> Column:
    return evaluate_once(F.when(json_values.is_object(F.col(column)), F.col(column)))
