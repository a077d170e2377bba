"""Helpers for reading documents and joining results back while preserving their other columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.operators.joins import join_lookup
from ratingmill.settings import holding
from ratingmill.sources.scratch import Sized, Stored, store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def content_hash(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest used to identify duplicate content."""
    return F.unhex(F.sha2(content, 256))


def row_key() -> Column:
    """Build a compact, non-null join key that distinguishes texts with duplicate or null ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_bytes()).alias("content"))


def materialize(df: DataFrame, metrics: Mapping[str, Column] | None = None) -> Stored:
    """Write a DataFrame to shared scratch storage and let Spark clean up its shuffle files.

    A job then only needs enough disk for its largest step, rather than for all steps combined.
    """
    with holding(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return store(df, metrics)


def pack_and_join(
    df: DataFrame, join_key: Column, lookup: Sized, how: str = "left"
) -> DataFrame:
    """Pack the columns of `df` into the struct `row`, then join `lookup` on its `key` column."""
    packed_df = df.select(join_key.alias("key"), F.struct("*").alias("row"))
    return join_lookup(packed_df, lookup, ["key"], how)


def unpack_rows(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `row` struct built by `pack_and_join`, then add or replace the given columns."""
    field_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in field_names),
        *(value.alias(name) for name, value in columns.items()),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any of the same name."""
    packed_df = df.select(F.struct("*").alias("row"), struct.alias("added"))
    field_names = packed_df.schema["added"].dataType.names
    return unpack_rows(
        packed_df, **{name: F.col("added")[name] for name in field_names}
    )
