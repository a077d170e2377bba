"""Intermediate results materialized as Parquet in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs and has a
measured size, which drives every broadcast decision. This is the only module that deletes data,
and it deletes only directories that it named and created in the running application.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from ratingmill.settings import BROADCAST_BYTES
from ratingmill.sources import files

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Sized:
    """A DataFrame with upper bounds on its row count and row size in bytes."""

    frame: DataFrame
    rows: int
    row_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is guaranteed to fit within the session's broadcast threshold."""
        return self.rows * self.row_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.fits_broadcast else self.frame

    def bounding(self, df: DataFrame, rows: int | None = None) -> "Sized":
        """Reuse these size bounds for a DataFrame that is known not to exceed them."""
        return Sized(df, self.rows if rows is None else rows, self.row_bytes)


@dataclass(frozen=True)
class Stored(Sized):
    """A DataFrame materialized by `store`, with the metrics observed during the write."""

    metrics: Mapping[str, Any]
    _folder: str = field(repr=False)

    def release(self) -> None:
        """Delete the scratch files. The DataFrame can't be read afterwards."""
        _delete_application_folder(self.frame.sparkSession, self._folder)


def store(
    df: DataFrame,
    metrics: Mapping[str, Column] | None = None,
    session: SparkSession | None = None,
) -> Stored:
    """Materialize a DataFrame in scratch space and measure its size in the same pass.

    `metrics` are additional aggregates over all rows. The result is read back through `session`,
    which defaults to the DataFrame's session.
    """
    spark = session or df.sparkSession
    path = new_scratch_path(spark)
    metric_exprs = {
        "_rows": F.count("*"),
        "_row_bytes": F.max(_row_bytes(df)),
        **(metrics or {}),
    }
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    metric_values = dict(observation.get)
    row_count = metric_values.pop("_rows")
    row_bytes = metric_values.pop("_row_bytes") or 0
    stored_df = spark.read.schema(df.schema).parquet(files.escape_glob(path))
    return Stored(stored_df, row_count, row_bytes, metric_values, path)


def measure_size(df: DataFrame) -> Sized:
    """Measure the size of a DataFrame that is cheaper to re-read than to materialize."""
    row_count, row_bytes = df.agg(F.count("*"), F.max(_row_bytes(df))).first()
    return Sized(df, row_count, row_bytes or 0)


def ensure_sized(df: DataFrame | Sized) -> Sized:
    """Materialize a DataFrame unless its size is already known."""
    return df if isinstance(df, Sized) else store(df)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when its scope or the application ends."""
    return f"{_active_scope.get() or application_folder(spark)}/{uuid.uuid4().hex}"


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, which is deleted on exit."""
    return _application_folder(spark.sparkContext, shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in the block on exit. Use for jobs that end in a write."""
    scope_dir = new_scratch_path(spark)
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        _delete_application_folder(spark, scope_dir)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. A local session may use its warehouse instead."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


@cache
def _application_folder(context: SparkContext, parent: str) -> str:
    app_dir = f"{parent}/ratingmill-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(context, app_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return app_dir


def _delete_application_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per field, plus any variable-length data."""
    terms = [str(8 * (len(df.schema) + 1))]
    for column in df.schema:
        if not isinstance(column.dataType, _FIXED_WIDTH_TYPES):
            escaped_name = column.name.replace("`", "``")
            terms.append(f"coalesce(octet_length(cast(`{escaped_name}` AS string)), 0)")
    return F.expr(" + ".join(terms))
