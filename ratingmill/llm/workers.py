"""Helpers for running NumPy code in Spark tasks on slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ratingmill.sources import files
from ratingmill.sources.scratch import application_folder

# Process texts in slices of about this size so intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**19


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the session's current and future Python workers."""
    _distribute_once(spark.sparkContext, application_folder(spark))


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to a binary text column and any extra columns.

    `func` receives whole texts, about `slice_bytes` at a time, and must return one value per row.
    Its memory use is therefore bounded by the slice size or the longest text.
    """
    distribute_package(SparkSession.active())

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))

    fields = (column.alias(f"_{i}") for i, column in enumerate([text_col, *extra_cols]))
    return F.arrow_udf(compute, return_type)(F.struct(*fields))


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Split a text array into similarly sized slices, with `target_bytes` as a soft limit."""
    if not len(texts):
        return []
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    byte_offsets = np.linspace(0, ends[-1], -(-ends[-1] // target_bytes) + 1)
    bounds = np.unique(np.searchsorted(ends, byte_offsets, side="right")).tolist()
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose element i is values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@cache
def _distribute_once(context: SparkContext, folder: str) -> None:
    package = Path(__file__).parent.parent
    if not package.is_dir():
        # The package was loaded from an archive, which spark-submit distributes to the executors.
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(
        archive, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for source in sorted(package.rglob("*.py")):
            zip_file.write(source, source.relative_to(package.parent))
    path = f"{folder}/{package.name}-{uuid.uuid4().hex}.zip"
    files.create_bytes(context, path, archive.getvalue())
    context.addPyFile(path)
