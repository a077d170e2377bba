"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode clears the target before computing the new rows. Here, each write goes to a
new numbered directory and is committed only when Spark writes its _SUCCESS marker. No directory
rename is needed, so this also works on object stores. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingmill.operators.sieves import semi_join, anti_join
from ratingmill.sources import files
from ratingmill.sources.scratch import Sized, measure_size, scratch_scope

# Matches directories like 00000003.change.monday: version number, write type and optional delivery
# ID. The type fold-00000002 is a compaction of all changes from that version onward.
_VERSION_PATTERN = re.compile(
    r"(.*/(\d{8})\.(?:(whole)|change|fold-(\d{8}))(?:\.([\w-]+))?)/_SUCCESS"
)
_TOMBSTONE_COLUMN = "_removed"

# Compaction skips an older version that is more than this many times the size of those being merged.
_COMPACTION_RATIO = 2


class Version(NamedTuple):
    """A committed write. It supersedes versions from `since` onward, or all if `since` is 0."""

    path: str
    number: int
    since: int
    delivery: str | None


class Destination(Protocol):
    """Interface for a sink that a load can publish to."""

    name: str

    def replace(self, df: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema. limit(0) tells the optimizer it is empty."""
    return spark.createDataFrame([], schema).limit(0)


class Table:
    """A Parquet table with atomic overwrites and appends.

    Writes accept an optional delivery ID as an idempotency key. A second write with the same ID is
    skipped, so interrupted jobs are safe to retry. With a `schema`, a missing table reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        max_changes: int = 16,
    ):
        self.spark = spark
        self.max_changes = max_changes
        self.name = self.path = path.rstrip("/")
        self._declared = self._schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions())

    def holds(self, delivery_id: str | None) -> bool:
        """Return whether a write with this delivery ID has been committed."""
        return delivery_id is not None and any(
            v.delivery == delivery_id for v in self.versions()
        )

    def create(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Create the table from `df` if it does not already exist."""
        if not self.exists():
            self.replace(df, delivery_id)

    def replace(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Create or overwrite the table."""
        if not self.holds(delivery_id):
            self._write(df, "whole", delivery_id)

    def append(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Append rows to the table."""
        if not self.holds(delivery_id):
            self._write(df, "change", delivery_id)

    def compact(self) -> None:
        """Compact the latest versions into one if a read would open more than `max_changes`.

        Versions much larger than those being merged are skipped. Each row is thus rewritten a
        logarithmic number of times, and the base only once the changes reach a comparable size.
        """
        active_versions = self.current()
        if len(active_versions) <= max(self.max_changes, 1):
            return
        sizes = [files.size(self.spark, version.path) for version in active_versions]
        start_index = len(active_versions) - 2
        while start_index and sizes[start_index - 1] <= _COMPACTION_RATIO * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        write_type = (
            f"fold-{active_versions[start_index].since:08d}" if start_index else "whole"
        )
        with scratch_scope(self.spark):
            # Reuse the latest delivery ID so it is still recognized after its original version expires.
            self._write(
                self._folded(active_versions[start_index:]),
                write_type,
                active_versions[-1].delivery,
            )

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes don't affect the returned DataFrame."""
        df = self.scan(self.current())
        if _TOMBSTONE_COLUMN in df.columns:
            raise ValueError(
                f"{self.path} is updated by key, and has to be read with its keys"
            )
        return df

    def scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows written by the given versions."""
        paths = [files.escape_glob(version.path) for version in versions]
        if self._schema is None:
            if not paths:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            return self.spark.read.parquet(*paths)
        if not paths:
            return empty_frame(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        matches = map(
            _VERSION_PATTERN.fullmatch, files.glob(self.spark, self.path, "*/_SUCCESS")
        )
        return [
            Version(
                path, int(number), 0 if is_base else int(since or number), delivery_id
            )
            for path, number, is_base, since, delivery_id in (
                match.groups() for match in matches if match
            )
        ]

    def current(self) -> list[Version]:
        """Return the active versions that make up the current table, oldest first."""
        active_versions = []
        for version in self.versions():
            active_versions = [
                *(v for v in active_versions if v.number < version.since),
                version,
            ]
        return active_versions

    def superseded(self) -> list[str]:
        """Return the paths of superseded and failed writes, for a retention policy to expire."""
        active_numbers = {version.number for version in self.current()}
        latest_number = max(active_numbers, default=0)
        return [
            path
            for n, path in self._folders()
            if n < latest_number and n not in active_numbers
        ]

    def _folders(self) -> list[tuple[int, str]]:
        """Return the version number and path of every write, committed or not, oldest first."""
        paths = files.glob(self.spark, self.path, f"{'[0-9]' * 8}.*")
        return [(int(path.rpartition("/")[2][:8]), path) for path in paths]

    def _folded(self, versions: Sequence[Version]) -> DataFrame:
        return self.scan(versions)

    def _write(self, df: DataFrame, write_type: str, delivery_id: str | None) -> None:
        if delivery_id is not None and not re.fullmatch(
            r"[\w-]+", delivery_id, re.ASCII
        ):
            raise ValueError(
                f"A delivery is named by letters, digits, _ and -: {delivery_id!r}"
            )
        # Include failed writes when numbering so that a directory is never reused.
        next_number = max((number for number, _ in self._folders()), default=0) + 1
        dir_name = ".".join(
            filter(None, [f"{next_number:08d}", write_type, delivery_id])
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{dir_name}")
        self._schema = self._declared or df.schema


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Reads merge the changes with the latest base version, which is filtered without a shuffle. Each
    upsert ends with `compact` to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ):
        super().__init__(spark, path, max_changes=max_changes)
        self.keys = list(keys)

    def replace(self, df: DataFrame, delivery_id: str | None = None) -> None:
        super().replace(_mark_not_deleted(df), delivery_id)

    def append(self, df: DataFrame, delivery_id: str | None = None) -> None:
        self.upsert(df, delivery_id)

    def upsert(
        self,
        df: DataFrame,
        delivery_id: str | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert the rows in `df` and delete the keys in `removed` in a single write.

        If a key appears in both, the upsert takes precedence.
        """
        if self.holds(delivery_id):
            return
        changes_df = _mark_not_deleted(df)
        if removed is not None:
            tombstones_df = removed.select(
                *self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, "change" if self.exists() else "whole", delivery_id)
        self.compact()

    def read(self, matching: Sized | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `matching` on its key columns."""
        return (
            self._overlaid(self.current(), matching)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def _folded(self, versions: Sequence[Version]) -> DataFrame:
        merged_df = self._overlaid(versions)
        # Tombstones must be retained while an older version may still contain the deleted keys.
        return (
            merged_df
            if versions[0].since
            else merged_df.filter(~F.col(_TOMBSTONE_COLUMN))
        )

    def _overlaid(
        self, versions: Sequence[Version], matching: Sized | None = None
    ) -> DataFrame:
        """Return the latest row for each key across the given versions, including tombstones."""

        def filter_matching(df: DataFrame) -> DataFrame:
            return df if matching is None else semi_join(df, matching)

        base_versions = [version for version in versions if not version.since]
        if len(base_versions) == len(versions):
            return filter_matching(self.scan(base_versions))
        changes_df = reduce(
            DataFrame.unionByName,
            (
                self.scan([v]).withColumn("_version", F.lit(v.number))
                for v in versions
                if v.since
            ),
        )
        row = F.struct(*changes_df.columns[:-1])
        order_key = F.struct("_version", ~F.col(_TOMBSTONE_COLUMN))
        changes_df = filter_matching(changes_df)
        aggregated_df = changes_df.groupBy(*self.keys).agg(
            F.max_by(row, order_key).alias("row")
        )
        latest_df = aggregated_df.select("row.*")
        if not base_versions:
            return latest_df
        if matching is None:
            unchanged_df = anti_join(
                self.scan(base_versions), measure_size(changes_df.select(*self.keys))
            )
        else:
            unchanged_df = filter_matching(self.scan(base_versions)).join(
                changes_df, self.keys, "left_anti"
            )
        return latest_df.unionByName(unchanged_df)


def _mark_not_deleted(df: DataFrame) -> DataFrame:
    return df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
