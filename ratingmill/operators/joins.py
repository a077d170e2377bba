"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ratingmill.operators.hot_keys import SALT_COLUMN, HotKeys
from ratingmill.operators.sieves import split_by_bloom_filter
from ratingmill.operators.spreading import shuffle_partitions
from ratingmill.sources.scratch import Sized, measure_size, ensure_sized


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Sized,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a large table to a lookup with few rows per key: inner, left, left_semi or left_anti.

    If its measured size allows, the lookup is broadcast to avoid shuffling the large table.
    Otherwise hot keys are salted, using the `spread_by` column if given, and their lookup rows
    are replicated to every salt bucket.
    """
    lookup = ensure_sized(lookup)
    if lookup.fits_broadcast or not (hot_keys := HotKeys(rows, keys)):
        return rows.join(lookup.joinable, list(keys), how)
    salted = hot_keys.salted(rows, spread_by)
    return salted.join(hot_keys.copied(lookup.frame), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


class RepeatedJoin(AbstractContextManager):
    """A `join_lookup` variant for jobs that join the same large table in every iteration.

    The first time a lookup is too large to broadcast, the table is salted, repartitioned, sorted
    and cached until the context exits. Later iterations then shuffle only their lookup. If an
    executor is lost, its cached partitions are recomputed from `rows`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: str):
        self.rows = rows
        self.keys = list(keys)
        self.spread_by = spread_by
        self._hot_keys: HotKeys | None = None
        self._arranged: DataFrame | None = None

    def to(self, lookup: Sized, how: str = "inner") -> DataFrame:
        """Join the table to a lookup: inner, left, left_semi or left_anti."""
        if lookup.fits_broadcast:
            return self.rows.join(lookup.joinable, self.keys, how)
        keys = [*self.keys, SALT_COLUMN]
        if self._arranged is None:
            self._hot_keys = HotKeys(self.rows, self.keys)
            self._arranged = (
                self._hot_keys.salted(self.rows, self.spread_by)
                .repartition(shuffle_partitions(self.rows.sparkSession), *keys)
                .sortWithinPartitions(*keys)
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
        return self._arranged.join(self._hot_keys.copied(lookup.frame), keys, how).drop(
            SALT_COLUMN
        )

    def __exit__(self, *exc_info: object) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()


def find_new_records(
    batch: DataFrame, history: DataFrame, key: str = "_id"
) -> DataFrame:
    """Deduplicate `batch` by key and return the records that are not already in `history`.

    `history` is assumed to be much larger and to have unique keys. A plain anti join would shuffle
    all of its keys, so it is first prefiltered by the keys in the batch.
    """
    batch_keys = measure_size(batch.select(key))
    existing_keys, _ = split_by_bloom_filter(history.select(key), batch_keys)
    if batch_keys.fits_broadcast:
        existing_keys = batch_keys.bounding(existing_keys).joinable
    return batch.dropDuplicates([key]).join(existing_keys, key, "left_anti")
