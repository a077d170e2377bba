"""Compacted history (SCD Type 2) of all staged runs, storing unchanged ratings only once.

Consecutive snapshots are nearly identical. The history has one row per validity interval: a
rating, its number of copies, and the range of consecutive runs with exactly that count.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingmill.functions import json_values
from ratingmill.functions.planning import lookup_by_index
from ratingmill.functions.times import epoch_seconds
from ratingmill.operators.spreading import repartition_small_scan
from ratingmill.sources import documents
from ratingmill.sources.scratch import Stored, scratch_scope, store
from ratingmill.sources.tables import Table

log = logging.getLogger(__name__)

RATING_KEYS = ("asin", "reviewerID", "unixReviewTime", "overall")

_SCHEMA = """asin string, reviewerID string, unixReviewTime bigint, overall double,
             copies bigint, first_as_of bigint, end_as_of bigint"""


class ExtensionResult(NamedTuple):
    """The runs merged into the history, with counts of unreadable files and invalid records."""

    runs: list[int]
    unreadable_files: int = 0
    unused_records: int = 0


class SnapshotHistory:
    """A table of validity intervals [first_as_of, end_as_of). Open intervals have a null end."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SCHEMA)

    def newest_run(self) -> int | None:
        """Return the latest merged run time, taken from the last table version's delivery id."""
        versions = self._table.versions()
        return int(versions[-1].delivery) if versions else None

    def extend(self, staged_files: DataFrame) -> ExtensionResult:
        """Merge the runs in `staged_files` (logical_date, body) that are newer than the history.

        Files from earlier runs are skipped without parsing, so the operation is idempotent.
        """
        staged = staged_files.select(
            epoch_seconds(F.col("logical_date")).alias("as_of"), "body"
        )
        if (latest_run_time := self.newest_run()) is not None:
            staged = staged.filter(F.col("as_of") > latest_run_time)
        run_times = sorted(
            as_of for (as_of,) in staged.select("as_of").distinct().collect()
        )
        if not run_times:
            return ExtensionResult(run_times)
        with scratch_scope(staged.sparkSession):
            counts = _count_ratings(staged)
            result = ExtensionResult(
                run_times, **{name: n or 0 for name, n in counts.metrics.items()}
            )
            log.info("Extending %s: %s", self._table.name, result)
            history = self._table.read()
            open_intervals = history.filter("end_as_of IS NULL")
            intervals = _build_validity_intervals(
                open_intervals, counts.frame.filter("usable"), run_times
            )
            self._table.replace(
                history.filter("end_as_of IS NOT NULL").union(intervals),
                str(run_times[-1]),
            )
        return result

    def read(self) -> DataFrame:
        """Return all validity intervals."""
        return self._table.read()

    def ratings_at(self, as_of: int) -> DataFrame:
        """Return the ratings and their copy counts from the latest run at or before `as_of`."""
        predicate = (
            f"first_as_of <= {as_of:d} AND coalesce(end_as_of > {as_of:d}, true)"
        )
        return self.read().filter(predicate).select(*RATING_KEYS, "copies")


def _count_ratings(staged: DataFrame) -> Stored:
    reviewer_id = json_values.as_string(
        json_values.field(F.col("record"), "reviewerID")
    )
    entries = documents.explode_json_arrays(repartition_small_scan(staged))
    counts = (
        documents.with_rating_fields(
            entries.filter("position IS NOT NULL OR NOT readable")
        )
        .withColumn("reviewerID", reviewer_id)
        .groupBy("as_of", "readable", *RATING_KEYS)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "usable",
            ~F.expr("isnull(asin) OR isnull(overall) OR isnull(unixReviewTime)"),
        )
    )
    return store(
        counts,
        {
            "unreadable_files": F.expr("sum(if(readable, 0, copies))"),
            "unused_records": F.expr("sum(if(readable AND NOT usable, copies, 0))"),
        },
    )


def _build_validity_intervals(
    open_intervals: DataFrame, counts: DataFrame, run_times: list[int]
) -> DataFrame:
    """Build intervals across the new runs (numbered from 1), treating open intervals as run 0."""
    ratings_by_run = counts.select(
        *RATING_KEYS,
        "copies",
        F.col("as_of").alias("first_as_of"),
        F.array_position(F.lit(run_times).cast("array<bigint>"), F.col("as_of")).alias(
            "run"
        ),
    ).union(
        open_intervals.selectExpr(*RATING_KEYS, "copies", "first_as_of", "0L AS run")
    )
    # Gaps and islands: a rating has one row per run, so run - row_number is constant per interval.
    run_window = Window.partitionBy(*RATING_KEYS, "copies").orderBy("run")
    return (
        ratings_by_run.withColumn(
            "spell", F.col("run") - F.row_number().over(run_window)
        )
        .groupBy(*RATING_KEYS, "copies", "spell")
        .agg(F.min("first_as_of").alias("first_as_of"), F.max("run").alias("last"))
        .select(
            *RATING_KEYS,
            "copies",
            "first_as_of",
            lookup_by_index(run_times, F.col("last")).alias("end_as_of"),
        )
    )
