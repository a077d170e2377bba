"""Incremental ingestion of new reviews without rescanning historical ratings.

The feed has at-least-once delivery, so each job here deduplicates on _id and is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingmill.functions.times import utc_month
from ratingmill.operators.joins import find_new_records
from ratingmill.operators.selection import filter_before, filter_rated_before
from ratingmill.operators.statistics import (
    SUMMARY_COLUMNS,
    mean_rating,
    merged_totals,
    totals,
)
from ratingmill.schema import RATING_FIELDS, REVIEW_SCHEMA
from ratingmill.sources import files
from ratingmill.sources.scratch import scratch_scope, store
from ratingmill.sources.tables import KeyedTable, Table, Version, empty_frame

_HISTORY = "history"
_LEDGER_SCHEMA = "_id string, asin string, overall double, unixReviewTime bigint"


def with_arrivals(reviews: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Union `reviews` with the new reviews it doesn't already contain, deduplicated on _id."""
    common_columns = [name for name in reviews.columns if name in new_reviews.columns]
    return reviews.unionByName(
        find_new_records(new_reviews.select(common_columns), reviews),
        allowMissingColumns=True,
    )


class RunningSummary:
    """A persisted product summary that is updated incrementally from batches of new reviews.

    A ledger table alongside the totals tracks every _id seen and acts as a write-ahead log. Each
    batch is first appended to the ledger, with its ratings, and then applied to the totals. Both
    writes are tagged with the batch id, so after a failure between them the next merge picks up
    the pending entry.

    Reviews dated at or after `as_of` are recorded in the ledger but excluded from the totals.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: int):
        self.spark = spark
        self.as_of = as_of
        self.totals = KeyedTable(spark, f"{path}/totals", ["asin"])
        self.ledger = Table(spark, f"{path}/ledger", _LEDGER_SCHEMA)

    def start(self, reviews: DataFrame) -> None:
        """Initialize the summary from historical reviews. Subsequent calls are no-ops."""
        self.ledger.create(reviews.select("_id"), _HISTORY)
        initial_totals = self._totals_of(reviews).withColumn(
            "arrived_count", F.lit(0).cast("long")
        )
        self.totals.create(initial_totals, _HISTORY)

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Merge a batch into the summary, upserting only the products that have new reviews."""
        if not self.totals.exists():
            raise ValueError(
                "Start the summary from the history before merging into it"
            )
        with scratch_scope(self.spark):
            if not self.ledger.holds(batch_id):
                new_reviews = find_new_records(
                    batch.select("_id", *RATING_FIELDS), self.ledger.read()
                )
                self.ledger.append(new_reviews, batch_id)
            for entry in self._pending():
                self._add(self.ledger.scan([entry]), entry.delivery)
        self.ledger.compact()

    def read(self) -> DataFrame:
        """Return the summary with each product's merge status: unchanged, updated or inserted."""
        status = (
            F.when(F.col("arrived_count") == 0, "unchanged")
            .when(F.col("arrived_count") == F.col("review_count"), "inserted")
            .otherwise("updated")
        )
        summary = self.totals.read().withColumn("avg_note", mean_rating())
        return summary.select(*SUMMARY_COLUMNS, status.alias("status"))

    def _pending(self) -> list[Version]:
        """Return the ledger entries after the last one applied to the totals.

        Entries are applied in order, and compacted only after they have been applied.
        """
        entries = [
            entry for entry in self.ledger.current() if entry.since == entry.number
        ]
        batch_ids = [entry.delivery for entry in entries]
        last_applied = self.totals.versions()[-1].delivery
        return (
            entries[batch_ids.index(last_applied) + 1 :]
            if last_applied in batch_ids
            else entries
        )

    def _add(self, reviews: DataFrame, batch_id: str) -> None:
        deltas = store(
            self._totals_of(reviews).withColumn("arrived_count", F.col("review_count"))
        )
        existing = self.totals.read(
            matching=deltas.bounding(deltas.frame.select("asin"))
        )
        merged = (
            existing.unionByName(deltas.frame)
            .groupBy("asin")
            .agg(*merged_totals(), F.sum("arrived_count").alias("arrived_count"))
        )
        self.totals.upsert(merged, batch_id)

    def _totals_of(self, reviews: DataFrame) -> DataFrame:
        return filter_rated_before(reviews, self.as_of).groupBy("asin").agg(*totals())


class MonthlyArchive:
    """A Parquet archive of all reviews, partitioned by review month for partition pruning.

    Timestamps that are null, negative, or at or after `horizon` are invalid, so those reviews go
    to the undated partition.
    """

    UNDATED = "undated"
    _SCHEMA = f"{REVIEW_SCHEMA}, origin string, review_month string"

    def __init__(self, spark: SparkSession, path: str, horizon: int):
        self.spark = spark
        self.path = path
        self.horizon = horizon

    def add(self, reviews: DataFrame, origin: str, unique: bool = False) -> None:
        """Append the reviews that aren't archived yet, tagged with their origin.

        Writes are append-only and touch only partitions with new reviews. Set `unique` if _id is
        known to be unique, to skip the deduplication shuffle on the large initial load.
        """
        if files.exists(self.spark, self.path):
            reviews = find_new_records(reviews, self.read())
        elif not unique:
            reviews = reviews.dropDuplicates(["_id"])
        time = F.col("unixReviewTime")
        month = F.when(time.between(0, self.horizon - 1), utc_month(time)).otherwise(
            self.UNDATED
        )
        tagged = reviews.withColumns({"origin": F.lit(origin), "review_month": month})
        columns = empty_frame(self.spark, self._SCHEMA).columns
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        rebalanced = tagged.select(columns).hint("rebalance", "review_month")
        rebalanced.write.parquet(self.path, mode="append", partitionBy="review_month")

    def read(self) -> DataFrame:
        """Return all archived reviews with their origin and review_month."""
        return self.spark.read.schema(self._SCHEMA).parquet(self.path)

    def read_before(self, as_of: int) -> DataFrame:
        """Return the reviews before `as_of`, pruning the partitions of later months."""
        month = F.col("review_month")
        partition_filter = (month <= utc_month(F.lit(as_of))) | (month == self.UNDATED)
        return filter_before(self.read().filter(partition_filter), as_of)
