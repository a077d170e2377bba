"""Apply the change data capture (CDC) feed of edits to reviews and summaries.

The feed is unordered and contains duplicates. Only replacements and deletions change a review.
Of these, the latest by edited_at takes effect, with ties broken by the highest edit_id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingmill.operators.joins import join_lookup
from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.statistics import summarise_products
from ratingmill.operators.timeline import Running, with_running
from ratingmill.schema import RATING_FIELDS
from ratingmill.sources.scratch import scratch_scope, store
from ratingmill.sources.tables import KeyedTable

# A heavily edited review's timeline is split into buckets of 2**30 microseconds, about 18 minutes.
_SPAN_BITS = 30

# Sentinel timestamp that sorts a review's original version before any edit.
_MIN_TIME_MICROS = -(2**62)


def filter_replacements_and_deletions(edits: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame of edits to replacements and deletions."""
    return edits.filter("edit_type IN ('replace', 'delete')")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return each review's latest edit from a batch or stream. Deletions have null rating fields."""
    is_deletion = F.col("edit_type") == "delete"
    edit = F.struct(
        "edited_at",
        "edit_id",
        is_deletion.alias("deleted"),
        *(F.when(~is_deletion, F.col(name)).alias(name) for name in RATING_FIELDS),
    )
    latest_edits = (
        filter_replacements_and_deletions(edits)
        .groupBy("_id")
        .agg(F.max(edit).alias("edit"))
    )
    return latest_edits.select("_id", "edit.*").select(
        "_id", "edit_id", "edited_at", "deleted", *RATING_FIELDS
    )


class ReviewReplica:
    """A persisted replica of the review collection, kept up to date by merging batches of edits.

    Each row records the last edit applied to it, and deleted reviews are kept as tombstones. So a
    late-arriving older edit can't overwrite a newer one, and a newer replacement restores a deleted
    review with its other fields intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["_id"])

    def start(self, reviews: DataFrame) -> None:
        """Initialize the replica from the unedited reviews. Subsequent calls are no-ops."""
        unedited = reviews.selectExpr(
            "*",
            "'kept' AS origin",
            "CAST(NULL AS bigint) AS edit_id",
            "CAST(NULL AS timestamp) AS edited_at",
            "false AS deleted",
        )
        self.table.create(unedited)

    def merge(self, edits: DataFrame) -> None:
        """Apply a batch of edits, upserting only the changed reviews."""
        with scratch_scope(edits.sparkSession):
            latest_edits = store(get_latest_edits(edits))
            existing = self.table.read(
                matching=latest_edits.bounding(latest_edits.frame.select("_id"))
            )
            edited_fields = ("edit_id", "edited_at", "deleted", *RATING_FIELDS)
            incoming = latest_edits.frame.select(
                "_id", F.struct(*edited_fields).alias("edit")
            )
            is_newer = F.isnull("edit_id") | (
                F.struct("edit.edited_at", "edit.edit_id")
                > F.struct("edited_at", "edit_id")
            )
            origin = F.expr(
                "if(origin IN ('kept', 'replaced'), 'replaced', 'inserted')"
            )
            changed = (
                incoming.join(existing, "_id", "left")
                .filter(is_newer)
                .withColumns({name: F.col("edit")[name] for name in edited_fields})
                .withColumn("origin", origin)
            )
            self.table.upsert(changed.select(existing.columns))

    def read(self) -> DataFrame:
        """Return the non-deleted reviews with their origin: kept, replaced or inserted."""
        return (
            self.table.read()
            .filter("NOT deleted")
            .drop("edit_id", "edited_at", "deleted")
        )


def correct_summary(
    summary: KeyedTable, reviews: DataFrame, edits: DataFrame, as_of: int
) -> None:
    """Update a persisted product summary of `reviews` to reflect all subsequent `edits`.

    A deletion can remove a product's latest or oldest review, which can't be retracted from the
    aggregates. So the summary is recomputed, but only for the affected products. Products with no
    remaining reviews are deleted.
    """
    with scratch_scope(reviews.sparkSession):
        latest_edits = store(get_latest_edits(edits))
        edited_ids = latest_edits.bounding(latest_edits.frame.select("_id")).joinable
        old_keys = reviews.join(edited_ids, "_id", "left_semi").select("asin")
        new_keys = filter_replacements_and_deletions(edits).select("asin")
        affected_keys = store(old_keys.union(new_keys).dropna().distinct())

        eligible = filter_rated_before(reviews, as_of).select("_id", *RATING_FIELDS)
        affected_reviews = join_lookup(
            eligible, affected_keys, ["asin"], "left_semi", spread_by="_id"
        )
        unedited = affected_reviews.join(edited_ids, "_id", "left_anti")
        replaced = filter_rated_before(latest_edits.frame, as_of).select(
            "_id", *RATING_FIELDS
        )
        summary.upsert(
            summarise_products(unedited.unionByName(replaced)),
            removed=affected_keys.frame,
        )


def rating_history(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each review's SCD Type 2 history: numbered versions with valid_from and valid_to.

    Each edit closes the current version, and a replacement opens the next. Among edits with the
    same timestamp, only the one with the highest edit_id applies. Unedited reviews skip the sort.
    """
    version = F.struct(F.expr("edit_type = 'replace' AS opens"), "asin", "overall")
    changes = store(
        filter_replacements_and_deletions(edits)
        .groupBy("_id", F.unix_micros("edited_at").alias("at"))
        .agg(F.max_by(version, "edit_id").alias("version"))
        .select("_id", "at", "version.*")
    )
    originals = reviews.select(
        "_id",
        F.lit(_MIN_TIME_MICROS).alias("at"),
        F.lit(True).alias("opens"),
        "asin",
        "overall",
    )
    edited_ids = changes.bounding(changes.frame.select("_id").distinct()).joinable
    edited = store(originals.join(edited_ids, "_id", "left_semi")).frame
    timelines = with_running(
        changes.frame.unionByName(edited),
        "_id",
        "at",
        _SPAN_BITS,
        {
            "earlier_versions": Running(F.sum, F.col("opens").cast("long")),
            "next_edit": Running(F.min, F.col("at"), "later"),
        },
    )
    unedited = originals.join(edited_ids, "_id", "left_anti")
    versions = timelines.filter("opens").unionByName(unedited, allowMissingColumns=True)
    return versions.select(
        "_id",
        F.expr("CAST(coalesce(earlier_versions, 0) + 1 AS int) AS version_no"),
        "asin",
        "overall",
        _micros_to_timestamp(F.col("at")).alias("valid_from"),
        _micros_to_timestamp(F.col("next_edit")).alias("valid_to"),
    )


def _micros_to_timestamp(micros: Column) -> Column:
    return F.when(micros > _MIN_TIME_MICROS, F.timestamp_micros(micros))
