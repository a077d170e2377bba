"""Streaming queries over the edit feed, which is unordered and contains duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingmill.operators.joins import join_lookup
from ratingmill.operators.sieves import split_by_bloom_filter
from ratingmill.plans.edits import filter_replacements_and_deletions, get_latest_edits
from ratingmill.sources.scratch import Stored, store
from ratingmill.sources.tables import KeyedTable, Table
from ratingmill.streaming.periods import overlaps_batch_times
from ratingmill.streaming.runner import StreamOptions, process_batches, write_changes

LATEST_EDIT_KEYS = ("_id",)


def maintain_latest_edits(
    edits_df: DataFrame, output_table: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert the latest edit for each review into a table keyed by LATEST_EDIT_KEYS."""
    return write_changes(get_latest_edits(edits_df), output_table, options)


def join_arrivals_to_edits(
    arrivals_df: DataFrame,
    edits_df: DataFrame,
    output_table: Table,
    options: StreamOptions,
    within: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Append each replacement or deletion made at most `within` after its review was stored.

    A review and its edit may arrive in either order, with unbounded delay. A stream-stream join
    would keep all edits of a review in one task's state. Instead, both feeds are stored in a table
    under the checkpoint directory, and each micro-batch is matched against it with a skew-aware
    join that can spread a heavily edited review across tasks.
    """
    reviews_df = arrivals_df.selectExpr(
        "_id", "unix_micros(stored_at) AS at", "asin", "overall"
    )
    changes_df = filter_replacements_and_deletions(edits_df).selectExpr(
        "_id",
        "unix_micros(edited_at) AS at",
        "edit_id",
        "edit_type",
        "if(edit_type = 'delete', NULL, overall) AS overall",
    )
    events_df = reviews_df.unionByName(changes_df, allowMissingColumns=True)
    history_table = Table(
        arrivals_df.sparkSession, f"{options.checkpoint}/events", events_df.schema
    )
    window_micros = within // timedelta(microseconds=1)
    is_in_window = (F.col("at") - F.col("stored_at")).between(0, window_micros)

    def join_batch(batch: Stored, delivery_id: str) -> None:
        candidates = _with_earlier_events(
            batch, history_table, delivery_id, window_micros
        )
        review_events_df = candidates.frame.filter("edit_id IS NULL").selectExpr(
            "_id",
            "at AS stored_at",
            "asin",
            "overall AS first_overall",
            "is_new AS review_is_new",
        )
        edit_events_df = candidates.frame.filter("edit_id IS NOT NULL").drop("asin")
        # Emit each pair only in the micro-batch that completes it.
        matched_df = (
            join_lookup(
                edit_events_df,
                candidates.bounding(review_events_df),
                ["_id"],
                spread_by="edit_id",
            )
            .filter(is_in_window & F.expr("is_new OR review_is_new"))
            .withColumnRenamed("overall", "new_overall")
            .select(
                "edit_id", "_id", "edit_type", "asin", "first_overall", "new_overall"
            )
        )
        history_table.append(
            candidates.frame.filter("is_new").select(events_df.columns), delivery_id
        )
        output_table.append(matched_df, delivery_id)
        history_table.compact()

    return process_batches(events_df, join_batch, output_table, options)


def _with_earlier_events(
    batch: Stored, history_table: Table, delivery_id: str, window_micros: int
) -> Stored:
    """Union a batch with earlier events it could match, deduplicated and flagged with is_new."""
    events_df = batch.frame.withColumn("is_new", F.lit(True))
    ts = F.col("at")
    if prior_versions := [
        version
        for version in history_table.current()
        if version.delivery != delivery_id
    ]:
        prior_df = history_table.scan(prior_versions).filter(
            overlaps_batch_times(batch.frame, ts, window_micros, ts, ts)
        )
        candidates_df, _ = split_by_bloom_filter(
            prior_df, batch.bounding(batch.frame.select("_id").distinct())
        )
        events_df = events_df.unionByName(
            candidates_df.withColumn("is_new", F.lit(False))
        )
    return store(
        events_df.groupBy(batch.frame.columns).agg(F.expr("bool_and(is_new) AS is_new"))
    )
