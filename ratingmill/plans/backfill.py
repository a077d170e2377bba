"""Backfill the output of a whole schedule of past runs in a single pass over the reviews.

`runs` is always an ascending list of distinct run times. A product's statistics change at only a
few of them, so they are computed once per change, with a validity interval from first_run to
last_run (both inclusive indexes into `runs`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingmill.functions.planning import lookup_by_index
from ratingmill.functions.times import half_year_index, review_day
from ratingmill.operators.numbering import add_row_numbers
from ratingmill.operators.ranking import best_rated_order, top_per_run
from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.statistics import count_and_sum, totals
from ratingmill.operators.timeline import with_bucket_index
from ratingmill.run_time import half_year_of, months_before
from ratingmill.schema import LIST_LENGTH
from ratingmill.sources import files
from ratingmill.sources.scratch import scratch_scope
from ratingmill.sources.tables import empty_frame

BACKFILL_SCHEMA = (
    "as_of bigint, asin string, game_id bigint, review_count bigint, avg_note double, "
    "latest_note bigint, oldest_note bigint"
)


def with_first_run(
    reviews: DataFrame, runs: Sequence[int], since: int | None = None
) -> DataFrame:
    """Filter to reviews included in any run and add first_run, the index of the next run."""
    eligible = (
        filter_rated_before(reviews, runs[-1], since) if runs else reviews.limit(0)
    )
    return with_bucket_index(eligible, "unixReviewTime", runs, "first_run")


def all_time_statistics(reviews: DataFrame, runs: Sequence[int]) -> DataFrame:
    """Compute cumulative statistics per product. Window partitions have at most one row per run."""
    increments = (
        with_first_run(reviews, runs).groupBy("asin", "first_run").agg(*totals())
    )
    cumulative_window = Window.partitionBy("asin").orderBy("first_run")
    review_count = F.sum("review_count").over(cumulative_window)
    return increments.select(
        "asin",
        "first_run",
        _last_run_before_change(len(runs)).alias("last_run"),
        review_count.alias("review_count"),
        (F.sum("rating_sum").over(cumulative_window) / review_count).alias("avg_note"),
        F.max("latest_note").over(cumulative_window).alias("latest_note"),
        F.min("oldest_note").over(cumulative_window).alias("oldest_note"),
    )


def six_month_statistics(reviews: DataFrame, runs: Sequence[int]) -> DataFrame:
    """Compute each product's review count and mean over the six calendar months before each run.

    Subtracting expired reviews would introduce floating-point errors that break ties between equal
    means. However, a run's six-month window always spans the end of one half-year and the start of
    the next. So within the runs of a half-year, a forward cumulative sum covers that half-year's
    own reviews, and a backward one covers those carried over from the previous half-year.
    """
    window_starts = [months_before(as_of) for as_of in runs]
    half_years = [half_year_of(as_of) for as_of in runs]
    bucketed = with_first_run(reviews, runs, since=min(window_starts, default=None))
    bucket_totals = (
        with_bucket_index(bucketed, "unixReviewTime", window_starts, "aged_out")
        .groupBy(
            "asin",
            "first_run",
            "aged_out",
            half_year_index(review_day()).alias("written_in"),
        )
        .agg(*count_and_sum())
        .filter("first_run < aged_out")
    )
    # Each bucket emits three events: one for the forward sum at its first run, one for the backward
    # sum at its last run, and a change marker at the run where it expires.
    events = bucket_totals.selectExpr(
        "asin",
        "written_in",
        "review_count",
        "rating_sum",
        "stack(3, first_run, 0, aged_out - 1, 1, aged_out, NULL) AS (run, half_years_old)",
    ).select(
        F.col("run").alias("first_run"),
        lookup_by_index(half_years, F.col("run")).alias("half"),
        "*",
    )
    current_half_filter = "FILTER (WHERE half_years_old = 0 AND half = written_in)"
    previous_half_filter = "FILTER (WHERE half_years_old = 1 AND half = written_in + 1)"
    changes = (
        events.filter(F.col("first_run") < len(runs))
        .repartition("asin")
        .groupBy("asin", "half", "first_run")
        .agg(
            F.expr(
                f"coalesce(sum(review_count) {current_half_filter}, 0) AS own_count"
            ),
            F.expr(f"coalesce(sum(rating_sum) {current_half_filter}, 0) AS own_sum"),
            F.expr(
                f"coalesce(sum(review_count) {previous_half_filter}, 0) AS carried_count"
            ),
            F.expr(
                f"coalesce(sum(rating_sum) {previous_half_filter}, 0) AS carried_sum"
            ),
        )
    )
    forward_window = Window.partitionBy("asin", "half").orderBy("first_run")
    backward_window = Window.partitionBy("asin", "half").orderBy(F.desc("first_run"))
    review_count = F.sum("own_count").over(forward_window) + F.sum(
        "carried_count"
    ).over(backward_window)
    rating_sum = F.sum("own_sum").over(forward_window) + F.sum("carried_sum").over(
        backward_window
    )
    return changes.select(
        "asin",
        "first_run",
        _last_run_before_change(len(runs)).alias("last_run"),
        review_count.alias("review_count"),
        F.try_divide(rating_sum, review_count).alias("avg_note"),
    ).filter("review_count > 0")


def backfill_summaries(reviews: DataFrame, runs: Sequence[int], path: str) -> DataFrame:
    """Write each run's product summary, with game ids, to the partition `path`/as_of=<run time>.

    Rerunning overwrites only the partitions of these runs. Returns their rows, read back from
    `path`.
    """
    spark = reviews.sparkSession
    empty_summary = empty_frame(spark, BACKFILL_SCHEMA)
    run = F.col("run")
    per_run = all_time_statistics(reviews, runs).withColumn(
        "run", F.explode(F.sequence("first_run", "last_run"))
    )
    with scratch_scope(spark):
        # Number rows globally across all runs, then subtract each run's offset.
        numbered = add_row_numbers(
            per_run.drop("first_run", "last_run"), ["run", "asin"], "game_id"
        )
        first_ids = dict(numbered.frame.groupBy("run").min("game_id").collect())
        offsets = [first_ids.get(index, 1) - 1 for index in range(len(runs))]
        summaries = numbered.frame.withColumns(
            {
                "as_of": lookup_by_index(runs, run),
                "game_id": F.col("game_id") - lookup_by_index(offsets, run),
            }
        )
        writer = summaries.select(empty_summary.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, mode="overwrite", partitionBy="as_of")
    # Dynamic partition overwrite skips runs that no longer have rows, so clear them explicitly.
    for index, as_of in enumerate(runs):
        if index not in first_ids and files.exists(spark, f"{path}/as_of={as_of}"):
            empty_summary.drop("as_of").write.parquet(
                f"{path}/as_of={as_of}", mode="overwrite"
            )
    written = spark.read.schema(BACKFILL_SCHEMA).parquet(path)
    return written.filter(F.col("as_of").isin(list(runs))).select(empty_summary.columns)


def top_products_per_run(
    reviews: DataFrame, runs: Sequence[int], k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top k products by all-time mean rating for each run."""
    product_stats = all_time_statistics(reviews, runs).drop(
        "latest_note", "oldest_note"
    )
    as_of = lookup_by_index(runs, F.col("run")).alias("as_of")
    top_products = top_per_run(product_stats, len(runs), best_rated_order(), k)
    return top_products.select(as_of, "place", "asin", "review_count", "avg_note")


def top_product_streaks(
    reviews: DataFrame, runs: Sequence[int], k: int = LIST_LENGTH
) -> DataFrame:
    """Return each streak of consecutive runs with a product in the top k by six-month mean."""
    top_products = top_per_run(
        six_month_statistics(reviews, runs), len(runs), best_rated_order(), k
    )
    # Gaps and islands: the run index minus the row number is constant within a streak.
    streak_id = F.col("run") - F.row_number().over(
        Window.partitionBy("asin").orderBy("run")
    )
    return (
        top_products.withColumn("spell", streak_id)
        .groupBy("asin", "spell")
        .agg(
            lookup_by_index(runs, F.min("run")).alias("first_as_of"),
            lookup_by_index(runs, F.max("run")).alias("last_as_of"),
            F.count("*").alias("runs"),
            F.min("place").alias("best_place"),
        )
        .drop("spell")
    )


def _last_run_before_change(run_count: int) -> Column:
    product_window = Window.partitionBy("asin").orderBy("first_run")
    return F.lead("first_run", default=run_count).over(product_window) - 1
