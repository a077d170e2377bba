"""Entry points for running the batch jobs on a data directory.

Each writes to a new temporary directory and reads the output back. To publish to a persistent
location, call the underlying job directly.
"""

import json
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingmill.functions.times import epoch_seconds
from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.spreading import repartition_small_scan
from ratingmill.operators.statistics import summarise_products
from ratingmill.plans import (
    arrivals,
    backfill,
    cleaning,
    edits,
    enrichment,
    game_ids,
    jobs,
    loads,
)
from ratingmill.plans.raw_loads import load_ragged_records
from ratingmill.plans.snapshot_history import SnapshotHistory
from ratingmill.reports.products import best_products
from ratingmill.run_time import months_before, to_epoch
from ratingmill.schema import (
    PUBLISHED_COLUMNS,
    PUBLISHED_SCHEMA,
    RATING_FIELDS,
    RECENT_MONTHS,
)
from ratingmill.sources.dataset import (
    COLLECTION_END,
    FEED_END,
    RUN_TIME,
    read_reviews,
    read_table,
    read_reviews_with_all_fields,
)
from ratingmill.sources.documents import array_records, flatten_records
from ratingmill.sources.scratch import new_scratch_path
from ratingmill.sources.snapshots import StagingArea
from ratingmill.sources.tables import KeyedTable, Table, empty_frame

# Run times for the strict loads: an early run, the default run, and one that predates all reviews.
STRICT_RUN_TIMES = (to_epoch("2017-01-01"), RUN_TIME, 0)


def enriched_ratings(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Compute the full load's output directly from the source collection."""
    return enrichment.enrich_ratings(
        filter_rated_before(read_reviews(spark, data_dir), as_of)
    )


def best_ratings(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Compute the daily job's 15 output rows directly from the source collection."""
    return enrichment.best_ratings(
        filter_rated_before(read_reviews(spark, data_dir), as_of)
    )


def traced_ratings(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return each published row with the id and product key of its source review."""
    reviews = filter_rated_before(read_reviews(spark, data_dir), as_of)
    return enrichment.with_product_statistics(reviews).select(
        "_id", "asin", *PUBLISHED_COLUMNS
    )


def stage_snapshot(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Stage and return a JSON snapshot of the reviews written before `as_of`."""
    return (
        _temp_staging_area(spark)
        .stage(read_reviews_with_all_fields(spark, data_dir), as_of)
        .read()
    )


def stage_undeclared_fields(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Stage the exported documents without a schema and flatten them to one row per value."""
    lines = repartition_small_scan(
        read_table(spark, data_dir, "review_documents").select("doc")
    )
    staged = _temp_staging_area(spark).stage_documents(lines, as_of).read()
    return flatten_records(staged.select("unixReviewTime", "record")).selectExpr(
        "unixReviewTime",
        "path",
        "if(kind IN ('integer', 'float'), 'number', kind) AS kind",
        "if(kind IN ('string', 'boolean'), string(value), NULL) AS text_value",
        "if(kind IN ('integer', 'float'), double(value), NULL) AS number_value",
    )


def first_load(spark: SparkSession, data_dir: str, as_of: int = RUN_TIME) -> DataFrame:
    """Run the full load, enriching each review with its product's id, mean rating and time span."""
    destination = _temp_destination(spark)
    with suppress(loads.EmptySnapshotError):
        loads.full_load(
            read_reviews_with_all_fields(spark, data_dir),
            _temp_staging_area(spark),
            destination,
            as_of,
        )
    return destination.read()


def settled_reviews_load(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Run a full load restricted to reviews more than six calendar months old."""
    reviews = read_reviews_with_all_fields(spark, data_dir)
    destination = _temp_destination(spark)
    policy = loads.LoadPolicy(min_age_months=RECENT_MONTHS)
    with suppress(loads.EmptySnapshotError):
        loads.full_load(reviews, _temp_staging_area(spark), destination, as_of, policy)
    return destination.read()


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Run the daily job, which publishes the first 15 reviews of the top-rated products."""
    destination = _temp_destination(spark)
    with suppress(loads.EmptySnapshotError):
        loads.daily_load(
            read_reviews_with_all_fields(spark, data_dir),
            _temp_staging_area(spark),
            destination,
            as_of,
        )
    return destination.read()


def daily_full_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table after two daily loads with no row limit, the second including arrivals."""
    staging = _temp_staging_area(spark)
    destination = _temp_destination(spark)
    reviews = read_reviews_with_all_fields(spark, data_dir)
    all_reviews = arrivals.with_arrivals(
        reviews, read_table(spark, data_dir, "review_arrivals")
    )
    for source, as_of in ((reviews, COLLECTION_END), (all_reviews, FEED_END)):
        with suppress(loads.EmptySnapshotError):
            loads.daily_load(source, staging, destination, as_of, limit=None)
    return destination.read()


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three strict loads into one table and report the outcome and table counts after each."""
    staging = _temp_staging_area(spark)
    destination = _temp_destination(spark)
    reviews = read_reviews_with_all_fields(spark, data_dir)
    strict_policy = loads.LoadPolicy(strict=True)

    def attempt_load(as_of: int) -> DataFrame:
        try:
            validation = loads.full_load(
                reviews, staging, destination, as_of, strict_policy
            )
            outcome = "published"
        except loads.LoadRejectedError as exc:
            validation = exc.validation
            outcome = (
                "empty" if isinstance(exc, loads.EmptySnapshotError) else "rejected"
            )
        return destination.read().agg(
            F.lit(as_of).cast("long").alias("as_of"),
            F.lit(validation.staged_rows).cast("long").alias("staged_rows"),
            F.lit(validation.missing_key).cast("long").alias("missing_key"),
            F.lit(validation.bad_rating).cast("long").alias("bad_rating"),
            F.lit(outcome).alias("outcome"),
            F.count("*").alias("table_rows"),
            F.count_distinct("game_id").alias("table_games"),
        )

    return reduce(DataFrame.union, map(attempt_load, STRICT_RUN_TIMES))


def run_latest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each load job at its latest requested run time and report staging and output metrics."""
    destinations = {job_name: _temp_destination(spark) for job_name in jobs.JOBS}
    requests = read_table(spark, data_dir, "job_runs")
    reviews = read_reviews_with_all_fields(spark, data_dir)
    report = empty_frame(
        spark,
        "job_name string, as_of bigint, staged_rows bigint, invalid_rows bigint, "
        "published_rows bigint, published_games bigint, best_avg_note double",
    )
    for job_name, run in jobs.run_latest(
        requests, reviews, _temp_staging_area(spark), destinations
    ).items():
        run_info = (
            job_name,
            run.as_of,
            run.validation.staged_rows,
            run.validation.invalid_rows,
        )
        output_aggs = (F.count("*"), F.count_distinct("game_id"), F.max("avg_note"))
        report = report.union(
            destinations[job_name].read().agg(*map(F.lit, run_info), *output_aggs)
        )
    return report


def run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff, six-month boundary and snapshot label of each requested run."""
    runs = jobs.with_run_parameters(read_table(spark, data_dir, "job_runs"))
    return runs.select("run_id", "as_of", "six_months_back", "run_label")


def load_ragged_snapshot(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Load a run's staged records with an inferred schema and count non-null values per column."""
    staged = read_table(spark, data_dir, "snapshot_files")
    run_files = staged.filter(
        F.col("logical_date") == F.timestamp_seconds(F.lit(as_of))
    )
    table = _table(spark)
    columns = load_ragged_records(
        array_records(repartition_small_scan(run_files)), table
    )
    if not columns:
        return empty_frame(
            spark, "column_name string, filled_rows bigint, total_rows bigint"
        )
    not_null_sql = ", ".join(f"`{column}` IS NOT NULL" for column in columns.values())
    field_names = F.from_json(F.lit(json.dumps(list(columns))), "array<string>")
    return (
        table.read()
        .selectExpr(f"posexplode(array({not_null_sql})) AS (position, filled)")
        .groupBy("position")
        .agg(
            F.expr("count_if(filled) AS filled_rows"), F.expr("count(*) AS total_rows")
        )
        .select(
            F.get(field_names, "position").alias("column_name"),
            "filled_rows",
            "total_rows",
        )
    )


def compact_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot history from the earlier runs, then incrementally merge the latest run."""
    staged = read_table(spark, data_dir, "snapshot_files")
    run_time = epoch_seconds(F.col("logical_date"))
    latest_run_time = F.lit(staged.agg(F.max(run_time)).first()[0])
    history = SnapshotHistory(spark, new_scratch_path(spark))
    history.extend(staged.filter(run_time < latest_run_time))
    history.extend(staged)
    return history.read()


def recent_top_products(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Publish the 15 top-rated products of the last six calendar months."""
    table = _table(spark)
    table.replace(
        best_products(read_reviews(spark, data_dir), as_of, months=RECENT_MONTHS)
    )
    return table.read()


def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reviews that would fail a load or be silently dropped, with the reasons."""
    quarantine = _table(spark)
    cleaning.quarantine_invalid_reviews(
        read_reviews(spark, data_dir), _table(spark), quarantine
    )
    return quarantine.read().select("_id", "asin", "reasons")


def drop_reimported_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reviews and count how many times each was imported."""
    table = _table(spark)
    table.replace(cleaning.deduplicate_reviews(read_reviews(spark, data_dir)))
    return table.read().select("_id", *RATING_FIELDS, "copies")


def repair_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed product keys and invalid timestamps, and return the changed reviews."""
    table = _table(spark)
    table.replace(cleaning.repair(read_reviews(spark, data_dir)))
    return (
        table.read()
        .filter("repairs != ''")
        .select("_id", "asin", "unixReviewTime", "repairs")
    )


def game_id_dictionary(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Return the full load's mapping from product key to game id."""
    catalog = enrichment.product_catalog(
        filter_rated_before(read_reviews(spark, data_dir), as_of)
    )
    return catalog.frame.select("asin", "game_id")


def game_id_remap(
    spark: SparkSession, data_dir: str, as_of: int = RUN_TIME
) -> DataFrame:
    """Map the game ids from the load six months earlier to those of the current load."""
    return game_ids.remap_game_ids(
        read_reviews(spark, data_dir), months_before(as_of), as_of
    )


def stable_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game id registry from past full loads, then extend it with the latest load."""
    reviews = read_reviews(spark, data_dir)
    run_times = _read_run_times(spark, data_dir, "first_load")
    registry = game_ids.GameIdRegistry(spark, new_scratch_path(spark))
    registry.register(reviews, run_times[:-1])
    registry.register(reviews, run_times[-1:])
    return registry.read()


def backfill_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product summary as of each past full load."""
    run_times = _read_run_times(spark, data_dir, "first_load")
    return backfill.backfill_summaries(
        read_reviews(spark, data_dir), run_times, new_scratch_path(spark)
    )


def backfill_daily_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 15 top-rated products for every daily run."""
    run_times = _read_run_times(spark, data_dir, "daily_refresh")
    return backfill.top_products_per_run(read_reviews(spark, data_dir), run_times)


def top_list_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each product entered and left the daily top list for the trailing six months."""
    run_times = _read_run_times(spark, data_dir, "daily_refresh")
    return backfill.top_product_streaks(read_reviews(spark, data_dir), run_times)


def retract_edits_from_summary(
    spark: SparkSession, data_dir: str, as_of: int = FEED_END
) -> DataFrame:
    """Apply review edits to the stored product summary and return it with old and new counts."""
    reviews = read_reviews(spark, data_dir)
    summary = KeyedTable(spark, new_scratch_path(spark), ["asin"])
    summary.replace(summarise_products(filter_rated_before(reviews, as_of)))
    old_counts = summary.read().selectExpr("asin", "review_count AS old_count")
    edits.correct_summary(
        summary, reviews, read_table(spark, data_dir, "review_edits"), as_of
    )
    return old_counts.join(summary.read(), "asin", "full").selectExpr(
        "asin",
        "coalesce(old_count, 0) AS old_count",
        "coalesce(review_count, 0) AS new_count",
        "avg_note",
        "latest_note",
        "oldest_note",
    )


def review_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each review's rating with its validity interval."""
    edit_feed = read_table(spark, data_dir, "review_edits")
    table = _table(spark)
    table.replace(edits.rating_history(read_reviews(spark, data_dir), edit_feed))
    return table.read()


def archive_reviews_by_month(
    spark: SparkSession, data_dir: str, as_of: int = FEED_END
) -> DataFrame:
    """Archive the source collection and the arrivals feed, and return counts per month."""
    archive = arrivals.MonthlyArchive(spark, new_scratch_path(spark), horizon=as_of)
    archive.add(read_reviews(spark, data_dir), "collection", unique=True)
    archive.add(read_table(spark, data_dir, "review_arrivals"), "feed")
    return (
        archive.read()
        .groupBy("review_month")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("count_if(origin = 'feed') AS added_count"),
            F.expr("count(DISTINCT asin) AS product_count"),
        )
    )


def _read_run_times(spark: SparkSession, data_dir: str, job_name: str) -> list[int]:
    return jobs.run_times(read_table(spark, data_dir, "job_runs"), job_name)


def _temp_staging_area(spark: SparkSession) -> StagingArea:
    return StagingArea(spark, new_scratch_path(spark))


def _temp_destination(spark: SparkSession) -> Table:
    return Table(spark, new_scratch_path(spark), PUBLISHED_SCHEMA)


def _table(spark: SparkSession) -> Table:
    return Table(spark, new_scratch_path(spark))
