"""Streaming tests that stop the query after each input batch and restart from its checkpoint."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratingmill.plans.arrivals import RunningSummary
from ratingmill.plans.enrichment import product_catalog
from ratingmill.schema import (
    ARRIVAL_SCHEMA,
    DOCUMENT_LINE_SCHEMA,
    EDIT_SCHEMA,
    EXCLUDED_FIELDS,
)
from ratingmill.sources.tables import KeyedTable, Table
from ratingmill.streaming import edits, intake, ratings, sittings
from ratingmill.streaming.periods import overlaps_batch_times
from ratingmill.streaming.runner import (
    StreamOptions,
    read_file_stream,
    deduplicate_arrivals,
    start,
)
from tests.builders import NAN, REVIEWS_SCHEMA, arrow_table, frame
from tests.comparison import assert_rows

SECONDS_PER_DAY = 86_400
AS_OF = 1000 * SECONDS_PER_DAY
START = datetime(2024, 4, 1, tzinfo=UTC)


class StreamInputDir:
    """Source directory for a file stream, populated by the test."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, rows):
        """Write rows to a new Parquet file and return a streaming DataFrame over the directory."""
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        # Write to a hidden file and rename it so a running query never reads a partial file.
        hidden_path = self.folder / f".{filename}"
        pq.write_table(arrow_table(self.schema, rows), hidden_path)
        hidden_path.rename(self.folder / filename)
        return read_file_stream(self.spark, str(self.folder), self.schema)


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "arrivals", ARRIVAL_SCHEMA)


@pytest.fixture
def edit_feed(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "edits", EDIT_SCHEMA)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "progress"), state_partitions=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def make_review(review_id, asin="P", overall=4.0, time=0, minute=0, reviewer="R"):
    return {
        "_id": review_id,
        "asin": asin,
        "overall": overall,
        "unixReviewTime": time,
        "reviewerID": reviewer,
        "stored_at": START + timedelta(minutes=minute),
    }


def make_edit(edit_id, review_id, minute, edit_type="replace", overall=1.0):
    return (
        edit_id,
        START + timedelta(minutes=minute),
        edit_type,
        review_id,
        "Q",
        overall,
        1,
    )


def remove_last_checkpoint_commit(tmp_path):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = tmp_path / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for filename in (last_commit.name, f".{last_commit.name}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_product_summary_is_idempotent_on_batch_replay(
    spark, arrivals, options, output, tmp_path
):
    original_conf = spark.conf.getAll
    batches = [
        [
            make_review("a", time=900),
            make_review("b", "Q"),
            make_review("c", None),
            make_review("d", time=AS_OF),
        ],
        [make_review("e", overall=1.0, time=-5), make_review("f", overall=NAN)],
    ]
    for rows in batches:
        summary = KeyedTable(spark, output, ratings.SUMMARY_KEYS)
        stream = arrivals.deliver(rows)
        ratings.maintain_product_summary(
            stream, summary, AS_OF, options
        ).awaitTermination()
        remove_last_checkpoint_commit(tmp_path)
    assert_rows(summary.read(), [("P", 2, 2.5, 900, -5), ("Q", 1, 4.0, 0, 0)])
    assert len(summary.versions()) == 2
    assert spark.conf.getAll == original_conf


def test_stream_with_trigger_interval_keeps_ingesting_files(
    spark, arrivals, options, output
):
    summary = KeyedTable(spark, output, ratings.SUMMARY_KEYS, max_changes=1)
    interval_options = replace(options, interval="100 milliseconds")
    query = ratings.maintain_product_summary(
        arrivals.deliver([]), summary, AS_OF, interval_options
    )
    try:
        for count in (1, 2):
            arrivals.deliver([make_review(f"number {count}")])
            # The first call can return based on a listing taken just before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(summary.read().select("asin", "review_count"), [("P", count)])
    finally:
        query.stop()


def test_concurrent_stream_starts_preserve_session_conf(spark, arrivals, tmp_path):
    original_conf = spark.conf.getAll
    stream = arrivals.deliver([make_review("a")])

    def run_and_count_state_partitions(requested_partitions):
        options = StreamOptions(
            str(tmp_path / f"progress-{requested_partitions}"),
            state_partitions=requested_partitions,
        )
        query = start(
            spark, stream.dropDuplicates(["_id"]).writeStream.format("noop"), options
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numShufflePartitions

    with ThreadPoolExecutor() as pool:
        assert list(pool.map(run_and_count_state_partitions, [1, 2, 3])) == [1, 2, 3]
    assert spark.conf.getAll == original_conf


def test_hot_key_is_deduplicated_per_split_before_global_deduplication(
    spark, arrivals, options
):
    for _ in range(2):
        stream = arrivals.deliver([make_review("flood")] * 500)
    query = start(
        spark, deduplicate_arrivals(stream).writeStream.format("noop"), options
    )
    query.awaitTermination()
    by_id, by_split = query.lastProgress.stateOperators
    assert (by_split.numRowsUpdated, by_id.numRowsUpdated) == (2, 1)


def test_late_review_updates_daily_ratings(spark, arrivals, options, output):
    daily_ratings = KeyedTable(spark, output, ratings.DAILY_KEYS)
    batches = [
        [
            make_review("a", time=SECONDS_PER_DAY),
            make_review("b", time=900 * SECONDS_PER_DAY),
            make_review("future", time=2**60),
        ],
        [
            make_review("a", time=SECONDS_PER_DAY),
            make_review("c", overall=1.0, time=2 * SECONDS_PER_DAY - 1),
            make_review("d", time=-1),
        ],
    ]
    for rows in batches:
        ratings.maintain_daily_ratings(
            arrivals.deliver(rows), daily_ratings, AS_OF, options
        ).awaitTermination()
    result_df = daily_ratings.read().selectExpr(
        "unix_date(review_day)", "review_count", "avg_note"
    )
    assert_rows(result_df, [(1, 2, 2.5), (900, 1, 4.0)])


def test_product_enters_top_k_when_leader_rating_drops(
    spark, arrivals, options, output, tmp_path
):
    summary = RunningSummary(spark, str(tmp_path / "summary"), AS_OF)
    summary.start(
        frame(spark, REVIEWS_SCHEMA, [("a", "P", 5.0, 0), ("b", "Q", 4.0, 0)])
    )
    top_products = Table(spark, output)
    for rows, expected_asin in (
        ([make_review("a", overall=1.0)], "P"),
        ([make_review("c", overall=1.0)], "Q"),
    ):
        stream = arrivals.deliver(rows)
        ratings.maintain_best_products(
            stream, summary, top_products, options, k=1
        ).awaitTermination()
        assert_rows(top_products.read().select("place", "asin"), [(1, expected_asin)])


def test_arrivals_are_enriched_exactly_once(spark, arrivals, options, output, tmp_path):
    catalog = product_catalog(frame(spark, REVIEWS_SCHEMA, [("x", "P", 3.0, 7)]))
    enriched = Table(spark, output)
    batches = [
        [make_review("a"), make_review("b", overall=None)],
        [make_review("a"), make_review("c", "new", 2.5, time=None)],
    ]
    for rows in batches:
        stream = arrivals.deliver(rows)
        ratings.enrich_arrivals(stream, catalog, enriched, options).awaitTermination()
        remove_last_checkpoint_commit(tmp_path)
    expected = [("a", "P", 1, 3.0, 4, 7, 7), ("c", "new", None, None, 2, None, None)]
    assert_rows(enriched.read(), expected)


def test_arrivals_are_staged_exactly_once_and_partitioned_by_utc_date(
    spark, arrivals, options, output, tmp_path
):
    batches = [
        [
            make_review("a", " 07", NAN),
            make_review("b", None, minute=-1),
            make_review("late", time=AS_OF),
        ],
        [make_review("a", " 07", NAN), make_review("twin", " 07", NAN)],
    ]
    for rows in batches:
        intake.stage_arrivals(
            arrivals.deliver(rows), output, AS_OF, options
        ).awaitTermination()
        remove_last_checkpoint_commit(tmp_path)
    staged_df = intake.read_staged_arrivals(spark, output)
    assert_rows(
        staged_df.selectExpr("string(stored_day)", "asin", "overall"),
        [
            ("2024-04-01", " 07", NAN),
            ("2024-04-01", " 07", NAN),
            ("2024-03-31", None, 4.0),
        ],
    )
    written_fields = set(spark.read.json(output).columns)
    assert {"vote", "stored_at"} <= written_fields
    assert written_fields.isdisjoint(EXCLUDED_FIELDS)


def test_documents_are_routed_exactly_once(spark, options, output, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "lines", DOCUMENT_LINE_SCHEMA)
    accepted = Table(spark, output)
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    # A synthetic document, deliberately truncated below to produce malformed JSON.
    valid_json = '{"asin": "A", "overall": 4, "unixReviewTime": 1}'
    for rows in (
        [(1, "one", valid_json), (2, "one", valid_json[:9])],
        [(3, "two", valid_json), (4, "two", "{}")],
    ):
        stream = input_dir.deliver(rows)
        intake.route_documents(stream, accepted, quarantine, options).awaitTermination()
        remove_last_checkpoint_commit(tmp_path)
    assert_rows(accepted.read(), [(1, "A", 4.0, 1), (3, "A", 4.0, 1)])
    expected_quarantined = [
        (2, "one", valid_json[:9], "malformed"),
        (4, "two", "{}", "bad_time"),
    ]
    assert_rows(quarantine.read(), expected_quarantined)


def test_latest_edit_wins_regardless_of_arrival_order(
    spark, edit_feed, options, output
):
    latest_edits = KeyedTable(spark, output, edits.LATEST_EDIT_KEYS)
    batches = [
        [
            make_edit(1, "a", 5, "delete"),
            make_edit(2, "b", 5, "delete"),
            make_edit(3, "c", 5, "flag"),
        ],
        [make_edit(4, "a", 4), make_edit(5, "b", 5), make_edit(1, "a", 5, "delete")],
    ]
    for rows in batches:
        edits.maintain_latest_edits(
            edit_feed.deliver(rows), latest_edits, options
        ).awaitTermination()
    result_df = latest_edits.read().select("_id", "edit_id", "deleted", "overall")
    assert_rows(result_df, [("a", 1, True, None), ("b", 5, False, 1.0)])


def test_edits_within_join_window_match_in_either_arrival_order(
    spark, arrivals, edit_feed, options, output, tmp_path
):
    matches = Table(spark, output)
    batches = [
        (
            [make_review("a")],
            [
                make_edit(1, "a", 0),
                make_edit(2, "b", 1440, "delete"),
                make_edit(3, "a", -1),
            ],
        ),
        (
            [make_review("a"), make_review("b", None)],
            [make_edit(1, "a", 0), make_edit(4, "a", 9), make_edit(5, "b", 1441)],
        ),
    ]
    for review_rows, edit_rows in batches:
        streams = arrivals.deliver(review_rows), edit_feed.deliver(edit_rows)
        edits.join_arrivals_to_edits(*streams, matches, options).awaitTermination()
        remove_last_checkpoint_commit(tmp_path)
    assert_rows(
        matches.read(),
        [
            (1, "a", "replace", "P", 4.0, 1.0),
            (2, "b", "delete", None, 4.0, None),
            (4, "a", "replace", "P", 4.0, 1.0),
        ],
    )


def test_late_review_merges_two_sessions(spark, arrivals, options, output, tmp_path):
    table = KeyedTable(spark, output, sittings.SESSION_KEYS)
    review_after_gap = make_review("d", overall=None, minute=90.001)
    batches = [
        [
            make_review("a", minute=0),
            make_review("b", overall=1.0, minute=60),
            make_review("x", reviewer=None),
        ],
        [make_review("a"), make_review("c", overall=NAN, minute=30), review_after_gap],
    ]
    for rows in batches:
        sittings.maintain_sessions(
            arrivals.deliver(rows), table, options
        ).awaitTermination()
        remove_last_checkpoint_commit(tmp_path)
    result_df = sittings.read_sessions(table).selectExpr(
        "unix_seconds(last_at) - unix_seconds(first_at)", "review_count", "avg_note"
    )
    assert_rows(result_df, [(3600, 3, 2.5), (0, 1, None)])


def test_overlap_filter_selects_only_time_ranges_near_batch(spark):
    micros_per_day = SECONDS_PER_DAY * 10**6
    time_col = F.col("at")
    batch_df = frame(
        spark,
        "at bigint",
        [(3 * micros_per_day,), (4 * micros_per_day,), (90 * micros_per_day,)],
    )
    stored_df = spark.range(100).selectExpr("id", f"id * {micros_per_day} AS at")
    result_df = stored_df.filter(
        overlaps_batch_times(batch_df, time_col, micros_per_day, time_col, time_col)
    ).select("id")
    assert_rows(result_df, zip([2, 3, 4, 5, 89, 90, 91]))
    sparse_df = stored_df.filter("id % 2 = 0")
    assert (
        sparse_df.filter(
            overlaps_batch_times(sparse_df, time_col, 0, time_col, time_col)
        ).count()
        == 50
    )


def test_unchanged_sessions_are_not_rewritten(spark, arrivals, options, output):
    table = KeyedTable(spark, output, sittings.SESSION_KEYS)
    for minutes in ([0, 100, 5000], [10, 200]):
        stream = arrivals.deliver(
            [make_review(str(minute), minute=minute) for minute in minutes]
        )
        sittings.maintain_sessions(stream, table, options).awaitTermination()
    assert_rows(table.read().select("review_count"), zip([2, 1, 1, 1]))
    assert_rows(
        table.scan(table.versions()[-1:]).select("review_count").dropna(), zip([2, 1])
    )
