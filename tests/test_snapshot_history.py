"""Test the snapshot history of staged runs using synthetic files, one deliberately corrupted."""

import json
from datetime import UTC, datetime

from ratingmill.plans.snapshot_history import ExtensionResult, SnapshotHistory
from tests.builders import frame
from tests.comparison import assert_rows


def make_json_body(*asins):
    return json.dumps(
        [{"asin": asin, "overall": 4, "unixReviewTime": 1} for asin in asins]
    )


def make_staging_df(spark, *files):
    rows = [(datetime.fromtimestamp(run_time, UTC), body) for run_time, body in files]
    return frame(spark, "logical_date timestamp, body string", rows)


def test_validity_intervals_close_on_duplicate_count_change_or_empty_snapshot(
    spark, tmp_path
):
    history = SnapshotHistory(spark, str(tmp_path))
    truncated_json = make_json_body("C")[:-1]
    initial_files = [
        (10, make_json_body("A", "B")),
        (20, make_json_body("A", "B", 7)),
        (20.5, make_json_body("B")),
        (20, truncated_json),
    ]
    assert history.extend(make_staging_df(spark, *initial_files)) == ExtensionResult(
        [10, 20], 1, 1
    )
    all_files_df = make_staging_df(
        spark,
        *initial_files,
        (30, make_json_body("A")),
        (40, "[]"),
        (50, make_json_body("A"))
    )
    assert history.extend(all_files_df) == ExtensionResult([30, 40, 50], 0, 0)
    assert history.extend(all_files_df) == ExtensionResult([], 0, 0)
    assert_rows(
        history.read().select("asin", "copies", "first_as_of", "end_as_of"),
        [("A", 1, 10, 40), ("A", 1, 50, None), ("B", 1, 10, 20), ("B", 2, 20, 30)],
    )
    assert_rows(
        history.ratings_at(20), [("A", None, 1, 4.0, 1), ("B", None, 1, 4.0, 2)]
    )
