"""Test the predefined queries against hand-computed results, each covering a tie or a boundary.

All input data is synthetic.
"""

import json
from datetime import UTC, date, datetime
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratingmill.ready_made import QUERIES
from ratingmill.run_time import to_epoch
from ratingmill.sources.dataset import COLLECTION_END, RUN_TIME, TABLE_SCHEMAS
from tests.builders import NAN, arrow_table
from tests.comparison import assert_same_table, run_checks_concurrently

SECONDS_PER_DAY = 86_400
JULY = to_epoch("2023-07-01")
DECEMBER = to_epoch("2023-12-01")


class Example(NamedTuple):
    """Input reviews (asin, overall, time, extra fields), expected rows and other tables by name."""

    reviews: list[tuple]
    expected: list[tuple]
    tables: dict[str, list] = {}


def to_utc_datetime(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_review(index, asin, overall, time, extra_fields=None):
    epoch_seconds = to_epoch(time) if isinstance(time, str) else time
    base_fields = {
        "_id": f"r{index}",
        "asin": asin,
        "overall": overall,
        "unixReviewTime": epoch_seconds,
    }
    return base_fields | (extra_fields or {})


def reviewer_fields(reviewer_id):
    return {"reviewerID": reviewer_id}


def platform_fields(platform, verified=None):
    return {"style": {"platform": platform}, "verified": verified}


def make_staging_row(run_time, *records):
    field_names = ("asin", "overall", "unixReviewTime", "summary")
    return (
        0,
        to_utc_datetime(run_time),
        json.dumps([dict(zip(field_names, record)) for record in records]),
    )


EXAMPLES = {
    "top_products": Example(
        [
            *((f"P{n:02d}", 4, 1) for n in range(15)),
            *[
                ("a", 9, RUN_TIME - 1),
                ("a", 1, 2),
                ("a", 1, RUN_TIME),
                ("Z", 5, 3),
                ("Z", NAN, 4),
            ],
        ],
        [
            (1, "Z", 1, 5, 3, 3),
            (2, "a", 2, 5, RUN_TIME - 1, 2),
            *((n + 3, f"P{n:02d}", 1, 4, 1, 1) for n in range(13)),
        ],
    ),
    "recent_top_products": Example(
        [
            ("B", 3, JULY),
            ("B", 5, JULY - 1),
            ("A", 3, RUN_TIME - 1),
            ("C", 5, RUN_TIME),
        ],
        [(1, "A", 1, 3, RUN_TIME - 1, RUN_TIME - 1), (2, "B", 1, 3, JULY, JULY)],
    ),
    "six_month_split": Example(
        [
            (None, 1, 1677542399),
            ("A", 2, 1677542400),
            ("A", 3, 1693495800),
            ("A", 4, None),
        ],
        [("r0", None, 1, 1677542399, "older"), ("r1", "A", 2, 1677542400, "recent")],
    ),
    "settled_reviews_load": Example(
        [("B", 4.5, JULY - 1), ("B", 1.5, 5), ("B", 1, JULY), ("A", 1, JULY)],
        [(1, 3, 4, JULY - 1, 5), (1, 3, 1, JULY - 1, 5)],
    ),
    "weighted_top_products_by_year": Example(
        [
            *[("B", 5, 0), ("A", 5, 0), *[("C", 4.5, 0)] * 2, *[("D", 1.25, 0)] * 4],
            *[("A", 2, "1971-01-01"), ("A", 1, -1)],
        ],
        [
            (1970, 1, "C", 2, 4.5, 39 / 12),
            (1970, 2, "A", 1, 5, 35 / 11),
            (1970, 3, "B", 1, 5, 35 / 11),
            (1970, 4, "D", 4, 1.25, 35 / 14),
            (1971, 1, "A", 1, 2, 2),
        ],
    ),
    "recent_versus_older_rating": Example(
        [
            *[("A", 2, JULY - 1), ("A", 3, JULY), ("B", 4, 0), ("B", 4 + 1e-10, JULY)],
            *[
                ("C", 1, JULY),
                ("D", 1, 0),
                ("D", 5, RUN_TIME),
                ("E", 2, 0),
                ("E", 1, JULY),
            ],
        ],
        [
            ("A", 1, 1, 2, 3, "up"),
            ("B", 1, 1, 4, 4, "steady"),
            ("C", 0, 1, None, 1, "new"),
            ("D", 1, 0, 1, None, "dormant"),
            ("E", 1, 1, 2, 1, "down"),
        ],
    ),
    "rating_distribution": Example(
        [
            *(("A", x, 0) for x in (0.5, 4.75, 5.5, 6)),
            *(("B", x, 0) for x in (1, 2, 2, NAN)),
        ],
        [("A", 0, 0, 0, 1, 1, 2, 5.125), ("B", 1, 2, 0, 0, 0, 0, 2)],
    ),
    "one_vote_product_summary": Example(
        [
            ("A", 5, 2, reviewer_fields("R")),
            ("A", 1, 2, reviewer_fields("R")),
            ("A", 4, 1, reviewer_fields("R")),
            *[("A", 2.5, 0)] * 2,
        ],
        [("A", 5, 3, 3, 2)],
    ),
    "platform_year_totals": Example(
        [
            ("A", 5, 0, platform_fields("PC", True)),
            ("A", 3, "1971-01-01", platform_fields("PC")),
            ("B", 1, 0),
            ("C", 1, -1),
        ],
        [
            ("platform_year", "PC", "1970", 1, 1, 5, 5),
            ("platform_year", "PC", "1971", 1, 1, 3, None),
            ("platform_year", "(unknown)", "1970", 1, 1, 1, None),
            ("platform", "PC", "(all)", 2, 1, 4, 5),
            ("platform", "(unknown)", "(all)", 1, 1, 1, None),
            ("year", "(all)", "1970", 2, 2, 3, 5),
            ("year", "(all)", "1971", 1, 1, 3, None),
            ("total", "(all)", "(all)", 3, 2, 3, 5),
        ],
    ),
    "late_review_impact": Example(
        [("A", 5, 9), ("A", NAN, 9)],
        [("A", 1, 1, 5, 3, 2), ("B", 0, 1, None, 4, 3)],
        {
            "review_arrivals": [
                *[make_review(7, "A", 1, 2)] * 2,
                make_review(1, "A", 1, 1),
                make_review(8, "B", 4, 3),
                make_review(9, "C", 4, COLLECTION_END),
            ]
        },
    ),
    "snapshot_audit": Example(
        [],
        [(9, 2, 1, 3, 1, 1, 2, 1), (20, 1, 0, 0, 0, 0, 0, 0)],
        {
            "snapshot_files": [
                make_staging_row(9, ("A", 4, 8, None), (7, 4, 9), ("A", "4", "1")),
                (1, to_utc_datetime(9.5), "[{}"),
                make_staging_row(20),
            ]
        },
    ),
    "snapshot_diff": Example(
        [],
        [
            ("B", 1, 2, 2, 1, "removed"),
            ("C", DECEMBER - 1, 3, 0, 1, "backdated"),
            ("C", DECEMBER, 3, 0, 1, "added"),
        ],
        {
            "snapshot_files": [
                make_staging_row(DECEMBER, ("A", 4, 1), ("B", 2, 1), ("B", 2, 1)),
                make_staging_row(RUN_TIME, ("A", 4.0, 1), ("B", 2, 1), ("B", "2", 1)),
                make_staging_row(RUN_TIME, ("C", 3, DECEMBER - 1), ("C", 3, DECEMBER)),
            ]
        },
    ),
    "reviewer_profiles": Example(
        [
            *[
                ("A", 5, 1, reviewer_fields("R")),
                ("A", 3, 2, reviewer_fields("R")),
                ("A", 1, 3),
            ],
            *[
                ("B", 1, 4, reviewer_fields("R")),
                ("B", 4, 5, reviewer_fields("S")),
                ("C", 2, 6, reviewer_fields("T")),
            ],
        ],
        [("R", 3, 2, 3, 4, 1, 2), ("S", 1, 1, 4, 5, 5, 1), ("T", 1, 1, 2, 6, 6, None)],
    ),
    "trailing_six_month_rating": Example(
        [
            ("A", 1, "2023-02-27T23:59:59"),
            ("A", 2, "2023-02-28"),
            *[("A", 5, "2023-08-31")] * 2,
        ],
        [
            ("A", date(2023, 2, 27), 1, date(2022, 8, 27), 1, 1),
            ("A", date(2023, 2, 28), 1, date(2022, 8, 28), 2, 1.5),
            ("A", date(2023, 8, 31), 2, date(2023, 2, 28), 3, 4),
        ],
    ),
    "monthly_rating_trend": Example(
        [
            ("A", 1, "2022-12-31T23:59:59"),
            *[("A", 4, "2023-01-01")] * 2,
            ("A", 5, "2023-03-01"),
        ],
        [
            ("A", date(2022, 12, 1), 1, 1, None, 1),
            ("A", date(2023, 1, 1), 2, 4, 1, 3),
            ("A", date(2023, 3, 1), 1, 5, None, 3.5),
        ],
    ),
    "review_bombing_days": Example(
        [
            *[("A", 2, 0)] * 30,
            *[("A", 2, 30 * SECONDS_PER_DAY), ("A", 1, 31 * SECONDS_PER_DAY)] * 5,
            *[("A", 2.5, 31 * SECONDS_PER_DAY), ("B", 2.5, 0), *[("B", 1, 0)] * 4],
        ],
        [("A", date(1970, 1, 1), 30, 30, 0, None), ("A", date(1970, 2, 1), 6, 5, 5, 2)],
    ),
    "batch_product_inspection": Example(
        [
            ("A", 1, None),
            ("A", None, RUN_TIME),
            ("A", 1, RUN_TIME),
            ("B", 1, None),
            (None, 1, 0),
        ],
        [(1, "A", 3, "r1", "r2"), (2, "a", 0), (3, None, 0), (4, "B", 1, "r3")],
        {
            "lookup_requests": [
                (1, "A", to_utc_datetime(0)),
                (2, "a"),
                (3, None),
                (4, "B"),
            ]
        },
    ),
    "product_rating_as_of": Example(
        [("A", 1, 5), ("A", 4, 9), ("A", 4, 9), ("A", NAN, 1), ("B", 5, 1)],
        [(1, "A", 1, 1, 5, 5), (2, "A", 3, 3, 9, 5), (3, "A", 0), (4, "A", 0)],
        {
            "lookup_requests": [
                (1, "A", to_utc_datetime(9.5)),
                (2, "A", to_utc_datetime(10)),
                (3, "A", to_utc_datetime(5)),
                (4, "A"),
            ]
        },
    ),
    "most_helpful_reviews": Example(
        [
            ("A", 1, 1, {"vote": "1,024"}),
            *[("A", 2, 1, {"vote": "9"}), ("A", 3, 2, {"vote": "9"})],
            *[("B", 4, 1, {"vote": " 7"}), ("B", 5, 1), ("B", 1, 1)],
        ],
        [
            ("A", 1, "r0", 1024, 1),
            ("A", 2, "r2", 9, 3),
            ("B", 1, "r3", 0, 4),
            ("B", 2, "r4", 0, 5),
        ],
    ),
    # Each bias is (2 - other bias) / 3, so a product's bias is 1/2 + 3/2 / 9^n after n iterations.
    "bias_adjusted_ratings": Example(
        [
            ("A", 5, 0, reviewer_fields("R")),
            ("B", 1, 0, reviewer_fields("S")),
            ("A", 1, 0),
            ("A", 1, RUN_TIME, reviewer_fields("R")),
        ],
        [("A", 1, 5, 3.5 + 1.5 / 9**10), ("B", 1, 1, 2.5 - 1.5 / 9**10)],
    ),
    "game_id_remap": Example(
        [
            ("A", 1, 0),
            ("B", 1, JULY),
            ("a", 1, JULY - 1),
            ("C", NAN, 0),
            ("D", 1, RUN_TIME),
        ],
        [("A", 1, 1, "same"), ("B", None, 2, "new"), ("a", 2, 3, "renumbered")],
    ),
    "top_list_spells": Example(
        [
            ("B", 3, "2023-01-01"),
            ("A", 3, "2023-01-01T12:00:00"),
            ("B", 1, "2023-08-01"),
        ],
        [
            ("A", to_epoch("2023-01-02"), JULY, 2, 1),
            ("B", to_epoch("2023-01-02"), JULY, 2, 2),
            ("B", DECEMBER, DECEMBER, 1, 1),
        ],
        {
            "job_runs": [
                (run_id, "daily_refresh", "manual", to_utc_datetime(run_time))
                for run_id, run_time in enumerate(
                    [
                        to_epoch("2023-01-02"),
                        JULY,
                        JULY + 0.5,
                        JULY + SECONDS_PER_DAY,
                        DECEMBER,
                    ]
                )
            ]
        },
    ),
    "review_rating_history": Example(
        [("A", 5, 0), ("B", 4, 0)],
        [
            ("r0", 1, "A", 5, None, to_utc_datetime(1)),
            ("r0", 2, "C", 2, to_utc_datetime(3), None),
            ("r1", 1, "B", 4, None, None),
            ("new", 1, None, 3, to_utc_datetime(1), None),
        ],
        {
            "review_edits": [
                (7, to_utc_datetime(1), "delete", "r0"),
                (6, to_utc_datetime(1), "replace", "r0", "A", 1),
                *[(1, to_utc_datetime(3), "replace", "r0", "C", 2)] * 2,
                (2, to_utc_datetime(2), "flag", "r1"),
                (3, to_utc_datetime(1), "replace", "new", None, 3),
            ]
        },
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def check_example(name):
        reviews, expected, tables = EXAMPLES[name]
        data_dir = root / name
        data_dir.mkdir()
        tables = {
            "game_reviews": [make_review(n, *row) for n, row in enumerate(reviews)],
            **tables,
        }
        for table_name, rows in tables.items():
            pq.write_table(
                arrow_table(TABLE_SCHEMAS[table_name], rows),
                data_dir / f"{table_name}.parquet",
            )
        result = QUERIES[name](spark, str(data_dir)).toArrow()
        rows = [dict(zip(result.column_names, row)) for row in expected]
        assert_same_table(result, pa.Table.from_pylist(rows, result.schema))

    return run_checks_concurrently(request, check_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(outcomes, name):
    outcomes[name].result()
