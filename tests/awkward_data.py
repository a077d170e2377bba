"""Generate a synthetic dataset with many nulls, ties, duplicates and boundary values."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ratingmill.run_time import to_epoch
from ratingmill.sources.dataset import TABLE_SCHEMAS
from tests.builders import arrow_table

_HOT_KEY = "HOT0000000"
_EDGE_CASE_KEYS = [
    "0000000042",
    "42",
    " 0000000042",
    "０000000042",
    "",
    "hot0000000",
    "￮",
    "🎮",
    None,
]
_REGULAR_KEYS = [f"P{index:09d}" for index in range(45)]
_RATINGS = [1.0, 2.0, 2.25, 3.0, 4.0, 4.5, 4.75, 5.0, 5.0, 5.0]
_EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, -1.5, 0.0, 0.5, 5.5, 6.0]
_CUTOFFS = [
    to_epoch(day)
    for day in (
        "2023-02-28",
        "2023-07-01",
        "2023-08-31T15:30:00",
        "2023-12-01",
        "2024-01-01",
        "2024-04-01",
        "2024-05-01",
    )
]
_EDGE_CASE_TIMES = [None, 1_700_000_000_000, 4_102_444_799, 4_102_444_800, 2**63 - 1]
_EDGE_CASE_DATES = [
    None,
    "",
    "02 30, 2023",
    "2023-7-4",
    "7 4, 2023",
    "07 4, 2023\n",
    "1 1, 1969",
    "٠٧",
]
_VOTES = [None, None, "3", "1,024", ",", "-2", " 7", "9" * 18, "9" * 19, "５", "4\n"]
_STYLES = [
    None,
    {"platform": None, "medium": None, "edition": None},
    {"platform": "Desktop", "medium": "disc", "edition": "deluxe"},
    {"platform": "desktop ", "medium": None, "edition": None},
    {"platform": "(all)", "medium": None, "edition": None},
]
_APRIL = datetime(2024, 4, 1, tzinfo=UTC)

# Synthetic JSON documents that are deliberately malformed or unusual.
_EDGE_CASE_DOCUMENTS = [
    "",
    "   ",
    "export resumed",
    "null",
    "{}",
    '[{"asin": "A", "overall": 5, "unixReviewTime": 1}]',
    '{"asin": "A", "overall": 5, "unixReviewTime": 1',
    '{"asin": "A", "overall": 5, "unixReviewTime": 1} trailing',
    '{"asin": 42, "overall": 5, "unixReviewTime": 1}',
    '{"asin": "A", "overall": "5", "unixReviewTime": 1}',
    '{"asin": "A", "overall": true, "unixReviewTime": 1}',
    '{"asin": "A", "overall": 5, "unixReviewTime": "1"}',
    '{"asin": "A", "overall": 5, "unixReviewTime": 1.0}',
    '{"ASIN": "A", "overall": 5, "unixReviewTime": 1}',
    '{"unixReviewTime":-5,"overall":45e-1,"\\u0061sin":"\\u0041","a.b":1,"a":{"b":{"c":null}}}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write all seven tables as Parquet. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    reviews = _generate_reviews(rng)
    arrivals = _generate_arrivals(rng, reviews)
    tables = {
        "game_reviews": reviews,
        "review_arrivals": arrivals,
        "review_edits": _generate_edits(rng, reviews, arrivals),
        "review_documents": _generate_documents(rng),
        "snapshot_files": _generate_snapshot_files(rng),
        "lookup_requests": _generate_requests(rng),
        "job_runs": _generate_job_runs(),
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(TABLE_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )


def _random_key(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choice([[_HOT_KEY], _EDGE_CASE_KEYS, _REGULAR_KEYS[:8], _REGULAR_KEYS])
    )


def _random_rating(rng: random.Random) -> float | None:
    return rng.choice(_RATINGS if rng.random() < 0.85 else _EDGE_CASE_RATINGS)


def _random_time(rng: random.Random) -> int | None:
    if rng.random() < 0.05:
        return rng.choice(_EDGE_CASE_TIMES)
    if rng.random() < 0.3:
        return rng.choice(_CUTOFFS) + rng.choice([-86_400, -1, 0, 1])
    return (
        to_epoch("2022-06-01")
        + rng.randrange(680) * 86_400
        + rng.choice([0, 0, 43_200])
    )


def _random_review(rng: random.Random, review_id: str) -> dict:
    unix_time = _random_time(rng)
    reviewed_at = datetime.fromtimestamp(min(unix_time or 0, 2**32), UTC)
    dates = [
        f"{reviewed_at:%m} {reviewed_at.day}, {reviewed_at.year}",
        f"{reviewed_at:%Y-%m-%d}",
    ]
    return {
        "_id": review_id,
        "asin": _random_key(rng),
        "overall": _random_rating(rng),
        "unixReviewTime": unix_time,
        "reviewTime": rng.choice(rng.choice([dates, _EDGE_CASE_DATES])),
        "verified": rng.choice([True, False, None]),
        "summary": rng.choice(["Fine", "", None, 'A "quote"\nand a line']),
        "reviewText": rng.choice([None, "", f"Text {rng.random()} \\   é"]),
        "reviewerID": rng.choice(
            [None, "", "R0", *(f"R{rng.randrange(n)}" for n in (90, 9))]
        ),
        "reviewerName": rng.choice([None, "Guest"]),
        "vote": rng.choice(_VOTES),
        "style": rng.choice(_STYLES),
        "image": rng.choice([None, [], [None], ["a.jpg", "b.jpg"], ["b.jpg", "a.jpg"]]),
    }


def _generate_reviews(rng: random.Random) -> list[dict]:
    reviews = [_random_review(rng, "") for _ in range(700)]
    reviews += rng.choices(reviews, k=40)
    near_duplicate_overrides = (
        {"style": _STYLES[1]},
        {"style": None},
        {"image": []},
        {"image": None},
    )
    reviews += [
        review | override
        for review in reviews[:5]
        for override in near_duplicate_overrides
    ]
    reviews += [review | {"asin": rng.choice(_REGULAR_KEYS)} for review in reviews[:40]]
    valid_fields = {"overall": 4.0, "reviewerID": None}
    reviews += [
        reviews[0] | valid_fields | {"asin": "OLD", "unixReviewTime": 0},
        reviews[0] | valid_fields | {"asin": "OLD", "unixReviewTime": 1_400_000_000},
        reviews[0]
        | valid_fields
        | {"asin": "HUGE", "unixReviewTime": -86_401, "overall": 2.0**63},
    ]
    for days, low_rating_count in ((0, 12), (30, 5), (31, 5), (40, 5), (100, 4)):
        review_bomb = {
            "asin": _HOT_KEY,
            "overall": 1.0,
            "unixReviewTime": _CUTOFFS[1] + days * 86_400,
        }
        reviews += [
            _random_review(rng, "") | review_bomb for _ in range(low_rating_count)
        ]
    rng.shuffle(reviews)
    return [review | {"_id": f"{rng.getrandbits(96):024x}"} for review in reviews]


def _generate_arrivals(rng: random.Random, reviews: list[dict]) -> list[dict]:
    ids = [f"new-{index}" for index in range(150)] + [
        review["_id"] for review in reviews[:15]
    ]
    arrivals = []
    for review_id in ids:
        delay = timedelta(
            minutes=30 * rng.randrange(70), microseconds=rng.choice([0, 0, 1])
        )
        arrivals.append(_random_review(rng, review_id) | {"stored_at": _APRIL + delay})
    arrivals[0] |= {"asin": "NEW", "overall": 5.0, "unixReviewTime": 5}
    arrivals += rng.choices(arrivals, k=40)
    rng.shuffle(arrivals)
    return arrivals


def _generate_edits(
    rng: random.Random, reviews: list[dict], arrivals: list[dict]
) -> list[dict]:
    targets = [*reviews[:40], *arrivals[:30], *[arrivals[0]] * 20, {"_id": "unknown"}]
    day = timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    edits = []
    for edit_id in rng.sample(range(10_000), 220):
        target = rng.choice(targets)
        delay = rng.choice(
            [
                -epsilon,
                0 * epsilon,
                epsilon,
                day / 2,
                day,
                day + epsilon,
                day * rng.random(),
            ]
        )
        edits.append(
            {
                "edit_id": edit_id,
                "edited_at": target.get("stored_at", _APRIL) + delay,
                "edit_type": rng.choice(
                    ["replace", "replace", "delete", "flag", "Delete"]
                ),
                "_id": target["_id"],
                "asin": _random_key(rng),
                "overall": _random_rating(rng),
                "unixReviewTime": _random_time(rng),
            }
        )
    for index, review in enumerate(
        review for review in reviews if review["asin"] == "OLD"
    ):
        deletion = {"edit_id": -1 - index, "edit_type": "delete", "_id": review["_id"]}
        edits.append(edits[0] | deletion)
    return edits + rng.choices(edits, k=30)


def _random_record(rng: random.Random) -> dict:
    review = _random_review(rng, "exported")
    if review["overall"] is not None and not math.isfinite(review["overall"]):
        review["overall"] = str(review["overall"])
    return {name: value for name, value in review.items() if rng.random() < 0.95}


def _generate_documents(rng: random.Random) -> list[dict]:
    texts = [
        json.dumps(_random_record(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(120)
    ]
    texts += _EDGE_CASE_DOCUMENTS + texts[:10]
    return [
        {"line_id": n, "file_name": f"part-{n // 50}", "doc": t}
        for n, t in enumerate(texts)
    ]


def _generate_snapshot_files(rng: random.Random) -> list[dict]:
    records = [_random_record(rng) for _ in range(10)]
    staged_fields = ("asin", "overall", "unixReviewTime", "style", "image", "vote")
    records += [
        {k: v for k, v in _random_record(rng).items() if k in staged_fields}
        for _ in range(60)
    ]
    records += [
        7,
        None,
        [records[0]],
        json.dumps(records[0]),
        {},
        {"ASIN": 1, "always null": None, "": 0.5},
    ]
    files = [(datetime(2014, 1, 1, tzinfo=UTC), "[]")]
    for logical_date in (
        datetime(2023, 12, 1, tzinfo=UTC),
        datetime(2024, 1, 1, tzinfo=UTC),
    ):
        bodies = [
            json.dumps(rng.choices(records, k=40), indent=indent)
            for indent in (None, 2)
        ]
        bodies += [
            json.dumps(records[-6:]),
            "[]",
            "{}",
            bodies[0],
            bodies[0][:-1],
            bodies[0] + "]",
        ]
        files += [(logical_date, body) for body in bodies]
    return [
        {"file_id": n, "logical_date": date, "body": body}
        for n, (date, body) in enumerate(files)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    timestamps = [None, _APRIL - timedelta(days=900)]
    timestamps += [
        datetime.fromtimestamp(t + offset, UTC)
        for t in _CUTOFFS
        for offset in (0, 0.5, 1)
    ]
    return [
        {
            "request_id": request_id,
            "asin": _random_key(rng) if request_id else "UNKNOWN",
            "as_of": rng.choice(timestamps),
        }
        for request_id in range(120)
    ]


def _generate_job_runs() -> list[dict]:
    def parse_utc(text: str) -> datetime:
        return datetime.fromisoformat(text).replace(tzinfo=UTC)

    full_load_dates = [
        "1969-01-01",
        "2022-09-01",
        "2023-07-01",
        "2023-07-01T00:00:00.5",
        "2024-02-29T12:00",
    ]
    daily_dates = [
        "2022-01-01",
        "2023-03-12T02:30",
        "2023-08-31T15:30:00.25",
        "2023-08-30",
        "2030-01-01",
    ]
    runs = [("first_load", parse_utc(text)) for text in full_load_dates]
    runs += [("daily_refresh", parse_utc(text)) for text in daily_dates]
    runs += [
        ("daily_refresh", parse_utc("2023-05-02") + timedelta(days=4 * n))
        for n in range(80)
    ]
    runs += [
        runs[-1],
        ("inspect_product", parse_utc("2020-08-31")),
        ("First_Load", _APRIL),
    ]
    return [
        {
            "run_id": -index,
            "job_name": job_name,
            "run_type": "manual",
            "logical_date": logical_date,
        }
        for index, (job_name, logical_date) in enumerate(runs)
    ]
