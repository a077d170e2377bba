from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingmill import run_time
from ratingmill.functions import ratings, text, times
from ratingmill.functions.planning import lookup_by_index
from tests.builders import INFINITY, NAN, RATINGS_SCHEMA, frame


def apply_column_function(spark, function, value_type, values):
    df = frame(spark, f"value {value_type}", [(value,) for value in values])
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("run", "boundary"),
    [
        ("2024-08-31", "2024-02-29"),
        ("2023-08-31T15:30:00", "2023-02-28"),
        ("2024-12-31", "2024-06-30"),
        ("2024-03-31", "2023-09-30"),
        ("2024-02-29", "2023-08-29"),
        ("2024-06-30T23:59:59", "2023-12-30"),
        ("2024-07-01", "2024-01-01"),
    ],
)
def test_months_before_clamps_day_and_truncates_time(run, boundary):
    assert run_time.months_before(run_time.to_epoch(run)) == run_time.to_epoch(boundary)


@given(st.integers(0, 2**32), st.integers(0, 10**7))
def test_months_before_is_monotonic_and_in_previous_half_year(as_of, offset):
    boundary = run_time.months_before(as_of)
    assert boundary <= run_time.months_before(as_of + offset)
    assert run_time.half_year_of(boundary) == run_time.half_year_of(as_of) - 1


def test_run_time_is_floored_and_normalized_to_utc():
    assert run_time.to_epoch("2024-01-01T00:00:00.999") == 1704067200
    assert run_time.to_epoch("1969-12-31T23:59:59.5") == -1
    utc_plus_two = timezone(timedelta(hours=2))
    assert run_time.to_epoch(datetime(2024, 1, 1, 2, tzinfo=utc_plus_two)) == 1704067200
    assert run_time.format_run_label(1704067200) == "20240101T000000"


def test_calendar_columns_match_run_time_helpers(spark):
    # The step size covers every hour of the day, including those skipped by daylight saving time.
    epoch_col = F.col("id")
    df = spark.range(-(10**7), 2 * 10**9, 89_993).select(
        epoch_col,
        times.subtract_months(epoch_col),
        times.run_label(epoch_col),
        times.half_year_index(times.utc_date(epoch_col)),
        times.utc_month(epoch_col),
    )
    for as_of, *results in df.collect():
        assert results == [
            run_time.months_before(as_of),
            run_time.format_run_label(as_of),
            run_time.half_year_of(as_of),
            f"{datetime.fromtimestamp(as_of, UTC):%Y-%m}",
        ]


def test_epoch_seconds_floors(spark):
    timestamps = [datetime.fromtimestamp(seconds, UTC) for seconds in (1.75, -0.25)]
    assert apply_column_function(
        spark, times.epoch_seconds, "timestamp", [*timestamps, None]
    ) == [1, -1, None]


def test_whole_rating_truncates_and_returns_null_on_bigint_overflow(spark):
    values = [
        4.75,
        -1.5,
        -0.5,
        2.0**62,
        -(2.0**63),
        2.0**63,
        -1e300,
        NAN,
        INFINITY,
        None,
    ]
    expected = [4, -1, 0, 2**62, -(2**63), None, None, None, None, None]
    assert (
        apply_column_function(spark, ratings.whole_rating, "double", values) == expected
    )


def test_rating_predicates_never_return_null(spark):
    values = [1.0, 5.5, NAN, -INFINITY, None]
    assert apply_column_function(spark, ratings.is_finite, "double", values) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        apply_column_function(spark, ratings.is_on_scale, "double", values)
        == [True] + [False] * 4
    )


def test_validation_errors_have_deterministic_order(spark):
    reviews = frame(
        spark, RATINGS_SCHEMA, [("", 9.0, 0), (None, None, None), ("A", NAN, None)]
    )
    assert [
        reasons for (reasons,) in reviews.select(ratings.validation_errors()).collect()
    ] == [
        "",
        "missing_key,missing_rating,missing_time",
        "non_finite_rating,missing_time",
    ]


def test_helpful_votes_accepts_only_ascii_digits_and_commas(spark):
    votes = {"1,024": 1024, ",7,": 7, "9" * 18: 10**18 - 1}
    votes |= dict.fromkeys(["9" * 19, "", ",", "-1", " 1", "1\n", "１", "1.5", None], 0)
    assert apply_column_function(spark, text.helpful_votes, "string", votes) == list(
        votes.values()
    )


def test_written_date_requires_valid_date_in_supported_format(spark):
    dates = dict.fromkeys(["07 4, 2023", "7 04, 2023", "2023-07-04"], date(2023, 7, 4))
    dates |= {"02 29, 2024": date(2024, 2, 29), "12 31, 2099": date(2099, 12, 31)}
    dates |= dict.fromkeys(
        ["02 29, 2023", "13 1, 2023", "0 1, 2023", "1 1, 1969", "1 1, 2100"]
    )
    dates |= dict.fromkeys(
        ["2023-7-4", " 07 4, 2023", "07  4, 2023", "2023-07-04\n", "", None]
    )
    assert apply_column_function(spark, text.written_date, "string", dates) == list(
        dates.values()
    )


def test_word_and_sentence_tokenization_supports_unicode(spark):
    assert apply_column_function(
        spark, text.words, "string", ["isn't 3 größer, 橋!", ""]
    ) == [
        ["isn't", "größer", "橋"],
        [],
    ]
    sentences = apply_column_function(
        spark, text.sentences, "string", ["One. Two!?\nThree"]
    )
    assert sentences == [["One", " Two", "Three"]]


def test_lookup_by_index_returns_null_when_out_of_bounds(spark):
    results = apply_column_function(
        spark, lambda index: lookup_by_index([2**40, -1], index), "int", [0, 1, 2, None]
    )
    assert results == [2**40, -1, None, None]
