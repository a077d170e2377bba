"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingmill.run_time import to_epoch
from ratingmill.schema import RECENT_MONTHS

SECONDS_PER_DAY = 86_400

# Epoch values at or above this bound are treated as invalid (e.g. timestamps in milliseconds).
MAX_EPOCH_EXCLUSIVE = to_epoch("2100-01-01")


def epoch_seconds(instant: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return F.unix_seconds(instant)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def date_to_epoch(date: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY


def utc_month(seconds: Column) -> Column:
    """Format epoch seconds as a UTC month, such as 2023-07."""
    return utc_date(seconds).cast("string").substr(1, 7)


def review_day() -> Column:
    """Return the UTC date on which a review was written."""
    return utc_date(F.col("unixReviewTime"))


def subtract_months(seconds: Column, months: int = RECENT_MONTHS) -> Column:
    """Subtract calendar months, clamping to month end, and return midnight UTC in epoch seconds."""
    return date_to_epoch(F.add_months(utc_date(seconds), -months))


def half_year_index(date: Column) -> Column:
    """Return a half-year index that increments every 1 January and 1 July."""
    return F.year(date) * 2 + (F.month(date) > 6).cast("int")


def run_label(seconds: Column) -> Column:
    """An epoch second written like 20240101T000000."""
    date = utc_date(seconds)
    second_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%04d%02d%02dT%02d%02d%02d",
        F.year(date),
        F.month(date),
        F.day(date),
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
