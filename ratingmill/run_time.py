"""Helpers for job run times, in integer UTC epoch seconds. Jobs never read the system clock.

These helpers convert a run time into literals that Spark can push down to a scan.
`ratingmill.functions.times` provides the equivalent column expressions.
"""

import calendar
from datetime import UTC, datetime

from ratingmill.schema import RECENT_MONTHS


def to_epoch(timestamp: int | str | datetime) -> int:
    """Floor a datetime or ISO 8601 string to epoch seconds. Naive values are treated as UTC."""
    if isinstance(timestamp, int):
        return timestamp
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return calendar.timegm(timestamp.utctimetuple())


def format_run_label(as_of: int) -> str:
    """The name of a run's folder, like 20240101T000000. Hadoop paths can't hold colons."""
    return datetime.fromtimestamp(as_of, UTC).strftime("%Y%m%dT%H%M%S")


def months_before(as_of: int, months: int = RECENT_MONTHS) -> int:
    """Return UTC midnight `months` calendar months earlier, clamping the day to the month's end."""
    run_datetime = datetime.fromtimestamp(as_of, UTC)
    year, month = divmod(run_datetime.year * 12 + run_datetime.month - 1 - months, 12)
    day = min(run_datetime.day, calendar.monthrange(year, month + 1)[1])
    return to_epoch(datetime(year, month + 1, day))


def half_year_of(as_of: int) -> int:
    """Return a half-year index that increments every 1 January and 1 July."""
    run_datetime = datetime.fromtimestamp(as_of, UTC)
    return run_datetime.year * 2 + (run_datetime.month > 6)
