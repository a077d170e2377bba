"""Time range filters that limit scans to rows near a batch's event times, even for late data."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.times import SECONDS_PER_DAY

# Maximum number of time ranges per filter. Above this, ranges are merged across the shortest gaps.
_MAX_PERIODS = 32


def overlaps_batch_times(
    batch_df: DataFrame,
    time_col: Column,
    margin: int,
    start_col: Column,
    end_col: Column,
) -> Column:
    """Build a predicate for intervals within `margin` of the batch's `time_col` values.

    Each interval runs from `start_col` to `end_col`, and all times are in microseconds. The bounds
    are collected as one row per day of the batch, and inlined as literals to allow file skipping.
    """
    daily_df = batch_df.groupBy(F.floor(time_col / (SECONDS_PER_DAY * 10**6))).agg(
        F.min(time_col), F.max(time_col)
    )
    ranges = sorted(
        (min_time, max_time) for _, min_time, max_time in daily_df.collect()
    )
    if not ranges:
        return F.lit(False)
    gaps = [
        (prev[1] + margin, curr[0] - margin) for prev, curr in zip(ranges, ranges[1:])
    ]
    longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_PERIODS - 1]
    gap_bounds = [
        bound for gap in sorted(longest_gaps) if gap[0] < gap[1] for bound in gap
    ]
    bounds = [ranges[0][0] - margin, *gap_bounds, ranges[-1][1] + margin]
    periods = zip(bounds[::2], bounds[1::2])
    return reduce(
        operator.or_,
        ((end_col >= start) & (start_col <= end) for start, end in periods),
    )
