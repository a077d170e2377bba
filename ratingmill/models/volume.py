"""Forecast each product's review count for the next calendar quarter.

A product's rate is an exponentially weighted count of its reviews. The best half-life and
retention factor differ between a popular new release and an old title with occasional reviews.
Both are therefore tuned per product segment, by backtesting the forecast at the start of the last
few quarters and selecting the combination with the lowest absolute error.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.times import SECONDS_PER_DAY
from ratingmill.operators.selection import filter_before
from ratingmill.run_time import months_before
from ratingmill.sources.scratch import store

# Parameter grid: weight half-lives in days, and the fraction of the rate that carries forward.
HALF_LIVES = (15, 30, 60, 120, 480)
RETENTION_FACTORS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.2)

# Fallback parameters for segments with fewer than MIN_BACKTEST_SAMPLES backtest forecasts.
DEFAULT_HALF_LIFE = 60
DEFAULT_RETENTION_FACTOR = 0.8
MIN_BACKTEST_SAMPLES = 30

BACKTEST_QUARTERS = 4

# Segment products by age (under 120 days or not) and by last quarter's review count.
_SEGMENT_EXPR = "int(age < 120) * 3 + int(last_quarter >= 3) + int(last_quarter >= 20)"

# Lower bound on product age in days, so one or two reviews can't inflate a new product's rate.
_MIN_AGE = 30

# The median minimises absolute error, and for a Poisson count it is about floor(mean + 0.3).
_FORECAST_EXPR = "double(floor(rate * lasting_share + 0.3))"


def forecast_next_quarter(reviews: DataFrame, as_of: int) -> DataFrame:
    """Return each product's last_quarter count and forecast for the quarter starting at `as_of`.

    Both the forecast and the backtests use only reviews before `as_of`.
    """
    snapshots = store(_build_quarterly_snapshots(reviews, as_of)).frame
    factors_sql = ", ".join(f"{factor}D" for factor in RETENTION_FACTORS)
    # One row per product segment.
    best_params = (
        snapshots.filter("quarters_ago > 0")
        .selectExpr("kind", "next_quarter", "posexplode(rates) AS (choice, rate)")
        .withColumn("lasting_share", F.expr(f"explode(array({factors_sql}))"))
        .groupBy("kind", "choice", "lasting_share")
        .agg(
            F.expr(f"sum(abs({_FORECAST_EXPR} - next_quarter)) AS error"),
            F.expr("count(*) AS replays"),
        )
        .filter(F.col("replays") >= MIN_BACKTEST_SAMPLES)
        .groupBy("kind")
        .agg(F.expr("min(struct(error, choice, lasting_share)) AS best"))
    )
    return (
        snapshots.filter("quarters_ago = 0")
        .join(F.broadcast(best_params), "kind", "left")
        .selectExpr(
            "asin",
            "last_quarter",
            f"rates[coalesce(best.choice, {HALF_LIVES.index(DEFAULT_HALF_LIFE)})] AS rate",
            f"coalesce(best.lasting_share, {DEFAULT_RETENTION_FACTOR}D) AS lasting_share",
        )
        .selectExpr("asin", "last_quarter", f"{_FORECAST_EXPR} AS forecast")
    )


def _build_quarterly_snapshots(reviews: DataFrame, as_of: int) -> DataFrame:
    """Build a snapshot per product and quarters_ago: segment, rates and next quarter's count.

    The rates array holds the estimated reviews per quarter for each value in HALF_LIVES.
    """
    # Quarter starts in whole days before the run time, from the end of the next quarter backward.
    midnight = months_before(as_of, 0)
    starts = {
        lag: (midnight - months_before(as_of, 3 * lag)) // SECONDS_PER_DAY
        for lag in range(-1, BACKTEST_QUARTERS + 2)
    }
    origins = ", ".join(
        f"({lag}, {starts[lag]}, {starts[lag + 1] - starts[lag]}, {starts[lag] - starts[lag - 1]})"
        for lag in range(BACKTEST_QUARTERS + 1)
    )
    days_ago = F.expr(
        f"floor(({as_of - 1}D - unixReviewTime) / {SECONDS_PER_DAY}) AS days_ago"
    )
    review_ages = (
        filter_before(reviews.filter("asin IS NOT NULL"), as_of)
        .select("asin", days_ago)
        .selectExpr(
            "*",
            f"inline(array({origins})) AS (quarters_ago, start, days_last, days_next)",
        )
        .withColumn("age", F.expr("days_ago - start + 0.5D"))
    )
    rates_sql = ", ".join(
        f"sum(if(age > 0, exp(-age * {decay}D), 0)) * {decay}D * days_next"
        f" / (1 - exp(-greatest(max(age), {_MIN_AGE}) * {decay}D))"
        for decay in (math.log(2) / half_life for half_life in HALF_LIVES)
    )
    return (
        review_ages.groupBy("asin", "quarters_ago", "days_next")
        .agg(
            F.expr("max(age) AS age"),
            F.expr("count_if(age BETWEEN 0 AND days_last) AS last_quarter"),
            F.expr("count_if(age BETWEEN -days_next AND 0) AS next_quarter"),
            F.expr(f"array({rates_sql}) AS rates"),
        )
        .filter("age > 0")
        .withColumn("kind", F.expr(_SEGMENT_EXPR))
        .drop("age", "days_next")
    )
