"""Top-k rankings. Each task keeps its local top k rows, and only those are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingmill.schema import LIST_LENGTH

# Each iteration of `top_per_run` splits an interval of runs into at most this many subintervals.
_FAN_OUT = 16


def best_rated_order() -> list[Column]:
    """Return the sort order for ranking the best-rated products."""
    return [F.desc("avg_note"), F.asc("asin")]


def top(
    df: DataFrame, order_by: Sequence[Column | str], k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top k rows with their rank as `place`. The window runs over only those rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows of each group with their rank as `place`.

    Spark also applies the limit before the shuffle (for k up to windowGroupLimitThreshold,
    1,000 by default), so even a very large group shuffles only k rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_per_run(
    candidates: DataFrame,
    num_runs: int,
    order_by: Sequence[Column | str],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top k rows for each run, given rows valid from first_run to last_run.

    Exploding every row into its runs would multiply the table by the number of runs. Rows with the
    same validity interval compete in the same runs, so only their top k can appear in the result.
    Intervals are therefore split repeatedly, and pruned to the top k after each split, until each
    covers a single run. The `run` column holds the zero-based run index.
    """
    widths = [1]
    while widths[-1] < num_runs:
        widths.append(widths[-1] * _FAN_OUT)
    for width in reversed(widths):
        starts = F.expr(f"sequence(first_run - first_run % {width}, last_run, {width})")
        intervals = candidates.withColumn("_start", F.explode(starts)).withColumns(
            {
                "first_run": F.greatest("first_run", "_start"),
                "last_run": F.least("last_run", F.col("_start") + (width - 1)),
            }
        )
        candidates = top_per_group(
            intervals.drop("_start"), ["first_run", "last_run"], order_by, k
        )
    return candidates.withColumnRenamed("first_run", "run").drop("last_run")
