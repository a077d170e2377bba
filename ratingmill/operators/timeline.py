"""Running aggregates per key, with support for hot keys too large for a single task."""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingmill.functions.planning import lookup_by_index
from ratingmill.operators.hot_keys import HotKeys
from ratingmill.operators.joins import join_lookup
from ratingmill.sources.scratch import store

# A hot product's timeline is split into spans of 2**18 seconds, which is about three days.
_SPAN_BITS = 18


class Running(NamedTuple):
    """An aggregate over a key's earlier rows, its later rows or all its rows.

    `merge` must also be able to combine its own partial results, as sum, min and max can.
    """

    merge: Callable[[str], Column]
    value: Column
    over: Literal["earlier", "later", "all"] = "earlier"


def with_running(
    df: DataFrame,
    key: str,
    order_col: str,
    span_bits: int,
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Add running aggregates per key, ordered by the non-null integer column `order_col`.

    Tied rows count as neither earlier nor later.

    Regular keys use a plain window. That would send all rows of a hot key to one task, so they are
    pre-aggregated per `order_col` value and split into spans of width 2**span_bits. A first window,
    over one row per span, computes each span's carry-over from the other spans. This is prepended
    to the span as an extra row, and each span becomes its own window partition. The hot rows are
    checkpointed, so `df` is read once for them and once for the remaining rows.
    """
    values = {name: agg.value for name, agg in aggregates.items()}
    hot_keys = HotKeys(df, [key])
    if not hot_keys:
        return _apply_window_aggregates(
            df.withColumns(values), [key], order_col, aggregates
        )
    regular_df, hot_df = hot_keys.split(df)
    hot_df = store(hot_df).frame

    merge_exprs = [agg.merge(name).alias(name) for name, agg in aggregates.items()]
    span = F.shiftright(order_col, span_bits).alias("_span")
    partials = store(
        hot_df.withColumns(values).groupBy(key, order_col).agg(*merge_exprs)
    ).frame.select("*", span)
    carry_over = _apply_window_aggregates(
        partials.groupBy(key, "_span").agg(*merge_exprs), [key], "_span", aggregates
    )
    # For "all" aggregates the carry-over is already the total, so a span's rows must not add to it.
    total_cols = (name for name, agg in aggregates.items() if agg.over == "all")
    spans = partials.drop(*total_cols).unionByName(carry_over, allowMissingColumns=True)
    hot_results = (
        _apply_window_aggregates(spans, [key, "_span"], order_col, aggregates)
        .filter(F.isnotnull(order_col))
        .drop("_span")
    )

    regular_results = _apply_window_aggregates(
        regular_df.withColumns(values), [key], order_col, aggregates
    )
    return regular_results.unionByName(
        join_lookup(hot_df, hot_results, [key, order_col])
    )


def with_statistics_before(timeline: DataFrame) -> DataFrame:
    """Add point-in-time product statistics from reviews strictly before each unixReviewTime.

    Adds prior_count, prior_avg, prior_latest and prior_oldest, plus the all-time mean, avg_note.
    Rows with a null rating receive statistics but don't contribute to them.
    """
    rating = F.col("overall")
    rated_flag = rating.isNotNull().cast("long")
    reviewed_at = F.when(rating.isNotNull(), F.col("unixReviewTime"))
    aggregates = {
        "prior_count": Running(F.sum, rated_flag),
        "prior_sum": Running(F.sum, rating),
        "prior_latest": Running(F.max, reviewed_at),
        "prior_oldest": Running(F.min, reviewed_at),
        "final_count": Running(F.sum, rated_flag, "all"),
        "final_sum": Running(F.sum, rating, "all"),
    }
    derived_cols = {
        "prior_count": F.expr("coalesce(prior_count, 0)"),
        "prior_avg": F.try_divide("prior_sum", "prior_count"),
        "avg_note": F.try_divide("final_sum", "final_count"),
    }
    running_totals = with_running(
        timeline, "asin", "unixReviewTime", _SPAN_BITS, aggregates
    )
    return running_totals.withColumns(derived_cols).drop(
        "prior_sum", "final_count", "final_sum"
    )


def with_bucket_index(
    df: DataFrame, input_col: str, boundaries: Sequence[int], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of ascending `boundaries` <= the non-null `input_col`.

    This is also the index of the first boundary above the value. Uses a binary search per row,
    whereas a range join would compare each row with every boundary.
    """
    bucket_by_boundary = {
        boundary: index + 1 for index, boundary in enumerate(boundaries)
    }
    if not bucket_by_boundary:
        return df.withColumn(output_col, F.lit(0))
    splits = [float("-inf"), *bucket_by_boundary, float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(
        output_col,
        lookup_by_index([0, *bucket_by_boundary.values()], F.col(output_col)).cast(
            "int"
        ),
    )


def _apply_window_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Replace each aggregate's input column with its window result.

    Rows with a null `order_col` count as both earlier and later.
    """
    # Avoid overflow when a window frame would end one before the minimum bigint.
    position = F.expr(f"if({order_col} = {-(2**63)}, {order_col} + 1, {order_col})")
    forward = Window.partitionBy(*partition_by).orderBy(F.asc_nulls_first("_position"))
    # Spark recomputes an unbounded-following frame for every row, so reverse the order instead.
    backward = Window.partitionBy(*partition_by).orderBy(
        F.desc_nulls_first("_position")
    )
    windows = {
        "earlier": forward.rangeBetween(Window.unboundedPreceding, -1),
        "later": backward.rangeBetween(Window.unboundedPreceding, -1),
        "all": forward.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    results = {
        name: agg.merge(name).over(windows[agg.over])
        for name, agg in aggregates.items()
    }
    return df.withColumn("_position", position).withColumns(results).drop("_position")
