"""Assign consecutive row numbers in sort order without moving all rows to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.planning import lookup_by_index
from ratingmill.sources.scratch import Sized, store

# monotonically_increasing_id has the row number in its lower 33 bits and the partition ID above.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> Sized:
    """Add consecutive row numbers starting at 1. The ordering must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. They are checkpointed
    before the partition sizes are read, because a second sort could sample different range
    boundaries. Only one row count per partition is collected to the driver.
    """
    monotonic_id = F.col(output_col)
    indexed = store(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id()),
        {"last_slot": F.max(monotonic_id)},
    )
    row_number = monotonic_id.bitwiseAND(2**_ROW_BITS - 1) + 1
    last_partition = (indexed.metrics["last_slot"] or 0) >> _ROW_BITS
    if last_partition:
        partition_id = F.shiftright(monotonic_id, _ROW_BITS)
        partition_sizes = dict(indexed.frame.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(p, 0) for p in range(last_partition)), initial=0
        )
        row_number += lookup_by_index(offsets, partition_id)
    return indexed.bounding(indexed.frame.withColumn(output_col, row_number))


def assign_game_ids(products: DataFrame) -> Sized:
    """Add game_id, the row number by asin in code point order. Expects one row per product."""
    return add_row_numbers(products, ["asin"], "game_id")
