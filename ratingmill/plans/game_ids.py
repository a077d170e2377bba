"""Track game ids across loads. Each load renumbers products, so its ids aren't valid in another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingmill.functions.planning import lookup_by_index
from ratingmill.operators.numbering import add_row_numbers
from ratingmill.operators.selection import filter_rated_before
from ratingmill.plans.backfill import with_first_run
from ratingmill.sources.scratch import scratch_scope
from ratingmill.sources.tables import Table


def remap_game_ids(reviews: DataFrame, old_as_of: int, new_as_of: int) -> DataFrame:
    """Map each product's id from one load to a later one, with a status: new, same or renumbered."""
    if old_as_of > new_as_of:
        raise ValueError("The old load can't be later than the new one")
    products = (
        filter_rated_before(reviews, new_as_of)
        .groupBy("asin")
        .agg((F.min("unixReviewTime") < old_as_of).alias("is_old"))
    )
    current = add_row_numbers(products, ["asin"], "new_game_id").frame
    existing = add_row_numbers(
        current.filter("is_old"), ["new_game_id"], "old_game_id"
    ).frame
    status = (
        F.when(F.isnull("old_game_id"), "new")
        .when(F.col("old_game_id") == F.col("new_game_id"), "same")
        .otherwise("renumbered")
    )
    id_mapping = existing.unionByName(
        current.filter("NOT is_old"), allowMissingColumns=True
    )
    return id_mapping.select(
        "asin", "old_game_id", "new_game_id", status.alias("status")
    )


class GameIdRegistry:
    """A persisted table of stable surrogate keys (game ids). A run only appends its new products."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, "asin string, game_id bigint, first_as_of bigint"
        )

    def register(self, reviews: DataFrame, runs: Sequence[int]) -> int:
        """Assign the next available ids to new products in `runs`, ordered by first run, then key.

        Registering several runs at once gives the same ids as registering them sequentially.
        Returns the number of new products, which is 0 on a rerun.
        """
        runs = sorted(set(runs))
        first_seen = lookup_by_index(runs, F.min("first_run")).alias("first_as_of")
        products = with_first_run(reviews, runs).groupBy("asin").agg(first_seen)
        registered = self.read()
        with scratch_scope(reviews.sparkSession):
            new_products = products.join(registered, "asin", "left_anti")
            numbered = add_row_numbers(new_products, ["first_as_of", "asin"], "game_id")
            if numbered.rows:
                game_id = (F.col("game_id") + registered.count()).alias("game_id")
                self._table.append(
                    numbered.frame.select("asin", game_id, "first_as_of")
                )
        return numbered.rows

    def read(self) -> DataFrame:
        """Return one row per product: asin, game_id and the run time at which it was registered."""
        return self._table.read()
