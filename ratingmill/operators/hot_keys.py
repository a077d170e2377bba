"""Detect and salt hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.operators.spreading import shuffle_partitions
from ratingmill.settings import HOT_KEY_ROWS
from ratingmill.sources.scratch import store

# Column holding a row's salt bucket within its key.
SALT_COLUMN = "_salt"

# Only the most frequent keys are salted. Any other holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows per salt bucket of a hot key.
_SAMPLES_PER_PARTITION = 100


class HotKeys:
    """The hot keys of a table. Truthy if there are any.

    Hot keys are estimated from a sample and checkpointed so that every use sees the same set. They
    are identified by hash, which also handles nulls, so the list has at most MAX_HOT_KEYS pairs of
    numbers and can always be broadcast. It only controls how rows are routed: neither sampling
    error nor hash collisions can affect results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        # Cast so that a key has the same hash in every DataFrame, even if its type differs.
        self._hash = F.xxhash64(
            *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
        )
        rows_per_bucket = HOT_KEY_ROWS.of(rows.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_PARTITION / rows_per_bucket)
        num_buckets = F.ceil(F.col("count") / (fraction * rows_per_bucket))
        max_buckets = 16 * shuffle_partitions(rows.sparkSession)
        hot_keys = store(
            rows.select(*keys)
            .sample(fraction=fraction, seed=0)
            .groupBy(self._hash.alias("_hot_hash"))
            .count()
            .filter(num_buckets > 1)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .select(
                "_hot_hash", F.least(num_buckets, F.lit(max_buckets)).alias("_parts")
            )
        )
        self._count = hot_keys.rows
        self._list = F.broadcast(hot_keys.frame)

    def __bool__(self) -> bool:
        return self._count > 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with regular keys and rows with hot keys."""
        return self._matched(df, "left_anti"), self._matched(df, "left_semi")

    def salted(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Add SALT_COLUMN, which splits a hot key's rows into buckets and is 0 for other keys.

        `spread_by` names a column that varies within a key. If omitted, the salt is derived from
        the input partition ID. Either way, a retried task produces the same salts.
        """
        salt_source = F.col(spread_by) if spread_by else F.spark_partition_id()
        return self._with_salt(df, F.pmod(F.xxhash64(salt_source), "_parts"))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_salt(df, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = self._matched(df, "left").fillna({"_parts": 1})
        return with_bucket_counts.withColumn(SALT_COLUMN, salt).drop(
            "_hot_hash", "_parts"
        )

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._list, self._hash == F.col("_hot_hash"), how)
