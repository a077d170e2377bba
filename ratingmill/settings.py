"""Size thresholds that can be tuned through Spark configuration. They never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer Spark setting, defined by its config key and default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size of a lookup table that can be broadcast.
BROADCAST_BYTES = Setting("spark.ratingmill.broadcastBytes", 32 * 2**20)

# Keys with at least this many rows are hot keys and are split into buckets of about this size.
HOT_KEY_ROWS = Setting("spark.ratingmill.hotKeyRows", 20_000)

# Maximum number of rows (two numbers each) in the broadcast Bloom filter, which is used when the
# key set itself is too large to broadcast.
BLOOM_FILTER_WORDS = Setting("spark.ratingmill.sieveWords", 2**21)


@contextmanager
def holding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    # Skip keys already at the target value: whoever set them, possibly another thread, restores them.
    previous_values = {
        key: old_value
        for key in settings
        if (old_value := spark.conf.get(key, None)) != settings[key]
    }
    for key in previous_values:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
