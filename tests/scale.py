"""Helpers for running small test tables through the code paths used for large datasets."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ratingmill.settings import BROADCAST_BYTES, HOT_KEY_ROWS

_SETTINGS = {
    BROADCAST_BYTES.key: "0",
    HOT_KEY_ROWS.key: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def pretending_to_be_huge(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable broadcast joins and partition coalescing, and lower the salting threshold."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in _SETTINGS:
            spark.conf.unset(key)
