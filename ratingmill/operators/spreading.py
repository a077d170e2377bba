"""Repartitioning helpers for work that is more expensive than its input size suggests."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows are replicated in chunks of this many copies, with a target of ROWS_PER_TASK rows per task.
COPIES_PER_CHUNK = 50_000
ROWS_PER_TASK = 500_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits before costly per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def repeat_rows(df: DataFrame, copies: str, total: int) -> DataFrame:
    """Replicate each row by the count in column `copies`, replacing it with a 1-based copy index.

    `total` is the estimated output row count. Chunks are repartitioned before they are exploded,
    so the copies of a single row can be generated by many tasks.
    """
    num_copies = F.col(copies)
    chunks = df.filter(num_copies > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(COPIES_PER_CHUNK)))
    )
    num_partitions = min(
        math.ceil(total / ROWS_PER_TASK), shuffle_partitions(df.sparkSession)
    )
    if num_partitions > 1:
        chunks = chunks.repartition(num_partitions, *chunks.columns)
    chunk_end = F.least(num_copies, F.col("_first") + (COPIES_PER_CHUNK - 1))
    return chunks.withColumn(copies, F.explode(F.sequence("_first", chunk_end))).drop(
        "_first"
    )
