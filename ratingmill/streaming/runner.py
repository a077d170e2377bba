"""Shared streaming utilities: file sources, checkpointing and exactly-once output.

No query uses a watermark, because it would drop reviews that arrive years late or have incorrect
timestamps. State is therefore never evicted, and is stored in RocksDB instead of on the heap.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratingmill.settings import holding
from ratingmill.sources.scratch import Stored, scratch_scope, store
from ratingmill.sources.tables import Table

# State store defaults. Values set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serializes query startup so that no query picks up another's temporary session settings.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming query.

    checkpoint: the shared checkpoint directory. Restarting with the same one resumes the query.
    interval: the trigger interval, such as "5 minutes". By default the query processes all
        available files and stops, which suits a daily schedule.
    state_partitions: the number of state partitions, by default the session's shuffle partitions.
        It can't be changed after the first start.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files arriving in a directory as a streaming DataFrame with the given schema."""
    return spark.readStream.load(
        path, format=file_format, schema=schema_ddl, **(options or {})
    )


def deduplicate_arrivals(arrivals_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate arriving reviews by _id, returning _id and the given columns.

    Streaming deduplication runs only after the shuffle, so all copies of a heavily duplicated review
    would go to one task. To avoid this skew, rows are first deduplicated per input split in parallel.
    """
    with_split_df = arrivals_df.select(
        "_id", *columns, F.spark_partition_id().alias("_split")
    )
    return (
        with_split_df.dropDuplicates(["_id", "_split"])
        .drop("_split")
        .dropDuplicates(["_id"])
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query with its own copy of the settings, leaving the session unchanged."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _START_LOCK, holding(spark, settings):
        return (
            writer.option("checkpointLocation", options.checkpoint)
            .trigger(**trigger)
            .start()
        )


def write_changes(
    changes_df: DataFrame, output_table: Table, options: StreamOptions
) -> StreamingQuery:
    """Write each micro-batch's new and updated rows to a table exactly once."""
    return _for_each_batch(changes_df, output_table.append, output_table, options)


def process_batches(
    stream_df: DataFrame,
    process_fn: Callable[[Stored, str], None],
    output_table: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Materialize and measure each micro-batch, then pass it to `process_fn` with its delivery ID.

    `process_fn` must use that delivery ID for all its writes and write to `output_table` last. Any
    scratch data it creates is deleted after each batch.
    """
    spark = stream_df.sparkSession

    def store_and_process(batch_df: DataFrame, delivery_id: str) -> None:
        with scratch_scope(spark):
            # Use the original session, since the query's own has adaptive execution disabled.
            process_fn(store(batch_df, session=spark), delivery_id)

    return _for_each_batch(stream_df, store_and_process, output_table, options)


def _for_each_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    output_table: Table,
    options: StreamOptions,
) -> StreamingQuery:
    spark = stream_df.sparkSession

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID changes too, so the pair is unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        delivery_id = f"{query_id}-{batch_id}"
        if output_table.holds(delivery_id):
            # A replayed batch must still be evaluated so that its state is committed.
            batch_df.write.save(format="noop", mode="append")
        else:
            write_fn(batch_df, delivery_id)
            output_table.compact()

    return start(
        spark,
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch_once),
        options,
    )
