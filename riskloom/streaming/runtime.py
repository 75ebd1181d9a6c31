"""Streaming file sources, and sinks with exactly-once semantics across restarts.

Transactions may arrive weeks late and must still be counted, so no job sets a watermark. State
therefore grows with the number of distinct keys. It is stored on disk in RocksDB, distributed
across the shuffle partitions, and checkpointed next to the job's output.
"""

import threading
from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.sources import files
from riskloom.sources.keyed_table import KeyedTable

# Keyword arguments for Spark's ``trigger``; {"processingTime": "1 minute"} keeps a job running.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

# Process a backlog in micro-batches of roughly one file split per core.
BATCH_BYTES_PER_CORE = 128 << 20

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    rate_limit = {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit, maxFileAge="36500d")
        .parquet(path)
    )


def start_append_query(
    stream_df: DataFrame, path: str, trigger: Trigger
) -> StreamingQuery:
    """Append to a Parquet table via Spark's file sink, whose log ensures exactly-once output."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start_query(stream_df.sparkSession, writer, path, trigger)


def start_upsert_query(
    totals: DataFrame, table: KeyedTable, trigger: Trigger
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch."""
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.upsert(updates_df)
    )
    return _start_query(totals.sparkSession, writer, table.path, trigger)


def start_foreach_batch_query(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` for each micro-batch.

    The callback should write to the table at ``path`` using ``write_batch``.
    """
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        path,
        trigger,
    )


def write_batch(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a micro-batch to its own partition and read it back. Retries overwrite it."""
    partition_path = f"{path}/batch={batch_id}"
    df.write.mode("overwrite").parquet(partition_path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(partition_path)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, trigger: Trigger
) -> StreamingQuery:
    """Start a checkpointed query with the default state store settings.

    A query copies the session config at startup, so the defaults are only set temporarily.
    """
    writer = writer.option("checkpointLocation", f"{path}_checkpoint").trigger(
        **trigger
    )
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
