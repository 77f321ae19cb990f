"""Exactly-once sinks for the streaming jobs.

Each streaming job returns an unstarted writer, so the caller can set the trigger before passing it to ``start``.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filingscope.sources.files import scratch_scope
from filingscope.stores.batches import UpsertTable

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# No job sets a watermark because late data must never be dropped. State is unbounded, so it is stored on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_query_start_lock = Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, partitions: int | None = None
) -> StreamingQuery:
    """Start a query with ``STATE_SETTINGS``, then restore the session config. The query keeps its own copy."""
    settings = STATE_SETTINGS | (
        {PARTITIONS_SETTING: str(partitions)} if partitions else {}
    )
    with _query_start_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_spark_conf(spark, settings)
            return writer.start()
        finally:
            _apply_spark_conf(spark, previous_settings)


def _apply_spark_conf(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _create_checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def append_to(stream: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Append to the Parquet table ``<folder>/<name>``, whose metadata log hides files from uncommitted batches."""
    return (
        _create_checkpointed_writer(stream, folder)
        .format("parquet")
        .option("path", f"{folder}/{name}")
    )


def for_each_batch(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler(df, batch)`` for each batch, numbered from 1. An interrupted batch reruns with the same number.

    A batch's intermediate tables are removed when it ends.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            handler(df, batch_id + 1)

    return (
        _create_checkpointed_writer(stream, folder)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def upsert_into(
    aggregates: DataFrame,
    folder: str,
    table: UpsertTable,
    then: Callable[[int], None] | None = None,
) -> DataStreamWriter:
    """Upsert each batch's changed aggregates into the table and call ``then``, if given, with the batch number."""

    def upsert_batch(df: DataFrame, batch: int) -> None:
        if batch > table.last_batch():
            table.write(df, batch)
        else:
            # This batch was written before a restart, but Spark only commits its state if the rows are recomputed.
            df.write.format("noop").mode("append").save()
        if then:
            then(batch)

    return for_each_batch(aggregates, folder, upsert_batch)
