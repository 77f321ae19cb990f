"""Utilities for backfilling a streaming job from stored tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from filingscope.actions import run_concurrently
from filingscope.sources.files import (
    glob,
    make_folder,
    move,
    scratch_folder,
    scratch_scope,
)
from filingscope.streaming.sinks import PARTITIONS_SETTING, start

# The parts delivered for each run of the job.
DELIVERY_SCHEDULE = ((0, 1), (2,))
MAX_FILES_PER_BATCH = 1000

_NUM_PARTS = sum(map(len, DELIVERY_SCHEDULE))


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None = None
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start(spark, writer.trigger(availableNow=True), num_partitions).awaitTermination()


def _stage_table(table: DataFrame, part: Column) -> tuple[str, int]:
    """Stage the table, partitioned by ``part``. Returns the folder and the maximum file count of any part."""
    spark = table.sparkSession
    folder = scratch_folder(table.sparkSession)
    table.withColumn("part", part).write.partitionBy("part").parquet(f"{folder}/staged")
    make_folder(spark, f"{folder}/landed")
    return folder, max(
        1,
        *(
            len(glob(spark, f"{folder}/staged/part={part_id}/*.parquet"))
            for part_id in range(_NUM_PARTS)
        ),
    )


def _read_file_stream(table: DataFrame, folder: str, max_files: int) -> DataFrame:
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": min(max_files, MAX_FILES_PER_BATCH),
    }
    return (
        table.sparkSession.readStream.schema(table.schema)
        .options(**options)
        .parquet(f"{folder}/landed")
    )


def _move_staged_parts(
    spark: SparkSession, staged: list[tuple[str, int]], *part_ids: int
) -> None:
    for folder, _ in staged:
        for part_id in part_ids:
            for part_path in glob(spark, f"{folder}/staged/part={part_id}"):
                move(spark, part_path, f"{folder}/landed/{part_id}")


def replay_tables(job: Callable[..., DataStreamWriter], *tables: DataFrame) -> None:
    """Replay tables through ``job(*streams)`` as file streams, stopping and restarting the job between deliveries.

    Rows are hash-partitioned into parts on the first column, so they do not arrive in event-time order.
    """
    spark = tables[0].sparkSession
    with scratch_scope(spark):
        staging_tasks = [
            partial(
                _stage_table, table, pmod(xxhash64(table.columns[0]), lit(_NUM_PARTS))
            )
            for table in tables
        ]
        staged = run_concurrently(spark, *staging_tasks)
        # Each state partition costs one commit per micro-batch, so cap the partition count for small backfills.
        max_partitions = max(
            spark.sparkContext.defaultParallelism,
            sum(max_files for _, max_files in staged),
        )
        num_partitions = min(max_partitions, int(spark.conf.get(PARTITIONS_SETTING)))
        streams = [
            _read_file_stream(table, *source) for table, source in zip(tables, staged)
        ]
        for part_ids in DELIVERY_SCHEDULE:
            _move_staged_parts(spark, staged, *part_ids)
            run_available_now(spark, job(*streams), num_partitions)


def _to_epoch_seconds(time_column: str) -> Column:
    return (
        (col(time_column) - lit("1970-01-01").cast("timestamp_ntz"))
        .cast("bigint")
        .alias("seconds")
    )


def replay_by_event_time(
    job: Callable[..., DataStreamWriter], **by_time_column: DataFrame
) -> None:
    """Like ``replay_tables``, but deliver all tables together, one event-time range at a time, while the job runs."""
    spark = next(iter(by_time_column.values())).sparkSession
    event_times = reduce(
        DataFrame.union,
        (
            table.select(_to_epoch_seconds(name))
            for name, table in by_time_column.items()
        ),
    )
    boundaries = event_times.approxQuantile(
        "seconds", [part_id / _NUM_PARTS for part_id in range(1, _NUM_PARTS)], 0.01
    )

    def assign_part(time_column: str) -> Column:
        return sum(
            (
                when(_to_epoch_seconds(time_column) > boundary, 1).otherwise(0)
                for boundary in boundaries
            ),
            lit(0),
        )

    with scratch_scope(spark):
        staged = run_concurrently(
            spark,
            *[
                partial(_stage_table, table, assign_part(name))
                for name, table in by_time_column.items()
            ],
        )
        streams = [
            _read_file_stream(table, *source)
            for table, source in zip(by_time_column.values(), staged)
        ]
        for first_part_id, *remaining_part_ids in DELIVERY_SCHEDULE:
            _move_staged_parts(spark, staged, first_part_id)
            query = start(
                spark, job(*streams).trigger(processingTime="500 milliseconds")
            )
            try:
                query.processAllAvailable()
                for part_id in remaining_part_ids:
                    _move_staged_parts(spark, staged, part_id)
                    query.processAllAvailable()
            finally:
                query.stop()
