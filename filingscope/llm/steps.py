"""DataFrame transformations shared by several operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from filingscope.operators import skew
from filingscope.operators.sieve import bitmap_filter
from filingscope.sources.files import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make writes in this context delete their shuffle files on completion instead of at a later garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # Never restore "true": another thread may have enabled cleanup only for its own write and will disable it.
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the shared folder. Chained calls retain shuffle files for only one step at a time."""
    with shuffles_released(rows.sparkSession):
        return materialize(rows)


def with_running_total(
    rows: DataFrame, key: str, order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over preceding rows with the same key. ``order_by`` must have no ties.

    The table is range-partitioned by key and sort order, so a hot key spans many tasks. Each partition is summed
    independently and then offset by the totals of the preceding partitions.
    """
    partitioned = stored(
        rows.repartitionByRange(key, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(key, "_range").agg(F.sum(weight).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(key).orderBy("_range")) - col(
        "_total"
    )
    local_window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(
        totals.select(key, "_range", offset.alias("_carried")), [key, "_range"]
    ).select(
        *rows.columns,
        (col("_carried") + F.sum(weight).over(local_window) - weight).alias("before")
    )


def wrap_with_identity(
    rows: DataFrame, identity: Column, *excluded_cols: str
) -> DataFrame:
    """Return each row's ``identity`` and the row itself as the struct ``row``, omitting ``excluded_cols``."""
    row = struct("*").dropFields(*excluded_cols) if excluded_cols else struct("*")
    return rows.select(identity.alias("identity"), row.alias("row"))


def number_rows_per_key(
    rows: DataFrame, key: str, lookup: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Add ``copy``, a zero-based row number within each non-null key, and optionally join ``lookup`` on that key.

    Rows are numbered within their existing partitions, and only per-partition counts are combined. This avoids
    sending all rows of a key to one task, at the cost of materializing the rows once.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "copy": monotonically_increasing_id(),
    }
    indexed = stored(rows.sortWithinPartitions(key).withColumns(position_cols))
    partition_stats = indexed.groupBy(key, "_slice").agg(
        count("*").alias("_rows"), F.min("copy").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(key).orderBy("_slice")
    ) - col("_rows")
    offsets = partition_stats.select(
        key, "_slice", (preceding_count - col("_first")).alias("_shift")
    )
    joined = indexed.join(
        offsets if lookup is None else offsets.join(lookup, key, how), [key, "_slice"]
    )
    return joined.withColumn("copy", col("copy") + col("_shift")).drop(
        "_slice", "_shift"
    )


def join_and_number_duplicates(
    rows: DataFrame, lookup: DataFrame, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``wrap_with_identity`` rows to ``lookup`` (one row per identity) and number duplicates from 0 in ``copy``.

    ``counts`` is a materialized table of ``identity, copies``. Hot keys are handled by ``number_rows_per_key``.
    """

    def join_and_number(unskewed_rows: DataFrame) -> DataFrame:
        copy_index = (
            row_number().over(Window.partitionBy("identity").orderBy("identity")) - 1
        )
        return unskewed_rows.join(lookup, "identity", how).withColumn(
            "copy", copy_index
        )

    hot_keys = counts.filter(col("copies") > skew.CROWDED_ROWS)
    if not hot_keys.count():
        return join_and_number(rows)
    hot_rows = number_rows_per_key(
        bitmap_filter(rows, hot_keys, "identity"), "identity", lookup, how
    )
    return join_and_number(
        bitmap_filter(rows, hot_keys, "identity", "left_anti")
    ).unionByName(hot_rows)
