"""Read a large file in parallel when its record separator can also occur inside records.

Spark splits the file into blocks, and each block into *fragments* at every separator. Whether a fragment starts a
record depends on all preceding content, such as unclosed quotes. That state is pre-aggregated per block, so only the
block aggregates are shuffled to a single partition. The fragments of each record are then concatenated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnotnull,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from filingscope.functions.columns import coalesce_zero
from filingscope.sources.files import materialize

FRAGMENT_ORDER = ["block", "serial"]


def read_fragments(
    spark: SparkSession, path: str, separator: str, **options
) -> DataFrame:
    """Split each ``file`` into materialized ``text`` fragments. ``block`` and a unique ``serial`` define their order."""
    return materialize(
        spark.read.text(path, lineSep=separator, **options).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("text"),
        )
    )


def with_preceding_aggregate(
    fragments: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add ``output_col``: the sum or maximum of ``value`` over the file's preceding fragments, null for the first."""

    def aggregate_preceding(order_col: str, *partition_cols: str) -> Column:
        return agg_func(output_col).over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    with_values = fragments.withColumn(output_col, value)
    # Seed each block with the aggregate of the preceding blocks. The seed row has a null serial, so it sorts first.
    block_seeds = (
        with_values.groupBy("file", "block")
        .agg(agg_func(output_col).alias(output_col))
        .withColumn(output_col, aggregate_preceding("block", "file"))
    )
    combined = with_values.unionByName(
        block_seeds, allowMissingColumns=True
    ).withColumn(output_col, aggregate_preceding("serial", "file", "block"))
    return materialize(combined.filter(isnotnull("serial")))


def assemble_records(
    fragments: DataFrame, is_record_start: Column, separator: str, *aggregates: Column
) -> DataFrame:
    """Merge fragments into one row per record, adding its zero-based ``position`` in the file and any ``aggregates``."""
    with_start_counts = with_preceding_aggregate(
        fragments, "begun", F.sum, is_record_start.cast("int")
    )
    position = (coalesce_zero("begun") + is_record_start.cast("int") - 1).alias(
        "position"
    )
    text = array_join(
        sort_array(collect_list(struct(*FRAGMENT_ORDER, "text")))["text"], separator
    ).alias("text")
    records = with_start_counts.groupBy("file", position).agg(
        F.min(struct(*FRAGMENT_ORDER)).alias("place"), text, *aggregates
    )
    return records.select("*", "place.*").drop("place")
