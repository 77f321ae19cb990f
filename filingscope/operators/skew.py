"""Joins and window operations that stay parallel when keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from filingscope.functions.columns import literal
from filingscope.sources.files import materialize, has_fewer_input_rows_than

# Hot key threshold: a single task can easily handle a key with fewer rows than this.
CROWDED_ROWS = 20_000
# Searching or copying a filing's text costs far more than a lookup, so filings have a lower threshold.
CROWDED_FILING_ROWS = 2_000
MAX_BUCKETS = 1 << 16
_SALTS_AT_HOT_THRESHOLD = 16


class HotKeys:
    """Detect a table's hot keys and salt them in joins.

    Keys are counted by hash bucket, so the histogram has a fixed size regardless of key cardinality. Rows in a hot
    bucket are spread across salts, and the other side's rows in that bucket are replicated once per salt. Each salt
    covers at least four average buckets' worth of rows, so the other side grows by about a quarter at most. Without hot
    buckets a plain join is used. The histogram never affects the join result.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], crowded_rows: int | None = None
    ):
        self.keys = list(keys)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._slices = [1] * min(max(16 * num_partitions, 256), MAX_BUCKETS)
        crowded_rows = crowded_rows or CROWDED_ROWS
        if has_fewer_input_rows_than(rows, crowded_rows):
            return
        histogram = dict(rows.groupBy(self._bucket()).count().collect())
        rows_per_salt = 4 * sum(histogram.values()) / len(self._slices)
        for bucket, count in histogram.items():
            if count > crowded_rows:
                self._slices[bucket] = math.ceil(
                    count / max(rows_per_salt, crowded_rows / _SALTS_AT_HOT_THRESHOLD)
                )

    @property
    def found(self) -> bool:
        return max(self._slices) > 1

    def _bucket(self) -> Column:
        # Cast to string before hashing so that equal int and bigint keys map to the same bucket.
        key_hash = xxhash64(*[col(name).cast("string") for name in self.keys])
        return pmod(key_hash, lit(len(self._slices))).cast("int")

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str] | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join ``skewed_df`` to ``lookup_df``, salting hot keys.

        ``skewed_df`` should derive from the profiled table, and ``on`` must include the profiled keys.
        """
        on = list(on or self.keys)
        if not self.found:
            return skewed_df.join(lookup_df, on, how)
        num_salts = literal(self._slices, "array<int>")[self._bucket()]
        # The partition id also spreads duplicate rows and, unlike a random salt, is stable across task retries.
        salt = pmod(
            pmod(xxhash64(*skewed_df.columns), num_salts) + spark_partition_id(),
            num_salts,
        ).cast("int")
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return (
            skewed_df.withColumn("_salt", salt)
            .join(replicated, [*on, "_salt"], how)
            .drop("_salt")
        )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a many-to-one join, salting hot keys. ``skewed_df`` is counted first, so it should be cheap to read."""
    return HotKeys(skewed_df, on).join(skewed_df, lookup_df, how=how)


def salted_join_filings(rows: DataFrame, filings: DataFrame) -> DataFrame:
    """Join materialized ``rows`` to large filing rows on ``filing_id``, spreading hot filings across tasks."""
    hot_keys = HotKeys(rows, ["filing_id"], CROWDED_FILING_ROWS)
    # Use a sort-merge join under skew: broadcasting the rows would leave all work for a hot filing in one task.
    return hot_keys.join(rows, filings.hint("merge") if hot_keys.found else filings)


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``, the ``value`` of the preceding row with the same keys. ``order`` must have no ties.

    A plain window would sort each key in one task. Instead, the table is range-partitioned by keys and order, so a hot
    key spans many tasks, and a key's first row in each partition takes its last value from the previous partition.
    """
    partitioned = materialize(
        rows.withColumn("_value", value)
        .repartitionByRange(*keys, *order)
        .withColumn("_range", spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    boundary_values = (
        partitioned.groupBy(*range_keys)
        .agg(max_by("_value", struct(*order)).alias("_last"))
        .select(
            *range_keys,
            lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_range"))
            .alias("_handed"),
        )
    )
    window = Window.partitionBy(*range_keys).orderBy(*order)
    previous = when(row_number().over(window) == 1, col("_handed")).otherwise(
        lag("_value").over(window)
    )
    return partitioned.join(boundary_values, range_keys).select(
        *rows.columns, previous.alias("previous")
    )
