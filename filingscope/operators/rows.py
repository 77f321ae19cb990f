"""Generic DataFrame helpers for exploding, filtering, deduplicating and ranking rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    inline_outer,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    row_number,
    struct,
    when,
)

from filingscope.functions.columns import literal, coalesce_zero

BATCH_BYTES = 4 << 20
_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_MIN_BYTES_PER_SPACER = 256


def unnest(
    df: DataFrame,
    array: Column | str,
    keep: Sequence[str | Column],
    item_col: str,
    pos_col: str = "pos",
) -> DataFrame:
    """Explode ``array`` into rows of the ``keep`` columns, the position ``pos_col`` and the element ``item_col``."""
    # With a plain explode, Spark infers a non-empty filter and recomputes a derived array to evaluate it.
    return df.select(*keep, posexplode_outer(array).alias(pos_col, item_col)).filter(
        col(pos_col).isNotNull()
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown, which would compute them twice."""
    return df.withColumn("_kept", explode(when(condition, F.array(lit(True))))).drop(
        "_kept"
    )


def with_arrow_udf_column(
    df: DataFrame,
    name: str,
    udf_expr: Column,
    large_cols: Sequence[str],
    row_bytes: Column,
) -> DataFrame:
    """Add ``udf_expr``, an Arrow UDF over ``large_cols``, limiting each batch to ``BATCH_BYTES`` plus one row.

    Spark's batches of large rows reach 64 MB, and a Python worker holds one while reading the next. Those limits are
    configured by the caller, so each row is instead followed by spacer rows in proportion to ``row_bytes``, making the
    batch hit Spark's row limit early. The UDF must accept the spacers' null ``large_cols``; spacers are then dropped.
    """
    batch_rows = max(int(df.sparkSession.conf.get(_BATCH_ROWS_SETTING)), 1)
    num_spacers = coalesce_zero(
        row_bytes / max(BATCH_BYTES // batch_rows, _MIN_BYTES_PER_SPACER)
    ).cast("int")
    other_cols = [column for column in df.columns if column not in large_cols]
    data_row = F.array(struct(*large_cols, lit(True).alias("_is_row")))
    padded = df.select(
        *other_cols,
        inline_outer(concat(data_row, array_repeat(lit(None), num_spacers))),
    )
    computed = padded.select(*df.columns, "_is_row").withColumn(name, udf_expr)
    # Spark would push a plain filter below the UDF.
    return filter_without_pushdown(computed, col("_is_row")).drop("_is_row")


def cross_join_settings(
    df: DataFrame, settings: Sequence[dict], schema: str
) -> DataFrame:
    """Cross join ``df`` with a short list of settings, adding each entry's fields as columns."""
    return df.select("*", inline(literal(list(settings), f"array<struct<{schema}>>")))


def settings_table(
    spark: SparkSession, settings: Sequence[dict], schema: str
) -> DataFrame:
    """Build a DataFrame from a short list of settings, so reports can show zeros for those with no matching rows."""
    return cross_join_settings(spark.range(1, numPartitions=1), settings, schema).drop(
        "id"
    )


def is_unique_key(df: DataFrame, column: str) -> bool:
    """Return whether the column has no nulls and no duplicates."""
    return df.agg(count("*") == count_distinct(column)).first()[0]


def _pick_per_key(
    agg_fn, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    payload = struct(*[column for column in df.columns if column not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload, struct(*order)).alias("row"))
        .select(*keys, "row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: str | Column
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles one row per key, regardless of skew."""
    return _pick_per_key(min_by, df, keys, order)


def last_per_key(df: DataFrame, keys: Sequence[str], *order: str | Column) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles one row per key, regardless of skew."""
    return _pick_per_key(max_by, df, keys, order)


def top_per_key(
    df: DataFrame, keys: Sequence[str], k: int, *order: str | Column
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
