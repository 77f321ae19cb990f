"""Map-side key filters that drop large, unneeded rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from filingscope.sources.files import (
    fits_broadcast,
    materialize,
    has_fewer_input_rows_than,
)

MAX_LISTED_KEYS = 1000
BITMAP_WORDS = 1 << 20
# A broadcast row's overhead is several times the size of a word, so pack a line of several words into each row.
_LINE_BITS = 4


def bitmap_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus some false positives. Key types must match in both tables.

    The keys are hashed into a broadcast bitmap of at most ``BITMAP_WORDS`` words. The false positive rate is about
    1 in 67 per million keys. ``left_anti`` returns exactly the rows that the filter rejects.
    """
    word = pmod(shiftright(xxhash64(key), 6), lit(BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), xxhash64(key).bitwiseAND(63).cast("int")
    )
    line = shiftright(word, _LINE_BITS)
    offset = word.bitwiseAND((1 << _LINE_BITS) - 1).cast("int")
    words_sql = ", ".join(
        f"bit_or(if(_place = {i}, _bit, 0))" for i in range(1 << _LINE_BITS)
    )
    key_bits = keys_df.select(
        line.alias("_line"), offset.alias("_place"), mask.alias("_bit")
    )
    bitmap = key_bits.groupBy("_line").agg(expr(f"array({words_sql})").alias("_words"))
    is_bit_set = (line == col("_line")) & (mask.bitwiseAND(col("_words")[offset]) != 0)
    return rows.join(broadcast(bitmap), is_bit_set, how)


def bitmap_filter_if_large(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply ``bitmap_filter`` unless ``rows`` is small enough to broadcast, which is cheaper than building a bitmap."""
    return rows if fits_broadcast(rows) else bitmap_filter(rows, keys_df, key)


def _build_pushdown_filter(keys_df: DataFrame, key: str) -> Column | None:
    """Build an IN predicate that lets the scan skip row groups, or return None if there may be too many keys."""
    if has_fewer_input_rows_than(keys_df, MAX_LISTED_KEYS + 1):
        keys = [
            row[0] for row in keys_df.select(key).dropna().take(MAX_LISTED_KEYS + 1)
        ]
        if len(keys) <= MAX_LISTED_KEYS:
            return expr(f"{key} in ({', '.join(map(str, keys))})" if keys else "false")
    return None


def prefilter_for_join(
    rows: DataFrame, keys_df: DataFrame, key: str = "filing_id"
) -> DataFrame:
    """Prefilter ``rows`` for a join with the materialized ``keys_df`` on a bigint key. Unmatched rows may remain."""
    if (pushdown_filter := _build_pushdown_filter(keys_df, key)) is not None:
        return rows.filter(pushdown_filter)
    return rows if fits_broadcast(keys_df) else bitmap_filter(rows, keys_df, key)


def semi_join(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str = "filing_id",
    laid_out_by: str | None = None,
) -> DataFrame:
    """Compute an exact left semi join of ``rows`` with the materialized ``keys_df`` on a bigint key.

    If there are too many keys to broadcast, apply a bitmap filter and anti join its far fewer false positives, if any.
    The anti join uses the bucketing column ``laid_out_by``, when given, so that bucketed rows are not shuffled.
    """
    if (pushdown_filter := _build_pushdown_filter(keys_df, key)) is not None:
        return rows.filter(pushdown_filter)
    keys = keys_df.select(key)
    if fits_broadcast(keys):
        return rows.join(keys, key, "left_semi")
    key_cols = col(laid_out_by or key).alias("_place"), col(key).alias("_stray")
    candidates = bitmap_filter(rows, keys, key).select(*key_cols).distinct()
    false_positives = materialize(
        candidates.join(keys.distinct().toDF("_stray"), "_stray", "left_anti")
    )
    filtered = bitmap_filter(rows.dropna(subset=[key]), keys, key)
    # Use between for the second condition, since an equality would become part of the join key.
    is_false_positive = (col(laid_out_by or key) == col("_place")) & col(key).between(
        col("_stray"), col("_stray")
    )
    return (
        filtered
        if false_positives.isEmpty()
        else filtered.join(false_positives, is_false_positive, "left_anti")
    )
