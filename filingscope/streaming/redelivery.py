"""Deduplication of redelivered rows in a stream."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(
    stream: DataFrame, key_columns: list[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key_columns`` (all columns by default), keeping the first row to arrive.

    Spark does no map-side aggregation before shuffling rows to the state store. Exact duplicates are therefore dropped
    within each Arrow batch first, so that a heavily duplicated row does not skew one state partition.
    """
    return stream.mapInArrow(
        _deduplicate_per_batch, stream.schema.toNullable()
    ).dropDuplicates(key_columns)
