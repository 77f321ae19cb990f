"""Fixed-size summaries of a table of vectors: sums, samples and principal axes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from filingscope.functions.matrices import to_matrix, to_vectors


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices from ``aggregate_batch``, first within each partition and then by matrix row across them."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += aggregate_batch(batch)
        yield pa.record_batch(
            [np.arange(len(total)), to_vectors(total)], names=["line", "numbers"]
        )

    matrix_rows = (
        df.mapInArrow(sum_partition, "line bigint, numbers array<double>")
        .groupBy("line")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("numbers")))).alias(
                "numbers"
            )
        )
        .toArrow()
    )
    return (
        to_matrix(matrix_rows.sort_by("line")["numbers"])
        if len(matrix_rows)
        else np.zeros(shape)
    )


def sample_rows(df: DataFrame, id_column: str, size: int, seed: int = 0) -> pa.Table:
    """Sample at most ``size`` rows by hashing their ids, so that the result does not depend on partitioning."""
    hash_fraction = xxhash64(lit(seed), id_column) / 2.0**64 + 0.5
    # Without the filter, every partition would send its top ``size`` rows to the single task that applies the limit.
    candidates = df.filter(hash_fraction <= 2 * size / max(df.count(), 1))
    return candidates.orderBy(hash_fraction).limit(size).toArrow()


def principal_axes(scatter: np.ndarray, num_axes: int) -> np.ndarray:
    """Return a symmetric matrix's leading eigenvectors as columns, each with its largest-magnitude element positive."""
    axes = np.linalg.eigh(scatter)[1][:, ::-1][:, :num_axes]
    return axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
