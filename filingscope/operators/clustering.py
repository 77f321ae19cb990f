"""K-means over a table of vectors, initialized on a small sample and refined by iterating over all rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc

from filingscope.functions.matrices import to_matrix
from filingscope.operators.moments import sample_rows, sum_over_batches

SAMPLE_PER_CLUSTER = 64
MAX_ITERATIONS = 100


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _sum_by_label(
    labels: np.ndarray, points: np.ndarray, num_labels: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(labels, column, num_labels) for column in points.T], axis=1
    )


def init_centroids(
    sample: np.ndarray, k: int, seed: int = 0, iterations: int = 8
) -> np.ndarray:
    """Fit up to ``k`` centroids to a sample with k-means++ (Arthur and Vassilvitskii, 2007) and Lloyd iterations."""
    rng, selected = np.random.default_rng(seed), []
    weights = np.ones(len(sample))
    while len(selected) < k and weights.any():
        selected.append(sample[rng.choice(len(sample), p=weights / weights.sum())])
        squared_distances = ((sample - selected[-1]) ** 2).sum(axis=1)
        weights = (
            squared_distances
            if len(selected) == 1
            else np.minimum(weights, squared_distances)
        )
    centroids = np.array(selected)
    for _ in range(iterations):
        labels = _nearest_centroids(sample, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            sizes > 0,
            _sum_by_label(labels, sample, len(centroids)) / np.maximum(sizes, 1),
            centroids,
        )
    return centroids


def assign_cluster(
    vector: Column | str, centroids: np.ndarray, means: np.ndarray
) -> Column:
    """Return ``struct<cluster, distance>``: the nearest centroid's index and squared distance to its cluster mean."""

    def assign(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        labels = _nearest_centroids(points, centroids)
        distances = ((points - means[labels]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster", "distance"]
        )

    return arrow_udf(assign, "cluster int, distance double").asNondeterministic()(
        vector
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the means of non-empty clusters and the fraction of rows reassigned since the ``previous`` centroids."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["embedding"])
        labels = _nearest_centroids(points, centroids)
        reassigned = labels != _nearest_centroids(points, previous)
        return _sum_by_label(
            labels,
            np.column_stack([np.ones(len(points)), reassigned, points]),
            len(centroids),
        )

    totals = sum_over_batches(
        vectors.select("embedding"),
        aggregate_batch,
        (len(centroids), centroids.shape[1] + 2),
    )
    totals = totals[totals[:, 0] > 0]
    return totals[:, 2:] / totals[:, :1], totals[:, 1].sum() / totals[:, 0].sum()


def _find_farthest_vectors(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> list[list[float]]:
    """Return up to ``count`` distinct vectors that are farthest from their nearest centroid."""
    distinct = vectors.select("embedding").distinct()
    assigned = distinct.withColumn(
        "distance", assign_cluster("embedding", centroids, centroids)["distance"]
    )
    rounding_error = 1e-20 * float((centroids**2).sum(axis=1).max())
    farthest = assigned.filter(col("distance") > rounding_error).orderBy(
        desc("distance"), "embedding"
    )
    return [row.embedding for row in farthest.take(count)]


def k_means(
    vectors: DataFrame, k: int, seed: int = 0, tolerance: float = 0.02
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster materialized ``vector_id, embedding`` rows into ``k`` non-empty clusters.

    With fewer than ``k`` distinct vectors, each gets its own cluster. Returns the centroids that define the assignments
    and the exact cluster means, for ``assign_cluster``. The fraction of rows closer to another cluster's mean than to
    their own is at most ``tolerance``.
    """
    sample = sample_rows(vectors, "vector_id", SAMPLE_PER_CLUSTER * k, seed)
    if not len(sample):
        return np.zeros((0, 0)), np.zeros((0, 0))
    points = to_matrix(sample["embedding"])
    inits = [init_centroids(points, k, seed + attempt) for attempt in range(8)]
    centroids = min(
        inits,
        key=lambda init: ((points - init[_nearest_centroids(points, init)]) ** 2).sum(),
    )
    previous = None
    for _ in range(MAX_ITERATIONS):
        means, reassigned_fraction = _update_centroids(
            vectors, centroids, centroids if previous is None else previous
        )
        if previous is not None and reassigned_fraction <= tolerance:
            return previous, centroids
        replacements = (
            _find_farthest_vectors(vectors, means, k - len(means))
            if len(means) < k
            else []
        )
        previous = (
            centroids if len(means) == len(centroids) and not replacements else None
        )
        centroids = np.vstack([means, *replacements])
    raise RuntimeError(f"the clusters did not settle within {MAX_ITERATIONS} passes")
