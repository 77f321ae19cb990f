"""Approximate nearest neighbour search by cosine similarity (hierarchical k-means; Nistér and Stewénius, 2006).

The index is a persisted tree of cells. Each scope's vectors are split recursively until a cell holds about
``CELL_ROWS`` vectors. A cell has at most ``MAX_BRANCHING`` children, so the tree deepens as the corpus grows. Beam
search keeps a query's ``beam`` nearest cells at each level and scores only their members.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from filingscope.functions.matrices import to_matrix, to_vectors, normalize_rows
from filingscope.operators.clustering import init_centroids
from filingscope.operators.moments import sample_rows, sum_over_batches
from filingscope.operators.rows import top_per_key
from filingscope.operators.search import (
    PAIRS_SCHEMA,
    top_k_pairs,
    rank_pairs,
    search_cells,
)
from filingscope.operators.skew import salted_join
from filingscope.sources.files import (
    glob,
    materialize,
    read_json,
    report_folder,
    save,
    write_json,
)

CELL_ROWS = 16
MAX_BRANCHING = 256
SAMPLE_PER_CHILD = 32
CALIBRATION_QUERIES = 256
CALIBRATION_HITS = 32
DEFAULT_RECALL = 0.94


def to_search_points(
    rows: DataFrame,
    id_column: str,
    vector: str,
    scope: str | None = None,
    owner: str | None = None,
) -> DataFrame:
    """Convert rows to the ``CellIndex`` schema. A query matches within its ``scope``, excluding its own ``owner``."""
    return rows.select(
        col(id_column).alias("id"),
        col(vector).alias("vector"),
        xxhash64(scope or lit(0)).alias("scope"),
        (xxhash64(owner) if owner else lit(None).cast("bigint")).alias("owner"),
    )


def _assign_root_cells(points: DataFrame) -> DataFrame:
    return points.withColumns({"block": col("scope"), "cells": array("scope")})


def _probe_child_cells(
    points: DataFrame, probes: DataFrame, centroids: DataFrame, beam: int
) -> DataFrame:
    """Return probes for each point's ``beam`` nearest child cells, grouping sibling cells into one block."""
    nearest_cells = (
        search_cells(probes, centroids, beam)
        .groupBy("query_id", "cell")
        .agg(collect_list("id"))
    )
    return materialize(points.join(nearest_cells.toDF("id", "block", "cells"), "id"))


def _fit_child_centroids(assigned: DataFrame, levels_left: int, seed: int) -> DataFrame:
    """Fit child centroids for all cells in parallel, each in one task on a sample proportional to its child count."""

    def fit(sample: pa.Table) -> pa.Table:
        points = normalize_rows(to_matrix(sample.sort_by("id")["vector"]))
        centroids = normalize_rows(
            init_centroids(points, sample["children"][0].as_py(), seed)
        ).astype(np.float32)
        parents = sample.select(["scope", "block", "cell"]).take([0] * len(centroids))
        return parents.append_column(
            "child", [np.arange(len(centroids))]
        ).append_column("vector", [to_vectors(centroids)])

    num_rows = col("rows")
    num_children = col("children")
    branching_factor = least(
        ceil(F.pow(num_rows / CELL_ROWS, 1 / levels_left)), lit(MAX_BRANCHING)
    )
    cell_stats = assigned.groupBy("cell").agg(
        count("*").alias("rows"), F.min("id").alias("first")
    )
    hash_fraction = xxhash64(lit(seed), lit(levels_left), "id") / 2.0**64 + 0.5
    is_sampled = (hash_fraction * num_rows <= SAMPLE_PER_CHILD * num_children) | (
        col("id") == col("first")
    )
    sample = salted_join(
        assigned, cell_stats.withColumn("children", branching_factor), ["cell"]
    ).filter(is_sampled)
    schema = (
        "scope bigint, block bigint, cell bigint, child bigint, vector array<float>"
    )
    id_columns = {"id": xxhash64("cell", "child"), "owner": lit(None).cast("bigint")}
    return (
        sample.groupBy("cell")
        .applyInArrow(fit, schema)
        .withColumns(id_columns)
        .drop("child")
    )


def _centroid_ranks(
    centroids: DataFrame,
    sample: pa.Table,
    query_indices: list[int],
    targets: np.ndarray,
) -> np.ndarray:
    """Return each target centroid's 1-based rank within its level and scope, by similarity to its sampled query."""
    queries = normalize_rows(to_matrix(sample["vector"]))
    scopes = sample["scope"].to_numpy()
    thresholds = (queries[query_indices] * targets).sum(axis=1) + 1e-9

    def count_closer(batch: pa.RecordBatch) -> np.ndarray:
        scores = np.where(
            scopes[:, None] == batch["scope"].to_numpy(),
            queries @ to_matrix(batch["vector"]).T,
            -np.inf,
        )
        return np.array(
            [
                [
                    np.count_nonzero(scores[i] > threshold)
                    for i, threshold in zip(query_indices, thresholds)
                ]
            ]
        )

    return (
        sum_over_batches(
            centroids.select("scope", "vector"), count_closer, (1, len(query_indices))
        )[0]
        + 1
    )


class CellIndex:
    """A persisted index of deduplicated vectors, with a separate table of the ids that share each vector."""

    def __init__(self, spark: SparkSession, path: str):
        metadata = read_json(spark, f"{path}/index.json")
        self.spark = spark
        self.path = path
        self.cells = metadata["cells"]
        self.levels = [
            spark.read.parquet(f"{path}/level-{level}")
            for level in range(metadata["levels"])
        ]
        self.vectors = spark.read.parquet(f"{path}/vectors")
        self.ids = spark.read.parquet(f"{path}/ids")

    @classmethod
    def build(cls, points: DataFrame, path: str, seed: int = 0) -> "CellIndex":
        """Build an index in a new directory from materialized ``to_search_points`` output."""
        digest = struct(
            xxhash64("scope", "vector").alias("high"),
            F.hash("scope", "vector").alias("low"),
        )
        save(points.select(digest.alias("digest"), "id", "owner"), f"{path}/ids")
        sole_owner = when(F.min("owner") == F.max("owner"), F.min("owner")).alias(
            "owner"
        )
        by_digest = points.groupBy(digest.alias("digest"), "scope")
        distinct = by_digest.agg(
            F.min("id").alias("id"), first("vector").alias("vector"), sole_owner
        )
        distinct = materialize(distinct.drop("digest"))
        max_rows = distinct.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
        levels = max(1, math.ceil(math.log(max_rows / CELL_ROWS, MAX_BRANCHING)))
        probes = _assign_root_cells(distinct)
        for level in range(levels):
            assigned = probes.withColumn("cell", col("cells")[0])
            centroids = save(
                _fit_child_centroids(assigned, levels - level, seed),
                f"{path}/level-{level}",
            )
            probes = _probe_child_cells(distinct, probes, centroids, beam=1)
        save(
            probes.withColumn("cell", col("cells")[0]).drop("cells"), f"{path}/vectors"
        )
        max_cells = (
            centroids.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
        )
        write_json(
            points.sparkSession,
            f"{path}/index.json",
            {"levels": levels, "cells": max_cells},
        )
        return cls(points.sparkSession, path)

    def beam_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate the beam width needed for ``recall``, using an exact search of sampled queries as ground truth."""
        sample, k = sample_rows(
            _assign_root_cells(queries), "id", CALIBRATION_QUERIES, seed=1
        ), min(k, CALIBRATION_HITS)

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from top_k_pairs(
                    sample, pa.table(batch), k, cell="scope"
                ).to_batches()

        true_hits = rank_pairs(
            self.vectors.mapInArrow(search_exact, PAIRS_SCHEMA), k
        ).collect()
        if not true_hits:
            return self.cells
        index_by_id = {
            query_id: i for i, query_id in enumerate(sample["id"].to_pylist())
        }
        query_indices, cells, min_beams = (
            [index_by_id[hit.query_id] for hit in true_hits],
            [hit.cell for hit in true_hits],
            1,
        )
        for centroids in reversed(self.levels):
            by_cell = {
                row.id: row
                for row in centroids.filter(
                    f"id in ({', '.join(map(str, set(cells)))})"
                ).collect()
            }
            targets = np.array([by_cell[cell].vector for cell in cells])
            min_beams = np.maximum(
                min_beams, _centroid_ranks(centroids, sample, query_indices, targets)
            )
            cells = [by_cell[cell].cell for cell in cells]
        return int(np.quantile(min_beams, recall, method="higher"))

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = DEFAULT_RECALL
    ) -> int:
        """Save the ``beam_for`` estimate with the index so that later searches can skip the exact search."""
        beam = self.beam_for(queries, k, recall)
        if not queries.isEmpty():
            write_json(
                self.spark,
                f"{report_folder(self.path, f'beams/{k}-{recall}')}.json",
                beam,
            )
        return beam

    def _stored_beam(self, k: int, recall: float) -> int | None:
        calibrations = glob(self.spark, f"{self.path}/beams/{k}-{recall}/*.json")
        return read_json(self.spark, calibrations[-1]) if calibrations else None

    def _descend(self, queries: DataFrame, beam: int) -> list[DataFrame]:
        """Return the query probes for each centroid level, followed by the probes for the leaf vectors."""
        probes = [_assign_root_cells(queries)]
        for centroids in self.levels:
            probes.append(_probe_child_cells(queries, probes[-1], centroids, beam))
        return probes

    def comparisons(self, queries: DataFrame, beam: int) -> int:
        """Count the centroids and vectors scored across all queries at the given beam width."""
        probed = (
            probes.select(explode("cells").alias("cell"))
            .groupBy("cell")
            .count()
            .join(members.select("cell"), "cell")
            for probes, members in zip(
                self._descend(queries, beam), [*self.levels, self.vectors]
            )
        )
        return reduce(DataFrame.union, probed).agg(F.sum("count")).first()[0] or 0

    def _with_copies(self, hits: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        # With at most k duplicates per owner, keeping 2 * k per vector leaves enough after excluding one owner.
        duplicates = top_per_key(
            top_per_key(self.ids, ["digest", "owner"], k, "id"), ["digest"], 2 * k, "id"
        )
        duplicates = duplicates.select(
            F.min("id").over(Window.partitionBy("digest")).alias("original"),
            "id",
            "owner",
        )
        canonical_hits = materialize(
            hits.select("query_id", col("id").alias("original"), "score")
        )
        expanded = salted_join(canonical_hits, duplicates, ["original"])
        excluded = queries.select(
            col("id").alias("query_id"), col("owner").alias("barred")
        )
        allowed = expanded.join(excluded, "query_id").filter(
            isnull("barred") | ~col("owner").eqNullSafe(col("barred"))
        )
        return rank_pairs(allowed, k).select("query_id", "rank", "id", "score")

    def search(
        self, queries: DataFrame, k: int, recall: float = DEFAULT_RECALL
    ) -> DataFrame:
        """Return ``k`` hits per query as ``query_id, rank, id, score``, scored by exact cosine similarity.

        ``queries`` must be materialized ``to_search_points`` output. ``recall`` is the approximate fraction of hits in
        their query's true top ``k``. Queries with too few hits are retried with a wider beam, so they return fewer than
        ``k`` only if no more exist. Only the first search for a given ``k`` and ``recall`` runs ``calibrate``; call it
        again if the query distribution changes.
        """
        beam = self._stored_beam(k, recall) or self.calibrate(queries, k, recall)
        completed = []
        while True:
            hits = self._with_copies(
                search_cells(self._descend(queries, beam)[-1], self.vectors, k),
                queries,
                k,
            )
            if beam >= self.cells:
                break
            hits = materialize(hits)
            completed_ids = hits.filter(col("rank") == k).select("query_id")
            queries = materialize(
                queries.join(completed_ids.toDF("id"), "id", "left_anti")
            )
            if queries.isEmpty():
                break
            completed.append(hits.join(completed_ids, "query_id"))
            beam *= 8
        return reduce(DataFrame.unionByName, completed, hits)
