"""Exact cosine nearest-neighbour search: a full scan for a few queries, or a search of the probed cells for many."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, xxhash64

from filingscope.functions.columns import literal
from filingscope.functions.matrices import to_matrix, normalize_rows
from filingscope.functions.vectors import SCORE_DECIMALS
from filingscope.operators.rows import top_per_key

TILE_ROWS = 16_384
VECTORS_PER_TASK = 200_000
PAIRS_PER_TASK = 1_000_000
PAIRS_SCHEMA = "query_id bigint, id bigint, cell bigint, score double"
_PAIRS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "id": pa.int64(),
        "cell": pa.int64(),
        "score": pa.float64(),
    }
)
_QUERY_BATCH_SIZE = 512
_HISTOGRAM_BUCKETS = 4096


def top_k_candidates(scored: DataFrame, k: int, within: str | None = None) -> DataFrame:
    """Return each query's top-``k`` candidates, overall or grouped by ``within``, with ``query`` and ``score``.

    ``scores`` holds a row's score for every query. A row is pruned only when ``k`` rows in its batch outscore it by
    more than the rounding tolerance, so ranking the candidates gives the exact result, including ties.
    """
    tolerance = 2 * 10.0**-SCORE_DECIMALS

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = to_matrix(batch["scores"])
            payload = batch.drop_columns("scores")
            groups = batch[within].to_numpy() if within else np.zeros(len(batch))
            thresholds = np.empty_like(scores)
            for group in np.unique(groups):
                group_scores = scores[groups == group]
                thresholds[groups == group] = np.sort(group_scores, axis=0)[
                    max(len(group_scores) - k, 0)
                ]
            row_idx, query_idx = np.nonzero(scores >= thresholds - tolerance)
            columns = [
                *payload.take(row_idx).columns,
                query_idx,
                scores[row_idx, query_idx],
            ]
            yield pa.record_batch(
                columns, names=[*payload.column_names, "query", "score"]
            )

    payload_schema = scored.drop("scores").schema.toNullable().toDDL()
    return scored.mapInArrow(
        prune_batches, f"{payload_schema}, query bigint, score double"
    )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def top_k_pairs(
    queries: pa.Table, members: pa.Table, k: int, cell: str = "cell"
) -> pa.Table:
    """Return each query's ``k`` nearest members within its ``cells``, excluding members with the same ``owner``."""
    results = [_PAIRS_ARROW_SCHEMA.empty_table()]
    if not len(queries) or not len(members):
        return results[0]
    members, k = members.sort_by("id"), min(k, len(members))
    vectors = normalize_rows(to_matrix(members["vector"]))
    owners = members["owner"].fill_null(0).to_numpy()
    rows_by_cell = _group_indices_by_value(members[cell].to_numpy())
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_vectors = normalize_rows(to_matrix(batch["vector"]))
        query_owners = batch["owner"].fill_null(1).to_numpy()
        best_scores = np.full((len(batch), k), -np.inf)
        best_rows = np.zeros((len(batch), k), np.int64)
        probe_to_query = batch["cells"].value_parent_indices().to_numpy()
        for cell_id, probes in _group_indices_by_value(
            batch["cells"].flatten().to_numpy()
        ).items():
            if cell_id in rows_by_cell:
                query_idx = probe_to_query[probes]
                rows = rows_by_cell[cell_id]
                scores = np.where(
                    query_owners[query_idx, None] != owners[rows],
                    query_vectors[query_idx] @ vectors[rows].T,
                    -np.inf,
                )
                candidate_rows = np.hstack(
                    [best_rows[query_idx], np.broadcast_to(rows, scores.shape)]
                )
                scores = np.hstack([best_scores[query_idx], scores])
                top_idx = (
                    np.arange(len(query_idx))[:, None],
                    np.argpartition(scores, -k, axis=1)[:, -k:],
                )
                best_scores[query_idx], best_rows[query_idx] = (
                    scores[top_idx],
                    candidate_rows[top_idx],
                )
        hits = np.nonzero(np.isfinite(best_scores))
        columns = [
            batch["id"].take(hits[0]),
            *members.select(["id", "cell"]).take(best_rows[hits]),
            best_scores[hits],
        ]
        results.append(pa.table(columns, schema=_PAIRS_ARROW_SCHEMA))
    return pa.concat_tables(results)


def rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_key(pairs, ["query_id"], k, desc("score"), "id")


def _compute_block_histogram(
    sides: list[DataFrame], bucket: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-size arrays, indexed by side and ``bucket``, of row counts and splits needed per block."""
    left, right = (
        df.select("block", lit(index).alias("side")) for index, df in enumerate(sides)
    )
    buckets = left.union(right).groupBy("side", "block").count().groupBy("side", bucket)
    counts = np.zeros((2, _HISTOGRAM_BUCKETS), np.int64)
    num_splits = np.ones((2, _HISTOGRAM_BUCKETS), np.int64)
    for side, bucket_id, total_rows, max_block_rows in buckets.agg(
        F.sum("count"), F.max("count")
    ).collect():
        counts[side, bucket_id], num_splits[side, bucket_id] = total_rows, -(
            -max_block_rows // TILE_ROWS
        )
    return counts, num_splits


def search_cells(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Run ``top_k_pairs`` over two materialized tables and rank the results.

    A probe lists one query's ``cells`` within one ``block``, so a query is shuffled once per block rather than per
    cell. Oversized blocks are split into tiles on both sides, so no task scores much more than ``TILE_ROWS`` members or
    queries at a time. Each task also sorts its input vectors and output pairs, so the task count is set to limit both.
    """
    tile_key = ("block", "batch", "shard")
    bucket = pmod(xxhash64("block"), lit(_HISTOGRAM_BUCKETS)).cast("int")
    counts, num_splits = _compute_block_histogram([probes, members], bucket)
    num_batches, num_shards = (
        literal(side.tolist(), "array<int>")[bucket] for side in num_splits
    )
    num_probe_rows, num_member_rows = (counts * num_splits[::-1]).sum(axis=1).tolist()
    num_pairs = int((counts[0] * np.minimum(k * num_splits[1], counts[1])).sum())
    # Scoring costs more than the shuffle, so set the task count explicitly rather than let AQE size it by bytes.
    min_tasks = max(
        -(-(num_probe_rows + num_member_rows) // VECTORS_PER_TASK),
        -(-num_pairs // PAIRS_PER_TASK),
    )
    num_files = max(len(members.inputFiles()), len(probes.inputFiles()))
    num_tasks = max(
        probes.sparkSession.sparkContext.defaultParallelism, num_files, min_tasks
    )

    def group_by_tile(
        df: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> GroupedData:
        salted = df.withColumn(salt_col, pmod(xxhash64("id"), num_salts).cast("int"))
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), num_replicas - 1))
        )
        return replicated.repartition(num_tasks, *tile_key).groupBy(*tile_key)

    cogrouped = group_by_tile(
        probes, "batch", num_batches, "shard", num_shards
    ).cogroup(group_by_tile(members, "shard", num_shards, "batch", num_batches))
    return rank_pairs(
        cogrouped.applyInArrow(
            lambda left, right: top_k_pairs(left, right, k), PAIRS_SCHEMA
        ),
        k,
    )
