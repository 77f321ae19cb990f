"""Connected components of an edge list."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.pandas.types import to_arrow_schema

from filingscope.operators.skew import salted_join
from filingscope.sources.files import materialize

EDGES_PER_TASK = 250_000
MAX_NODES_PER_TASK = 1_000_000


def _contract_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges with union-find, linking each node to the minimum node of its local component."""
    parents = {}

    def find_root(node):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [nodes, [find_root(node) for node in nodes]]
        parents.clear()
        return pa.record_batch(columns, schema)

    for batch in batches:
        for endpoints in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            min_root, max_root = sorted(map(find_root, endpoints))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= MAX_NODES_PER_TASK:
            yield flush()
    yield flush()


def _contract_edges(edges: DataFrame, tasks: int) -> DataFrame:
    # Edges are partitioned by both endpoints to avoid skew from high-degree nodes.
    edges = edges.select("node", "parent").distinct().coalesce(tasks)
    return materialize(
        edges.mapInArrow(
            partial(_contract_partition, to_arrow_schema(edges.schema)), edges.schema
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    joined = salted_join(
        edges.withColumnRenamed("parent", "via"), min_parents, ["via"], "left"
    )
    return joined.select("node", coalesce("least", "via").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return salted_join(edges, min_parents, ["node"]).select(
        child.alias("node"), col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    symmetric_edges = edges.union(edges.select("parent", "node"))
    node_stats = symmetric_edges.groupBy("node").agg(
        count("*").alias("degree"), F.min("parent").alias("least")
    )
    return node_stats.where(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``parent``.

    ``edges`` must be materialized, undirected ``node, parent`` pairs. The minimum node itself has no output row.
    Alternating large-star and small-star steps (Kiveris et al., 2014) converge in few iterations, even on long chains.
    After each step, every partition also contracts its edges locally. This is more effective on larger partitions, so
    only as many tasks are used as the edge count requires.
    """
    tasks = edges.count() // EDGES_PER_TASK + 1
    edges = _contract_edges(edges, tasks)
    while not _is_star_forest(edges):
        edges = _contract_edges(
            _small_star(_contract_edges(_large_star(edges), tasks)), tasks
        )
    return edges
