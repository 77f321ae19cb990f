"""Shuffle-based lookups in hash arrays that are too large to memory-map on every worker.

Each block of work first lists the hashes it needs. Each request is routed to the task that reads its shard, and the
matching entries are returned to the block. Cost scales with the number of hashes, regardless of the number of shards.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from filingscope.llm.hash_arrays import Shard, narrowed, hash_to_shard

REQUESTS_SCHEMA = "block int, table string, shard int, hash bigint"
_ENTRIES_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "table": pa.string(),
        "hash": pa.int64(),
        "counts": pa.list_(pa.int64()),
    }
)


def build_lookup_requests(
    block_id: int, hashes_by_table: Mapping[str, np.ndarray], shard_bits: int
) -> pa.Table:
    """Build deduplicated ``REQUESTS_SCHEMA`` rows for the hashes that a block needs from each table."""

    def build_table_requests(table: str, unique_hashes: np.ndarray) -> pa.Table:
        key_columns = {
            "block": np.full(len(unique_hashes), block_id, np.int32),
            "table": pa.repeat(table, len(unique_hashes)),
        }
        shard_ids = hash_to_shard(unique_hashes, shard_bits).astype(np.int32)
        return pa.table(
            {**key_columns, "shard": shard_ids, "hash": unique_hashes.view(np.int64)}
        )

    return pa.concat_tables(
        build_table_requests(table, np.unique(hashes))
        for table, hashes in hashes_by_table.items()
    )


def fetch(requests: DataFrame, path: str, shard_bits: int, lots: int = 1) -> DataFrame:
    """Return ``block, table, hash, counts`` for each request found in ``<path>/table=<name>/shard=<n>/part-*``.

    Each shard's requests are split into ``lots`` buckets to limit memory use per task.
    """

    def lookup_in_shard(shard_requests: pa.Table, shard_files: pa.Table) -> pa.Table:
        if not (len(shard_requests) and len(shard_files)):
            return _ENTRIES_SCHEMA.empty_table()
        shard = Shard(shard_files["content"][0].as_buffer())
        matched, rows = shard.find(
            shard_requests["hash"].to_numpy().view(np.uint64), shard_bits
        )
        counts = np.stack(
            [column[rows].astype(np.int64) for column in shard.counts], axis=1
        )
        count_lists = pa.ListArray.from_arrays(
            np.arange(len(matched) + 1) * counts.shape[1], counts.ravel()
        )
        return (
            shard_requests.select(["block", "table", "hash"])
            .take(matched)
            .append_column("counts", count_lists)
        )

    files = requests.sparkSession.read.load(
        path, "binaryFile", pathGlobFilter="part-*", recursiveFileLookup=True
    )
    table, shard = (
        regexp_extract("path", r"/table=(\w+)/shard=(\d+)/[^/]+$", group)
        for group in (1, 2)
    )
    bucket_ids = explode(sequence(lit(0), lit(lots - 1))).alias("lot")
    keyed_files = files.where(table != "").withColumns(
        {"table": table, "shard": shard.cast("int")}
    )
    shards = keyed_files.select("table", "shard", bucket_ids, "content")
    group_keys = ["table", "shard", "lot"]
    grouped_requests = requests.withColumn("lot", col("block") % lots).groupBy(
        *group_keys
    )
    return grouped_requests.cogroup(shards.groupBy(*group_keys)).applyInArrow(
        lookup_in_shard, from_arrow_schema(_ENTRIES_SCHEMA)
    )


class FetchedTable:
    """The entries of one table fetched for a block. Equivalent to the full table for that block's lookups."""

    def __init__(self, entries: pa.Table, name: str, num_columns: int):
        table_entries = entries.filter(pc.equal(entries["table"], name))
        hashes = table_entries["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        counts = (
            pc.list_flatten(table_entries["counts"])
            .to_numpy()
            .reshape(-1, num_columns)[order]
        )
        # Append an all-zero sentinel entry for hashes missing from the table.
        self._hashes = np.append(hashes[order], np.uint64(0))
        self._counts = np.concatenate([counts, np.zeros((1, num_columns), np.int64)])

    def lookup(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return the counts for ``hashes`` as one array per column, with zeros for missing hashes."""
        indices = np.searchsorted(self._hashes[:-1], hashes)
        indices[self._hashes[indices] != hashes] = -1
        return [narrowed(column)[indices] for column in self._counts.T]
