"""Sharding by longest-processing-time (LPT) scheduling: assign groups, largest first, to the least loaded shard.

Groups of equal size are interchangeable, so the heap needs only the histogram of group sizes to produce exactly the
same schedule as assigning groups one at a time. A corpus of B bytes has at most sqrt(2 B) distinct sizes.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, octet_length, struct

from filingscope.llm.steps import (
    wrap_with_identity,
    join_and_number_duplicates,
    stored,
    with_running_total,
)
from filingscope.llm.text import text_digest, coalesce_empty
from filingscope.operators.skew import salted_join

RECORD_OVERHEAD_BYTES = 16


def record_size(text: Column | str = "text") -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus a fixed overhead."""
    return octet_length(coalesce_empty(text)).cast("bigint") + RECORD_OVERHEAD_BYTES


class ShardHeap:
    """Min-heap of shards ordered by load, with ties broken by the lowest shard id."""

    def __init__(self, shards: int):
        self._heap = [(0, shard) for shard in range(shards)]

    def place(self, size: int, num_groups: int) -> Counter:
        """Assign each of ``num_groups`` equal-sized groups to the least loaded shard and return the count per shard.

        Shards within ``size`` of the minimum load are filled round-robin, so full rounds are assigned in one step.
        """
        group_counts = Counter()
        while num_groups:
            least_loaded = [heapq.heappop(self._heap)]
            while (
                self._heap
                and len(least_loaded) < num_groups
                and self._heap[0][0] < least_loaded[0][0] + size
            ):
                least_loaded.append(heapq.heappop(self._heap))
            rounds = num_groups // len(least_loaded)
            if self._heap:
                rounds = min(
                    rounds, max(1, (self._heap[0][0] - least_loaded[-1][0]) // size)
                )
            for load, shard in least_loaded:
                heapq.heappush(self._heap, (load + rounds * size, shard))
                group_counts[shard] += rounds
            num_groups -= rounds * len(least_loaded)
        return group_counts


def _schedule(
    shards: int, histogram: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each group size, largest first, yield the assigned shards and the exclusive end of each one's rank range."""
    heap = ShardHeap(shards)
    for batch in histogram:
        assignments = [
            heap.place(*row)
            for row in zip(batch["size"].to_pylist(), batch["count"].to_pylist())
        ]
        shard_ids = pa.array(
            [list(counts) for counts in assignments], pa.list_(pa.int32())
        )
        end_ranks = pa.array(
            [list(accumulate(counts.values())) for counts in assignments],
            pa.list_(pa.int64()),
        )
        yield pa.record_batch(
            {"size": batch["size"], "takers": shard_ids, "ends": end_ranks}
        )


def schedule_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Return ``group, shard`` assignments. Each input row must have a unique ``group`` and a positive ``size``."""
    ranked = stored(with_running_total(groups, "size", ["group"], lit(1)))
    histogram = (
        ranked.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    schedule = histogram.mapInArrow(
        partial(_schedule, shards), "size bigint, takers array<int>, ends array<bigint>"
    )
    range_index = F.size(F.filter("ends", lambda end: end <= col("before")))
    return salted_join(ranked, schedule, ["size"]).select(
        "group", col("takers")[range_index].alias("shard")
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | str = "text",
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position within the shard in ``doc_id`` order.

    Rows with the same ``group`` string share a shard; null and empty strings form one group. ``size`` defaults to
    ``record_size`` and is clamped to at least 1. Groups are never split, so one above the mean load gets its own shard.
    Ties between groups are broken by their hash, so the result does not depend on partitioning. Null ids sort first,
    duplicate rows get consecutive slots, existing ``shard`` or ``slot`` columns are replaced, and empty input produces
    empty output. The schedule is computed from keys and sizes; the full rows are shuffled once.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = record_size() if size is None else greatest(size.cast("bigint"), lit(1))
    row_key = struct("doc_id", text_digest(group).alias("group"))
    key_stats = docs.groupBy(row_key.alias("identity")).agg(
        count("*").alias("copies"), F.sum(size).alias("size")
    )
    members = stored(key_stats.withColumn("group", col("identity.group")))
    assignments = stored(
        schedule_groups(
            members.groupBy("group").agg(F.sum("size").alias("size")), shards
        )
    )
    offsets = with_running_total(
        salted_join(members, assignments, ["group"]),
        "shard",
        ["identity"],
        col("copies"),
    )
    numbered = join_and_number_duplicates(
        wrap_with_identity(docs, row_key, "shard", "slot"), offsets, members
    )
    return numbered.select(
        "row.*", "shard", (col("before") + col("copy")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Multiple tasks may write one shard; reading its files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
