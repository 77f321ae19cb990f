import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filingscope.llm.queries import document_shards
from filingscope.llm.sharding import ShardHeap, assign_shards, write_shards
from filingscope.operators import skew
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    read_table,
    session_settings,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)


def assign_reference_shards(sizes, num_shards: int) -> Counter:
    """Return group counts per (size, shard) under longest-processing-time-first (LPT) scheduling."""
    heap = [(0, shard) for shard in range(num_shards)]
    assignments = Counter()
    for size in sorted(sizes, reverse=True):
        load, shard = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, shard))
        assignments[size, shard] += 1
    return assignments


def check_shards(rows, num_shards: int) -> None:
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        group_sizes[row.text or "", row.shard] += len((row.text or "").encode()) + 16
        slots_by_shard[row.shard].append(row.slot)
    assert len(group_sizes) == len({text for text, _ in group_sizes})
    assert Counter(
        (size, shard) for (_, shard), size in group_sizes.items()
    ) == assign_reference_shards(group_sizes.values(), num_shards)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots_by_shard.values()
    )


@given(
    st.dictionaries(st.integers(1, 60) | st.integers(1, 5000), st.integers(1, 90)),
    st.integers(1, 9),
)
def test_histogram_scheduling_matches_per_group_reference(histogram, num_shards):
    heap = ShardHeap(num_shards)
    assignments = Counter()
    for size in sorted(histogram, reverse=True):
        assignments.update(
            {
                (size, shard): count
                for shard, count in heap.place(size, histogram[size]).items()
            }
        )
    assert assignments == assign_reference_shards(
        Counter(histogram).elements(), num_shards
    )


def test_shard_heap_bulk_assigns_trillion_groups_after_oversized_group():
    heap = ShardHeap(3)
    assert heap.place(10**15, 1) == {0: 1}
    assert heap.place(10, 10**12) == {1: 10**12 // 2, 2: 10**12 // 2}


def test_sharding_is_independent_of_partitioning_with_edge_cases_and_skew(
    spark, monkeypatch
):
    rng = random.Random(0)
    rows = (
        make_edge_case_documents()
        + [(100 + n, "copied") for n in range(300)]
        + [(400 + n, f"{n:09}") for n in range(300)]
    )
    rows += [(700 + n, "x" * rng.randrange(3000)) for n in range(300)]
    with session_settings(spark, LARGE_TABLE_CONF):
        sharded = assign_shards(
            add_conflicting_columns(documents(spark, rows)), 5
        ).collect()
    check_shards(sharded, 5)
    assert len(sharded) == len(rows) and {
        (row["size"], row["group"]) for row in sharded
    } == {("extra", "extra")}
    monkeypatch.setattr(skew, "CROWDED_ROWS", 1)
    resharded = assign_shards(documents(spark, rows[::-1]).repartition(3), 5).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(resharded, [(row.doc_id, row.shard, row.slot) for row in sharded])


def test_rows_are_colocated_by_custom_group_column_and_written_in_slot_order(
    spark, tmp_path
):
    rows = [(n, "x" * n, None, f"site{n % 7}") for n in range(200)]
    with session_settings(spark, LARGE_TABLE_CONF):
        write_shards(
            assign_shards(documents(spark, rows), 3, group="source"),
            f"{tmp_path}/shards",
        )
    shard_dirs = sorted(tmp_path.glob("shards/shard=*"))
    shards = [
        pq.read_table(sorted(shard_dir.glob("*.parquet"))).to_pydict()
        for shard_dir in shard_dirs
    ]
    assert [shard["slot"] == list(range(len(shard["slot"]))) for shard in shards] == [
        True
    ] * 3
    assert sum(len(set(shard["source"])) for shard in shards) == 7
    assert sorted(text for shard in shards for text in shard["text"]) == [
        row[1] for row in rows
    ]


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
    with pytest.raises(ValueError, match="one shard"):
        assign_shards(documents(spark, []), 0)


def test_document_shards_balances_sample_corpus(spark, sample_dir):
    rows = document_shards(spark, sample_dir).collect()
    loads = Counter()
    texts = [
        (doc["doc_id"], doc["text"].encode())
        for doc in read_table(sample_dir, "documents")
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [(n, len(text) + 16, zlib.crc32(text), "bytes") for n, text in texts],
    )
    for row in rows:
        loads[row.shard] += row.size
    sorted_loads = sorted(loads.values())
    assert (
        sorted(loads) == list(range(40)) and sorted_loads[30] < 1.01 * sorted_loads[0]
    )
