"""Columnar n-gram counts and their serialization into compressed shuffle payloads."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from filingscope.llm.batches import run_starts
from filingscope.llm.hash_arrays import hash_rows, narrowed, hash_to_shard

PACKED_COUNTS_SCHEMA = "shard int, parcel binary"
FAN_OUT_BITS = 8


@dataclass(frozen=True)
class GramCounts:
    """Columnar counts: row ``i`` is the n-gram ``words[0][i], words[1][i], ...`` with counts ``counts[0][i], ...``."""

    words: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def from_parcels(cls, payloads: Iterable[pa.Scalar], length: int) -> "GramCounts":
        """Deserialize payloads of n-grams of the given length and sum the counts per n-gram."""
        unpacked = [_unpack(payload.as_py()) for payload in payloads]
        columns = [np.concatenate(chunks) for chunks in zip(*unpacked)]
        return cls(columns[:length], columns[length:]).summed()

    def summed(self) -> "GramCounts":
        """Sum the counts for each distinct n-gram and return the result sorted by hash."""
        hashes = hash_rows(self.words)
        order = np.argsort(hashes)
        starts = run_starts(hashes[order])
        first_indices = order[starts]
        totals = [
            narrowed(np.add.reduceat(column[order], starts, dtype=np.uint64))
            for column in self.counts
        ]
        return GramCounts([column[first_indices] for column in self.words], totals)

    def parcels(self, shard_bits: int, prefix_bits: int = 0) -> pa.RecordBatch:
        """Hash-partition the n-grams into ``PACKED_COUNTS_SCHEMA`` rows for one shuffle stage.

        The hashes share their leading ``prefix_bits`` and are partitioned on at most ``FAN_OUT_BITS`` more bits.
        ``group_by_shard`` runs any remaining stages.
        """
        shards = hash_to_shard(
            hash_rows(self.words), min(shard_bits, prefix_bits + FAN_OUT_BITS)
        )
        word_order = np.argsort(self.words[0].astype(np.uint64))
        order = word_order[np.argsort(shards[word_order], kind="stable")]
        starts = run_starts(shards[order])
        columns = [column[order] for column in self.words + self.counts]
        payloads = [
            _pack([col[start:end] for col in columns])
            for start, end in zip(starts, [*starts[1:], len(order)])
        ]
        shard_ids = shards[order[starts]].astype(np.int32)
        return pa.record_batch(
            {"shard": shard_ids, "parcel": pa.array(payloads, pa.binary())}
        )


def _repartition_packed_counts(
    packed_df: DataFrame, length: int, shard_bits: int, prefix_bits: int
) -> DataFrame:
    """Merge payloads partitioned on ``prefix_bits`` in roughly shard-sized buckets, then split on a longer prefix."""

    def repartition_bucket(table: pa.Table) -> pa.Table:
        return pa.table(
            GramCounts.from_parcels(table["parcel"], length).parcels(
                shard_bits, prefix_bits
            )
        )

    salt = pmod(
        xxhash64("parcel", spark_partition_id()), lit(1 << shard_bits - prefix_bits)
    )
    return (
        packed_df.withColumn("lot", salt)
        .groupBy("shard", "lot")
        .applyInArrow(repartition_bucket, PACKED_COUNTS_SCHEMA)
    )


def group_by_shard(packed_df: DataFrame, length: int, shard_bits: int) -> GroupedData:
    """Group packed counts for n-grams of the given length by shard.

    Large shard counts use additional shuffle stages to avoid tiny payloads.
    """
    for prefix_bits in range(FAN_OUT_BITS, shard_bits, FAN_OUT_BITS):
        packed_df = _repartition_packed_counts(
            packed_df, length, shard_bits, prefix_bits
        )
    return packed_df.groupBy("shard")


def _pack(columns: list[np.ndarray]) -> bytes:
    """Delta-encode the sorted first column and compress each byte plane of each column separately."""
    deltas = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    columns = [deltas, *map(narrowed, columns[1:])]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(column.nbytes for column in columns)
    )
    parts = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            parts += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def _unpack(parcel: bytes) -> list[np.ndarray]:
    widths = parcel[1 : 1 + parcel[0]]
    body = parcel[1 + parcel[0] :]
    planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(
        sum(widths), -1
    )
    planes_by_column = np.split(planes, np.cumsum(list(widths))[:-1])
    columns = [
        np.ascontiguousarray(group.T).view(f"u{len(group)}").ravel()
        for group in planes_by_column
    ]
    return [np.cumsum(columns[0], dtype=columns[0].dtype), *columns[1:]]
