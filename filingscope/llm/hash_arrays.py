"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table is sharded into ``2 ** shard_bits`` files by hash prefix, so the files do not need to store the prefix. Most
entries share one of a few rows of counts, which are dictionary-encoded as one byte. Rare rows are stored by position.
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from filingscope.llm.batches import run_starts, splitmix64

MAX_KEPT_MAPS = 1024
_INTERPOLATIONS = 3
_RARE_CODE = 255


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))), copy=False)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = splitmix64(hashes + column)
    return hashes


def hash_to_shard(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    return narrowed(hashes >> np.uint64(64 - shard_bits))


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, tail_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split hashes into heads (the 32 bits after the shard prefix) and tails (the next bits that fit ``tail_type``)."""
    rest = hashes << np.uint64(shard_bits)
    return (rest >> np.uint64(32)).astype(np.uint32), (
        rest >> np.uint64(32 - 8 * tail_type.itemsize)
    ).astype(tail_type)


def _encode_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode row hashes, returning the codes, indices of rare entries and indices of the rows to store."""
    sorted_rows = np.sort(rows)
    starts = run_starts(sorted_rows)
    dictionary = np.sort(
        sorted_rows[starts[np.argsort(-np.diff(starts, append=len(rows)))[:_RARE_CODE]]]
    )
    codes = np.minimum(np.searchsorted(dictionary, rows), len(dictionary) - 1).astype(
        np.uint8
    )
    rare_indices = np.flatnonzero(dictionary[codes] != rows)
    codes[rare_indices] = _RARE_CODE
    index_by_code = np.zeros(_RARE_CODE + 1, np.int64)
    index_by_code[codes] = np.arange(len(rows))
    return (
        codes,
        rare_indices,
        np.concatenate([index_by_code[:_RARE_CODE], rare_indices]),
    )


def pack_shard(
    hashes: np.ndarray, counts: Sequence[np.ndarray], shard_bits: int, tail_type: type
) -> bytes:
    """Serialize a shard's ascending hashes and their counts as an Arrow IPC stream with one row of list columns."""
    heads, tails = _split_hashes(hashes, shard_bits, np.dtype(tail_type))
    codes, rare_indices, stored_indices = _encode_rows(hash_rows(counts))
    arrays = {
        "heads": heads,
        "tails": tails,
        "codes": codes,
        "rare": narrowed(rare_indices),
    }
    arrays |= {
        f"count_{i}": narrowed(column[stored_indices])
        for i, column in enumerate(counts)
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Shard:
    """Zero-copy views of the arrays in one shard file."""

    def __init__(self, source: pa.NativeFile | pa.Buffer):
        batch = pa.ipc.open_stream(source).read_next_batch()
        self.heads, self.tails, self.codes, self.rare, *self.counts = (
            col.values.to_numpy() for col in batch.columns
        )

    @classmethod
    def mapped(cls, path: Path) -> "Shard":
        with pa.memory_map(str(path)) as source:
            return cls(source)

    def _gaps(
        self, pos: np.ndarray, heads: np.ndarray, tails: np.ndarray
    ) -> np.ndarray:
        """Compare each key with the entry at ``pos``, returning 1 if greater, 0 if equal and -1 if less."""
        signs = np.sign(heads - self.heads[pos])
        tied = np.flatnonzero(signs == 0)
        signs[tied] = np.sign(tails[tied] - self.tails[pos[tied]])
        return signs

    def find(
        self, hashes: np.ndarray, shard_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes found in this shard and the indices of their stored rows.

        Hashes are uniformly distributed, so interpolation search lands within a few entries and touches less memory
        than binary search.
        """
        heads, tails = (
            part.astype(np.int64)
            for part in _split_hashes(hashes, shard_bits, self.tails.dtype)
        )
        size = len(self.heads)
        pos = heads * size >> 32
        for _ in range(_INTERPOLATIONS):
            pos = np.clip(
                pos + ((heads - self.heads[pos]) * size + (1 << 31) >> 32), 0, size - 1
            )
        steps = self._gaps(pos, heads, tails)
        active = np.flatnonzero(steps)
        while len(active):
            next_pos = pos[active] + steps[active]
            pos[active] = np.clip(next_pos, 0, size - 1)
            prev_steps, steps[active] = steps[active], self._gaps(
                pos[active], heads[active], tails[active]
            )
            active = active[(steps[active] == prev_steps) & (pos[active] == next_pos)]
        found = np.flatnonzero(steps == 0)
        row_indices = self.codes[pos[found]].astype(np.intp)
        rare_hits = np.flatnonzero(row_indices == _RARE_CODE)
        row_indices[rare_hits] += np.searchsorted(
            self.rare, pos[found[rare_hits]].astype(self.rare.dtype)
        )
        return found, row_indices


class MappedTable:
    """Lookup table in ``folder/shard=<n>/part-*``. Shards are memory-mapped lazily; a shard with no file is empty.

    Memory maps are limited per process, so at most ``MAX_KEPT_MAPS`` shards are cached. The rest are mapped per lookup.
    """

    def __init__(self, folder: Path, shard_bits: int, n_columns: int):
        self._folder = folder
        self._shard_bits = shard_bits
        self._columns = n_columns
        self._shards: dict[int, Shard | None] = {}

    def _shard(self, number: int) -> Shard | None:
        if number in self._shards:
            return self._shards[number]
        shard = next(
            map(Shard.mapped, (self._folder / f"shard={number}").glob("part-*")), None
        )
        if len(self._shards) < MAX_KEPT_MAPS:
            self._shards[number] = shard
        return shard

    def lookup(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return the counts for each hash as one array per column, with zeros for missing hashes."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros((self._columns, len(unique_hashes)), np.uint64)
        shard_ids = hash_to_shard(unique_hashes, self._shard_bits)
        starts = run_starts(shard_ids)
        for start, end in zip(starts, [*starts[1:], len(unique_hashes)]):
            if shard := self._shard(int(shard_ids[start])):
                found, row_indices = shard.find(
                    unique_hashes[start:end], self._shard_bits
                )
                for column, stored_counts in zip(counts[:, start:end], shard.counts):
                    column[found] = stored_counts[row_indices]
        return [narrowed(column)[inverse] for column in counts]
