"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its pieces' squared lengths.
Pieces are placed longest first. Among the sequences that satisfy all three limits, each piece is assigned to the one
that minimizes the weighted norm of the remaining capacity.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filingscope.llm.batches import iter_text_blocks
from filingscope.llm.steps import number_rows_per_key, stored
from filingscope.llm.text import coalesce_empty
from filingscope.llm.tokenizing import BLOCK_BYTES, TOKEN_TYPE, TextEncoder
from filingscope.operators.sieve import bitmap_filter

_PLACED_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
TASK_BYTES = 40 << 20
# Each pool leaves at most one sequence that more pieces could have filled, so larger pools bring little benefit.
_POOL_PIECES = 16_000
_POOL_TOKENS = 8_000_000
_ROW_BYTES = 64
_PIECES_PER_BATCH = 1024
_SEQUENCE_BITS_PER_TASK = 36


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and the weight of each limit's unused fraction in the best-fit score.

    ``attention_share`` is the maximum attention cost, as a fraction of the cost of one piece of ``tokens`` tokens. A
    piece that exceeds this limit by itself is placed in its own sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if (
            min(self.tokens, self.documents, self.attention_share) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(
                "capacities must be positive, and weights must not be negative"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    token_ids: bytes


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and token offset. Equal lengths are placed in input order."""
    limits = np.array(
        [
            capacity.tokens,
            capacity.documents,
            capacity.attention_share * capacity.tokens**2,
        ]
    )
    scale = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_open = 0
    for piece in np.argsort(-lengths, kind="stable"):
        cost = np.array([[lengths[piece]], [1], [lengths[piece] ** 2]], float)
        feasible = np.flatnonzero((remaining[:, :num_open] >= cost).all(axis=0))
        best = (
            feasible[np.argmin(scale @ (remaining[:, feasible] - cost) ** 2)]
            if len(feasible)
            else num_open
        )
        num_open = max(num_open, best + 1)
        sequences[piece], offsets[piece] = best, capacity.tokens - remaining[0, best]
        remaining[:, best] -= cost[:, 0]
    return sequences, offsets


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    max_length: int,
) -> Iterator[_Piece]:
    doc_ids = deque()
    end_token = np.array([end_id], TOKEN_TYPE)

    def iter_texts() -> Iterator[pa.Array]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            doc_ids.extend(block["doc_id"].to_pylist())
            yield block["text"]

    for encoded in encoder.encode(iter_texts()):
        doc_id = doc_ids.popleft()
        token_ids = np.concatenate([encoded, end_token], dtype=TOKEN_TYPE)
        for piece, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield _Piece(
                doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()
            )


def _take_pool(pieces: Iterator[_Piece]) -> list[_Piece]:
    pool, num_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        num_tokens += piece.length
        if len(pool) >= _POOL_PIECES or num_tokens >= _POOL_TOKENS:
            break
    return pool


def _place(
    pieces: Iterator[_Piece], capacity: Capacity, next_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    while pool := _take_pool(pieces):
        sequences, offsets = best_fit(
            np.array([piece.length for piece in pool]), capacity
        )
        for start in range(0, len(pool), _PIECES_PER_BATCH):
            rows = slice(start, start + _PIECES_PER_BATCH)
            yield pa.record_batch(
                [*zip(*pool[rows]), next_sequence_id + sequences[rows], offsets[rows]],
                _PLACED_PIECES_SCHEMA,
            )
        next_sequence_id += sequences.max() + 1
        pool.clear()


def _repartition_by_hash(texts: DataFrame, task_bytes: int) -> DataFrame:
    """Repartition by row hash and sort within partitions, salting duplicates that would exceed ``task_bytes``."""
    size = octet_length("text") + _ROW_BYTES
    hashed = texts.withColumn("lot", xxhash64("doc_id", "text"))
    key_stats = hashed.groupBy("lot").agg(
        F.sum(size).alias("bytes"),
        (F.sum(size) - F.max(size) > task_bytes).alias("crowd"),
    )
    total_bytes, has_hot_keys = key_stats.agg(F.sum("bytes"), bool_or("crowd")).first()
    if has_hot_keys:
        hot_keys = stored(key_stats.where("crowd"))
        numbered = number_rows_per_key(bitmap_filter(hashed, hot_keys, "lot"), "lot")
        salted = numbered.withColumn("lot", xxhash64("lot", "copy")).drop("copy")
        hashed = bitmap_filter(hashed, hot_keys, "lot", "left_anti").unionByName(salted)
    num_partitions = math.ceil((total_bytes or 1) / task_bytes)
    return (
        hashed.repartition(num_partitions, "lot")
        .sortWithinPartitions("lot", "doc_id")
        .drop("lot")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_definition: str,
    end_id: int,
    capacity: Capacity = Capacity(),
    encoder_cls: type[TextEncoder] = TextEncoder,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences.

    Returns one row per piece: ``doc_id, piece, start, length, token_ids, sequence_id, offset``.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields one token. Only
    documents longer than a sequence are split, into full-length pieces and a remainder. ``token_ids`` holds
    little-endian uint32 values. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output.

    Texts are hash-partitioned into tasks of about ``task_bytes``, so each task sees the corpus's length distribution in
    a fixed order, and packing is deterministic across reruns and task retries. Token ids are never shuffled.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(coalesce_empty()).alias("text")
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_definition)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_and_split(
            batches, encoder_cls(tokenizer_broadcast.value), end_id, capacity.tokens
        )
        return _place(
            pieces, capacity, TaskContext.get().partitionId() << _SEQUENCE_BITS_PER_TASK
        )

    return _repartition_by_hash(texts, task_bytes).mapInArrow(
        pack_partition, from_arrow_schema(_PLACED_PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``, in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
