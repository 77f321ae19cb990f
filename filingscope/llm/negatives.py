"""Mine hard negatives for contrastive training: rows with other labels that score just below an anchor's positives.

The search is exact. Vectors are quantized and packed into bit planes once. Anchors and candidates are then partitioned
into blocks of bounded size. Each pair of blocks forms a *tile*, which is scored using lookup tables and emits only the
top-k hits per query. Nothing is broadcast, and large labels are split across as many blocks as needed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from filingscope.functions.columns import is_finite, literal
from filingscope.functions.matrices import to_matrix
from filingscope.llm.batches import run_starts
from filingscope.llm.bit_planes import (
    SubsetSums,
    bits_needed,
    pack_planes,
    unpack_planes,
)
from filingscope.llm.steps import stored
from filingscope.operators.rows import top_per_key

_MAX_BUCKETS = 4096
_MIN_BLOCK_ROWS = 1024
# Sized so that the lookup tables and scores for one batch fit in the CPU cache.
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 1024
_HIT_COLUMNS = ["anchor_id", "band", "id", "score"]


@dataclass(frozen=True)
class MiningConfig:
    """Components are quantized as ``floor(scale * x)``. Negatives score within ``percent`` of the positive's score."""

    positives: int = 5
    negatives: int = 3
    percent: tuple[int, int] = (50, 95)
    scale: float = 256
    anchors_per_block: int = 16_384
    candidates_per_block: int = 65_536

    def __post_init__(self):
        if (
            min(
                self.positives,
                self.negatives,
                self.anchors_per_block,
                self.candidates_per_block,
            )
            < 1
        ):
            raise ValueError(
                "the numbers of positives and negatives, and the sizes of blocks, must be at least 1"
            )


def _group_row_indices(keys: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys, kind="stable")
    return np.split(order, run_starts(keys[order]))[1:]


def _pack_vectors(
    scale: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize each ``vector`` and replace it with its required bit width (``bits``) and that many bit ``planes``."""
    for batch in batches:
        for length_group in _group_row_indices(
            batch["vector"].value_lengths().to_numpy()
        ):
            quantized = np.floor(to_matrix(batch["vector"].take(length_group)) * scale)
            if np.abs(quantized).max(initial=0) >= 2.0**62:
                raise OverflowError(
                    "a component is too large for 64-bit scores; quantize with a smaller scale"
                )
            vectors = quantized.astype(np.int64)
            bits = bits_needed(vectors)
            for rows in _group_row_indices(bits):
                planes = pa.array(
                    map(np.ndarray.tobytes, pack_planes(vectors[rows], bits[rows[0]])),
                    pa.binary(),
                )
                metadata = batch.drop_columns("vector").take(length_group[rows])
                yield metadata.append_column(
                    "bits", pa.array(bits[rows])
                ).append_column("planes", planes)


def _slices(points: pa.Table, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and bit planes in batches of up to ``size`` rows with the same plane shape."""
    bits = points["bits"].to_numpy()
    lengths = pc.binary_length(points["planes"]).to_numpy().astype(np.int64)
    for rows in _group_row_indices(lengths * 64 + bits):
        packed = np.frombuffer(
            b"".join(points["planes"].take(rows).to_numpy()), np.uint8
        )
        planes = packed.reshape(
            len(rows), bits[rows[0]], lengths[rows[0]] // bits[rows[0]]
        )
        for start in range(0, len(rows), size):
            yield rows[start : start + size], planes[start : start + size]


class _TopKHits:
    """Tracks the running top ``k`` hits for each anchor and score band."""

    def __init__(self, bands: pa.ListArray, k: int):
        anchor = bands.value_parent_indices().to_numpy()
        bounds = bands.flatten()
        band = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        shape = band.max() + 1, len(bands)
        self._k = k
        self._low = np.ones(shape, np.int64)
        self._high = np.zeros(shape, np.int64)
        self._low[band, anchor], self._high[band, anchor] = bounds.field(
            "low"
        ), bounds.field("high")
        self.hits = np.empty((len(_HIT_COLUMNS), 0), np.int64)

    def offer(
        self, ids: np.ndarray, scores: np.ndarray, is_eligible: np.ndarray
    ) -> None:
        hit_batches = [self.hits]
        for band, (low, high) in enumerate(zip(self._low, self._high)):
            row, anchor = np.divmod(
                np.flatnonzero(is_eligible & (scores >= low) & (scores <= high)),
                len(low),
            )
            hit_batches.append(
                np.stack(
                    [anchor, np.full(len(row), band), ids[row], scores[row, anchor]]
                )
            )
        anchor, band, candidate, score = hits = np.concatenate(hit_batches, axis=1)
        group_key = anchor * len(self._low) + band
        order = np.lexsort((candidate, -score, group_key))
        rank = np.arange(len(order)) - np.searchsorted(
            group_key[order], group_key[order]
        )
        self.hits, kth_hits = hits[:, order[rank < self._k]], order[rank == self._k - 1]
        # Raise the lower bound to the k-th best score, since lower scores can no longer enter the top k.
        self._low[band[kth_hits], anchor[kth_hits]] = score[kth_hits]


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Return the top ``k`` same-label or different-label candidates per anchor and band, excluding self-matches."""
    labels = anchors["label"].unique()
    (anchor_ids, anchor_labels), (candidate_ids, candidate_labels) = (
        (
            table["id"].to_numpy(),
            pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
        )
        for table in (anchors, candidates)
    )
    candidate_batches = list(_slices(candidates, _CANDIDATES_AT_ONCE))
    hit_batches = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    for anchor_rows, anchor_planes in _slices(anchors, _ANCHORS_AT_ONCE):
        subset_sums = SubsetSums(unpack_planes(anchor_planes))
        top_k = _TopKHits(anchors["bands"].take(anchor_rows).combine_chunks(), k)
        for rows, planes in candidate_batches:
            labels_match = candidate_labels[rows, None] == anchor_labels[anchor_rows]
            is_eligible = (
                labels_match & (candidate_ids[rows, None] != anchor_ids[anchor_rows])
                if same_label
                else ~labels_match
            )
            top_k.offer(candidate_ids[rows], subset_sums.scores(planes), is_eligible)
        hit_batches.append(
            np.vstack([anchor_ids[anchor_rows][top_k.hits[0]], top_k.hits[1:]])
        )
    return pa.table(list(np.concatenate(hit_batches, axis=1)), _HIT_COLUMNS)


def _search(
    anchors: DataFrame,
    points: DataFrame,
    config: MiningConfig,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Run ``_search_tile`` over all points and return the merged top ``k`` as ``anchor_id, band, rank, id, score``.

    For same-label searches, labels are hashed into buckets and only blocks in the same bucket are compared.
    """
    num_rows = points.count()
    rows_per_core = max(
        _MIN_BLOCK_ROWS, num_rows // points.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_block = min(config.candidates_per_block, rows_per_core)
    num_buckets = min(_MAX_BUCKETS, num_rows // rows_per_block + 1) if same_label else 1
    bucket = pmod(xxhash64("label"), lit(num_buckets)).cast("int")
    block_counts = {
        "anchor_block": [1] * num_buckets,
        "candidate_block": [1] * num_buckets,
    }
    for bucket_id, num_anchors, num_points in (
        points.groupBy(bucket).agg(count_if("is_anchor"), count("*")).collect()
    ):
        block_counts["anchor_block"][bucket_id] = max(
            1, math.ceil(num_anchors / config.anchors_per_block)
        )
        block_counts["candidate_block"][bucket_id] = math.ceil(
            num_points / rows_per_block
        )

    def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        num_blocks = {
            name: literal(counts, "array<bigint>")[col("shelf")]
            for name, counts in block_counts.items()
        }
        bucketed = df.withColumn("shelf", bucket).withColumn(
            block_col, pmod(xxhash64("id"), num_blocks[block_col])
        )
        return bucketed.withColumn(
            other_block_col, explode(sequence(lit(0), num_blocks[other_block_col] - 1))
        ).groupBy("shelf", *block_counts)

    tiles = group_by_tile(anchors, *block_counts).cogroup(
        group_by_tile(points.drop("is_anchor"), *reversed(block_counts))
    )
    schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    hits = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, same_label), schema
    )
    return top_per_key(hits, ["anchor_id", "band"], k, desc("score"), "id")


def _prepare_packed_vectors(
    vectors: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Drop invalid rows, pack the vectors and deduplicate by ID, returning ``id, is_anchor, label, bits, planes``."""
    finite_vectors = vectors.filter(
        forall("embedding", lambda component: is_finite(component))
    ).select(
        col("vec_id").cast("bigint").alias("id"),
        col("label").cast("string"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
        col("embedding").alias("vector"),
    )
    schema = "id bigint, label string, is_anchor boolean, bits bigint, planes binary"
    packed = finite_vectors.dropna().mapInArrow(partial(_pack_vectors, scale), schema)
    dedup_aggs = F.max("is_anchor").alias("is_anchor"), F.min(
        struct("label", "bits", "planes")
    ).alias("point")
    return stored(
        packed.groupBy("id").agg(*dedup_aggs).select("id", "is_anchor", "point.*")
    )


def _score_band(score: Column, percent_range: tuple[int, int]) -> Column:
    """Return the inclusive integer bounds for the given percentage range of a score."""
    low, high = (
        score.cast("decimal(19, 0)") * percent / 100 for percent in percent_range
    )
    return struct(
        ceil(low).cast("bigint").alias("low"), floor(high).cast("bigint").alias("high")
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine hard negatives from a DataFrame with ``vec_id, embedding, label`` columns.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. An anchor's positives are
    the top-scoring other rows with the same label. Each positive is paired with the top-scoring rows that have a
    different label and fall within its score band. Results are ranked by descending score, with ties broken by
    ascending ID. A positive with an empty band, such as one that scores below zero, produces no rows.

    Rows with a null ID, label or vector, or with a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are treated as zero-padded. Rows are deduplicated by ID, keeping the minimum by label string
    and packed representation. Other columns are ignored, and empty input returns an empty DataFrame. Components large
    enough to overflow a 64-bit score raise an error, since the result would not be exact.
    """
    points = _prepare_packed_vectors(vectors, is_anchor, config.scale)
    anchors = stored(points.filter("is_anchor").drop("is_anchor"))
    unbounded_band = literal(
        [{"low": -(2**63), "high": 2**63 - 1}], "array<struct<low bigint, high bigint>>"
    )
    positive_hits = _search(
        anchors.withColumn("bands", unbounded_band),
        points,
        config,
        config.positives,
        same_label=True,
    )
    sorted_positives = sort_array(collect_list(struct("rank", "id", "score"))).alias(
        "positives"
    )
    positives = stored(positive_hits.groupBy("anchor_id").agg(sorted_positives))

    bands = transform(
        "positives", lambda positive: _score_band(positive["score"], config.percent)
    )
    anchors_with_bands = anchors.join(
        positives.select(col("anchor_id").alias("id"), bands.alias("bands")), "id"
    )
    negatives = _search(
        anchors_with_bands, points, config, config.negatives, same_label=False
    )
    positive = col("positives")[col("band").cast("int")]
    return negatives.join(positives, "anchor_id").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )
