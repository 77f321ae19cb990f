"""Retrieval over vectors recorded from an embedding service, keyed by filing and chunk position."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    get,
    isnotnull,
    map_from_entries,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from filingscope.functions.columns import let, literal, coalesce_zero
from filingscope.functions.matrices import to_vectors, normalize_rows
from filingscope.functions.vectors import is_usable, round_score
from filingscope.operators.retrieval import FILING_VARIABLE_KEY, explode_hits
from filingscope.operators.rows import last_per_key, top_per_key
from filingscope.settings import RECORDED_DIMENSIONS, Variable, validate_top_k
from filingscope.sources.files import materialize

VECTOR_KEY = ["filing_id", "input_pos"]
RRF_K = 60
_RRF_DECIMALS = 12
# Upper bound on chunk positions: a row is under 2 GiB and chunks start at least 900 bytes apart.
_MAX_CHUNKS = 2_400_000


def get_latest_vectors(vectors: DataFrame) -> DataFrame:
    """Return the latest ``vector_id, embedding`` per filing and position, even if invalid, and a ``versions`` count."""
    return vectors.groupBy(*VECTOR_KEY).agg(
        F.max("vector_id").alias("vector_id"),
        max_by("embedding", "vector_id").alias("embedding"),
        count("*").alias("versions"),
    )


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the latest vector per filing and position, dropping it if it is invalid."""
    return get_latest_vectors(vectors).filter(is_usable("embedding")).drop("versions")


def vector_digests(vectors: DataFrame) -> DataFrame:
    """Return a ``digest`` per filing that changes exactly when its ``get_valid_vectors`` rows do. Shuffles no vectors."""
    hashed = when(is_usable("embedding"), xxhash64("input_pos", "embedding"))
    latest = vectors.groupBy(*VECTOR_KEY).agg(max_by(hashed, "vector_id").alias("hash"))
    return latest.groupBy("filing_id").agg(bit_xor("hash").alias("digest"))


def get_recorded_query_vectors(
    variables: Sequence[Variable],
) -> tuple[list[str], np.ndarray]:
    """Return the names and L2-normalized query vectors of the variables that have a recorded vector."""
    recorded = [variable for variable in variables if variable.recorded_vector]
    matrix = np.array([variable.recorded_vector for variable in recorded]).reshape(
        -1, RECORDED_DIMENSIONS
    )
    return [variable.name for variable in recorded], normalize_rows(matrix)


def cosines(vector: Column | str, unit_queries: np.ndarray) -> Column:
    """Compute cosine similarity to a small set of queries with one matrix product per batch. Null vectors give null."""

    def score_batch(vectors: pa.Array) -> pa.Array:
        not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = (
            vectors.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, unit_queries.shape[1])
        )
        return to_vectors(normalize_rows(matrix) @ unit_queries.T).take(
            pa.array(np.cumsum(not_null) - 1, mask=~not_null)
        )

    return arrow_udf(score_batch, "array<double>").asNondeterministic()(vector)


def score_valid_vectors(vectors: DataFrame, variables: Sequence[Variable]) -> DataFrame:
    """Return ``vector_id`` and ``scores`` against the recorded query vectors for each ``get_valid_vectors`` row.

    Vectors are scored map-side, so only scores are shuffled.
    """
    scores = cosines(
        when(is_usable("embedding"), col("embedding")),
        get_recorded_query_vectors(variables)[1],
    )
    latest = last_per_key(
        vectors.select(*VECTOR_KEY, "vector_id", scores.alias("scores")),
        VECTOR_KEY,
        "vector_id",
    )
    return latest.filter(isnotnull("scores"))


def _score_for_variable(scores: Column | str, variables: Sequence[Variable]) -> Column:
    index_by_name = {
        name: i for i, name in enumerate(get_recorded_query_vectors(variables)[0])
    }
    return get(scores, literal(index_by_name, "map<string, int>")[col("variable")])


def with_recorded_rank(
    candidates: DataFrame, vectors: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    """Add ``vector_id, stored_score, stored_rank`` to candidates, with nulls where the vector is missing or invalid.

    Only positions that have a chunk are ranked.
    """
    rank_window = Window.partitionBy(*FILING_VARIABLE_KEY).orderBy(
        round_score("stored_score").desc(), desc("input_pos")
    )
    return (
        candidates.join(score_valid_vectors(vectors, variables), VECTOR_KEY, "left")
        .withColumn("stored_score", _score_for_variable("scores", variables))
        .drop("scores")
        .withColumn(
            "stored_rank",
            when(isnotnull("stored_score"), row_number().over(rank_window)),
        )
    )


def with_recorded_scores(
    filings: DataFrame, vectors: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    """Add ``recorded``, a map from position to ``score_valid_vectors`` scores, for jobs that need ranked chunk text."""
    scores = score_valid_vectors(
        vectors.filter(col("input_pos").between(0, _MAX_CHUNKS)), variables
    )
    by_position = map_from_entries(collect_list(struct("input_pos", "scores"))).alias(
        "recorded"
    )
    matched_scores = scores.join(filings.select("filing_id"), "filing_id", "left_semi")
    return filings.join(
        materialize(matched_scores.groupBy("filing_id").agg(by_position)),
        "filing_id",
        "left",
    )


def _sort_by_recorded_score(variables: Sequence[Variable]) -> Column:
    """Sort candidates by descending ``recorded`` score, nulls last, keeping their original rank in ``former``."""

    def rescore(hit: Column, index: Column) -> Column:
        def with_score(score: Column) -> Column:
            return (
                hit.withField("order", round_score(score))
                .withField("score", score)
                .withField("former", index + 1)
            )

        return let(
            _score_for_variable(col("recorded")[hit["input_pos"]], variables),
            with_score,
        )

    return sort_array(transform("ranked", rescore), asc=False)


def recorded_hits(variables: Sequence[Variable], top_k: int) -> Column:
    """Return the ``top_k`` candidates by ``recorded`` score, excluding those without a score."""
    return F.filter(
        F.slice(_sort_by_recorded_score(variables), 1, validate_top_k(top_k)),
        lambda hit: hit["score"].isNotNull(),
    )


def _rrf_score(offline_rank: Column, stored_rank: Column) -> Column:
    return 1 / (RRF_K + offline_rank) + coalesce_zero(1 / (RRF_K + stored_rank))


def hybrid_hits(variables: Sequence[Variable], top_k: int) -> Column:
    """Select the same hits as ``fused_hits``, as an array expression over a ranking row with ``recorded`` scores."""

    def fuse_ranks(hit: Column, index: Column) -> Column:
        score = _rrf_score(hit["former"], when(hit["score"].isNotNull(), index + 1))
        return hit.withField("order", F.round(score, _RRF_DECIMALS)).withField(
            "score", score
        )

    return F.slice(
        sort_array(
            transform(_sort_by_recorded_score(variables), fuse_ranks), asc=False
        ),
        1,
        validate_top_k(top_k),
    )


def rank_offline_and_stored(
    rankings: DataFrame, vectors: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    """Return one row per candidate with its ``offline_rank`` and ``stored_rank``."""
    candidates = explode_hits(rankings, "ranked").withColumnRenamed(
        "rank", "offline_rank"
    )
    return with_recorded_rank(candidates, vectors, variables)


def fused_hits(ranks: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` rows of ``rank_offline_and_stored`` per filing and variable, with ``fused`` and ``rank``.

    Rows are scored by reciprocal rank fusion (Cormack et al., 2009).
    """
    fused = _rrf_score(col("offline_rank"), col("stored_rank"))
    order = F.round("fused", _RRF_DECIMALS).desc(), desc("input_pos")
    return top_per_key(
        ranks.withColumn("fused", fused),
        FILING_VARIABLE_KEY,
        validate_top_k(top_k),
        *order,
    )
