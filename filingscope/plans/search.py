"""Jobs that search and summarize the recorded vectors of the whole corpus."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, sort_array

from filingscope.functions.columns import literal
from filingscope.functions.identifiers import normalize_cik
from filingscope.functions.matrices import to_matrix, to_vectors, normalize_rows
from filingscope.functions.vectors import (
    is_nonzero_vector,
    is_usable,
    mean_vector,
    round_score,
)
from filingscope.inputs import Inputs
from filingscope.operators.cell_index import CellIndex, to_search_points
from filingscope.operators.clustering import assign_cluster, k_means
from filingscope.operators.moments import principal_axes, sum_over_batches
from filingscope.operators.recorded_vectors import (
    cosines,
    score_valid_vectors,
    get_valid_vectors,
    get_recorded_query_vectors,
)
from filingscope.operators.rows import top_per_key
from filingscope.operators.search import top_k_candidates
from filingscope.operators.skew import HotKeys
from filingscope.settings import DEEP_TOP_K, RECORDED_DIMENSIONS, validate_top_k
from filingscope.sources.files import (
    materialize,
    output_folder,
    report_folder,
    write_json,
)


def corpus_search(
    spark: SparkSession, data_dir: str, top_k: int = DEEP_TOP_K
) -> DataFrame:
    """Return the exact top-k passages across all filings for each variable and year."""
    inputs = Inputs(spark, data_dir)
    variable_names, _ = get_recorded_query_vectors(inputs.variables)
    filing_years = inputs.filings.select("filing_id", "year")
    scores_with_year = HotKeys(inputs.vectors, ["filing_id"]).join(
        score_valid_vectors(inputs.vectors, inputs.variables), filing_years
    )
    sort_cols = round_score("score").desc(), desc("filing_id"), desc("input_pos")
    hits = top_per_key(
        top_k_candidates(scores_with_year, validate_top_k(top_k), within="year"),
        ["query", "year"],
        top_k,
        *sort_cols,
    )
    variable = literal(variable_names, "array<string>")[col("query")]
    return hits.select(
        variable.alias("variable"), "year", "rank", "filing_id", "input_pos", "score"
    )


def query_refinement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refinements: int = 3,
    feedback: float = 0.75,
    top_k: int = DEEP_TOP_K,
) -> DataFrame:
    """Return each variable's top hits after refining its query vector by pseudo-relevance feedback (Rocchio, 1971).

    The refined vectors are saved so they can replace hand-tuned query text.
    """
    inputs = Inputs(spark, data_dir)
    variable_names, initial_queries = get_recorded_query_vectors(
        [
            variable
            for variable in inputs.variables
            if any(variable.recorded_vector or ())
        ]
    )
    candidates = _materialize_valid_vectors(inputs).filter(
        is_nonzero_vector("embedding")
    )

    def search(queries: np.ndarray) -> DataFrame:
        top_candidates = top_k_candidates(
            candidates.withColumn(
                "scores", cosines("embedding", normalize_rows(queries))
            ),
            validate_top_k(top_k),
        )
        return top_per_key(
            top_candidates,
            ["query"],
            top_k,
            round_score("score").desc(),
            desc("vector_id"),
        )

    refined_queries = initial_queries.copy()
    for _ in range(refinements):
        for query_index, hit_embeddings in (
            search(refined_queries)
            .groupBy("query")
            .agg(sort_array(collect_list("embedding")))
            .collect()
        ):
            refined_queries[query_index] = initial_queries[
                query_index
            ] + feedback * normalize_rows(np.array(hit_embeddings)).mean(axis=0)
    report_path = report_folder(output_folder(spark, out_dir), "refined_queries")
    write_json(
        spark,
        f"{report_path}/queries.json",
        dict(zip(variable_names, refined_queries.tolist())),
    )
    variable = literal(variable_names, "array<string>")[col("query")]
    return search(refined_queries).select(
        variable.alias("variable"), "rank", "vector_id", "score"
    )


def approx_question_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = DEEP_TOP_K,
    index_path: str | None = None,
) -> DataFrame:
    """Find each ad-hoc question's approximate nearest passages in the whole corpus using a ``CellIndex``.

    The index is built and stored under ``passage_index``, unless ``index_path`` points to one from an earlier run.
    """
    inputs = Inputs(spark, data_dir)
    if index_path:
        index = CellIndex(spark, index_path)
    else:
        passages = to_search_points(
            _materialize_valid_vectors(inputs), "vector_id", "embedding"
        )
        index = CellIndex.build(
            passages, report_folder(output_folder(spark, out_dir), "passage_index")
        )
    questions = inputs.questions.filter(
        is_usable("query_embedding") & is_nonzero_vector("query_embedding")
    )
    hits = index.search(
        to_search_points(questions, "question_id", "query_embedding"),
        validate_top_k(top_k),
    )
    return hits.toDF("question_id", "rank", "vector_id", "score")


def approx_peer_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, peers: int = 5
) -> DataFrame:
    """Find each filing's most similar filings from other filers in the same year, comparing mean embeddings."""
    inputs = Inputs(spark, data_dir)
    index_path = report_folder(output_folder(spark, out_dir), "profile_index")
    filers = inputs.filings.select(
        "filing_id", "year", normalize_cik("cik").alias("filer")
    ).dropna()
    profiles = (
        get_valid_vectors(inputs.vectors)
        .groupBy("filing_id")
        .agg(mean_vector("embedding").alias("profile"))
    )
    profiles = profiles.filter(is_nonzero_vector("profile")).join(filers, "filing_id")
    points = materialize(
        to_search_points(profiles, "filing_id", "profile", scope="year", owner="filer")
    )
    hits = CellIndex.build(points, index_path).search(points, validate_top_k(peers))
    return hits.toDF("filing_id", "rank", "peer_id", "score")


def chunk_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return each embedded chunk's k-means topic and squared distance to its centroid, and save the centroids."""
    vectors = _materialize_valid_vectors(Inputs(spark, data_dir))
    anchors, centroids = k_means(vectors, topics, seed)
    write_json(
        spark,
        f"{report_folder(output_folder(spark, out_dir), 'topics')}/centres.json",
        centroids.tolist(),
    )
    clustered = vectors.withColumn(
        "place", assign_cluster("embedding", anchors, centroids)
    )
    return clustered.select(
        "vector_id", col("place.cluster").alias("topic"), "place.distance"
    )


def reduced_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, dimensions: int = 16
) -> DataFrame:
    """Reduce each vector with PCA, returning its coordinates, their squared norm and the squared reconstruction error.

    The mean and basis are saved so that ``project_vector`` can apply the same projection to queries.
    """
    vectors = _materialize_valid_vectors(Inputs(spark, data_dir))
    input_dim = RECORDED_DIMENSIONS
    # Shift by one of the vectors to keep the sums of squares numerically stable when the mean is far from zero.
    origin = np.array(
        next((row.embedding for row in vectors.take(1)), [0.0] * input_dim)
    )

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        offsets = np.column_stack(
            [np.ones(len(batch)), to_matrix(batch["embedding"]) - origin]
        )
        return offsets.T @ offsets

    gram = sum_over_batches(
        vectors.select("embedding"), compute_gram_matrix, (input_dim + 1, input_dim + 1)
    )
    mean_offset = gram[0, 1:] / max(gram[0, 0], 1)
    mean = origin + mean_offset
    basis = principal_axes(
        gram[1:, 1:] - gram[0, 0] * np.outer(mean_offset, mean_offset), dimensions
    )
    report_path = report_folder(output_folder(spark, out_dir), "reduction")
    write_json(
        spark,
        f"{report_path}/model.json",
        {"mean": mean.tolist(), "basis": basis.tolist()},
    )
    return vectors.withColumn(
        "reduced", project_vector("embedding", mean, basis)
    ).select("vector_id", "reduced.*")


def project_vector(vector: str, mean: ArrayLike, basis: ArrayLike) -> Column:
    """Project a vector with a PCA model saved by ``reduced_vectors``, returning ``struct<coordinates, kept, lost>``."""
    mean, basis = np.asarray(mean), np.asarray(basis)

    def project(vectors: pa.Array) -> pa.Array:
        offsets = to_matrix(vectors) - mean
        coordinates = offsets @ basis
        squared_norms = (coordinates**2).sum(axis=1)
        squared_errors = ((offsets - coordinates @ basis.T) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [to_vectors(coordinates), squared_norms, squared_errors],
            ["coordinates", "kept", "lost"],
        )

    return arrow_udf(
        project, "coordinates array<double>, kept double, lost double"
    ).asNondeterministic()(vector)


def _materialize_valid_vectors(inputs: Inputs) -> DataFrame:
    return materialize(
        get_valid_vectors(inputs.vectors).select("vector_id", "embedding")
    )
