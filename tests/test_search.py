"""Test vector search, clustering and dimensionality reduction against brute-force results."""

import json
from collections import defaultdict

import numpy as np
import pytest

from filingscope.operators import cell_index, search
from filingscope.operators.cell_index import CellIndex, to_search_points
from filingscope.plans.search import (
    approx_peer_filings,
    approx_question_search,
    chunk_topics,
    project_vector,
    query_refinement,
    reduced_vectors,
)
from filingscope.sources.files import materialize
from tests.helpers import (
    get_executed_plan,
    make_df,
    is_valid_vector,
    get_latest_valid_vectors,
    read_table,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


def normalize_vectors(vectors) -> np.ndarray:
    vectors = np.array(vectors, float)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def load_embedding_matrix(data_dir: str) -> tuple[list[int], np.ndarray]:
    rows = get_latest_valid_vectors(data_dir)
    return [row["vector_id"] for row in rows], np.array(
        [row["embedding"] for row in rows]
    ).reshape(-1, 64)


def check_hits_and_get_recall(
    hits_df, exact_scores: dict[int, dict[int, float]], k: int
) -> float:
    """Check the count, uniqueness, ranks and scores of each query's hits, and return recall@k."""
    hits_by_query, in_top_k = defaultdict(list), []
    for query_id, rank, hit_id, score in sorted(hits_df.collect()):
        hits_by_query[query_id].append((rank, hit_id, score))
    assert set(hits_by_query) == {
        query_id for query_id, scores in exact_scores.items() if scores
    }
    for query_id, rows in hits_by_query.items():
        (ranks, hit_ids, scores), top_scores = (
            zip(*rows),
            sorted(exact_scores[query_id].values())[-k:],
        )
        assert ranks == tuple(range(1, len(top_scores) + 1)) and len(
            set(hit_ids)
        ) == len(hit_ids)
        assert (
            list(scores)
            == sorted(scores, reverse=True)
            == pytest.approx([exact_scores[query_id][i] for i in hit_ids])
        )
        in_top_k += [score >= top_scores[0] - 1e-6 for score in scores]
    return np.mean(in_top_k) if in_top_k else 1.0


@parametrize_datasets
def test_question_search_meets_recall_target(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids, vectors = load_embedding_matrix(data_dir)
    exact_scores = {
        row["question_id"]: dict(
            zip(
                ids,
                normalize_vectors(vectors) @ normalize_vectors(row["query_embedding"]),
            )
        )
        for row in read_table(data_dir, "variable_questions")
        if is_valid_vector(row["query_embedding"]) and any(row["query_embedding"])
    }
    assert (
        check_hits_and_get_recall(
            approx_question_search(spark, data_dir), exact_scores, 15
        )
        >= 0.9
    )


def test_new_question_on_stored_index_skips_exact_search(spark, tmp_path, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(300, 64)).tolist()
    questions = [(i, None, None, None, vector) for i, vector in enumerate(vectors)]
    chunk_vectors = [(i, i, 0, vector) for i, vector in enumerate(vectors)]
    data_dir = write_tables(
        tmp_path / "first",
        chunk_vectors=chunk_vectors,
        variable_questions=questions[:40],
    )
    approx_question_search(spark, data_dir, str(tmp_path))
    monkeypatch.delattr(CellIndex, "beam_for")
    new_data_dir, (index_path,) = write_tables(
        tmp_path / "later", variable_questions=questions[-1:]
    ), tmp_path.glob("*_index/*")
    hits = (
        approx_question_search(spark, new_data_dir, index_path=str(index_path))
        .orderBy("rank")
        .collect()
    )
    assert len(hits) == 15 and hits[0].vector_id == 299


@parametrize_datasets
def test_peer_filings_have_same_year_and_different_filer(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors_by_filing = defaultdict(list)
    for row in get_latest_valid_vectors(data_dir):
        vectors_by_filing[row["filing_id"]].append(row["embedding"])
    filings = [
        (
            row["filing_id"],
            row["year"],
            cik,
            normalize_vectors(np.mean(vectors_by_filing[row["filing_id"]], axis=0)),
        )
        for row in read_table(data_dir, "filings")
        if (cik := (row["cik"] or "").strip().lstrip("0"))
        and np.any(vectors_by_filing[row["filing_id"]])
    ]
    exact_scores = {
        query[0]: {
            peer[0]: query[3] @ peer[3]
            for peer in filings
            if peer[1] == query[1] and peer[2] != query[2]
        }
        for query in filings
    }
    assert (
        check_hits_and_get_recall(approx_peer_filings(spark, data_dir), exact_scores, 5)
        >= 0.9
    )


def test_index_prunes_cells_and_keeps_recall_with_duplicates_owner_skew_and_small_scope(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "TILE_ROWS", 100)
    monkeypatch.setattr(cell_index, "MAX_BRANCHING", 16)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 16))
    rows = [
        (n, 1, f"owner{n % 90}", centroids[n % 12] + rng.normal(size=16) / 4)
        for n in range(1200)
    ]
    rows += [
        (n, 1, "dominant", centroids[0] * -1 + rng.normal(size=16) / 9)
        for n in range(1200, 1230)
    ]
    rows += [(n, 1, f"copier{n % 2}", centroids[1]) for n in range(1230, 1900)]
    rows += [(n, 2, f"owner{n}", centroids[n % 12]) for n in range(1900, 1904)]
    rows = [(*row[:3], row[3].astype(np.float32)) for row in rows]
    vectors_df = make_df(
        spark, "id bigint, year int, filer string, v array<float>", rows
    )
    points_df = to_search_points(vectors_df, "id", "v", scope="year", owner="filer")
    CellIndex.build(points_df, str(tmp_path))
    index = CellIndex(spark, str(tmp_path))
    scores = (
        normalize_vectors([row[3] for row in rows])
        @ normalize_vectors([row[3] for row in rows]).T
    )
    exact_scores = {
        a[0]: {b[0]: scores[a[0], b[0]] for b in rows if a[1] == b[1] and a[2] != b[2]}
        for a in rows
    }
    assert index.beam_for(points_df, 5, 0.96) <= index.cells / 2
    assert check_hits_and_get_recall(index.search(points_df, 5), exact_scores, 5) >= 0.9
    assert (
        check_hits_and_get_recall(
            index.search(points_df.filter("id = 1230"), 400),
            {1230: exact_scores[1230]},
            400,
        )
        >= 0.9
    )


def test_peer_search_comparisons_per_query_grow_sublinearly(spark, tmp_path):
    rng = np.random.default_rng(0)
    comparisons_per_query = {}
    for size in (1000, 16_000):
        vectors = normalize_vectors(
            rng.normal(size=(size, 6)) @ rng.normal(size=(6, 64))
        ).astype(np.float32)
        data_dir = write_tables(
            tmp_path / str(size),
            filings=[(n, None, str(n + 1), 2020, "train") for n in range(size)],
            chunk_vectors=[(n, n, 0, vector) for n, vector in enumerate(vectors)],
        )
        peers_df = approx_peer_filings(spark, data_dir, data_dir).filter(
            "filing_id < 100"
        )
        exact_scores = {
            n: {
                m: s
                for m, s in enumerate(
                    normalize_vectors(vectors) @ normalize_vectors(vectors[n])
                )
                if m != n
            }
            for n in range(100)
        }
        assert check_hits_and_get_recall(peers_df, exact_scores, 5) >= 0.88
        index = CellIndex(spark, str(next(tmp_path.glob(f"{size}/profile_index/*"))))
        queries_df = index.vectors.drop("block", "cell")
        comparisons_per_query[size] = (
            index.comparisons(queries_df, index.beam_for(queries_df, 5, 0.94)) / size
        )
    assert (
        comparisons_per_query[1000] < 300
        and comparisons_per_query[16_000] < 3 * comparisons_per_query[1000]
    )


@parametrize_datasets
def test_query_refinement_applies_pseudo_relevance_feedback(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    candidates = {
        vector_id: normalize_vectors(vector)
        for vector_id, vector in zip(*load_embedding_matrix(data_dir))
        if vector.any()
    }
    for row in read_table(data_dir, "variable_catalog") if candidates else []:
        if is_valid_vector(row["query_embedding"]) and any(row["query_embedding"]):
            query = initial_query = normalize_vectors(row["query_embedding"])
            for _ in range(4):
                scores = [
                    (round(vector @ normalize_vectors(query), 9), vector_id)
                    for vector_id, vector in candidates.items()
                ]
                hits = sorted(scores, reverse=True)[:15]
                query = initial_query + 0.75 * np.mean(
                    [candidates[vector_id] for _, vector_id in hits], axis=0
                )
            expected += [
                (row["variable"], rank, hit[1], pytest.approx(hit[0]))
                for rank, hit in enumerate(hits, 1)
            ]
    assert sorted(query_refinement(spark, data_dir).collect()) == sorted(expected)


def check_topics(spark, data_dir: str) -> float:
    """Check the topic assignments and return the fraction of variance they leave unexplained."""
    ids, vectors = load_embedding_matrix(data_dir)
    rows_by_id = {row.vector_id: row for row in chunk_topics(spark, data_dir).collect()}
    assert sorted(rows_by_id) == sorted(ids)
    topics = np.array([rows_by_id[vector_id].topic for vector_id in ids])
    distinct_count = len(np.unique(vectors, axis=0))
    assert set(topics) == set(range(min(16, distinct_count)))
    assert len(np.unique(np.column_stack([topics, vectors]), axis=0)) == distinct_count
    centroids = np.array(
        [vectors[topics == topic].mean(axis=0) for topic in sorted(set(topics))]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(ids)), topics]
    assert [rows_by_id[vector_id].distance for vector_id in ids] == pytest.approx(
        assigned_distances
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    return assigned_distances.sum() / max(
        ((vectors - vectors.mean(axis=0)) ** 2).sum(), 1e-300
    )


def test_topics_converge_and_explain_variance(spark, sample_dir, odd_dir, empty_dir):
    assert check_topics(spark, sample_dir) <= 0.65
    check_topics(spark, odd_dir)
    assert chunk_topics(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("distinct", [1, 3, 16, 20])
def test_no_topic_is_empty_when_most_vectors_are_duplicates(spark, tmp_path, distinct):
    rows = [(n, n, 0, [0.1 + (n if n < distinct else 0)] * 64) for n in range(6000)]
    check_topics(spark, write_tables(tmp_path, chunk_vectors=rows))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_pca_minimizes_reconstruction_error(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    ids, vectors = load_embedding_matrix(data_dir)
    rows_by_id = {
        row.vector_id: row
        for row in reduced_vectors(spark, data_dir, str(tmp_path)).collect()
    }
    centred = vectors - vectors.mean(axis=0)
    components = centred @ np.linalg.svd(centred, full_matrices=False)[2].T
    assert [rows_by_id[vector_id].kept for vector_id in ids] == pytest.approx(
        (components[:, :16] ** 2).sum(axis=1)
    )
    assert [rows_by_id[vector_id].lost for vector_id in ids] == pytest.approx(
        (components[:, 16:] ** 2).sum(axis=1)
    )
    model = json.loads(next(tmp_path.rglob("model.json")).read_text())
    projected = (
        make_df(spark, "v array<float>", [(vectors[0].tolist(),)])
        .select(project_vector("v", **model))
        .first()[0]
    )
    assert (
        projected.coordinates == pytest.approx(rows_by_id[ids[0]].coordinates)
        and len(projected.coordinates) == 16
    )


def test_pca_handles_empty_and_single_vector_input(spark, tmp_path, empty_dir):
    assert reduced_vectors(spark, empty_dir).isEmpty()
    single_vector_dir = write_tables(tmp_path, chunk_vectors=[(7, 1, 0, [2.0] * 64)])
    assert reduced_vectors(spark, single_vector_dir).collect() == [
        (7, [0.0] * 16, 0.0, 0.0)
    ]


@pytest.mark.parametrize(
    ("limit", "rows"),
    [("VECTORS_PER_TASK", 2 * 3 * 300), ("PAIRS_PER_TASK", 5 * 3 * 300)],
)
def test_partition_count_scales_with_probes_without_changing_hits(
    spark, monkeypatch, limit, rows
):
    monkeypatch.setattr(search, "TILE_ROWS", 100)
    vectors = np.random.default_rng(0).normal(size=(300, 8)).astype(np.float32)
    points_df = to_search_points(
        make_df(spark, "id bigint, v array<float>", enumerate(vectors)), "id", "v"
    )
    probes_df = materialize(
        points_df.selectExpr("*", "0L as block", "array(0L) as cells")
    )
    members_df = materialize(points_df.selectExpr("*", "0L as block", "0L as cell"))
    monkeypatch.setattr(search, limit, rows // 20, raising=False)
    hits_df = search.search_cells(probes_df, members_df, 5).select("query_id", "id")
    assert (
        f", {max(20, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in get_executed_plan(hits_df)
    )
    exact_top_k = np.argsort(
        -normalize_vectors(vectors) @ normalize_vectors(vectors).T, axis=1
    )[:, :5].tolist()
    assert sorted(map(tuple, hits_df.collect())) == sorted(
        (query_id, hit_id)
        for query_id, hit_ids in enumerate(exact_top_k)
        for hit_id in hit_ids
    )
