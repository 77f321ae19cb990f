"""Tests for trained models: parity with the SQL definitions, holdout accuracy and label leakage."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql.functions import count

from filingscope.inputs import Inputs
from filingscope.learning.classifier import with_probability
from filingscope.learning.confidence import (
    learned_value_confidence,
    build_value_features,
)
from filingscope.learning.embedder import (
    CorpusEmbedder,
    train_embedder,
    trained_embedder,
)
from filingscope.learning.figures import learned_extractor, predict_figures
from filingscope.learning.reranker import learned_reranker
from filingscope.models.embedders import HashingEmbedder
from filingscope.sources.schemas import INPUT_TABLES
from tests.helpers import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    read_table,
    to_sorted_tuples,
    write_tables,
)


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels, bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def columns(data_dir: str, name: str, column_names: str) -> list[tuple]:
    return to_sorted_tuples(
        run_sql_definition(data_dir, name).select(column_names.split())
    )


def copy_with_replaced_labels(data_dir: str, out_dir, is_holdout) -> str:
    """Copy the input tables, replacing every non-null holdout label with 42."""
    tables = {name: read_table(data_dir, name) for name in INPUT_TABLES}
    for label in tables["ground_truth"]:
        if label["value"] is not None and is_holdout(label["company"], label["year"]):
            label["value"] = "42"
    return write_tables(out_dir, **tables)


def make_held_out_predicate(data_dir: str):
    holdout_runs = {
        row[:2]
        for row in columns(data_dir, "resolve_filings", "company year filing_id")
        if row[2] % 4 == 0
    }
    return lambda *run: run in holdout_runs


def check_reranker(spark, data_dir: str) -> list:
    rows = learned_reranker(spark, data_dir).collect()
    pool_keys = set(columns(data_dir, "scored_pools", "filing_id variable chunk_id"))
    expected = [
        (*row, row[0] % 4 == 0)
        for row in to_sorted_tuples(run_sql_definition(data_dir, "judged_chunks"))
        if row[:3] in pool_keys
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    return rows


def test_reranker_outperforms_cosine_on_holdout_filings(spark, sample_dir):
    holdout = [row for row in check_reranker(spark, sample_dir) if row.held_out]
    cosine_scores = {
        row[:3]: row[3]
        for row in columns(
            sample_dir, "scored_pools", "filing_id variable chunk_id score"
        )
    }
    labels = [row.relevant for row in holdout]
    reranker_auc = area_under_curve([row.probability for row in holdout], labels)
    assert reranker_auc >= 0.9 and reranker_auc > area_under_curve(
        [cosine_scores[row[:3]] for row in holdout], labels
    )


def test_holdout_labels_do_not_leak_into_reranker(spark, odd_dir, tmp_path):
    relabelled_dir = copy_with_replaced_labels(
        odd_dir, tmp_path, make_held_out_predicate(odd_dir)
    )
    before, after = (
        [(*row[:3], row.probability) for row in check_reranker(spark, d)]
        for d in (odd_dir, relabelled_dir)
    )
    assert_same_rows(after, before)


def check_confidence(spark, data_dir: str, out_dir: str | None = None) -> list:
    rows = learned_value_confidence(spark, data_dir, out_dir).collect()
    answers_by_key = defaultdict(list)
    cases = {
        row[0]: row[1:]
        for row in columns(data_dir, "parsed_replies", "reply_id company year variable")
    }
    for reply_id, form, answer in columns(
        data_dir, "reply_values", "reply_id form answer"
    ):
        if form:
            answers_by_key[(*cases[reply_id], form)].append(answer)
    labels = set(to_sorted_tuples(run_sql_definition(data_dir, "label_forms")))
    labelled_cases = {label[:3] for label in labels}
    expected = [
        (
            *key[:3],
            min(answers),
            key in labels if key[:3] in labelled_cases else None,
            key[1] % 4 == 0,
        )
        for key, answers in answers_by_key.items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(0 <= row.probability <= 1 for row in rows)
    return rows


def test_confidence_model_meets_auc_threshold_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    rows = check_confidence(spark, sample_dir, str(tmp_path))
    holdout = [row for row in rows if row.held_out and row.correct is not None]
    assert (
        area_under_curve(
            [row.probability for row in holdout], [row.correct for row in holdout]
        )
        >= 0.75
    )
    model = LogisticRegressionModel.load(str(next(tmp_path.glob("value_confidence/*"))))
    rescored_df = with_probability(
        build_value_features(Inputs(spark, sample_dir).replies), model
    ).drop("form", "features")
    assert_same_rows(rescored_df, [(*row[:4], row.probability) for row in rows])


def test_holdout_labels_do_not_leak_into_confidence_model(spark, odd_dir, tmp_path):
    relabelled_dir = copy_with_replaced_labels(
        odd_dir, tmp_path, lambda _, year: year == 2020
    )
    before, after = (
        [(*row[:4], row.probability) for row in check_confidence(spark, d)]
        for d in (odd_dir, relabelled_dir)
    )
    assert_same_rows(after, before)


def check_extractor(
    spark, data_dir: str, out_dir: str | None = None
) -> tuple[list, set]:
    def get_numeric_rows(name: str, column_names: str) -> set[tuple]:
        numeric = [
            row
            for row in columns(data_dir, name, column_names)
            if row[-1] and row[-1].startswith("n")
        ]
        parsed = {(*row[:-1], float(row[-1][1:])) for row in numeric}
        return {row for row in parsed if math.isfinite(row[-1])}

    labels = get_numeric_rows("resolved_labels", "filing_id variable form")
    labels = {label for label in labels if label[1] in ("Total Revenues", "Net Income")}
    rows = learned_extractor(spark, data_dir, out_dir).collect()
    stated_amounts = get_numeric_rows("stating_chunks", "filing_id form")
    assert len({row[:3] for row in rows}) == len(rows) and {
        row[:2] for row in rows
    } <= {label[:2] for label in labels}
    for row in rows:
        assert (row.filing_id, row.amount) in stated_amounts
        assert (row.held_out, row.correct) == (
            row.filing_id % 4 == 0,
            row[:3] in labels,
        )
    return rows, labels


def test_extractor_generalizes_to_holdout_and_saved_model_scores_unlabelled_filings(
    spark, sample_dir, tmp_path
):
    rows, labels = check_extractor(spark, sample_dir, str(tmp_path))
    correct_flags = [row.correct for row in rows if row.held_out]
    assert np.mean(correct_flags) >= 0.7
    assert sum(correct_flags) >= 0.7 * sum(label[0] % 4 == 0 for label in labels)
    figures = set(
        to_sorted_tuples(
            predict_figures(
                Inputs(spark, sample_dir).corpus, str(next(tmp_path.glob("*/*")))
            )
        )
    )
    labelled_cases = {label[:2] for label in labels}
    assert (
        {row[:3] for row in rows}
        == {figure for figure in figures if figure[:2] in labelled_cases}
        < figures
    )


def test_holdout_labels_do_not_leak_into_extractor(spark, odd_dir, tmp_path):
    before, labels = check_extractor(spark, odd_dir)
    after, _ = check_extractor(
        spark,
        copy_with_replaced_labels(odd_dir, tmp_path, make_held_out_predicate(odd_dir)),
    )
    labelled_cases = {label[:2] for label in labels}
    assert before and {row[:3] for row in before} == {
        row[:3] for row in after if row[:2] in labelled_cases
    }


def test_trained_embedder_outperforms_hashing_on_labelled_chunks(
    spark, sample_dir, tmp_path
):
    rows = trained_embedder(spark, sample_dir, str(tmp_path)).collect()
    model = CorpusEmbedder.load(
        spark, str(next(tmp_path.glob("embedder/*/model.json")))
    )
    texts = {
        row[:2]: row[2]
        for row in columns(sample_dir, "chunk_filings", "filing_id chunk_id text")
    }
    texts |= {
        variable.name: variable.search_text
        for variable in Inputs(spark, sample_dir).variables
    }
    assert len(rows) == len(texts)
    embeddings = {
        row.variable or (row.filing_id, row.chunk_id): row.embedding for row in rows
    }
    assert np.allclose(
        [embeddings[key] for key in texts],
        model.open()(list(texts.values())),
        atol=1e-6,
    )
    judgments = to_sorted_tuples(run_sql_definition(sample_dir, "judged_chunks"))

    def compute_auc(embedder) -> float:
        vectors = {
            key: v / np.linalg.norm(v)
            for key, v in zip(texts, embedder.open()(list(texts.values())))
        }
        scores = [
            vectors[filing_id, chunk_id] @ vectors[variable]
            for filing_id, variable, chunk_id, _ in judgments
        ]
        return area_under_curve(scores, [relevant for *_, relevant in judgments])

    assert compute_auc(model) > compute_auc(HashingEmbedder()) + 0.1


def test_rare_words_and_numbers_affect_embeddings(spark):
    texts = [" ".join(f"w{(7 * n + k) % 1500}" for k in range(90)) for n in range(400)]
    texts[0] += " rarity 1999"
    embed = train_embedder(
        make_df(spark, "filing_id bigint, section_1 string", enumerate(texts))
    ).open()
    baseline, *variants = embed(["w1 w2", "w1 w2 rarity", "w1 w2 1999"])
    assert all(np.linalg.norm(variant - baseline) > 0.001 for variant in variants)


def test_embedder_trains_on_vocabulary_smaller_than_embedding_dimension(spark, odd_dir):
    rows = trained_embedder(spark, odd_dir).collect()
    assert len(rows) == len(run_sql_definition(odd_dir, "chunk_filings")) + 6
    assert (
        np.isfinite([row.embedding for row in rows]).all()
        and len(rows[0].embedding) == 64
    )


def test_embedder_handles_words_absent_from_all_chunks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        filings=[{"filing_id": 1, "section_1": "short", "section_7": "long " * 50}],
    )
    assert np.isfinite(trained_embedder(spark, data_dir).first().embedding).all()


def test_training_succeeds_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert learned_value_confidence(session, odd_dir).collect()


@pytest.mark.parametrize(
    "job",
    [learned_reranker, learned_value_confidence, learned_extractor, trained_embedder],
)
def test_training_on_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
