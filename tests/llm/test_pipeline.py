"""Test the pipeline on a synthetic corpus that includes toxic and low-quality documents."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from filingscope.llm.tables import read_table
from filingscope.sources.files import materialize, shared_folder
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
    write_corpus,
)


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = [
        (100 + n, generate_text(100 + n, 150), "en", "a" if n < 100 else "B")
        for n in range(150)
    ]
    toxic = [
        (300 + n, f"{generate_text(300 + n, 150)} you blockhead", "en", "a")
        for n in range(45)
    ]
    low_quality = [(400, "| " * 200, "en", "a")]
    duplicates = [
        (500, clean[0][1], "en", "B"),
        (501, edited(clean[1][1], 0, 2), "en", "B"),
    ]
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic[:40]]
    data_dir = write_corpus(
        tmp_path,
        documents=make_edge_case_documents() + clean + toxic + low_quality + duplicates,
        labels=labels,
    )
    docs, ids_by_stage = (
        add_conflicting_columns(read_table(spark, data_dir, "documents")),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.collect() if name != "packing" or row.piece == 0
        )

    valid_edge_case_ids = [6, 9, 10, 11, None, *[2**63 - 1] * 3]
    assert ids_by_stage["quality_rules"] == Counter(
        [row[0] for row in clean + toxic + duplicates] + valid_edge_case_ids
    )
    assert ids_by_stage["quality_rules"] - ids_by_stage["toxicity"] == Counter(
        row[0] for row in toxic
    )
    assert ids_by_stage["toxicity"] - ids_by_stage["near_duplicates"] == Counter(
        [500, 501, 10, 2**63 - 1, 2**63 - 1]
    )
    assert set(ids_by_stage["source_mixing"]) <= set(
        ids_by_stage["near_duplicates"]
    ) and set(ids_by_stage["source_mixing"].values()) == {1, 2}
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    labelled = [
        (n, generate_text(n, 150) + " you blockhead" * (n % 5 == 0))
        for n in range(100, 300)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=labelled,
        labels=[(n, 1, int(n % 5 == 0)) for n, _ in labelled],
    )
    rows = make_edge_case_documents()
    docs = materialize(add_conflicting_columns(documents(spark, rows)))
    outputs = {
        name: stage(spark, docs, data_dir).collect()
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    pieces = outputs.pop("packing")
    input_counts = Counter(rows)
    output_counts = {
        name: Counter(row[:5] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert output_counts["toxicity"] == input_counts
    assert sorted(
        row[0] for row in (input_counts - output_counts["near_duplicates"]).elements()
    ) == [2, 10, 2**63 - 1, 2**63 - 1]
    assert output_counts["source_mixing"]
    assert all(
        words(row[1]) and n <= 2 * input_counts[row]
        for row, n in output_counts["source_mixing"].items()
    )
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row[0] for row in rows
    )
    assert [row.length for row in pieces if row.doc_id in (-3, -2, -1)] == [1] * 3


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_outputs(
    spark, tmp_path
):
    existing_dirs = set(Path(shared_folder(spark)).glob("scratch-*"))
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
    assert len(set(Path(shared_folder(spark)).glob("scratch-*")) - existing_dirs) == 1
