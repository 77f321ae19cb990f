"""What the steps that call a model hold in memory beside their batch. The texts are made up for the tests."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from filingscope.functions.matrices import to_matrix
from filingscope.models.embedders import HashingEmbedder
from filingscope.models.extractors import ChatExtractor
from filingscope.plans.extraction import widen_until_found
from filingscope.registry import all_jobs
from tests.helpers import write_tables


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    return pa.array(f"€ {number} " + "receivables " * 250 for number in range(8000))


@pytest.fixture
def python_steps(spark, monkeypatch) -> dict:
    """The functions that are handed to Spark, by name."""
    steps, register = {}, arrow_udf

    def noting(function, data_type):
        steps[function.__name__] = function
        return register(function, data_type)

    monkeypatch.setattr(F, "arrow_udf", noting)
    return steps


def run_with_peak_memory(step, batch) -> tuple[pa.Array, int]:
    tracemalloc.start()
    try:
        return (
            pa.concat_arrays(list(step(iter([batch])))),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_prompts_are_decoded_a_few_at_a_time(python_steps, texts):
    ChatExtractor(
        SimpleNamespace(
            name="echo", open=lambda: lambda system, user: user.split(" ", 2)[1]
        )
    ).reply()
    replies, peak = run_with_peak_memory(
        python_steps["ask"], (pa.repeat("system", len(texts)), texts)
    )
    assert replies.field("body").to_pylist() == [
        str(number) for number in range(len(texts))
    ]
    assert peak < texts.nbytes / 2


@pytest.mark.parametrize(
    "job",
    [
        "resume_stopped_run",
        "render_prompts",
        "section_drift",
        "widen_until_found",
        "embed_chunks",
        "amendment_changes",
    ],
)
def test_texts_are_decoded_call_by_call(spark, empty_dir, python_steps, texts, job):
    all_jobs()[job](spark, empty_dir)
    filings = pa.ListArray.from_arrays(range(0, len(texts) + 1, 8), texts)
    vectors, peak = run_with_peak_memory(python_steps["embed"], filings)
    assert [list(map(sum, own)) for own in vectors.to_pylist()] == [[251] * 8] * len(
        filings
    )
    assert peak < texts.nbytes / 2


def test_widening_scores_a_long_catalog_portion_by_portion(
    spark, tmp_path, python_steps
):
    catalog = [
        {"variable": f"Sales {number}", "query": "sales", "pattern": "([0-9]+)"}
        for number in range(200)
    ]
    widen_until_found(spark, write_tables(tmp_path, variable_catalog=catalog))
    hit, miss = HashingEmbedder().open()(["sales", "costs"]).tolist()
    vectors = [None, [hit, miss, miss], [], [hit]] * 2500 + [[miss, hit] * 400, None]
    filings = pa.array(vectors, pa.list_(pa.list_(pa.float32())))
    sizes = []
    sums = []
    tracemalloc.start()
    try:
        for scores in python_steps["score"](iter([filings])):
            sizes += scores.value_lengths().to_pylist()
            sums += (
                to_matrix(scores.flatten()).sum(axis=1).tolist()
                if len(scores.flatten())
                else []
            )
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sizes == [len(own or []) for own in vectors]
    assert sums == [
        len(catalog) * (vector == hit) for own in vectors for vector in own or []
    ]
    assert peak < 2 * filings.nbytes
