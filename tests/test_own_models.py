"""Tests for retrieval and tuning with user-supplied paid models, using synthetic data and a fake model service."""

import numpy as np
import pytest
from filingscope.models.extractors import ChatExtractor
from filingscope.models.hosted import HostedChat, HostedEmbedder
from filingscope.models.pacing import with_rate_limit
from filingscope.plans.extraction import extract_values, widen_until_found
from filingscope.plans.retrieval import retrieve_for_questions
from tests.fakes import FakeService, RateLimitedService
from tests.helpers import to_sorted_tuples, write_tables
from tests.test_worked_examples import REQUEST_TABLES, filing, labels, make_passage

SEARCH_JOBS = [
    "scored_pools",
    "diverse_retrieval",
    "document_retrieval",
    "retrieve_for_questions",
    "widen_until_found",
]

# The fake service embeds a text as its word and digit counts, so these passages rank in the order listed.
NOTHING, SALES, DEBT = (
    make_passage(90, sentence)
    for sentence in ("no figure", "sales were $5", "debt of $77")
)


def test_question_retrieval_embeds_only_candidate_chunks_and_rerun_uses_cache(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        filings=[
            filing(1, section_1=DEBT, section_7=SALES),
            filing(2, section_1=NOTHING),
            filing(3),
        ],
        variable_catalog=[("Debt", "debt", None, ["debt"], r"\$(\d+)")],
        variable_questions=[
            (1, 1, "Debt"),
            (2, 1, "Debt", 9),
            (3, 2, "too few", 0),
            (4, 3, "empty"),
            (5, 9, "lost"),
        ],
    )
    service = FakeService(tmp_path / "calls")
    job_kwargs = {
        "out_dir": f"{tmp_path}/work",
        "embedder": HostedEmbedder(service.connect),
    }
    for _ in range(2):
        hits_df = retrieve_for_questions(spark, data_dir, **job_kwargs)
        assert to_sorted_tuples(hits_df.drop("score")) == [
            (1, 1, "section_1_0"),
            (2, 1, "section_1_0"),
        ]
        assert service.texts_sent() == ["debt", DEBT]
    values_df = extract_values(spark, data_dir, **job_kwargs).select(
        "filing_id", "extracted_values"
    )
    assert to_sorted_tuples(values_df) == [
        (1, "77"),
        (2, ""),
        (3, ""),
    ] and service.texts_sent() == ["debt", DEBT, NOTHING]


@pytest.fixture
def three_chunks(tmp_path) -> str:
    report = filing(section_1=NOTHING, section_7=SALES, section_8=DEBT)
    tables = {
        "filings": [report],
        "variable_catalog": [("Sales", "sales")],
        "ground_truth": labels("5", "77"),
    }
    return write_tables(tmp_path / "data", **REQUEST_TABLES, **tables)


def test_top_k_widening_respects_rate_limit_and_rerun_uses_cache(
    spark, tmp_path, three_chunks
):
    service = RateLimitedService(tmp_path / "chat")
    models = {
        "embedder": HostedEmbedder(FakeService(tmp_path / "embed").connect),
        "extractor": ChatExtractor(
            with_rate_limit(HostedChat(service.connect), calls_per_second=1)
        ),
    }
    for _ in range(2):
        result_df = widen_until_found(
            spark, three_chunks, first_top_k=1, out_dir=f"{tmp_path}/work", **models
        )
        assert (
            to_sorted_tuples(result_df) == [(1, "Sales", 2, 2, 2, "5")]
            and len(service.calls("chat")) == 2
        )
    assert np.diff(service.arrivals()).min() > 0.75
