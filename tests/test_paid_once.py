"""Model requests, counted at the service. Companies, filings and vectors are synthetic, and the service is a fake."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import inline

from filingscope.models.embedders import TEXTS_PER_CALL, HashingEmbedder
from filingscope.models.extractors import ChatExtractor
from filingscope.models.hosted import HostedChat, HostedEmbedder
from filingscope.models.pacing import Retries, with_rate_limit
from filingscope.plans.extraction import extract_values_hosted, run_retrieval_trace
from filingscope.plans.questions import answer_questions
from filingscope.plans.retrieval import retrieve_chunks
from filingscope.plans.upkeep import rerun_changed_setup
from filingscope.settings import Variable
from filingscope.stores.caches import VectorCache
from tests.fakes import FakeService, RateLimitedService, RecordingEmbedder
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    run_sql_definition,
    session_settings,
    to_sorted_tuples,
    write_tables,
)
from tests.odd_tables import make_edge_case_tables
from tests.test_worked_examples import REQUEST_TABLES, filing, make_passage

SALES, DEBT, RISK = (
    make_passage(90, sentence)
    for sentence in ("sales were $5", "debt of $77", "risk of $9")
)


def test_adding_a_variable_embeds_only_its_query(spark, tmp_path):
    def embed(name: str, variables: list[Variable]) -> tuple[list, list]:
        embedder = RecordingEmbedder(HashingEmbedder(), tmp_path / name)
        vectors = VectorCache(spark, f"{tmp_path}/cache", embedder).query_vectors(
            variables
        )
        assert (
            vectors
            == HashingEmbedder()
            .open()([variable.search_text for variable in variables])
            .tolist()
        )
        return (
            sorted(len(call["input"]) for call in embedder.service.calls("embed")),
            embedder.service.texts_sent(),
        )

    catalog = [Variable(f"v{i}") for i in range(250)]
    assert embed("first", catalog)[0] == [50, 100, 100]
    extended_catalog = [Variable("new"), Variable("same", "What is the v7?"), *catalog]
    assert embed("second", extended_catalog) == ([1], ["What is the new?"])


def test_retrieval_embeds_only_distinct_candidate_texts_without_changing_hits(
    spark, tmp_path
):
    tables = make_edge_case_tables()
    scoped_variables = tables["variable_catalog"][:2]
    data_dir = write_tables(
        tmp_path / "data", filings=tables["filings"], variable_catalog=scoped_variables
    )
    embedder = RecordingEmbedder(HashingEmbedder(), tmp_path / "calls")
    with session_settings(spark, LARGE_TABLE_CONF):
        hits_df = retrieve_chunks(spark, data_dir, embedder=with_rate_limit(embedder))
        assert_same_rows(hits_df, run_sql_definition(data_dir, "retrieve_chunks"))
    candidate_texts, all_texts = (
        run_sql_definition(data_dir, name)["text"].to_pylist()
        for name in ("ranked_pools", "chunk_filings")
    )
    assert embedder.service.texts_sent() == sorted(
        {*candidate_texts, "total revenues", "net income"}
    )
    assert len(set(candidate_texts)) < len(all_texts) / 2
    batch_sizes = [len(call["input"]) for call in embedder.service.calls("embed")]
    assert max(batch_sizes) == TEXTS_PER_CALL and len(batch_sizes) == 1 + math.ceil(
        len(set(candidate_texts)) / TEXTS_PER_CALL
    )


def test_rerun_after_config_change_calls_models_only_for_cache_misses(spark, tmp_path):
    initial_filings = [
        filing(5, "1", section_1=DEBT, section_7=SALES),
        filing(6, "2", section_7=SALES, section_8=RISK),
    ]
    request_tables = {
        "ticker_directory": [(0, "1", "A"), (1, "2", "B")],
        "filing_requests": [(1, "A", 2020), (2, "B", 2020)],
    }

    def rerun(
        name: str, filings: list, variables: list, chat_model: str = "small", **faults
    ) -> tuple[list, list, int]:
        service = FakeService(tmp_path / name, **faults)
        data_dir = write_tables(tmp_path / name, **request_tables, filings=filings)
        chat = HostedChat(service.connect, chat_model)
        models = {
            "embedder": HostedEmbedder(service.connect),
            "extractor": ChatExtractor(chat),
        }
        rows = to_sorted_tuples(
            rerun_changed_setup(
                spark, data_dir, f"{tmp_path}/work", variables=variables, **models
            )
        )
        assert {row[-1] for row in rows} == {len(service.texts_sent())}
        return (
            [row[:-1] for row in rows],
            service.texts_sent(),
            len(service.calls("chat")),
        )

    sales = Variable("Sales", keywords=("sales",))
    debt = Variable("Debt", keywords=("debt",))
    expected_initial = [(1, 5, "Sales", "5", 1), (1, 6, "Sales", "5", 1)]
    assert rerun("first", initial_filings, [sales]) == (
        expected_initial,
        ["What is the Sales?", SALES],
        1,
    )

    updated_filings = [*initial_filings, filing(4, "2")]
    updated_variables = [replace(sales, keywords=("were",)), debt]
    rows_without_chunks = [(4, "Debt", "", None), (4, "Sales", "", None)]

    def make_expected_rows(run: int, *first_filing_rows: tuple) -> list[tuple]:
        return [
            (run, *row)
            for row in (*rows_without_chunks, *[(5, *row) for row in first_filing_rows])
        ]

    expected_malformed = make_expected_rows(2, ("Debt", "", 2), ("Sales", "5", 1))
    assert rerun("second", updated_filings, updated_variables, garbles="Debt") == (
        expected_malformed,
        ["What is the Debt?", DEBT],
        1,
    )
    assert rerun("third", updated_filings, updated_variables) == (
        make_expected_rows(3, ("Debt", "77", 3), ("Sales", "5", 1)),
        [],
        1,
    )
    assert rerun("fourth", updated_filings, updated_variables) == (
        make_expected_rows(4, ("Debt", "77", 3), ("Sales", "5", 1)),
        [],
        0,
    )
    assert rerun("fifth", initial_filings[:1], [debt], chat_model="large") == (
        [(5, 5, "Debt", "77", 5)],
        [],
        1,
    )
    summaries = [
        json.loads(path.read_text())
        for path in tmp_path.glob("work/runs/*/summary.json")
    ]
    usage = sorted(
        (summary["run"], summary["texts_sent"], summary["chat_calls"])
        for summary in summaries
    )
    assert usage == [(1, 2, 1), (2, 2, 1), (3, 0, 1), (4, 0, 0), (5, 0, 1)]


def make_vector(x: float, y: float) -> list[float]:
    return [x, y] + [0.0] * 62


@pytest.fixture
def before_and_after_new_vectors(tmp_path) -> list[str]:
    """Return data directories from before and after the second chunk's vector arrives.

    Sales can retrieve either chunk and is closer to the second. Debt is restricted to the first.
    """
    catalog = [
        ("Sales", "sales", None, None, None, make_vector(1, 0)),
        ("Debt", "", ["section_1"], None, None, make_vector(0, 1)),
    ]
    tables = REQUEST_TABLES | {
        "filings": [filing(section_1=DEBT, section_7=SALES)],
        "variable_catalog": catalog,
    }
    vectors = [(1, 1, 0, make_vector(3, 4)), (2, 1, 1, make_vector(1, 0))]
    return [
        write_tables(tmp_path / f"data{count}", **tables, chunk_vectors=vectors[:count])
        for count in (1, 2)
    ]


def test_trace_uses_new_vectors_and_calls_chat_only_for_new_contexts(
    spark, tmp_path, before_and_after_new_vectors
):
    def run_trace(name: str, data_dir: str) -> tuple[list, int]:
        service = FakeService(tmp_path / name)
        extractor = ChatExtractor(HostedChat(service.connect))
        trace_df = run_retrieval_trace(
            spark, data_dir, f"{tmp_path}/work", extractor=extractor
        )
        return to_sorted_tuples(
            trace_df.drop("company", "year", "filing_id", "text_md5")
        ), len(service.calls("chat"))

    before_dir, after_dir = before_and_after_new_vectors
    debt_row = ("Debt", 1, 1, 0, "section_1_0", 0.8, "77")
    expected_before = [debt_row, ("Sales", 1, 2, 1, "section_1_0", 0.6, "77")]
    expected_after = [
        debt_row,
        ("Sales", 1, 2, 0, "section_7_0", 1.0, "5"),
        ("Sales", 2, 2, 0, "section_1_0", 0.6, "77"),
    ]
    assert run_trace("first", before_dir) == (expected_before, 2)
    assert run_trace("second", after_dir) == (expected_after, 1)
    assert run_trace("third", before_dir) == (expected_before, 0)


def test_hosted_extraction_uses_new_vectors(
    spark, tmp_path, before_and_after_new_vectors
):
    for data_dir, expected_sales, expected_calls in zip(
        before_and_after_new_vectors, ("77", "5"), (2, 1)
    ):
        service = FakeService(tmp_path / expected_sales)
        values_df = extract_values_hosted(
            spark,
            data_dir,
            f"{tmp_path}/work",
            top_k=1,
            chat=HostedChat(service.connect),
        )
        assert to_sorted_tuples(values_df.select("variable", "extracted_values")) == [
            ("Debt", "77"),
            ("Sales", expected_sales),
        ]
        assert len(service.calls("chat")) == expected_calls


def test_answer_questions_respects_rate_limit_and_isolates_refused_call(
    spark, tmp_path
):
    variable_names = [f"v{i}" for i in range(30)]
    questions = [(i, 1, name, 1) for i, name in enumerate(variable_names)]
    questions += [
        (40, 2, "v1", 5),
        (41, 3, "Debt"),
        (50, 4, "unasked"),
        (51, 5, "unasked", 0),
        (52, 9, "unasked"),
    ]
    data_dir = write_tables(
        tmp_path,
        filings=[
            filing(1, section_7=SALES),
            filing(2, section_1=SALES),
            filing(3, section_1=DEBT, section_8=RISK),
        ]
        + [filing(4), filing(5, section_1=RISK)],
        variable_catalog=[("Debt", "debt", None, ["debt"])],
        variable_questions=questions,
    )
    service = RateLimitedService(tmp_path / "calls", refuses="Variable: v2\n")
    rate_limit = 10
    models = (
        model_cls(service.connect, retries=Retries(attempts=1))
        for model_cls in (HostedEmbedder, HostedChat)
    )
    answers_df = answer_questions(
        spark, data_dir, f"{tmp_path}/work", *models, calls_per_second=rate_limit
    )

    expected = [
        (i, "answered", "section_7_0", "" if i == 2 else "5", i) for i in range(30)
    ]
    expected += [
        (40, "answered", "section_1_0", "5", 1),
        (41, "answered", "section_1_0", "77", 41),
    ]
    assert to_sorted_tuples(answers_df) == expected + [
        (i, "rejected", "", "", None) for i in (50, 51, 52)
    ]
    assert service.texts_sent() == sorted(
        [SALES, DEBT, "debt", *(f"What is the {name}?" for name in variable_names)]
    )
    arrival_times = np.array(service.arrivals())
    assert len(service.calls("chat")) == 31 and len(arrival_times) > 31 + len(
        service.calls("embed")
    )
    # Allow for jitter: a busy machine may delay a call, shortening the interval to later calls.
    assert 0.75 < (arrival_times[rate_limit:] - arrival_times[:-rate_limit]).min() < 2.5

    stored_df = spark.read.parquet(str(next(tmp_path.glob("work/answers/*/questions"))))
    reasons_df = stored_df.filter("verdict = 'quarantined'").select(
        "question_id", "reason"
    )
    assert to_sorted_tuples(reasons_df) == [
        (50, "no_chunks"),
        (51, "bad_top_k"),
        (52, "unknown_filing"),
    ]
    texts_df = VectorCache(
        spark, f"{tmp_path}/work/chunk_index", HostedEmbedder(service.connect)
    ).read()
    sources_df = (
        stored_df.filter("question_id = 41")
        .select("body", inline("shown"))
        .join(texts_df, "text_md5")
    )
    assert to_sorted_tuples(sources_df.select("body", "text")) == [
        ('{"values": ["77"]}', DEBT)
    ]
