"""End-to-end tests for the extraction job and its hosted models, using synthetic companies and a fake service."""

import csv
import json
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from filingscope.cli import main
from filingscope.job import ExtractionJob
from filingscope.models.embedders import embed_in_batches
from filingscope.models.extractors import ChatExtractor
from filingscope.models.hosted import (
    CLIENT_SETTING,
    HostedChat,
    HostedEmbedder,
    NoHostedModelError,
    Retries,
    get_hosted_models,
)
from filingscope.operators.chunking import explode_chunks
from filingscope.operators.resolve import RejectedRequestError
from filingscope.operators.scoring import overall_accuracy, score_labels
from filingscope.plans.end_to_end import extract_and_score_hosted
from filingscope.plans.extraction import extract_values_hosted
from filingscope.plans.indexing import embed_chunks_hosted
from filingscope.plans.ingest import unresolved_requests
from filingscope.plans.upkeep import finish_owed_calls
from filingscope.registry import all_jobs
from filingscope.settings import STANDARD_VARIABLES, Chunking, Pacing, Variable
from filingscope.sources.schemas import DIRECTORY_SCHEMA, LABELS_SCHEMA, RUN_KEY
from filingscope.stores.model_output import ChunkIndex
from tests.fakes import FakeService, ServiceError
from tests.helpers import assert_same_rows, make_df, to_sorted_tuples

REQUESTS_SCHEMA = "company string, year int"
LABEL_ROWS = [
    ("ACME", 2020, "Total Revenues", "$1,200 million"),
    ("ACME", 2020, "Total Revenues", "999"),
    ("ACME-B", 2020, "Total Revenues", "1200"),
    ("ACME", 2021, "Total Revenues", "1300"),
]


def report(revenue: str) -> str:
    return "Plain words. " * 40 + f"Total revenues were ${revenue} million."


def make_hosted_job(
    spark, output_dir: Path, service: FakeService, variables=STANDARD_VARIABLES
) -> ExtractionJob:
    directory = make_df(
        spark, DIRECTORY_SCHEMA, [(0, "42", "ACME"), (1, "42", "ACME-B")]
    )
    texts = {2020: report("1,200"), 2021: report("1,300"), 2022: None}
    rows = [(year, "42", year, "train", text) for year, text in texts.items()]
    filings = make_df(
        spark,
        "filing_id bigint, cik string, year int, split string, section_7A string",
        rows,
    )
    extractor = ChatExtractor(HostedChat(service.connect), "20-F")
    models = {"embedder": HostedEmbedder(service.connect), "extractor": extractor}
    return ExtractionJob(directory, filings, str(output_dir), variables, **models)


def test_run_reports_all_outcomes_and_rerun_makes_only_failed_or_new_calls(
    spark, tmp_path
):
    request_rows = [("acme", 2020), ("ACME", 2020), ("acme-b", 2020)]
    request_rows += [("ACME", 2022), ("ACME", 1999), ("NOPE", 2020), (None, 2020)]
    requests = make_df(spark, REQUESTS_SCHEMA, request_rows)
    labels = make_df(spark, LABELS_SCHEMA, LABEL_ROWS)
    flaky_service = FakeService(
        tmp_path / "flaky",
        refuses="Variable: Net Income",
        garbles="Variable: Business Segment",
    )
    outcome = make_hosted_job(spark, tmp_path / "job", flaky_service).run(
        requests, labels
    )

    expected = [
        (*label, "1,200", match)
        for label, match in zip(LABEL_ROWS, (True, False, True))
    ]
    assert_same_rows(outcome.results, expected)
    reasons = sorted(row.reason for row in outcome.rejected.collect())
    assert reasons == ["incomplete", "no_filing", "no_labels", "unknown_ticker"]
    assert to_sorted_tuples(
        outcome.extractions.groupBy("status", "error_code").count()
    ) == [
        ("failed", "ServiceError", 2),
        ("not_asked", None, 3),
        ("ok", None, 2),
        ("unparsable", None, 2),
    ]
    counts = {
        "resolved": 3,
        "filing_rows": 3,
        "chunks": 2,
        "hits": 6,
        "bad_replies": 4,
        "extracted": 2,
    }
    summary = json.loads(Path(outcome.folder, "summary.json").read_text())
    models = {
        "embedding_model": "text-embedding-3-small",
        "extraction_model": "gpt-4o-mini",
    }
    extraction = outcome.extractions.filter("status = 'ok'").first()
    assert (extraction.model, extraction.pool_size, extraction.shown[0].chunk_id) == (
        "gpt-4o-mini",
        1,
        "section_7A_0",
    )
    assert (
        summary
        == outcome.summary
        == models | counts | {"matched": 2, "total": 3, "accuracy_pct": 66.7}
    )
    assert len(flaky_service.calls("chat")) == 3
    for call in flaky_service.calls("chat"):
        assert (call["temperature"], call["response_format"]) == (
            0,
            {"type": "json_object"},
        )
        assert [
            message["role"]
            for message in call["messages"]
            if "20-F" in message["content"]
        ] == ["system", "user"]

    healthy_service = FakeService(tmp_path / "healthy")
    rerun = make_hosted_job(
        spark,
        tmp_path / "job",
        healthy_service,
        [*STANDARD_VARIABLES, Variable("Debt")],
    ).run(requests, labels)
    assert_same_rows(rerun.results, expected)
    rerun_variables = sorted(
        call["messages"][1]["content"].splitlines()[1]
        for call in healthy_service.calls("chat")
    )
    assert rerun_variables == [
        "Variable: Business Segment",
        "Variable: Debt",
        "Variable: Net Income",
    ]
    assert not any(
        "Plain words" in text
        for call in healthy_service.calls("embed")
        for text in call["input"]
    )


def test_restart_publishes_interrupted_run_without_model_calls(spark, tmp_path):
    initial_requests = make_df(spark, REQUESTS_SCHEMA, [("acme", 2020)])
    all_requests = make_df(spark, REQUESTS_SCHEMA, [("ACME", 2020), ("ACME", 2021)])
    labels = make_df(spark, LABELS_SCHEMA, LABEL_ROWS)
    job = make_hosted_job(spark, tmp_path / "job", FakeService(tmp_path / "before"))
    job.publish(initial_requests, labels)
    job.extract(job.open_runs(all_requests))
    assert to_sorted_tuples(job.published().select("year", "batch")) == [(2020, 1)] * 2

    restart_service = FakeService(tmp_path / "after")
    restarted_job = make_hosted_job(spark, tmp_path / "job", restart_service)
    restarted_job.publish(all_requests, labels)
    published = restarted_job.published().select("year", "batch", "match")
    assert to_sorted_tuples(published) == [
        (2020, 1, False),
        (2020, 1, True),
        (2021, 2, True),
    ]
    assert restart_service.calls("*") == []


def test_run_with_failed_call_stays_open(spark, tmp_path):
    requests = make_df(spark, REQUESTS_SCHEMA, [("ACME", 2020), ("ACME", 2021)])
    job = make_hosted_job(
        spark,
        tmp_path / "job",
        FakeService(tmp_path / "calls", refuses=f"Passages:\n{report('1,300')}"),
    )
    job.publish(requests, make_df(spark, LABELS_SCHEMA, LABEL_ROWS))
    assert to_sorted_tuples(job.published().select("year").distinct()) == [(2020,)]
    assert to_sorted_tuples(job.open_runs(requests).select("year")) == [(2021,)]


def test_invalid_input_fails_before_any_model_call(spark, tmp_path, odd_dir):
    service = FakeService(tmp_path / "calls")
    requests = make_df(spark, REQUESTS_SCHEMA, [("ACME", 2020), ("ACME", 2022)])
    job = make_hosted_job(spark, tmp_path / "job", service)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job.run(requests, f"{tmp_path}/missing.csv")
    with pytest.raises(RejectedRequestError, match="ACME 2022: no_labels"):
        job.run(requests, make_df(spark, LABELS_SCHEMA, LABEL_ROWS), strict=True)
    with pytest.raises(RejectedRequestError):
        unresolved_requests(spark, odd_dir, strict=True)
    assert service.calls("*") == []


def test_embeddings_are_batched_across_filings_and_matched_by_position(spark, tmp_path):
    service = FakeService(tmp_path / "calls")
    texts = [
        " ".join("9" * num_digits for num_digits in range(start, start + 70))
        for start in (1, 101, 201)
    ]
    filings = make_df(
        spark, "filing_id bigint, section_1 string", enumerate([*texts, None])
    ).coalesce(1)
    index = ChunkIndex(
        spark, f"{tmp_path}/index", Chunking(1, 0), HostedEmbedder(service.connect)
    )
    index.add(filings)
    index.add(filings)
    assert sorted(len(call["input"]) for call in service.calls("embed")) == [
        10,
        100,
        100,
    ]
    assert [
        row.vector == [1, len(row.text)]
        for row in explode_chunks(index.read()).collect()
    ] == [True] * 210


def test_failed_embedding_call_fails_job_and_writes_nothing(spark, tmp_path):
    service = FakeService(tmp_path / "calls", refuses="Plain")
    index = ChunkIndex(
        spark, f"{tmp_path}/index", embedder=HostedEmbedder(service.connect)
    )
    with pytest.raises(Exception, match="ServiceError"):
        index.add(
            make_df(spark, "filing_id bigint, section_1 string", [(1, report("1"))])
        )
    assert index.read().isEmpty()


@pytest.mark.parametrize(
    "answer", [[[1.0]], [[1.0], [float("nan")]], [[1.0], [1.0, 2.0]], [1.0, 2.0]]
)
def test_malformed_vectors_are_rejected(answer):
    with pytest.raises(ValueError):
        embed_in_batches(lambda texts: answer, ["a", "b"])


@pytest.mark.parametrize(
    ("error", "calls"),
    [
        (ServiceError(429), 3),
        (ServiceError(503), 3),
        (TimeoutError(), 3),
        (ServiceError(401), 1),
    ],
)
def test_only_transient_errors_are_retried(error, calls):
    attempts = []

    def failing_call():
        attempts.append(1)
        raise error

    with pytest.raises(type(error)):
        Retries(attempts=3, first_pause_seconds=0).run(failing_call)
    assert len(attempts) == calls


def test_hosted_client_is_loaded_from_session_config(tmp_path, monkeypatch):
    monkeypatch.setitem(
        sys.modules, "some_sdk", SimpleNamespace(Client=FakeService(tmp_path).connect)
    )
    embedder, chat = get_hosted_models(
        SimpleNamespace(conf={CLIENT_SETTING: "some_sdk:Client"})
    )
    assert embedder.open()(["a 12"]) == [[2, 2]]
    assert chat.open()("system", "$5") == '{"values": ["5"]}'


@pytest.mark.parametrize(
    "job",
    [
        extract_and_score_hosted,
        embed_chunks_hosted,
        extract_values_hosted,
        finish_owed_calls,
    ],
)
def test_hosted_job_without_client_fails_before_writing(spark, odd_dir, tmp_path, job):
    with pytest.raises(NoHostedModelError, match=CLIENT_SETTING):
        job(spark, odd_dir, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_partial_failure_preserves_committed_batches(spark, tmp_path):
    filings = make_df(
        spark,
        "filing_id bigint, section_1 string",
        [(n, report(f"{n}!")) for n in range(12)],
    )
    last_batch_ids = [
        row.filing_id
        for row in filings.filter("pmod(xxhash64(filing_id), 3) = 2").collect()
    ]

    def make_index(service: FakeService) -> ChunkIndex:
        embedder = HostedEmbedder(
            service.connect, pacing=Pacing(max_tasks=1, filings_per_commit=4)
        )
        return ChunkIndex(spark, f"{tmp_path}/index", embedder=embedder)

    with pytest.raises(Exception, match="ServiceError"):
        make_index(
            FakeService(tmp_path / "failing", refuses=f"${last_batch_ids[0]}!")
        ).add(filings)
    healthy_service = FakeService(tmp_path / "healthy")
    assert make_index(healthy_service).add(filings).count() == 12
    retried_texts = [
        text for call in healthy_service.calls("embed") for text in call["input"]
    ]
    assert (
        sorted(retried_texts) == sorted(report(f"{n}!") for n in last_batch_ids)
        and len(last_batch_ids) < 12
    )


def test_cached_results_are_not_reused_for_different_text_with_same_filing_id(
    spark, tmp_path
):
    directory = make_df(spark, DIRECTORY_SCHEMA, [(0, "1", "AAA"), (1, "2", "BBB")])
    schema = "filing_id bigint, cik string, year int, split string, section_7 string"
    for cik, companies, expected in (
        ("1", ["AAA"], ["111"]),
        ("2", ["AAA", "BBB"], ["111", "222"]),
    ):
        job = ExtractionJob(
            directory,
            make_df(spark, schema, [(7, cik, 2020, "train", report(cik * 3))]),
            str(tmp_path),
        )
        resolved, _ = job.ingest(
            make_df(spark, REQUESTS_SCHEMA, [(company, 2020) for company in companies])
        )
        revenues = (
            job.extract(resolved)
            .filter("variable = 'Total Revenues'")
            .selectExpr("company", "values[0]")
        )
        assert to_sorted_tuples(revenues) == list(zip(companies, expected))


def test_recorded_extraction_matches_fourteen_of_fifteen_labels(spark):
    # Manually annotated labels for one insurer's annual report, and the values a chat model extracted from it.
    segments = [
        "North America",
        "International",
        "Individual Retirement",
        "Group Retirement",
        "Life Insurance",
    ]
    labels = {
        "Total Revenues": "49,746 47,389 49,520 48,802 46,506".split(),
        "Net Income": "3,701 3,348 3,326 3,268 4,169".split(),
        "Business Segment": segments,
    }
    divisions = [
        "General Insurance",
        "Life and Retirement",
        "Other Operations",
        "Legacy Portfolio",
    ]
    extracted = {
        "Total Revenues": "49,520 47,389 49,746 48,802 3,360 1,328".split(),
        "Net Income": "3,701 3,348 4,757 4,169 3,326 -6 -262 3,268 -401 -2,538 -6,084".split(),
        "Business Segment": [*divisions, *segments, "Institutional Markets"],
    }
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            ("INS", 2019, name, value)
            for name, values in labels.items()
            for value in values
        ],
    )
    rows = [("INS", 2019, *entry) for entry in extracted.items()]
    extractions = make_df(
        spark, "company string, year int, variable string, values array<string>", rows
    )
    results = score_labels(labels, extractions.select(*RUN_KEY).distinct(), extractions)
    assert overall_accuracy(results) == {
        "matched": 14,
        "total": 15,
        "accuracy_pct": 93.3,
    }
    assert results.filter("not match").first().ground_truth == "46,506"


def test_cli_runs_end_to_end_and_ingests_late_arriving_year(spark, tmp_path, capsys):
    tickers = {
        "0": {"cik_str": 42, "ticker": "ACME"},
        "1": {"cik_str": 7, "ticker": "B"},
    }
    (tmp_path / "tickers.json").write_text(json.dumps(tickers))
    with open(tmp_path / "labels.csv", "w", newline="") as file:
        extra_labels = [
            ("B", 2019, "Total Revenues", str(value)) for value in range(940, 1000)
        ]
        csv.writer(file).writerows(
            [("company", "year", "variable", "value"), *LABEL_ROWS, *extra_labels]
        )
    paths = {
        "directory": "tickers.json",
        "corpus": "corpus",
        "labels": "labels.csv",
        "out": "out",
    }

    def land_and_extract(
        company: str, cik: str, year: int, *revenues: str
    ) -> list[str]:
        (tmp_path / f"downloads/{year}").mkdir(parents=True)
        lines = [
            json.dumps({"cik": cik, "section_8": report(revenue)})
            for revenue in revenues
        ]
        (tmp_path / f"downloads/{year}/train.jsonl").write_text("\n".join(lines))
        main(["land", f"{tmp_path}/downloads", f"{tmp_path}/corpus"])
        options = [f"--{name}={tmp_path}/{path}" for name, path in paths.items()]
        main(["extract", f"--company={company}", f"--year={year}", *options])
        files = (tmp_path / "out/results_csv").glob("*.csv")
        return sorted(
            line for path in files for line in path.read_text().splitlines()[1:]
        )

    assert land_and_extract("acme", "42", 2020, "1,200", "999") == [
        'ACME,2020,Total Revenues,"$1,200 million","1,200",True',
        'ACME,2020,Total Revenues,999,"1,200",False',
    ]
    assert "1 of 2 labels matched (50.0%)" in capsys.readouterr().out
    assert (
        land_and_extract("b", "7", 2019, "999")[-1]
        == "B,2019,Total Revenues,999,999,True"
    )
    stdout = capsys.readouterr().out
    assert "Landed: 2019/train\n" in stdout and (
        stdout.count("[PASS]"),
        stdout.count("[FAIL]"),
    ) == (1, 59)
    assert spark.read.parquet(f"{tmp_path}/corpus").count() == 3


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    main(
        [
            "run",
            "chunk_filings",
            odd_dir,
            f"--out={tmp_path}",
            '--arguments={"size": 60, "overlap": 0}',
        ]
    )
    chunks = spark.read.parquet(capsys.readouterr().out.split()[-1])
    assert chunks.agg({"words": "max"}).first()[0] == 60
