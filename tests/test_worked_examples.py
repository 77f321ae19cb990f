"""Check jobs against hand-computed results. All companies, filings, labels and replies are synthetic."""

import json
from datetime import datetime, timedelta

import pytest

from filingscope.functions.patterns import capture_to_end
from filingscope.models.extractors import ChatExtractor
from filingscope.models.hosted import HostedChat, HostedEmbedder
from filingscope.registry import all_jobs
from filingscope.settings import Variable
from tests.fakes import FakeService
from tests.helpers import assert_same_rows, to_sorted_tuples, write_tables

JOBS = all_jobs()
SALES = ("Sales", "sales", ["section_7"], ["sales"], r"sales were \$([0-9]+)")
REQUEST_TABLES = {
    "ticker_directory": [(0, "42", "ACME", "Acme, Inc.")],
    "filing_requests": [(1, "acme", 2020)],
}


def make_timestamp(minute: int) -> datetime:
    return datetime(2024, 3, 10, 1) + timedelta(minutes=minute)


def make_passage(word_count: int, *sentences: str) -> str:
    """Build a passage of `word_count` words, padding the sentences with filler on both sides."""
    words = " ".join(sentences).split()
    return " ".join(["plain"] * 60 + words + ["plain"] * (word_count - 60 - len(words)))


def filing(
    filing_id: int = 1,
    cik: str = "42",
    year: int = 2020,
    split: str = "train",
    **sections: str,
) -> dict:
    return {
        "filing_id": filing_id,
        "cik": cik,
        "year": year,
        "split": split,
        **sections,
    }


def reply(
    reply_id: int,
    values: list | None,
    minute: int = 0,
    variable: str = "Sales",
    model: str = "m",
) -> tuple:
    """Build a reply log row totalling ten tokens. If `values` is None, the row represents a failed call."""
    body_and_error = (
        (None, "timeout") if values is None else (json.dumps({"values": values}), None)
    )
    return (
        reply_id,
        1,
        "ACME",
        2020,
        variable,
        model,
        *body_and_error,
        7,
        3,
        1,
        make_timestamp(minute),
    )


def labels(*values: str | None, variable: str = "Sales") -> list[tuple]:
    return [("ACME", 2020, variable, value) for value in values]


@pytest.fixture(scope="module")
def ladder() -> dict:
    """Section 7 has four chunks (values 1-4) with decreasing "sales" frequency. Section 1 (value 5) has the highest."""
    passages = [
        make_passage(450, "sales " * (40 - 10 * value), f"sales were ${value} of 6")
        for value in (1, 2, 3, 4)
    ]
    filing_row = filing(
        section_1=make_passage(200, "sales " * 100, "were $5"),
        section_7=" ".join(passages),
    )
    label_rows = labels("1", "4", "5", "6", "7", "None") + labels("1", variable="Debt")
    return REQUEST_TABLES | {
        "filings": [filing_row],
        "variable_catalog": [SALES],
        "ground_truth": label_rows,
    }


@pytest.fixture(scope="module")
def ladder_dir(tmp_path_factory, ladder) -> str:
    return write_tables(tmp_path_factory.mktemp("ladder"), **ladder)


def test_miss_diagnosis_reports_first_failing_stage(spark, ladder_dir):
    assert to_sorted_tuples(
        JOBS["miss_diagnosis"](spark, ladder_dir).select("ground_truth", "cause")
    ) == [
        ("1", "unknown_variable"),
        ("4", "ranked_out"),
        ("5", "filtered_out"),
        ("6", "not_extracted"),
        ("7", "not_stated"),
        ("None", "blank_label"),
    ]


def test_large_catalog_is_not_truncated(spark, tmp_path):
    filing_row = filing(section_1="even " * 50, section_7="odd " * 60)
    catalog = [(f"v{i}", "odd" if i % 2 else "even") for i in range(1500)]
    label_rows = labels("1", variable="v999") + labels("1", variable="v1500")
    data_dir = write_tables(
        tmp_path,
        **REQUEST_TABLES,
        filings=[filing_row],
        variable_catalog=catalog,
        ground_truth=label_rows,
    )
    expected = [
        (1, name, 1, "section_7_0" if query == "odd" else "section_1_0", 1.0)
        for name, query in catalog
    ]
    assert_same_rows(JOBS["retrieve_chunks"](spark, data_dir, top_k=1), expected)
    assert to_sorted_tuples(JOBS["label_audit"](spark, data_dir)) == [
        ("ACME", 2020, "v1500", "1", 1, "unknown_variable")
    ]


def test_amendment_changes_uses_selected_filing_as_baseline(spark, tmp_path):
    def make_sales_filing(filing_id: int, cik: str, split: str, *amounts: int) -> dict:
        return filing(
            filing_id,
            cik,
            split=split,
            section_7=make_passage(90, *[f"sales were ${n}" for n in amounts]),
        )

    filings = [
        make_sales_filing(1, "0000000042", "test", 10, 11),
        make_sales_filing(2, "42", "train", 12),
    ]
    filings += [
        make_sales_filing(3, "0000000042", "train", 10, 13),
        make_sales_filing(4, "0000000042", "train", 12, 13),
    ]
    data_dir = write_tables(
        tmp_path, **REQUEST_TABLES, filings=filings, variable_catalog=[SALES]
    )
    expected = [
        ("42", 2020, "Sales", "11", 3, 1, 1),
        ("42", 2020, "Sales", "12", 3, 2, 2),
    ]
    assert to_sorted_tuples(JOBS["amendment_changes"](spark, data_dir)) == expected


def test_model_outages_counts_all_calls_in_outage_and_ignores_isolated_errors(
    spark, tmp_path
):
    calls = [("scattered", minute, None) for minute in range(0, 81, 20)]
    calls += [
        ("scattered", minute, [])
        for minute in range(81)
        if minute % 20
        for _ in range(10)
    ]
    calls += [("down", minute, None) for minute in (10, 10, 11, 13, 14, 14, 40)]
    calls += [("down", minute, []) for minute in (9, 10, 12, 12, *range(15, 35))]
    replies = [
        reply(reply_id, values, minute, model=model)
        for reply_id, (model, minute, values) in enumerate(calls)
    ]
    outages = JOBS["model_outages"](
        spark, write_tables(tmp_path, model_replies=replies * 2)
    )
    assert to_sorted_tuples(outages) == [
        ("down", make_timestamp(10), make_timestamp(14), 9, 6)
    ]


def test_token_spend_and_regressions_respect_reply_order(spark, tmp_path):
    replies = [
        reply(1, ["1", "2"]),
        reply(2, None, 1),
        reply(3, ["2"], 2, model="n"),
        reply(4, ["3", "9"], 3),
    ]
    data_dir = write_tables(
        tmp_path, model_replies=replies * 2, ground_truth=labels("1", "2", "$2", "3")
    )
    expected_spend = [
        ("m", "Sales", 3, 30, 10, 10, 10, 2 / 3),
        ("n", "Sales", 1, 10, 0, 10, 0, 1.0),
    ]
    assert_same_rows(JOBS["token_spend"](spark, data_dir), expected_spend)
    changes = JOBS["run_regressions"](spark, data_dir).drop(
        "company", "year", "variable"
    )
    assert to_sorted_tuples(changes) == [
        (2, 1, 0, 2, False),
        (3, 2, 1, 0, True),
        (4, 3, 1, 1, True),
    ]


def test_unit_mismatch_audit_flags_scoring_errors_from_units_and_parentheses(
    spark, tmp_path
):
    label_rows = labels("1.5 million", "2,000 million", "(6)", "7", "8")
    data_dir = write_tables(
        tmp_path,
        model_replies=[reply(1, ["1.5 billion", "2 bn", "-6", "7"])],
        ground_truth=label_rows,
    )
    assert to_sorted_tuples(
        JOBS["unit_mismatch_audit"](spark, data_dir).drop("company", "year", "variable")
    ) == [
        ("(6)", "false_miss", -6.0),
        ("1.5 million", "false_match", 1.5),
        ("2,000 million", "false_miss", 2000.0),
    ]


def test_suggests_ticker_for_typo_or_company_name(spark, tmp_path):
    requests = list(enumerate(["acme", " acme", " ACME", "Acme Inc", "???", "NOPE"]))
    data_dir = write_tables(tmp_path, **REQUEST_TABLES | {"filing_requests": requests})
    expected = [(" ACME", 2, "ACME", "ticker", 0), ("ACME INC", 1, "ACME", "title", 0)]
    assert to_sorted_tuples(JOBS["ticker_suggestions"](spark, data_dir)) == expected


def test_figure_is_restated_if_any_later_filing_differs(spark, tmp_path):
    text_by_year = {
        2019: "In FISCAL 2019 we had $2 billion. In fiscal 2019 we had $9 million. For fiscal 20188 we had $1.",
        2020: "In fiscal 2019 we had $2,100 million. In fiscal 2020 we had $20 million, as said.",
        2021: "In fiscal 2019 we had $2,000 million. In fiscal 2020 we had $20,000 thousand. Once we had $3 million.",
    }
    data_dir = write_tables(
        tmp_path,
        **REQUEST_TABLES
        | {"filing_requests": [(year, "ACME", year) for year in text_by_year]},
        filings=[
            filing(year, year=year, section_8=make_passage(99, text))
            for year, text in text_by_year.items()
        ],
        variable_catalog=[
            ("Total Revenues", None, None, None, r"\w+ we had \$([0-9,]+)")
        ],
    )
    assert to_sorted_tuples(
        JOBS["restated_figures"](spark, data_dir).drop("company", "variable")
    ) == [
        (2019, 3, 2019, 2000.0, 2021, 2000.0, True),
        (2020, 2, 2020, 20.0, 2021, 20.0, False),
    ]


def test_capture_to_end_inserts_lookahead_only_at_first_capturing_group():
    assert (
        capture_to_end(r"(?i)\([(](?:a|b)\Q(\E(c)(d)\1")
        == r"(?i)\([(](?:a|b)\Q(\E(?=((?s:.*)))(c)(d)\2"
    )


def test_only_pending_calls_are_retried_until_replies_are_valid(spark, tmp_path):
    catalog = [(name,) for name in ("Sales", "Failed", "Missing")]
    data_dir = write_tables(
        tmp_path,
        **REQUEST_TABLES,
        filings=[filing(section_7=make_passage(90, "sales were $5"))],
        variable_catalog=catalog,
        model_replies=[
            reply(1, []),
            reply(2, ["5"], variable="Failed"),
            reply(3, None, 1, "Failed"),
        ],
        ground_truth=labels("5") + labels("5", "5", None, variable="Failed"),
    )

    def run_job(run_name: str, **faults) -> tuple[list, int]:
        service = FakeService(tmp_path / run_name, **faults)
        models = {
            "embedder": HostedEmbedder(service.connect),
            "extractor": ChatExtractor(HostedChat(service.connect)),
        }
        cases = JOBS["finish_owed_calls"](spark, data_dir, data_dir, **models)
        return to_sorted_tuples(cases.drop("company", "year")), len(
            service.calls("chat")
        )

    retried = ("Failed", "asked", None, "5", 3, 0, 2)
    recorded = ("Sales", "recorded", 1, "", 1, 0, 0)
    assert run_job("first", garbles="Missing") == (
        [retried, ("Missing", "asked", None, "", 0, 0, 0), recorded],
        2,
    )
    expected = [retried, ("Missing", "asked", None, "5", 0, 0, 0), recorded]
    assert [run_job("second"), run_job("third")] == [(expected, 1), (expected, 0)]


def test_catalog_backfill_calls_models_only_for_changed_inputs(spark, tmp_path):
    filing_row = filing(
        section_1=make_passage(90, "debt of $1"),
        section_7=make_passage(90, "sales were $2"),
    )
    data_dir = write_tables(tmp_path, **REQUEST_TABLES, filings=[filing_row])

    def run_backfill(run_name: str, *variables: Variable) -> tuple[list, FakeService]:
        service = FakeService(tmp_path / run_name)
        models = {
            "embedder": HostedEmbedder(service.connect),
            "extractor": ChatExtractor(HostedChat(service.connect)),
        }
        changes = JOBS["catalog_change_backfill"](
            spark, data_dir, f"{tmp_path}/work", variables=variables, **models
        )
        return to_sorted_tuples(changes.drop("filing_id")), service

    run_backfill(
        "before",
        Variable("Gone"),
        Variable("Narrowed"),
        Variable("Reworded", keywords=("sales",)),
    )
    edited_variables = Variable("Narrowed", keywords=("debt",)), Variable(
        "Reworded", keywords=("were",)
    )
    changes, service = run_backfill(
        "after", Variable("New", sections=("section_1",)), *edited_variables
    )
    assert changes == [
        ("Narrowed", "redone", "2, 1", "1"),
        ("New", "added", None, "1"),
        ("Reworded", "kept", "2", "2"),
    ]
    assert len(service.calls("chat")) == 2 and service.texts_sent() == [
        "What is the New?"
    ]


def test_job_side_outputs_can_be_read_back(spark, tmp_path):
    unparsable = (*reply(2, [])[:6], "{", *reply(2, [])[7:])
    unlabelled = (3, 1, "NEW", *reply(3, [])[3:])
    data_dir = write_tables(
        tmp_path,
        filings=[filing(section_7=make_passage(1000)), filing(2)],
        chunk_vectors=[(1, 1, 0, [1.0] * 64), (2, 1, 1, [1.0])],
        variable_questions=[
            (1, 1, "v"),
            (2, 1, None),
            (3, 1, "v", 0),
            (4, 9, "v"),
            (5, 2, "v"),
        ],
        model_replies=[reply(1, None), unparsable, unlabelled, reply(4, ["1"], 1)],
        ground_truth=labels("1", "2"),
    )

    def run_and_read(job: str, pattern: str, *columns: str) -> list[tuple]:
        JOBS[job](spark, data_dir, f"{tmp_path}/{job}")
        return to_sorted_tuples(
            spark.read.parquet(str(next(tmp_path.glob(f"{job}/*/*/{pattern}")))).select(
                *columns
            )
        )

    assert run_and_read("attach_vectors", "to_embed", "chunk_id") == [
        ("section_7_1",),
        ("section_7_2",),
    ]
    reasons = run_and_read(
        "retrieve_for_questions", "verdict=quarantined", "question_id", "reason"
    )
    assert reasons == [
        (2, "no_variable"),
        (3, "bad_top_k"),
        (4, "unknown_filing"),
        (5, "no_chunks"),
    ]
    assert run_and_read("parse_replies", "verdict=quarantined", "status", "body") == [
        ("failed", None),
        ("unparsable", "{"),
    ]
    assert run_and_read("score_replies", "rejected", "company", "reason") == [
        ("NEW", "no_labels")
    ]
    summary = json.loads(
        next(tmp_path.glob("score_replies/runs/*/summary.json")).read_text()
    )
    assert summary == {"matched": 1, "total": 2, "accuracy_pct": 50.0}
