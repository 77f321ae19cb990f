"""Tests for streaming results and intermediate table cleanup, using synthetic data and a fake model service."""

from pathlib import Path

import pytest

from filingscope.actions import run_concurrently
from filingscope.cached_extraction import CachedExtraction
from filingscope.models.extractors import ChatExtractor
from filingscope.models.hosted import HostedChat, HostedEmbedder
from filingscope.settings import Chunking, Variable
from filingscope.sources.files import (
    materialize,
    call_outside_scratch_scopes,
    scratch_folder,
    scratch_scope,
)
from filingscope.sources.schemas import (
    DIRECTORY_SCHEMA,
    FILINGS_SCHEMA,
    LABELS_SCHEMA,
    REQUESTS_SCHEMA,
)
from filingscope.stores import batches
from filingscope.stores.batches import GroupTable, LogTable
from filingscope.streaming.replay import run_available_now, replay_by_event_time
from filingscope.streaming.requests import RequestProcessor
from filingscope.streaming.results import StreamingResults
from filingscope.streaming.sinks import for_each_batch
from tests.fakes import FakeService
from tests.helpers import make_df, session_settings, to_sorted_tuples
from tests.test_streaming import FileStreamSource, make_timestamp
from tests.test_worked_examples import filing, make_passage


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    (tmp_path / "shared").mkdir()
    monkeypatch.setattr(
        "filingscope.sources.files.shared_folder", lambda _: f"{tmp_path}/shared"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield tmp_path / "shared"


def hosted(service: FakeService) -> dict:
    return {
        "embedder": HostedEmbedder(service.connect),
        "extractor": ChatExtractor(HostedChat(service.connect)),
    }


def test_scratch_scope_cleans_up_even_on_failure_and_passes_result_to_outer_scope(
    spark, shared
):
    existing_dir = scratch_folder(spark)
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        with scratch_scope(spark) as call_in_outer_scope:
            (intermediate_df,) = run_concurrently(
                spark, lambda: materialize(spark.range(3))
            )
            unscoped_dir = call_outside_scratch_scopes(scratch_folder, spark)
            result_df = call_in_outer_scope(materialize, intermediate_df)
            assert len(list(shared.iterdir())) == 4
        assert len(list(shared.iterdir())) == result_df.count() == 3
        raise ZeroDivisionError
    assert set(shared.iterdir()) == {Path(existing_dir), Path(unscoped_dir)}


def test_scratch_folders_do_not_accumulate_across_batches(spark, shared, tmp_path):
    (tmp_path / "in").mkdir()
    for index in range(100):
        (tmp_path / f"in/{index}").write_text("row")
    folder_counts = []

    def process_batch(batch_df, _: int) -> None:
        scratch_folder(batch_df.sparkSession)
        folder_counts.append(len(list(shared.iterdir())))

    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{tmp_path}/in")
    run_available_now(spark, for_each_batch(stream, f"{tmp_path}/out", process_batch))
    assert folder_counts == [1] * 100 and not any(shared.iterdir())


def test_replays_two_tables_in_event_time_order(spark, shared, tmp_path):
    timestamps = [(make_timestamp(minute),) for minute in range(30)]
    even_df = make_df(spark, "a timestamp_ntz", timestamps[::2])
    odd_df = make_df(spark, "b timestamp_ntz", timestamps[1::2])
    micro_batches = []

    def job(left, right):
        return for_each_batch(
            left.union(right),
            str(tmp_path),
            lambda batch_df, _: micro_batches.append(to_sorted_tuples(batch_df)),
        )

    replay_by_event_time(job, a=even_df, b=odd_df)
    assert len(micro_batches) >= 3 and sorted(sum(micro_batches, [])) == timestamps
    assert (micro_batches[0], micro_batches[-1]) == (timestamps[:10], timestamps[20:])


def test_pending_request_is_served_then_updated_by_better_matching_filing(
    spark, shared, tmp_path, monkeypatch
):
    requests = FileStreamSource(spark, tmp_path / "requests", REQUESTS_SCHEMA)
    filings = FileStreamSource(spark, tmp_path / "filings", FILINGS_SCHEMA)
    directory_df = make_df(
        spark,
        DIRECTORY_SCHEMA,
        [(0, "42", "ACME"), (1, "7", "SLOW"), (2, "9", "UNASKED")],
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [("ACME", 2020, "Sales", value) for value in ("5", "5", "6", None)],
    )
    first_text = make_passage(90, "sales were $5")

    def run_stream(
        name: str, *new_filings: dict, **faults
    ) -> tuple[StreamingResults, FakeService]:
        service = FakeService(tmp_path / name, **faults)
        extraction = CachedExtraction(spark, f"{tmp_path}/out", **hosted(service))
        results = StreamingResults(
            directory_df,
            labels_df,
            [Variable("Sales"), Variable("Debt")],
            extraction,
            f"{tmp_path}/out",
        )
        run_available_now(
            spark,
            results.writer(
                requests.stream,
                filings.land(*new_filings) if new_filings else filings.stream,
            ),
        )
        return results, service

    requested_runs = [
        ("acme", 2020),
        ("ACME", 2020),
        ("SLOW", 2020),
        ("NOPE", 2020),
        (None, 2020),
        ("ACME", None),
    ]
    requests.land(
        *[(request_id, *run) for request_id, run in enumerate(requested_runs)]
    )
    results, service = run_stream(
        "early",
        filing(1, "9", section_7=first_text),
        filing(2, split="test", section_7=first_text),
    )
    assert (
        to_sorted_tuples(results.waiting()) == [("ACME", 2020), ("SLOW", 2020)]
        and service.calls("*") == []
    )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(GroupTable, "write", lambda *_: 1 / 0)
        run_stream(
            "stopped",
            *[filing(8, section_7=first_text)] * 2,
            filing(9, section_7=make_passage(99)),
            refuses="le: Debt",
        )
    assert FakeService(tmp_path / "stopped").texts_sent() == [
        "What is the Debt?",
        "What is the Sales?",
        first_text,
    ]
    results, service = run_stream("restarted", garbles="Debt")
    assert service.texts_sent() == [] and len(service.calls("chat")) == 1
    expected = [
        ("ACME", 2020, "Debt", 8, "", 0, 0, "unparsable"),
        ("ACME", 2020, "Sales", 8, "5", 4, 2, "ok"),
    ]
    assert to_sorted_tuples(results.read()) == expected

    results, service = run_stream(
        "padded", filing(20, "0000000042"), filing(8, section_7=first_text)
    )
    expected_cleared = [
        ("ACME", 2020, "Debt", 20, "", 0, 0, "not_asked"),
        ("ACME", 2020, "Sales", 20, "", 4, 0, "not_asked"),
    ]
    assert (
        to_sorted_tuples(results.read()) == expected_cleared
        and service.calls("*") == []
    )
    assert to_sorted_tuples(results.waiting()) == [("SLOW", 2020)]
    quarantined = [
        (None, 2020, "incomplete"),
        ("ACME", None, "incomplete"),
        ("NOPE", 2020, "unknown_ticker"),
    ]
    assert to_sorted_tuples(results.quarantined()) == quarantined and not any(
        shared.iterdir()
    )


def test_retries_failed_replies_and_applies_config_changes_without_new_input(
    spark, shared, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 2)
    requests = FileStreamSource(spark, tmp_path / "requests", REQUESTS_SCHEMA)
    filings = FileStreamSource(spark, tmp_path / "filings", FILINGS_SCHEMA)
    texts = {
        number: make_passage(90, f"sales were ${number}") for number in range(1, 7)
    }

    def make_results(
        name: str, cik_by_ticker: dict, labels: list, variables: list, **faults
    ) -> tuple[StreamingResults, FakeService]:
        service = FakeService(tmp_path / name, **faults)
        directory_df = make_df(
            spark,
            DIRECTORY_SCHEMA,
            [(cik, str(cik), ticker) for ticker, cik in cik_by_ticker.items()],
        )
        extraction = CachedExtraction(spark, f"{tmp_path}/out", **hosted(service))
        catalog = list(map(Variable, variables))
        return (
            StreamingResults(
                directory_df,
                make_df(spark, LABELS_SCHEMA, labels),
                catalog,
                extraction,
                f"{tmp_path}/out",
            ),
            service,
        )

    tickers = ["SAME", "MOVED", "GONE", "LISTED"]
    initial_ciks = dict(zip(tickers, (1, 2, 3)))
    results, _ = make_results("outage", initial_ciks, [], ["v"], garbles="$2")
    requests.land(
        *[(request_id, ticker, 2020) for request_id, ticker in enumerate(tickers)]
    )
    filings.land(
        *[filing(10 * cik, str(cik), section_7=texts[cik]) for cik in range(1, 6)]
    )
    run_available_now(spark, results.writer(requests.stream, filings.stream))
    assert to_sorted_tuples(results.owed()) == [("MOVED", 2020, "v", "unparsable")]
    results, service = make_results("mended", initial_ciks, [], ["v"])
    assert (
        results.retry_owed() == results.retry_owed() == 0
        and len(service.calls("*")) == 1
    )

    updated_ciks = {"SAME": 1, "MOVED": 4, "LISTED": 5}
    labels = [("LISTED", 2020, "v", "5")]
    results, service = make_results("relisted", updated_ciks, labels, ["v"])
    assert (
        results.refresh() == 3
        and service.texts_sent() == [texts[4], texts[5]]
        and len(service.calls("chat")) == 2
    )
    expected = [
        ("LISTED", "v", 50, "5", 1, 1),
        ("MOVED", "v", 40, "4", 0, 0),
        ("SAME", "v", 10, "1", 0, 0),
    ]
    assert to_sorted_tuples(results.read().drop("year", "status")) == expected
    assert to_sorted_tuples(results.quarantined()) == [("GONE", 2020, "unknown_ticker")]

    results, service = make_results(
        "renamed", updated_ciks, [("SAME", 2020, "w", "9")], ["w"]
    )
    assert results.refresh() == 3 and service.texts_sent() == ["What is the w?"]
    # Higher-priority filings arrive for both the previous and the current CIK of a remapped ticker.
    filings.land(filing(1, "2", section_7=texts[2]), filing(2, "4", section_7=texts[6]))
    run_available_now(spark, results.writer(requests.stream, filings.stream))
    expected = [
        ("LISTED", "w", 50, "5", 0, 0),
        ("MOVED", "w", 2, "6", 0, 0),
        ("SAME", "w", 10, "1", 1, 0),
    ]
    assert to_sorted_tuples(
        results.read().drop("year", "status")
    ) == expected and not any(shared.iterdir())


@pytest.mark.parametrize(("rows", "open_folders"), [(1, 3), (5000, 9)])
def test_log_table_compacts_only_small_batches(
    spark, tmp_path, monkeypatch, rows, open_folders
):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 3)
    monkeypatch.setattr(batches, "BYTES_WORTH_A_FOLDER", 10_000)
    log = LogTable(spark, str(tmp_path), "id bigint")
    for batch in (*range(1, 10), 4):
        log.write(spark.range(rows, numPartitions=1), batch)
    assert to_sorted_tuples(log.read().groupBy("batch").count()) == [
        (batch, rows) for batch in range(1, 10)
    ]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == open_folders


def test_request_processor_uses_custom_models_and_settings(spark, shared, tmp_path):
    service = FakeService(tmp_path / "calls")
    requests = FileStreamSource(spark, tmp_path / "in", REQUESTS_SCHEMA)
    filings_df = make_df(
        spark,
        FILINGS_SCHEMA,
        [filing(section_7=f"{make_passage(70, '$1')} {make_passage(70, '$22222')}")],
    )
    settings = hosted(service) | {"chunking": Chunking(70, 0), "top_k": 1}
    directory_df = make_df(spark, DIRECTORY_SCHEMA, [(0, "42", "A")])
    processor = RequestProcessor(
        directory_df, filings_df, [Variable("v")], f"{tmp_path}/out", **settings
    )
    run_available_now(
        spark, processor.writer(requests.land((1, "a", 2020, None, make_timestamp(0))))
    )
    assert to_sorted_tuples(processor.read()) == [
        ("A", 2020, "v", 1, "1", 1, make_timestamp(0))
    ]
    assert len(service.texts_sent()) == 3 and len(service.calls("chat")) == 1
