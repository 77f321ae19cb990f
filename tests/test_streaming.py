"""Test the streaming jobs with late data, redelivery across restarts and micro-batch retries.

Requests and model replies are synthetic.
"""

import uuid
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from filingscope.models.hosted import HostedEmbedder
from filingscope.settings import Variable
from filingscope.sources.schemas import (
    DIRECTORY_SCHEMA,
    FILINGS_SCHEMA,
    LABELS_SCHEMA,
    REPLIES_SCHEMA,
    REQUESTS_SCHEMA,
)
from filingscope.streaming.filings import StreamingChunkIndex
from filingscope.streaming.replay import run_available_now
from filingscope.streaming.replies import ReplyHealthMonitor, LatestScoreTracker
from filingscope.streaming.requests import (
    RequestCompletionMonitor,
    RequestProcessor,
    PendingRequestTracker,
)
from filingscope.streaming.sinks import start
from tests.fakes import FakeService
from tests.helpers import make_arrow_table, make_df, session_settings, to_sorted_tuples

TEXT = "Sales were 7. " * 20


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FileStreamSource:
    def __init__(self, spark, folder, schema: str):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def land(self, *rows):
        pq.write_table(
            make_arrow_table(self.schema, rows), self.folder / f"{uuid.uuid4()}.parquet"
        )
        return self.stream


def make_timestamp(minutes: float) -> datetime:
    return datetime(2024, 3, 10, 2) + timedelta(minutes=minutes)


def reply(
    reply_id: int,
    minutes: float,
    body: str | None = "{}",
    variable: str = "a",
    request_id: int = 1,
) -> tuple:
    return (
        reply_id,
        request_id,
        "ACME",
        2020,
        variable,
        "m",
        body,
        None,
        10,
        None,
        reply_id,
        make_timestamp(minutes),
    )


def filing(filing_id: int, cik: str = "42", minutes: float = 0) -> dict:
    return dict(
        filing_id=filing_id,
        cik=cik,
        year=2020,
        split="train",
        section_1=TEXT,
        landed_at=make_timestamp(minutes),
    )


def test_filings_are_embedded_once_across_restarts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", FILINGS_SCHEMA)
    service = FakeService(tmp_path / "calls")
    for new_filings in ([filing(1)], [], [filing(2)]):
        index = StreamingChunkIndex(
            spark, f"{tmp_path}/out", embedder=HostedEmbedder(service.connect)
        )
        run_available_now(spark, index.writer(source.land(*new_filings)))
    assert to_sorted_tuples(index.read().select("filing_id", "vectors")) == [
        (1, [[60, 20]]),
        (2, [[60, 20]]),
    ]
    assert len(service.calls("embed")) == 2


def test_out_of_order_reply_does_not_overwrite_newer_score(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", REPLIES_SCHEMA)
    labels_df = make_df(
        spark, LABELS_SCHEMA, [("ACME", 2020, "a", value) for value in ("7", "7", "8")]
    )
    tracker = LatestScoreTracker(labels_df, f"{tmp_path}/out")
    first_reply = reply(1, 9, '{"values": [7]}')
    late_reply = reply(2, 8)
    tied_reply = reply(3, 9)
    for new_reply, expected in (
        (first_reply, (1, 3, 2)),
        (late_reply, (1, 3, 2)),
        (tied_reply, (3, 3, 0)),
    ):
        run_available_now(spark, tracker.writer(source.land(new_reply)))
        assert to_sorted_tuples(tracker.read()) == [("ACME", 2020, "a", *expected)]


def test_replies_are_counted_once_in_event_time_window_regardless_of_lateness(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", REPLIES_SCHEMA)
    monitor = ReplyHealthMonitor(spark, f"{tmp_path}/out")
    run_available_now(
        spark, monitor.writer(source.land(reply(1, 0), reply(2, 60 * 24 * 90, None)))
    )
    run_available_now(
        spark, monitor.writer(source.land(reply(1, 0), reply(3, 59.9, "{")))
    )
    assert to_sorted_tuples(monitor.read()) == [
        ("m", make_timestamp(0), 2, 0, 1, 20, 3),
        ("m", make_timestamp(60 * 24 * 90), 1, 1, 0, 10, 2),
    ]


def test_running_query_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", REPLIES_SCHEMA)
    monitor = ReplyHealthMonitor(spark, f"{tmp_path}/out")
    original_conf = spark.conf.getAll
    query = start(
        spark,
        monitor.writer(source.land(reply(1, 0))).trigger(processingTime="1 second"),
        partitions=1,
    )
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        for state_operator in query.recentProgress[0].stateOperators:
            assert (
                state_operator.numShufflePartitions == 1
                and "rocksdbPutCount" in state_operator.customMetrics
            )
        assert monitor.read().count() == 1
    finally:
        query.stop()


def test_request_processor_recovers_from_mid_batch_failure_and_extracts_each_run_once(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "in", REQUESTS_SCHEMA)
    directory_df = make_df(spark, DIRECTORY_SCHEMA, [(0, "42", "ACME")])

    def make_processor(pattern: str) -> RequestProcessor:
        variables = [Variable("v", pattern=pattern)]
        return RequestProcessor(
            directory_df,
            make_df(spark, FILINGS_SCHEMA, [filing(5)]),
            variables,
            f"{tmp_path}/out",
        )

    first_request = (1, "acme", 2020, None, make_timestamp(5))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr("filingscope.streaming.requests.rank_filings", lambda *_: 1 / 0)
        run_available_now(
            spark,
            make_processor("").writer(
                source.land(first_request, (2, "NOPE", 2020, None, make_timestamp(0)))
            ),
        )
    run_available_now(spark, make_processor(r"were (\d)").writer(source.stream))
    restarted_processor = make_processor(r"(Sales)")
    run_available_now(
        spark,
        restarted_processor.writer(
            source.land(first_request, (3, "ACME", 2020, None, make_timestamp(1)))
        ),
    )
    assert to_sorted_tuples(restarted_processor.read()) == [
        ("ACME", 2020, "v", 5, "7", 2, make_timestamp(1))
    ]
    assert to_sorted_tuples(restarted_processor.quarantined()) == [
        ("NOPE", 2020, "unknown_ticker")
    ]


def test_replies_match_requests_regardless_of_arrival_order(spark, tmp_path):
    requests = FileStreamSource(spark, tmp_path / "requests", REQUESTS_SCHEMA)
    replies = FileStreamSource(spark, tmp_path / "replies", REPLIES_SCHEMA)
    monitor = RequestCompletionMonitor(spark, ["a", "b"], f"{tmp_path}/out")
    request = (1, None, None, None, make_timestamp(55))
    replies.land(reply(1, 55), reply(2, 65.01, variable="b"), reply(3, 99_999))
    run_available_now(spark, monitor.writer(requests.land(), replies.stream))
    assert to_sorted_tuples(monitor.read()) == []
    run_available_now(spark, monitor.writer(requests.land(request), replies.stream))
    assert to_sorted_tuples(monitor.read()) == [(1, 1, "partial", make_timestamp(55))]
    run_available_now(
        spark,
        monitor.writer(
            requests.land(request), replies.land(reply(4, 65, variable="b"))
        ),
    )
    assert to_sorted_tuples(monitor.read()) == [(1, 2, "complete", make_timestamp(65))]


def test_small_batch_reprocesses_only_affected_filers(spark, tmp_path):
    requests = FileStreamSource(spark, tmp_path / "requests", REQUESTS_SCHEMA)
    filings = FileStreamSource(spark, tmp_path / "filings", FILINGS_SCHEMA)
    tracker = PendingRequestTracker(
        make_df(spark, DIRECTORY_SCHEMA, [(n, str(n), f"T{n}") for n in range(200)]),
        f"{tmp_path}/out",
    )
    run_available_now(
        spark,
        tracker.writer(
            requests.land(
                *[(n, f"T{n}", 2020, None, make_timestamp(0)) for n in range(200)]
            ),
            filings.land(),
        ),
    )
    run_available_now(spark, tracker.writer(requests.stream, filings.land(filing(7))))
    assert to_sorted_tuples(
        tracker.touched_by(2).select("request_id", "filing_id")
    ) == [(None, 7), (42, None)]
    assert to_sorted_tuples(tracker.read().filter("state <> 'waiting'")) == [
        (42, "immediate", 7, make_timestamp(0))
    ]


def test_pending_request_matches_earliest_filing_across_restarts(spark, tmp_path):
    requests = FileStreamSource(spark, tmp_path / "requests", REQUESTS_SCHEMA)
    filings = FileStreamSource(spark, tmp_path / "filings", FILINGS_SCHEMA)
    requests.land((1, "acme", 2020, None, make_timestamp(10)))
    for new_filing, expected in (
        (filing(7, "00042", 0), ("waiting", None, None)),
        (filing(8, "0000000042", 30), ("waited", 8, make_timestamp(30))),
        (filing(9, " 42", 10), ("immediate", 9, make_timestamp(10))),
    ):
        tracker = PendingRequestTracker(
            make_df(spark, DIRECTORY_SCHEMA, [(0, "42", "ACME")]), f"{tmp_path}/out"
        )
        run_available_now(
            spark, tracker.writer(requests.stream, filings.land(new_filing))
        )
        assert to_sorted_tuples(tracker.read()) == [(1, *expected)]
