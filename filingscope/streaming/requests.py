"""Streaming jobs that process and track extraction requests."""

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from filingscope.actions import run_concurrently
from filingscope.cached_extraction import CachedExtraction
from filingscope.functions.values import format_values
from filingscope.inputs import Inputs
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.models.extractors import Extractor, PatternExtractor
from filingscope.models.pacing import is_free
from filingscope.operators.extraction import execute_calls, plan_calls
from filingscope.operators.replies import with_parsed_reply
from filingscope.operators.resolve import (
    FilingLookup,
    eligible_filings,
    filter_to_run_years,
    resolved_runs,
    unresolved_runs,
    with_ciks,
)
from filingscope.operators.retrieval import FILING_VARIABLE_KEY, rank_filings, top_hits
from filingscope.operators.rows import first_per_key
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import salted_join
from filingscope.settings import DEFAULT_TOP_K, Chunking, Variable
from filingscope.sources.files import (
    ensure_parallelism,
    materialize,
    output_folder,
    call_outside_scratch_scopes,
    report_folder,
)
from filingscope.sources.schemas import CASE_KEY, RUN_KEY
from filingscope.stores.batches import CompactingTable, UpsertTable
from filingscope.streaming.redelivery import deduplicate_stream
from filingscope.streaming.replay import replay_tables
from filingscope.streaming.sinks import append_to, for_each_batch, upsert_into


class RequestProcessor:
    """Runs extraction on the first request for each company and year. Later requests only update the request count.

    Paid models are called through a ``CachedExtraction``. A failed call leaves its values empty.
    """

    _DEMAND = (
        "company string, year int, requests bigint, first_requested_at timestamp_ntz"
    )
    _QUARANTINE = "company string, year int, reason string"
    _EXTRACTIONS = "company string, year int, variable string, filing_id bigint, extracted_values string"

    def __init__(
        self,
        directory: DataFrame,
        filings: DataFrame,
        variables: Sequence[Variable],
        folder: str,
        *,
        chunking: Chunking = Chunking(),
        top_k: int = DEFAULT_TOP_K,
        embedder: Embedder = HashingEmbedder(),
        extractor: Extractor = PatternExtractor(),
    ):
        self.spark = filings.sparkSession
        self.directory = directory
        self.filings = filings
        self.variables = variables
        self.folder = folder
        self.embedder = embedder
        self.extractor = extractor
        self._cached = CachedExtraction(
            self.spark, folder, embedder, extractor, chunking, top_k
        )
        self._demand = UpsertTable(
            self.spark, f"{folder}/demand", self._DEMAND, RUN_KEY
        )
        self._quarantine = UpsertTable(
            self.spark, f"{folder}/quarantine", self._QUARANTINE, RUN_KEY
        )
        self._extractions = CompactingTable(
            self.spark, f"{folder}/extractions", self._EXTRACTIONS
        )

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        request_counts = (
            deduplicate_stream(
                requests.select("request_id", *RUN_KEY, "requested_at"), ["request_id"]
            )
            .groupBy(upper("company").alias("company"), "year")
            .agg(
                count("*").alias("requests"),
                F.min("requested_at").alias("first_requested_at"),
            )
        )
        return upsert_into(request_counts, self.folder, self._demand, then=self._serve)

    @cached_property
    def _lookup(self) -> FilingLookup:
        return call_outside_scratch_scopes(
            FilingLookup.of(self.directory, self.filings).stored
        )

    def _serve(self, batch: int) -> None:
        batch_runs = (
            self._demand.history().filter(col("batch") == batch).select(*RUN_KEY)
        )
        new_runs = batch_runs.join(self._extractions.read(), RUN_KEY, "left_anti")
        matches = materialize(self._lookup.match(new_runs))
        run_concurrently(
            self.spark,
            lambda: self._extractions.write(
                self._extract(resolved_runs(matches)), batch
            ),
            lambda: self._quarantine.write(unresolved_runs(matches), batch),
        )

    def _extract(self, runs: DataFrame) -> DataFrame:
        filings = semi_join(
            ensure_parallelism(filter_to_run_years(self.filings, runs), "filing_id"),
            runs,
        )
        if is_free(self.embedder) and is_free(self.extractor):
            rankings = rank_filings(
                filings, self.variables, self._cached.chunking, self.embedder
            )
            replies = execute_calls(
                plan_calls(rankings, top_hits(self._cached.top_k)), self.extractor
            )
        else:
            replies = self._cached.extract(filings, self.variables)
        values = replies.select(
            *FILING_VARIABLE_KEY, format_values("values").alias("extracted_values")
        )
        return salted_join(runs, values, ["filing_id"])

    def read(self) -> DataFrame:
        results = self._extractions.read().join(self._demand.read(), RUN_KEY)
        return results.select(
            *CASE_KEY, "filing_id", "extracted_values", "requests", "first_requested_at"
        )

    def quarantined(self) -> DataFrame:
        """Return the unresolved runs with their ``reason``. A run is retried when it is requested again."""
        return (
            self._quarantine.read()
            .join(self._extractions.read(), RUN_KEY, "left_anti")
            .drop("batch")
        )


def stream_extract_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings
) -> DataFrame:
    """Replay all requests through a ``RequestProcessor`` with the given settings and return its extractions."""
    inputs = Inputs(spark, data_dir)
    folder = report_folder(output_folder(spark, out_dir), "request_desk")
    processor = RequestProcessor(
        inputs.directory, inputs.filings, inputs.variables, folder, **settings
    )
    replay_tables(processor.writer, inputs.requests)
    return processor.read()


class RequestCompletionMonitor:
    """Joins the request and reply streams to find requests that were not fully answered by their deadline."""

    def __init__(
        self,
        spark: SparkSession,
        variables: Sequence[str],
        folder: str,
        minutes: int = 10,
    ):
        self.spark = spark
        self.variables = list(variables)
        self.folder = folder
        self.minutes = minutes

    def _slot(self, timestamp_col: str) -> Column:
        # Unlike timestamp_diff, subtraction does not depend on the session time zone.
        seconds = (col(timestamp_col) - lit("0001-01-01").cast("timestamp_ntz")).cast(
            "bigint"
        )
        return floor(seconds / (60 * self.minutes))

    def writer(self, requests: DataFrame, replies: DataFrame) -> DataStreamWriter:
        # A request's window overlaps two time slots. Adding the slot to the join key and deduplicating replies by
        # variable and timestamp keeps the state per key small, even for a request that is retried indefinitely.
        slots = explode(
            array(self._slot("requested_at"), self._slot("requested_at") + 1)
        )
        request_windows = deduplicate_stream(
            requests.select("request_id", "requested_at")
        ).withColumn("slot", slots)
        valid_replies = deduplicate_stream(
            with_parsed_reply(replies.filter(col("variable").isin(self.variables)))
            .filter(col("status") == "ok")
            .select(
                "request_id",
                "variable",
                "replied_at",
                self._slot("replied_at").alias("slot"),
            )
        )
        deadline = col("requested_at") + timedelta(minutes=self.minutes)
        on_time_replies = valid_replies.join(
            request_windows, ["request_id", "slot"]
        ).filter(col("replied_at").between(col("requested_at"), deadline))
        events = on_time_replies.select(
            "request_id", "variable", "replied_at"
        ).unionByName(requests.select("request_id"), allowMissingColumns=True)
        return append_to(events, self.folder, "events")

    def read(self) -> DataFrame:
        """Return each request seen so far, with the number of variables ``answered`` on time and its ``state``."""
        reader = self.spark.read.schema(
            "request_id bigint, variable string, replied_at timestamp_ntz"
        )
        answered = col("answered")
        state = (
            when(answered == 0, "none")
            .when(answered == len(self.variables), "complete")
            .otherwise("partial")
        )
        return (
            reader.parquet(f"{self.folder}/events")
            .groupBy("request_id")
            .agg(
                size(collect_set("variable")).alias("answered"),
                F.max("replied_at").alias("last_reply_at"),
            )
            .select("request_id", "answered", state.alias("state"), "last_reply_at")
        )


def stream_request_completion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, minutes: int = 10
) -> DataFrame:
    """Replay all requests and replies through a ``RequestCompletionMonitor`` and return the request states."""
    inputs = Inputs(spark, data_dir)
    folder = report_folder(output_folder(spark, out_dir), "completion")
    monitor = RequestCompletionMonitor(spark, inputs.variable_names, folder, minutes)
    replay_tables(monitor.writer, inputs.requests, inputs.replies)
    return monitor.read()


class PendingRequestTracker:
    """Keeps each request pending until a matching filing has landed.

    A stream-stream join would pair every request for a high-volume filer with every one of its filings. Instead, only
    the earliest filing per CIK and year is kept, and a batch reprocesses only the requests it can affect.
    """

    _SHELF = ["filed_under", "year"]
    _LANDING_ORDER = ("landed_at", "filing_id")

    def __init__(self, directory: DataFrame, folder: str):
        spark = directory.sparkSession
        filing_ddl = "filing_id bigint, landed_at timestamp_ntz"
        request_ddl = "request_id bigint, requested_at timestamp_ntz"
        key_ddl = "shelf bigint, filed_under string, year int"
        self.directory = directory
        self.folder = folder
        self._arrivals = CompactingTable(
            spark, f"{folder}/arrivals", f"{key_ddl}, {request_ddl}, {filing_ddl}"
        )
        self._releases = CompactingTable(
            spark, f"{folder}/releases", f"{request_ddl}, {filing_ddl}"
        )

    def writer(self, requests: DataFrame, filings: DataFrame) -> DataStreamWriter:
        filing_arrivals = (
            eligible_filings(filings)
            .select(*self._SHELF, *self._LANDING_ORDER)
            .dropna()
        )
        arrivals = requests.select("request_id", "requested_at", *RUN_KEY).unionByName(
            filing_arrivals, allowMissingColumns=True
        )
        return for_each_batch(arrivals, self.folder, self.admit)

    def touched_by(self, batch: int) -> DataFrame:
        """Return the logged requests and filings whose CIK and year occur in the given batch."""
        log = self._arrivals.read()
        batch_keys = materialize(
            log.filter(col("batch") == batch).select("shelf").distinct()
        )
        return materialize(semi_join(log, batch_keys, "shelf"))

    def admit(self, arrivals: DataFrame, batch: int) -> None:
        """Log a batch's requests and filings, and release requests that now have a first or an earlier match."""
        is_request = isnotnull("request_id")
        requests = with_ciks(arrivals.filter(is_request), self.directory).dropna(
            subset=["cik", "year"]
        )
        requests = requests.withColumn(
            "filed_under", explode(array_distinct(array("cik", "cik_unpadded")))
        )
        earliest_filings = first_per_key(
            arrivals.filter(~is_request), self._SHELF, *self._LANDING_ORDER
        )
        keyed_arrivals = earliest_filings.unionByName(
            requests, allowMissingColumns=True
        ).withColumn("shelf", xxhash64(*self._SHELF))
        self._arrivals.write(keyed_arrivals.sortWithinPartitions("shelf"), batch)

        log = self.touched_by(batch)
        logged_filings = log.filter(~is_request).select(
            *self._SHELF, *self._LANDING_ORDER, col("batch").alias("landed_in")
        )
        logged_requests = log.filter(is_request).drop(*self._LANDING_ORDER)
        matches = salted_join(
            logged_requests,
            first_per_key(logged_filings, self._SHELF, *self._LANDING_ORDER),
            self._SHELF,
        )
        self._releases.write(
            matches.filter(greatest("batch", "landed_in") == batch), batch
        )

    def read(self) -> DataFrame:
        """Return each request with its ``state``, matched filing and release time."""
        logged_requests = (
            self._arrivals.read()
            .filter(isnotnull("request_id"))
            .drop("shelf", *self._SHELF)
        )
        requests = first_per_key(
            logged_requests.unionByName(self._releases.read()),
            ["request_id"],
            isnull("filing_id"),
            *self._LANDING_ORDER,
        )
        is_released = isnotnull("filing_id")
        state = when(~is_released, "waiting").when(
            col("landed_at") > col("requested_at"), "waited"
        )
        ready_at = when(is_released, greatest("landed_at", "requested_at"))
        return requests.select(
            "request_id",
            state.otherwise("immediate").alias("state"),
            "filing_id",
            ready_at.alias("ready_at"),
        )


def stream_waiting_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all requests and filings through a ``PendingRequestTracker`` and return the request states."""
    inputs = Inputs(spark, data_dir)
    tracker = PendingRequestTracker(
        inputs.directory, report_folder(output_folder(spark, out_dir), "waiting_room")
    )
    replay_tables(
        tracker.writer,
        inputs.requests,
        inputs.filings.select("filing_id", "cik", "year", "split", "landed_at"),
    )
    return tracker.read()
