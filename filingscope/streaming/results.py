"""The end-to-end extraction and scoring pipeline as a streaming service."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from filingscope.cached_extraction import CachedExtraction
from filingscope.functions.identifiers import unpad_cik
from filingscope.functions.values import format_values
from filingscope.inputs import Inputs
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.models.extractors import Extractor, PatternExtractor
from filingscope.operators.resolve import (
    eligible_filings,
    match_runs,
    requested_runs,
    with_ciks,
)
from filingscope.operators.retrieval import FILING_VARIABLE_KEY
from filingscope.operators.rows import is_unique_key
from filingscope.operators.scoring import score_labels, tallies
from filingscope.operators.sieve import semi_join, bitmap_filter, bitmap_filter_if_large
from filingscope.operators.skew import salted_join
from filingscope.settings import DEFAULT_SPLITS, DEFAULT_TOP_K, Chunking, Variable
from filingscope.sources.files import (
    materialize,
    output_folder,
    report_folder,
    scratch_scope,
)
from filingscope.sources.schemas import CASE_KEY, FILINGS_SCHEMA, RUN_KEY
from filingscope.stores.batches import GroupTable, LogTable, UpsertTable
from filingscope.stores.model_output import TERMINAL_STATUSES
from filingscope.streaming.replay import replay_by_event_time
from filingscope.streaming.sinks import for_each_batch

_SCORE_COLUMNS = [*CASE_KEY, "filing_id", "extracted_values", "total", "matched"]


def _filer_year_key(filer: Column) -> Column:
    """Hash an unpadded filer ID and year into the ``shelf`` key, shared by a request and all its candidate filings."""
    return xxhash64(filer, "year").alias("shelf")


class StreamingResults:
    """Incrementally updates the scored values of every requested company and year as requests and filings arrive.

    A request stays pending until a matching filing has landed, and is reprocessed if a better match arrives later.
    A batch reprocesses only the filers and years it contains, and only filings selected for a request go to the models.
    A failed or unparsable reply leaves only its own row empty and is retried when its run is next reprocessed. All
    state is stored in tables and each batch is logged once, so an interrupted batch can safely be rerun.

    ``retry_owed`` and ``refresh`` handle work that is not triggered by new data. They share a lock with this instance's
    batches, so they are safe to call while its stream is running.
    """

    _RUNS = "company string, year int, shelf bigint, filing_id bigint, reason string"
    _RESULTS = (
        "company string, year int, variable string, filing_id bigint, status string, "
        "extracted_values string, total bigint, matched bigint"
    )

    def __init__(
        self,
        directory: DataFrame,
        labels: DataFrame,
        variables: Sequence[Variable],
        extraction: CachedExtraction,
        folder: str,
        splits: Sequence[str] = DEFAULT_SPLITS,
    ):
        self.spark = spark = directory.sparkSession
        self.directory = directory
        self.labels = labels
        self.variables = list(variables)
        self.extraction = extraction
        self.folder = folder
        self.splits = splits
        self._arrivals = LogTable(
            spark,
            f"{folder}/arrivals",
            f"shelf bigint, company string, {FILINGS_SCHEMA}",
        )
        self._runs = UpsertTable(spark, f"{folder}/runs", self._RUNS, RUN_KEY)
        self._results = GroupTable(spark, f"{folder}/results", self._RESULTS, RUN_KEY)
        self._writing = Lock()

    def writer(self, requests: DataFrame, filings: DataFrame) -> DataStreamWriter:
        candidates = eligible_filings(filings, self.splits).dropna(
            subset=["filing_id", "cik"]
        )
        keyed_filings = candidates.select(
            "*", _filer_year_key(unpad_cik("filed_under"))
        )
        return for_each_batch(
            keyed_filings.unionByName(requests.select(*RUN_KEY), True),
            self.folder,
            self.serve,
        )

    def _revisited(self, batch: int) -> DataFrame:
        """Return the runs requested in the batch, plus earlier runs that share a filer-year key with its filings."""
        arrivals = self._arrivals.read().filter(col("batch") == batch)
        is_filing = isnotnull("filing_id")
        affected_runs = bitmap_filter(
            self._runs.history(), arrivals.filter(is_filing), "shelf"
        )
        return requested_runs(arrivals.filter(~is_filing)).union(
            affected_runs.select(*RUN_KEY)
        )

    def _matched(self, runs: DataFrame) -> DataFrame:
        """Return each distinct run with its filer-year key from the current directory and its best filing so far."""
        runs_with_ciks = with_ciks(runs.select(*RUN_KEY), self.directory)
        keyed_runs = materialize(
            runs_with_ciks.select(
                *RUN_KEY, _filer_year_key(coalesce("cik_unpadded", "company"))
            )
        )
        filings = bitmap_filter_if_large(
            self._arrivals.read().filter(isnotnull("filing_id")), keyed_runs, "shelf"
        )
        return materialize(match_runs(keyed_runs, self.directory, filings, self.splits))

    def _outdated(self, matches: DataFrame) -> DataFrame:
        """Return the runs whose stored results are missing, come from a superseded filing, or need a retry."""
        stored_results = bitmap_filter_if_large(
            self._results.history(), matches, "company"
        )
        latest = F.max(
            struct(
                "batch",
                (~col("status").isin(*TERMINAL_STATUSES)).alias("owed"),
                "filing_id",
            )
        ).alias("latest")
        joined = matches.join(
            stored_results.groupBy(*RUN_KEY).agg(latest), RUN_KEY, "left"
        )
        is_outdated = col("latest.owed") | ~col("latest.filing_id").eqNullSafe(
            col("filing_id")
        )
        return materialize(joined.filter(is_outdated).select(*RUN_KEY, "filing_id"))

    def _scores(self, runs: DataFrame) -> DataFrame:
        """Score materialized runs. A run without a filing gets a null-variable tombstone that retracts earlier rows."""
        filings = semi_join(self._arrivals.read(), runs)
        # Deduplication sorts and shuffles all the text, so first check for duplicates using only the IDs.
        if not is_unique_key(filings, "filing_id"):
            filings = filings.dropDuplicates(["filing_id"])
        replies = self.extraction.extract(
            filings, self.variables, self._arrivals.last_batch()
        )
        cases = materialize(
            salted_join(
                runs,
                replies.select(*FILING_VARIABLE_KEY, "status", "values"),
                ["filing_id"],
                "left",
            )
        )
        scored_labels = score_labels(
            self.labels, runs.select(*RUN_KEY), cases.select(*CASE_KEY, "values")
        )
        scores = cases.join(
            scored_labels.groupBy(*CASE_KEY).agg(*tallies()), CASE_KEY, "left"
        ).fillna(0, ["total", "matched"])
        return scores.withColumn("extracted_values", format_values("values")).select(
            *_SCORE_COLUMNS, "status"
        )

    def _revisit(self, runs: DataFrame) -> None:
        matches = self._matched(runs)
        outdated = self._outdated(matches)
        if not outdated.isEmpty():
            self._results.write(self._scores(outdated))
        self._runs.write(matches)

    def serve(self, arrivals: DataFrame, batch: int) -> None:
        """Log a batch's requests and filings, and replace the results of each run whose selected filing changed."""
        with self._writing:
            self._arrivals.write(arrivals, batch)
            self._revisit(self._revisited(batch))

    def retry_owed(self) -> int:
        """Retry every failed or unparsable reply, e.g. after an outage. Return the number of cases still failing."""
        with self._writing, scratch_scope(self.spark):
            failed_cases = materialize(self.owed())
            if failed_cases.isEmpty():
                return 0
            self._revisit(failed_cases)
            return self.owed().count()

    def refresh(self) -> int:
        """Recompute all results as a new service would for the same input. Return the number of changed runs.

        Call this after restarting on an existing folder with a different directory, labels, catalog, chunking, top k or
        model. Every selected filing is ranked again, but only new inputs go to the models and only changed runs are
        written. Filings outside the previous ``splits`` were never logged, so they must be redelivered.
        """
        with self._writing, scratch_scope(self.spark):
            matches = self._matched(self._runs.history()).select(
                *RUN_KEY, "shelf", "filing_id", "reason"
            )
            new_scores = materialize(
                self._scores(matches.select(*RUN_KEY, "filing_id"))
            )
            row_counts = (
                new_scores.dropna(subset=["variable"])
                .union(self.read())
                .groupBy(*new_scores.columns)
                .count()
            )
            changed_runs = materialize(
                row_counts.filter(col("count") == 1).select(*RUN_KEY).distinct()
            )
            if count := changed_runs.count():
                self._results.write(new_scores.join(changed_runs, RUN_KEY))
            self._runs.write(
                matches.subtract(self._runs.read().select(*matches.columns))
            )
            return count

    def read(self) -> DataFrame:
        """Return each processed case's values, ``total`` and ``matched`` label counts, and reply ``status``."""
        return (
            self._results.read()
            .dropna(subset=["variable"])
            .select(*_SCORE_COLUMNS, "status")
        )

    def owed(self) -> DataFrame:
        """Return the processed cases whose reply failed or could not be parsed, with their ``status``."""
        return (
            self.read()
            .filter(~col("status").isin(*TERMINAL_STATUSES))
            .select(*CASE_KEY, "status")
        )

    def waiting(self) -> DataFrame:
        """Return the requested companies and years for which no filing has landed yet."""
        return self._runs.read().filter(col("reason") == "no_filing").select(*RUN_KEY)

    def quarantined(self) -> DataFrame:
        """Return the requests that are incomplete or have an unknown ticker, with their ``reason``."""
        return (
            self._runs.read()
            .filter(col("reason") != "no_filing")
            .select(*RUN_KEY, "reason")
        )


def stream_live_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = 500,
    overlap: int = 50,
    top_k: int = DEFAULT_TOP_K,
    embedder: Embedder = HashingEmbedder(128),
    extractor: Extractor = PatternExtractor(),
) -> DataFrame:
    """Replay all requests and filings through ``StreamingResults`` in event-time order and return the scores."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    extraction = CachedExtraction(
        spark, folder, embedder, extractor, Chunking(chunk_size, overlap), top_k
    )
    state_folder = report_folder(folder, "live_results")
    service = StreamingResults(
        inputs.directory, inputs.labels, inputs.variables, extraction, state_folder
    )
    replay_by_event_time(
        service.writer, requested_at=inputs.requests, landed_at=inputs.filings
    )
    return service.read().select(*_SCORE_COLUMNS)
