"""End-to-end job: resolve requests to filings, chunk and embed them, retrieve context, extract values and score."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, size

from filingscope.actions import run_concurrently
from filingscope.functions.columns import coalesce_zero
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.models.extractors import Extractor, PatternExtractor
from filingscope.operators.extraction import plan_calls
from filingscope.operators.resolve import (
    EDITION,
    requested_runs,
    raise_if_rejected,
    resolved_runs,
    unlabelled_requested_runs,
    unresolved_runs,
)
from filingscope.operators.retrieval import top_hits
from filingscope.operators.scoring import overall_accuracy, score_labels
from filingscope.operators.skew import salted_join
from filingscope.settings import (
    DEFAULT_SPLITS,
    DEFAULT_TOP_K,
    STANDARD_VARIABLES,
    Chunking,
    Variable,
    validate_top_k,
)
from filingscope.sources.exports import write_results_csv
from filingscope.sources.files import (
    materialize,
    report_folder,
    save,
    scratch_scope,
    write_json,
)
from filingscope.sources.label_csv import read_label_csv
from filingscope.sources.report import write_report
from filingscope.sources.schemas import (
    CASE_KEY,
    RESULT_COLUMNS,
    RESULTS_SCHEMA,
    RUN_KEY,
)
from filingscope.stores.batches import BatchTable
from filingscope.stores.extractions import ExtractionTable
from filingscope.stores.filing_cache import FilingCache
from filingscope.stores.model_output import (
    TERMINAL_STATUSES,
    ReplyStore,
    create_retrieval_index,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """Outputs of a single job run, all stored under ``folder``."""

    results: DataFrame
    extractions: DataFrame
    rejected: DataFrame
    summary: dict
    folder: str


class ExtractionJob:
    """Extracts variables from the filings of the requested companies and years, and scores them against labels.

    Every expensive stage persists its output under ``folder`` and skips already processed data, so a rerun or restart
    only does the remaining work::

        filing_cache/   filings for every company and year resolved so far
        chunk_index/    their chunks and vectors; a paid embedder only receives distinct texts from candidate pools
        replies/        extractor replies, with the chunks provided as context
        runs/<id>/      one run's extractions, results, rejected requests and summary.json
        results_csv/    the latest run's results
        report/         the latest run's results as text, if ``report`` was called
        extractions/    values accumulated by ``revise``
        published/      results accumulated by ``publish``

    If ``buckets`` is set, a new cache and index are bucketed by ``filing_id``. Text is then shuffled when written to the
    cache but not in later joins, regardless of the other side's size. Aim for a few hundred MB of text per bucket.
    """

    def __init__(
        self,
        directory: DataFrame,
        filings: DataFrame,
        folder: str,
        variables: Sequence[Variable] = STANDARD_VARIABLES,
        *,
        chunking: Chunking = Chunking(),
        top_k: int = DEFAULT_TOP_K,
        splits: Sequence[str] = DEFAULT_SPLITS,
        embedder: Embedder = HashingEmbedder(),
        extractor: Extractor = PatternExtractor(),
        buckets: int | None = None,
    ):
        self.spark = filings.sparkSession
        self.directory = directory
        self.filings = filings
        self.folder = folder
        self.variables = list(variables)
        self.top_k = validate_top_k(top_k)
        self.splits = splits
        self.cache = FilingCache(
            self.spark,
            f"{folder}/filing_cache",
            filings.schema.toNullable().toDDL(),
            buckets,
        )
        self.index = create_retrieval_index(
            self.spark, f"{folder}/chunk_index", chunking, embedder, buckets
        )
        retrieval_config = (chunking, embedder.name, top_k)
        self.replies = ReplyStore(
            self.spark, f"{folder}/replies", variables, extractor, retrieval_config
        )
        self.extractions = ExtractionTable(self.spark, f"{folder}/extractions")
        self.models = {
            "embedding_model": embedder.name,
            "extraction_model": extractor.model_name,
        }
        self._published = BatchTable(self.spark, f"{folder}/published", RESULTS_SCHEMA)

    def ingest(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Cache the requested filings. Return the resolved runs with their ``filing_id``, and the unresolved runs."""
        matches = self.cache.fill(
            requested_runs(requests), self.directory, self.filings, self.splits
        )
        return resolved_runs(matches), unresolved_runs(matches)

    def extract(self, resolved: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Return one row per resolved run and variable, with its ``values`` and the chunks ``shown`` to the model.

        A filing shared by several runs is processed once. ``only`` restricts new model calls to the given
        ``filing_id, variable`` pairs.
        """
        replies = self.replies.answer(
            self.index.add(self.cache.filings_of(resolved)), self._calls, only
        )
        return salted_join(resolved, replies.drop("filing_id", "body"), [EDITION])

    def revise(self, extracted: DataFrame, revision: int | None = None) -> int:
        """Merge ``extract`` output into ``extractions`` as the given or next revision, and return its number."""
        return self.extractions.revise(
            extracted, [variable.name for variable in self.variables], revision
        )

    def _calls(self, indexed: DataFrame) -> DataFrame:
        return plan_calls(
            self.index.rank(indexed, self.variables), top_hits(self.top_k)
        )

    def run(
        self, requests: DataFrame, labels: DataFrame | str, strict: bool = False
    ) -> JobResult:
        """Run the full job and overwrite the results CSV. ``labels`` is a DataFrame or a path to a CSV with a header.

        Requests with an unknown ticker, no filing or no labels are reported without failing the job. If ``strict`` is
        set, they raise ``RejectedRequestError`` before any model is called. Intermediate tables are deleted afterwards.
        """
        with scratch_scope(self.spark):
            labels = (
                read_label_csv(self.spark, labels)
                if isinstance(labels, str)
                else labels
            )
            return self._run(requests, labels, strict)

    def _run(self, requests: DataFrame, labels: DataFrame, strict: bool) -> JobResult:
        folder = report_folder(self.folder, "runs")
        resolved, unresolved = self.ingest(requests)
        rejections = unresolved.unionByName(unlabelled_requested_runs(resolved, labels))
        if strict:
            raise_if_rejected(rejections)
        rejected, extractions = run_concurrently(
            self.spark,
            lambda: save(rejections, f"{folder}/rejected"),
            lambda: save(self.extract(resolved), f"{folder}/extractions"),
        )
        results = save(_score(labels, resolved, extractions), f"{folder}/results")
        filing_counts, reply_counts, accuracy, _ = run_concurrently(
            self.spark,
            lambda: self._filing_counts(resolved),
            lambda: _count_replies(extractions),
            lambda: overall_accuracy(results),
            lambda: write_results_csv(results, f"{self.folder}/results_csv"),
        )
        summary = self.models | filing_counts | reply_counts | accuracy
        write_json(self.spark, f"{folder}/summary.json", summary)
        log.info("finished %s: %s", folder, summary)
        return JobResult(results, extractions, rejected, summary, folder)

    def _filing_counts(self, resolved: DataFrame) -> dict:
        chunk_counts = self.index.read().select(
            EDITION, size("chunks.words").alias("chunks")
        )
        counts = salted_join(resolved, chunk_counts, [EDITION]).agg(
            count("*").alias("resolved"),
            coalesce_zero(F.sum("candidates")).alias("filing_rows"),
            coalesce_zero(F.sum("chunks")).alias("chunks"),
        )
        return counts.first().asDict()

    def report(self, job_result: JobResult) -> str:
        """Overwrite the text report next to the results CSV with this run's results, and return its directory."""
        write_report(job_result.results, f"{self.folder}/report")
        return f"{self.folder}/report"

    def open_runs(self, requests: DataFrame) -> DataFrame:
        """Ingest the requests and return the resolved runs that ``publish`` has not yet completed."""
        resolved, _ = self.ingest(requests)
        if not self._published.last_batch():
            return resolved
        return materialize(
            resolved.join(
                self._published.read().filter(isnull("match")), RUN_KEY, "left_anti"
            )
        )

    def publish(
        self, requests: DataFrame, labels: DataFrame, number: int | None = None
    ) -> None:
        """Process pending requests and atomically append their results to the published table.

        A run with a failed or unparsable reply stays pending, so the next ``publish`` retries that model call.
        """
        with scratch_scope(self.spark):
            pending_runs = self.open_runs(requests)
            extractions = materialize(
                self.extract(pending_runs).select(*CASE_KEY, "values", "status")
            )
            completed_runs = pending_runs.join(
                extractions.filter(~col("status").isin(*TERMINAL_STATUSES)),
                RUN_KEY,
                "left_anti",
            )
            results = _score(labels, completed_runs, extractions)
            # A row with a null match is the run's completion marker, written in the same commit as its results.
            self._published.write(
                results.unionByName(
                    completed_runs.select(*RUN_KEY), allowMissingColumns=True
                ),
                number,
            )

    def published(self) -> DataFrame:
        """Return all published results. ``batch`` identifies the ``publish`` call that wrote each row."""
        return self._published.read().filter(isnotnull("match"))


def _count_replies(extractions: DataFrame) -> dict:
    counts = extractions.agg(
        coalesce_zero(F.sum("hits")).alias("hits"),
        count_if(~col("status").isin(*TERMINAL_STATUSES)).alias("bad_replies"),
        coalesce_zero(F.sum(size("values"))).alias("extracted"),
    )
    return counts.first().asDict()


def _score(labels: DataFrame, runs: DataFrame, extractions: DataFrame) -> DataFrame:
    return score_labels(
        labels, runs.select(*RUN_KEY), extractions.select(*CASE_KEY, "values")
    ).select(*RESULT_COLUMNS)
