"""Input tables of a data directory and the derived DataFrames shared across jobs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filingscope.operators.evidence import resolve_labels
from filingscope.operators.resolve import (
    filter_to_run_years,
    match_runs,
    requested_runs,
    resolved_runs,
)
from filingscope.operators.scoring import score_latest_replies
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import salted_join
from filingscope.settings import Variable
from filingscope.sources.catalog import load_catalog
from filingscope.sources.files import ensure_parallelism, materialize
from filingscope.sources.schemas import INPUT_TABLES

# Default cutoff between the first and second loads of incremental jobs.
DEFAULT_CUTOFF = "2024-03-15 00:00:00"


def before(time_column: str, cutoff: str) -> Column:
    return col(time_column) < lit(cutoff).cast("timestamp_ntz")


def _table(name: str, spread_by: str | None = None) -> cached_property:
    return cached_property(
        lambda self: (
            ensure_parallelism(self.read(name), spread_by)
            if spread_by
            else self.read(name)
        )
    )


class Inputs:
    """Lazily loads the ``<data_dir>/<name>.parquet`` tables with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    filings = _table("filings")
    directory = _table("ticker_directory")
    downloads = _table("directory_downloads", spread_by="download_id")
    requests = _table("filing_requests")
    catalog = _table("variable_catalog")
    questions = _table("variable_questions")
    vectors = _table("chunk_vectors")
    replies = _table("model_replies")
    labels = _table("ground_truth")
    uploads = _table("label_uploads", spread_by="upload_id")
    documents = _table("documents", spread_by="doc_id")

    @cached_property
    def variables(self) -> list[Variable]:
        return load_catalog(self.catalog)

    @property
    def variable_names(self) -> list[str]:
        return [variable.name for variable in self.variables]

    @cached_property
    def corpus(self) -> DataFrame:
        """The filings, partitioned across all cores for text processing."""
        return ensure_parallelism(self.filings, "filing_id")

    @cached_property
    def matches(self) -> DataFrame:
        """Every requested run with its matched filing, or the reason it could not be resolved."""
        return materialize(
            match_runs(requested_runs(self.requests), self.directory, self.filings)
        )

    @property
    def resolved(self) -> DataFrame:
        return resolved_runs(self.matches)

    @cached_property
    def requested_corpus(self) -> DataFrame:
        """Like ``corpus``, but with the scan pruned to the years and splits of resolved requests."""
        return ensure_parallelism(
            filter_to_run_years(self.filings, self.resolved), "filing_id"
        )

    @cached_property
    def chosen_filings(self) -> DataFrame:
        """One row per filing that at least one request resolves to."""
        return semi_join(self.requested_corpus, self.resolved)

    @cached_property
    def catalog_labels(self) -> DataFrame:
        """The distinct labels of catalog variables in resolved runs, with their ``filing_id``."""
        return resolve_labels(
            salted_join(self.labels, self.catalog.select("variable"), ["variable"]),
            self.resolved,
        )

    def per_run(self, per_filing_df: DataFrame) -> DataFrame:
        """Join per-filing rows to the resolved runs on ``filing_id``, repeating them for each matching run."""
        return salted_join(self.resolved, per_filing_df, ["filing_id"])

    @property
    def reply_scores(self) -> DataFrame:
        """The labels scored against the latest logged replies."""
        return score_latest_replies(self.labels, self.replies)
