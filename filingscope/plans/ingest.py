"""Jobs that resolve and fetch the filing for each request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, lit, md5, upper, when

from filingscope.actions import run_concurrently
from filingscope.functions.columns import coalesce_zero
from filingscope.functions.identifiers import cache_key
from filingscope.functions.text import truncate_text
from filingscope.inputs import DEFAULT_CUTOFF, Inputs, before
from filingscope.operators.resolve import (
    filter_to_run_years,
    requested_runs,
    raise_if_rejected,
    unlabelled_requested_runs,
    unresolved_runs,
    with_ciks,
)
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import HotKeys
from filingscope.settings import DEFAULT_SPLITS, TARGET_SECTIONS
from filingscope.sources.corpus import land_corpus, read_corpus
from filingscope.sources.files import output_folder, report_folder, save
from filingscope.sources.schemas import RUN_KEY, TEXT_COLUMNS
from filingscope.stores.filing_cache import FilingCache
from filingscope.stores.landed_corpus import IngestedCorpus


def _section_chars() -> Column:
    return sum(
        coalesce_zero(length(column)).cast("bigint") for column in TEXT_COLUMNS
    ).alias("section_chars")


def ticker_to_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's CIK, along with the identifiers used to match and cache filings."""
    inputs = Inputs(spark, data_dir)
    return with_ciks(
        inputs.requests.select("request_id", *RUN_KEY), inputs.directory
    ).select(
        "request_id",
        "ticker",
        "entry_pos",
        "cik",
        "cik_unpadded",
        cache_key("ticker", "year").alias("cache_key"),
    )


def resolve_filings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each requested company and year to a single filing.

    All candidates are added to the filing cache. Runs with an unknown ticker or no filing are written to a report.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    resolved = inputs.resolved
    run_concurrently(
        spark,
        lambda: FilingCache(spark, f"{folder}/filing_cache").add(
            resolved, inputs.filings
        ),
        lambda: save(
            unresolved_runs(inputs.matches), report_folder(folder, "unresolved")
        ),
    )
    return resolved


def unresolved_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the requests that cannot be scored, with the reason, before any model cost is incurred.

    They are written to a report. With ``strict``, ``RejectedRequestError`` is then raised if there are any.
    """
    inputs = Inputs(spark, data_dir)
    requests = inputs.requests.select(
        "request_id", upper("company").alias("company"), "year"
    )
    reasons = unresolved_runs(inputs.matches).unionByName(
        unlabelled_requested_runs(inputs.resolved, inputs.labels)
    )
    reason = when(isnull("company") | isnull("year"), "incomplete").otherwise(
        col("reason")
    )
    joined = HotKeys(requests, RUN_KEY).join(requests.distinct(), reasons, how="left")
    rejected = joined.select("request_id", *RUN_KEY, reason.alias("reason")).dropna(
        subset=["reason"]
    )
    rejected = save(rejected, report_folder(output_folder(spark, out_dir), "rejected"))
    if strict:
        raise_if_rejected(rejected)
    return rejected


def filing_cache_reuse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the filings a write-once cache serves after an initial load, a later one, and one with no directory.

    A run cached before ``cutoff`` keeps its filings even if more have landed since, so its results stay reproducible.
    """
    inputs = Inputs(spark, data_dir)
    cache = FilingCache(spark, f"{output_folder(spark, out_dir)}/filing_cache")
    runs = requested_runs(inputs.requests)
    early_runs = requested_runs(inputs.requests.filter(before("requested_at", cutoff)))
    cache.fill(
        early_runs, inputs.directory, inputs.filings.filter(before("landed_at", cutoff))
    )
    cache.fill(runs, inputs.directory, inputs.filings)
    cached_runs = cache.fill(runs, inputs.directory.filter(lit(False)), inputs.filings)
    columns = col("batch").alias("cached_in"), "is_first", "filename", _section_chars()
    return cache.serve(cached_runs, "cache_key", "filing_id", *columns).drop(*RUN_KEY)


def filing_preview(spark: SparkSession, data_dir: str, width: int = 80) -> DataFrame:
    """Return each request's selected filing with its sections truncated to ``width``, to spot-check ingestion."""
    inputs = Inputs(spark, data_dir)
    columns = [section.lower() for section in TARGET_SECTIONS]
    selected = semi_join(
        filter_to_run_years(inputs.filings, inputs.resolved), inputs.resolved
    )
    previews = selected.select(
        "filing_id", *[truncate_text(column, width).alias(column) for column in columns]
    )
    return inputs.per_run(previews).select(*RUN_KEY, "filing_id", *columns)


def corpus_year_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: Sequence[str] = DEFAULT_SPLITS,
) -> DataFrame:
    """Write the corpus as JSON Lines partitioned by year and split, then read only the requested years of ``splits``.

    Returns checksums for each filing read, which can be used to verify the written copy.
    """
    inputs = Inputs(spark, data_dir)
    path = report_folder(output_folder(spark, out_dir), "corpus")
    land_corpus(inputs.filings, path)
    return read_corpus(path, inputs.requests, splits).select(
        "filing_id",
        "year",
        "cik",
        sum(isnull(column).cast("int") for column in TEXT_COLUMNS).alias(
            "null_sections"
        ),
        _section_chars(),
        md5("section_7").alias("section_7_md5"),
    )


def landed_filings(corpus: IngestedCorpus) -> DataFrame:
    """Return each ingested filing with its source ID and corpus ID, for reconciliation against the source data."""
    corpus_id = col("filing_id").alias("corpus_id")
    return corpus.read().select(
        "source_id", corpus_id, "year", "split", "cik", _section_chars(), "landed_in"
    )
