"""Resolve each requested ticker and year to a single filing."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    upper,
    when,
    xxhash64,
)

from filingscope.functions.identifiers import pad_cik, unpad_cik
from filingscope.functions.text import strip
from filingscope.operators.rows import first_per_key
from filingscope.operators.sieve import semi_join, prefilter_for_join
from filingscope.operators.skew import HotKeys, salted_join_filings
from filingscope.settings import DEFAULT_SPLITS
from filingscope.sources.files import materialize
from filingscope.sources.schemas import RUN_KEY

EDITION = "edition"
_MAX_LISTED_YEARS = 1000


class RejectedRequestError(ValueError):
    """Raised in strict mode when a request cannot be scored."""


def deduplicate_directory(directory: DataFrame) -> DataFrame:
    """Return ``ticker, entry_pos, cik, title`` for the first complete entry per ticker (case-insensitive)."""
    complete = directory.dropna(subset=["ticker", "cik_str"])
    ticker = upper("ticker").alias("ticker")
    cik = pad_cik("cik_str").alias("cik")
    entries = complete.select(ticker, "entry_pos", cik, "title")
    return first_per_key(entries, ["ticker"], "entry_pos")


def with_ciks(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Deduplicate requests and add the upper-cased ``ticker`` and, if listed, ``entry_pos, cik, cik_unpadded``."""
    tickers = requests.withColumn("ticker", upper("company"))
    joined = HotKeys(tickers, ["ticker"]).join(
        tickers.distinct(), deduplicate_directory(directory).drop("title"), how="left"
    )
    return joined.withColumn("cik_unpadded", unpad_cik("cik"))


def requested_runs(requests: DataFrame) -> DataFrame:
    """Return the distinct requested pairs of upper-cased ``company`` and ``year``."""
    return requests.select(upper("company").alias("company"), "year").distinct()


def eligible_filings(
    filings: DataFrame, splits: Sequence[str] = DEFAULT_SPLITS
) -> DataFrame:
    """Filter filings to the given splits and add ``filed_under``, the CIK with surrounding whitespace stripped."""
    return filings.filter(col("split").isin(*splits)).withColumn(
        "filed_under", strip("cik")
    )


@dataclass(frozen=True)
class FilingLookup:
    """Lookup tables for resolving runs: directory entries by ticker, and filing summaries by filer and year."""

    entries: DataFrame
    paddings: DataFrame
    crowded: HotKeys

    @classmethod
    def of(
        cls,
        directory: DataFrame,
        filings: DataFrame,
        splits: Sequence[str] = DEFAULT_SPLITS,
    ) -> "FilingLookup":
        entries = deduplicate_directory(directory).select(
            col("ticker").alias("company"), "cik", unpad_cik("cik").alias("filer")
        )
        # For each filer and year, map every zero-padding variant of the CIK to a summary of its filings.
        cik_variants = (
            eligible_filings(filings, splits)
            .dropna(subset=["cik"])
            .groupBy("filed_under", "year")
            .agg(
                struct(
                    F.min("filing_id").alias("filing_id"),
                    count("*").alias("candidates"),
                ).alias("summary")
            )
            .groupBy(unpad_cik("filed_under").alias("filer"), "year")
            .agg(
                map_from_entries(collect_list(struct("filed_under", "summary"))).alias(
                    "paddings"
                )
            )
        )
        return cls(
            entries,
            cik_variants,
            HotKeys(directory.select(unpad_cik("cik_str").alias("filer")), ["filer"]),
        )

    def stored(self) -> "FilingLookup":
        """Return a materialized copy of the lookup for reuse across batches of requests."""
        return replace(
            self, entries=materialize(self.entries), paddings=materialize(self.paddings)
        )

    def match(self, runs: DataFrame) -> DataFrame:
        """Add ``cik, filing_id, candidates, matched_form`` to each run, with a ``reason`` if no filing matches.

        Candidates are the year's filings under the ten-digit CIK, falling back to the CIK without leading zeros only
        if there are none. The candidate with the lowest id is selected.
        """
        # Give each unknown ticker its own non-matching join key to avoid skew on null keys.
        keyed_runs = runs.join(self.entries, "company", "left").withColumn(
            "filer", coalesce("filer", concat("company", lit(" ")))
        )
        padded_summary = col("paddings")[col("cik")]
        summary = coalesce(padded_summary, col("paddings")[col("filer")])
        return self.crowded.join(
            keyed_runs, self.paddings, ["filer", "year"], "left"
        ).select(
            *runs.columns,
            "cik",
            summary["filing_id"].alias("filing_id"),
            summary["candidates"].alias("candidates"),
            when(padded_summary.isNotNull(), "padded")
            .when(summary.isNotNull(), "unpadded")
            .alias("matched_form"),
            when(isnull("company") | isnull("year"), "incomplete")
            .when(isnull("cik"), "unknown_ticker")
            .when(summary.isNull(), "no_filing")
            .alias("reason"),
        )


def match_runs(
    runs: DataFrame,
    directory: DataFrame,
    filings: DataFrame,
    splits: Sequence[str] = DEFAULT_SPLITS,
) -> DataFrame:
    """Build a lookup and apply ``FilingLookup.match`` to a single batch of runs."""
    return FilingLookup.of(directory, filings, splits).match(runs)


def resolved_runs(matches: DataFrame) -> DataFrame:
    return matches.filter(isnull("reason")).drop("reason")


def unresolved_runs(matches: DataFrame) -> DataFrame:
    return matches.filter(isnotnull("reason")).select(*RUN_KEY, "reason")


def unlabelled_requested_runs(runs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the runs that have no labels, with ``reason`` set to ``no_labels``."""
    unlabelled = runs.select(*RUN_KEY).join(
        labels.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti"
    )
    return unlabelled.withColumn("reason", lit("no_labels"))


def raise_if_rejected(rejected: DataFrame) -> None:
    example = rejected.first()
    if example:
        raise RejectedRequestError(
            f"cannot score {example.company} {example.year}: {example.reason}"
        )


def filter_to_run_years(
    filings: DataFrame, runs: DataFrame, splits: Sequence[str] | None = DEFAULT_SPLITS
) -> DataFrame:
    """Filter filings to the materialized runs' years and to ``splits`` (all if None), using predicate pushdown."""
    years = [
        row.year
        for row in runs.select("year")
        .dropna()
        .distinct()
        .orderBy("year")
        .take(_MAX_LISTED_YEARS)
    ]
    year_filter = col("year").isin(years)
    if len(years) == _MAX_LISTED_YEARS:
        year_filter |= col("year") > years[-1]
    return filings.filter(
        year_filter if splits is None else year_filter & col("split").isin(*splits)
    )


def join_filings(filings: DataFrame, df: DataFrame) -> DataFrame:
    """Join the materialized ``df`` to its filings, prefiltering to avoid shuffling unreferenced filings."""
    return salted_join_filings(df, prefilter_for_join(filings, df))


def with_edition(filings: DataFrame) -> DataFrame:
    """Add ``edition`` if missing: a hash of the filing's id and sections that keys its stored results."""
    if EDITION in filings.columns:
        return filings
    sections = sorted(
        column for column in filings.columns if column.lower().startswith("section_")
    )
    return filings.withColumn(
        EDITION, xxhash64("filing_id", *[coalesce(name, lit("")) for name in sections])
    )


def filter_by_edition(filings: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the filings whose edition is in the materialized ``editions``. Filings bucketed by id are not shuffled."""
    return semi_join(filings, editions, EDITION, laid_out_by="filing_id")
