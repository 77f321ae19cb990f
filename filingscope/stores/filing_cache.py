"""A write-once cache of the filings for each requested company and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    when,
)

from filingscope.functions.identifiers import cache_key, unpad_cik
from filingscope.operators.resolve import (
    EDITION,
    filter_by_edition,
    eligible_filings,
    filter_to_run_years,
    join_filings,
    match_runs,
    resolved_runs,
    unresolved_runs,
    with_edition,
)
from filingscope.operators.skew import salted_join
from filingscope.settings import DEFAULT_SPLITS
from filingscope.sources.files import ensure_parallelism, materialize
from filingscope.sources.schemas import FILINGS_SCHEMA, RUN_KEY
from filingscope.stores.buckets import filing_table


class FilingCache:
    """Caches every candidate filing of a run with all its columns. A cached run is never resolved again."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        filing_schema: str = FILINGS_SCHEMA,
        buckets: int | None = None,
    ):
        metadata_schema = "cache_key string, company string, candidates bigint, is_first boolean, is_owner boolean"
        self._table = filing_table(
            spark,
            path,
            f"{metadata_schema}, {EDITION} bigint, {filing_schema}",
            buckets,
        )

    def _uncached(self, runs: DataFrame) -> DataFrame:
        return runs.join(self._table.read().filter("is_first"), RUN_KEY, "left_anti")

    def _cached_runs(self) -> DataFrame:
        return (
            self._table.read()
            .filter("is_first")
            .select(*RUN_KEY, "filing_id", EDITION, "candidates")
        )

    def fill(
        self,
        runs: DataFrame,
        directory: DataFrame,
        filings: DataFrame,
        splits: Sequence[str] = DEFAULT_SPLITS,
    ) -> DataFrame:
        """Resolve and cache any uncached runs. ``runs`` must be distinct.

        Returns a materialized table of all runs with ``filing_id, edition, candidates``, or a ``reason`` if they are
        unresolved. If every run is a cache hit, neither the directory nor the corpus is read.
        """
        misses = self._uncached(runs)
        was_empty = not self._table.last_batch()
        if not was_empty and misses.isEmpty():
            hits = self._cached_runs().join(runs, RUN_KEY, "left_semi")
            return materialize(hits.withColumn("reason", lit(None).cast("string")))
        matches = materialize(match_runs(misses, directory, filings, splits))
        if was_empty or not resolved_runs(matches).isEmpty():
            self._store(resolved_runs(matches), filings, splits)
        hits = (
            self._cached_runs()
            if was_empty
            else self._cached_runs().join(runs, RUN_KEY, "left_semi")
        )
        return materialize(
            hits.unionByName(unresolved_runs(matches), allowMissingColumns=True)
        )

    def add(
        self,
        resolved: DataFrame,
        filings: DataFrame,
        splits: Sequence[str] = DEFAULT_SPLITS,
    ) -> None:
        """Cache the candidate filings of materialized ``resolved_runs``, skipping runs that are already cached."""
        self._store(self._uncached(resolved), filings, splits)

    def _store(
        self, resolved: DataFrame, filings: DataFrame, splits: Sequence[str]
    ) -> None:
        filings = filter_to_run_years(filings, resolved, splits)
        filed_under = when(col("matched_form") == "padded", col("cik")).otherwise(
            unpad_cik("cik")
        )
        # Mark one run as the owner of each shared filing, so reads can deduplicate with a filter.
        owners = resolved.groupBy("filing_id").agg(
            F.min("company").alias("company"), lit(True).alias("owns")
        )
        cached_editions = (
            self.distinct_filings()
            .groupBy("filing_id")
            .agg(collect_list(EDITION).alias("owned"))
        )
        owners = owners.join(cached_editions, "filing_id", "left")
        runs_to_cache = resolved.join(owners, ["filing_id", "company"], "left").select(
            *RUN_KEY,
            "candidates",
            "owns",
            "owned",
            filed_under.alias("filed_under"),
            col("filing_id").alias("first"),
        )
        is_first = col("filing_id") == col("first")
        # Match on key columns only, so text is partitioned by filing and a high-volume filer causes no skew.
        filing_keys = eligible_filings(filings, splits).select(
            "filing_id", "filed_under", "year"
        )
        candidates = salted_join(
            filing_keys, runs_to_cache, ["filed_under", "year"]
        ).select(
            "filing_id",
            cache_key("company", "year").alias("cache_key"),
            "company",
            "candidates",
            is_first.alias("is_first"),
            when(is_first & isnotnull("owns"), coalesce("owned", array())).alias(
                "owned"
            ),
        )
        candidate_filings = with_edition(
            join_filings(
                ensure_parallelism(filings, "filing_id"), materialize(candidates)
            )
        )
        is_owner = coalesce(~array_contains("owned", col(EDITION)), lit(False))
        self._table.write(candidate_filings.withColumn("is_owner", is_owner))

    def serve(self, runs: DataFrame, *columns: str | Column) -> DataFrame:
        """Return ``columns`` for all cached candidates of the runs. ``batch`` counts only fills that wrote data."""
        return salted_join(
            self._table.read().select(*RUN_KEY, *columns),
            runs.select(*RUN_KEY),
            RUN_KEY,
        )

    def distinct_filings(self) -> DataFrame:
        """Return the first filing of each cached run, deduplicated by edition."""
        return self._table.read().filter("is_owner")

    def filings_of(self, resolved: DataFrame) -> DataFrame:
        """Return the distinct filings for runs resolved by ``fill``."""
        return filter_by_edition(self.distinct_filings(), resolved)
