"""Jobs that incrementally update the stored output of earlier runs, making only the necessary model calls."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct, when

from filingscope.cached_extraction import CachedExtraction
from filingscope.functions.columns import coalesce_zero
from filingscope.functions.values import (
    canonical,
    canonical_forms,
    format_values,
    holds,
)
from filingscope.inputs import Inputs
from filingscope.job import ExtractionJob
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.models.extractors import ChatExtractor, Extractor, PatternExtractor
from filingscope.models.hosted import get_hosted_models
from filingscope.operators.resolve import EDITION, with_edition
from filingscope.operators.retrieval import FILING_VARIABLE_KEY
from filingscope.operators.rows import cross_join_settings
from filingscope.operators.scoring import overall_accuracy, score_labels, tallies
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import salted_join
from filingscope.plans.replies import get_latest_case_extractions
from filingscope.settings import DEFAULT_SPLITS, DEFAULT_TOP_K, Chunking, Variable
from filingscope.sources.corpus import position_in_split
from filingscope.sources.exports import write_results_csv
from filingscope.sources.files import (
    materialize,
    output_folder,
    report_folder,
    save,
    scratch_scope,
    write_json,
)
from filingscope.sources.label_csv import read_label_csv
from filingscope.sources.schemas import CASE_KEY, RESULT_COLUMNS, RUN_KEY
from filingscope.stores.extractions import CurrentExtractions
from filingscope.stores.landed_corpus import IngestedCorpus
from filingscope.stores.model_output import FILING_KEY, TERMINAL_STATUSES

log = logging.getLogger(__name__)


def finish_owed_calls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = 500,
    overlap: int = 50,
    top_k: int = DEFAULT_TOP_K,
    labels: DataFrame | str | None = None,
    embedder: Embedder | None = None,
    extractor: Extractor | None = None,
) -> DataFrame:
    """Retry the model calls whose latest logged reply failed, is unparsable or is missing, and rescore the labels.

    Each model defaults to the session's hosted one; if there is none, nothing is written. ``labels`` is a DataFrame
    or the path of a CSV file. A rerun on the same folder makes only the calls that are still pending.
    """
    embedder = embedder or get_hosted_models(spark)[0]
    extractor = extractor or ChatExtractor(get_hosted_models(spark)[1])
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    labels = (
        read_label_csv(spark, labels)
        if isinstance(labels, str)
        else inputs.labels if labels is None else labels
    )
    settings = {
        "chunking": Chunking(chunk_size, overlap),
        "top_k": top_k,
        "embedder": embedder,
        "extractor": extractor,
    }
    job = ExtractionJob(
        inputs.directory, inputs.filings, output_path, inputs.variables, **settings
    )
    report_path = report_folder(output_path, "runs")
    needs_retry = col("retry")

    recorded = save(get_latest_case_extractions(inputs), f"{report_path}/recorded")
    selected_filings, _ = job.ingest(recorded.filter(needs_retry))
    retried = job.extract(
        selected_filings,
        only=recorded.filter(needs_retry)
        .select(*CASE_KEY)
        .join(selected_filings, RUN_KEY)
        .select(*FILING_VARIABLE_KEY),
    )
    is_recorded = col("status") == "ok"
    cases = recorded.join(
        retried.select(*CASE_KEY, struct("status", "values").alias("new")),
        CASE_KEY,
        "left",
    ).select(
        *CASE_KEY,
        when(is_recorded, "recorded")
        .when(needs_retry, "asked")
        .otherwise("no_chunks")
        .alias("source"),
        when(is_recorded, col("reply_id")).alias("reply_id"),
        col("values").alias("recorded_values"),
        when(needs_retry, col("new.values")).otherwise(col("values")).alias("values"),
        (needs_retry & ~col("new.status").isin(*TERMINAL_STATUSES)).alias("still_owed"),
    )
    cases = save(cases, f"{report_path}/extractions")

    old_and_new_values = cases.select(
        *CASE_KEY, "values", canonical_forms("recorded_values").alias("old")
    )
    scored = score_labels(labels, inputs.resolved.select(*RUN_KEY), old_and_new_values)
    results = materialize(
        scored.select(
            *RESULT_COLUMNS, holds("old", canonical("ground_truth")).alias("old_match")
        )
    )
    write_results_csv(results, f"{output_path}/results_csv")
    summary = (
        job.models
        | overall_accuracy(results)
        | {"still_owed": cases.filter("still_owed").count()}
    )
    write_json(spark, f"{report_path}/summary.json", summary)
    count_exprs = {
        "total": count("*"),
        "matched_before": count_if("old_match"),
        "matched_after": count_if("match"),
    }
    scores = results.groupBy(*CASE_KEY).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    formatted_cases = cases.select(
        *CASE_KEY,
        "source",
        "reply_id",
        format_values("values").alias("extracted_values"),
    )
    return save(
        formatted_cases.join(scores, CASE_KEY, "left").fillna(0, list(count_exprs)),
        f"{report_path}/cases",
    )


def catalog_change_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    revision: int | None = None,
    variables: Sequence[Variable] | None = None,
    chunk_size: int = 500,
    overlap: int = 50,
    top_k: int = DEFAULT_TOP_K,
    embedder: Embedder = HashingEmbedder(),
    extractor: Extractor = PatternExtractor(),
) -> DataFrame:
    """Backfill the stored extractions of all requested filings to match the catalog, and report the changes.

    No text is re-embedded, and the model is called only where its input changed. ``revision`` numbers the change and
    defaults to the next revision; rerunning the latest one is idempotent and returns the same report.
    """
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    variables = inputs.variables if variables is None else variables
    settings = {
        "chunking": Chunking(chunk_size, overlap),
        "top_k": top_k,
        "embedder": embedder,
        "extractor": extractor,
    }
    job = ExtractionJob(
        inputs.directory, inputs.filings, output_path, variables, **settings
    )
    with scratch_scope(spark):
        revision = job.revise(job.extract(job.ingest(inputs.requests)[0]), revision)
    return job.extractions.effects_of(revision).select(
        *FILING_VARIABLE_KEY,
        "action",
        when(col("action") != "added", format_values("replaced")).alias(
            "previous_values"
        ),
        format_values("values").alias("extracted_values"),
    )


def rerun_changed_setup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = 500,
    overlap: int = 50,
    top_k: int = DEFAULT_TOP_K,
    embedder: Embedder = HashingEmbedder(),
    extractor: Extractor = PatternExtractor(),
    filings: DataFrame | None = None,
    variables: Sequence[Variable] | None = None,
) -> DataFrame:
    """Refresh the stored extractions to match a full rerun after any change to the corpus, catalog, settings or models.

    Rows with unchanged filing text and configuration are skipped, and rows for filings or variables that are no longer
    requested are dropped. For the rest, models are called only on inputs not yet cached in this folder. Returns the
    current rows with this ``run`` number, the run that requested each reply (``asked_in``), and the number of texts
    sent to the embedder (``new_texts``). ``filings`` and ``variables`` override the tables in the data folder.
    """
    inputs = Inputs(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    if filings is not None:
        inputs.filings = filings
    variables = inputs.variables if variables is None else variables
    extraction = CachedExtraction(
        spark, output_path, embedder, extractor, Chunking(chunk_size, overlap), top_k
    )
    store = CurrentExtractions(spark, f"{output_path}/current_extractions")
    run_number = store.next_run()
    variable_configs = [
        {"variable": variable.name, "recipe": extraction.recipe(variable)}
        for variable in variables
    ]
    # Embed the queries first, so that an unreachable model fails the run before the corpus is read.
    extraction.vectors.query_vectors(variables)
    with scratch_scope(spark):
        filing_versions = with_edition(inputs.chosen_filings).select(*FILING_KEY)
        outdated = store.outdated(
            cross_join_settings(
                filing_versions, variable_configs, "variable string, recipe string"
            )
        )
        to_recompute = outdated.filter(isnotnull("recipe"))
        affected_names = {
            row.variable for row in to_recompute.select("variable").distinct().collect()
        }
        affected_variables = [
            variable for variable in variables if variable.name in affected_names
        ]
        replies = (
            extraction.extract(
                semi_join(inputs.requested_corpus, to_recompute),
                affected_variables,
                run_number,
            )
            if affected_variables
            else None
        )
        store.replace(outdated, replies, run_number)
    summary = {"run": run_number} | extraction.spent()
    write_json(spark, f"{report_folder(output_path, 'runs')}/summary.json", summary)
    log.info("brought %s up to date: %s", output_path, summary)
    return store.read().select(
        lit(run_number).alias("run"),
        *FILING_VARIABLE_KEY,
        format_values("values").alias("extracted_values"),
        "asked_in",
        lit(summary["texts_sent"]).cast("bigint").alias("new_texts"),
    )


def land_and_extract(
    inputs: Inputs,
    downloads_path: str,
    output_path: str,
    revision: int | None = None,
    **settings,
) -> DataFrame:
    """Ingest new downloads into ``<output_path>/corpus`` and run the full job on it, reusing earlier runs' output.

    Returns each resolved request's stored extractions and their matches, with the revision that extracted them.
    Requests for a year that has not been ingested are reported, and are retried by the next run. ``settings``, such
    as the models, are passed to ``ExtractionJob``.
    """
    corpus = IngestedCorpus(inputs.spark, f"{output_path}/corpus")
    corpus.land(downloads_path)
    filings = corpus.requested(inputs.requests, settings.get("splits", DEFAULT_SPLITS))
    job = ExtractionJob(
        inputs.directory, filings, output_path, inputs.variables, **settings
    )
    outcome = job.run(inputs.requests, inputs.labels)
    with scratch_scope(inputs.spark):
        job.revise(outcome.extractions, revision)
    stored_extractions = salted_join(
        outcome.extractions.select(*CASE_KEY, EDITION),
        job.extractions.read(),
        [EDITION, "variable"],
    )
    return stored_extractions.join(
        outcome.results.groupBy(*CASE_KEY).agg(*tallies()), CASE_KEY, "left"
    ).select(
        *CASE_KEY,
        position_in_split("filing_id").alias("place"),
        col("filing_id").alias("corpus_id"),
        format_values("values").alias("extracted_values"),
        coalesce_zero("matched").alias("matched"),
        col("revision").alias("extracted_in"),
    )
