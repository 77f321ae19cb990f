"""Jobs that run the end-to-end pipeline over all requests and report its stage metrics and model costs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count_if,
    flatten,
    isnotnull,
    lit,
    size,
    when,
)

from filingscope.functions.columns import array_sum, coalesce_zero
from filingscope.inputs import DEFAULT_CUTOFF, Inputs, before
from filingscope.job import ExtractionJob
from filingscope.models.embedders import TEXTS_PER_CALL, Embedder
from filingscope.models.extractors import ChatExtractor, ChatModel
from filingscope.models.hosted import get_hosted_models
from filingscope.operators.chunking import chunk_totals, section_sizes
from filingscope.operators.extraction import offline_values
from filingscope.operators.retrieval import FILING_VARIABLE_KEY, rank_filings, top_hits
from filingscope.operators.scoring import score_labels, tallies
from filingscope.settings import DEFAULT_FILING_TYPE, DEFAULT_TOP_K, Chunking
from filingscope.sources.files import materialize, output_folder
from filingscope.sources.report import read_report
from filingscope.sources.schemas import CASE_KEY, RUN_KEY


def _create_job(inputs: Inputs, out_dir: str | None, **settings) -> ExtractionJob:
    folder = output_folder(inputs.spark, out_dir)
    return ExtractionJob(
        inputs.directory, inputs.filings, folder, inputs.variables, **settings
    )


def extract_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = 500,
    overlap: int = 50,
    top_k: int = DEFAULT_TOP_K,
    labels_csv: str | None = None,
    requests: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Run the end-to-end job with offline models for each requested company and year, returning one row per label.

    See ``ExtractionJob`` for the persisted outputs. ``labels_csv`` and ``requests`` override the ``data_dir`` tables.
    """
    inputs = Inputs(spark, data_dir)
    job = _create_job(
        inputs,
        out_dir,
        chunking=Chunking(chunk_size, overlap),
        top_k=top_k,
        buckets=buckets,
    )
    return job.run(
        inputs.requests if requests is None else requests, labels_csv or inputs.labels
    ).results


def extract_and_score_hosted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = 500,
    overlap: int = 50,
    top_k: int = DEFAULT_TOP_K,
    labels_csv: str | None = None,
    filing_type: str = DEFAULT_FILING_TYPE,
    models: tuple[Embedder, ChatModel] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Run the end-to-end job with hosted embedding and chat models, returning one row per label.

    ``models`` defaults to the session's models. If none are configured, the job fails before writing any output.
    """
    (embedder, chat), inputs = models or get_hosted_models(spark), Inputs(
        spark, data_dir
    )
    settings = {
        "chunking": Chunking(chunk_size, overlap),
        "top_k": top_k,
        "buckets": buckets,
    }
    job = _create_job(
        inputs,
        out_dir,
        embedder=embedder,
        extractor=ChatExtractor(chat, filing_type),
        **settings
    )
    return job.run(inputs.requests, labels_csv or inputs.labels).results


def run_report_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end job, write the full text report next to the results CSV, and read its entries back."""
    inputs = Inputs(spark, data_dir)
    job = _create_job(inputs, out_dir)
    return read_report(spark, job.report(job.run(inputs.requests, inputs.labels)))


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return scores by company and year after a completed run, a run interrupted before publishing, and a restart.

    The first run processes the requests made before ``cutoff``. The restart reuses the vectors and replies persisted
    by the interrupted run, so it only scores and publishes, without any model calls.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    initial_job, interrupted_job, restarted_job = (
        _create_job(inputs, folder) for _ in range(3)
    )
    initial_job.publish(
        inputs.requests.filter(before("requested_at", cutoff)), inputs.labels, number=1
    )
    interrupted_job.extract(interrupted_job.open_runs(inputs.requests))
    restarted_job.publish(inputs.requests, inputs.labels, number=3)
    scores = (
        restarted_job.published()
        .groupBy(*RUN_KEY)
        .agg(*tallies(), F.min("batch").alias("finished_in"))
    )
    return scores.select(*RUN_KEY, "total", "matched", "finished_in")


def _filing_sizes(filings: DataFrame) -> DataFrame:
    """Count ``sections`` and ``chunks`` per filing. Both counts are independent of the variable being extracted."""
    count_cols = size("section_words").alias("sections"), chunk_totals("section_words")[
        "chunks"
    ].alias("chunks")
    return section_sizes(filings).select("filing_id", *count_cols)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pipeline stage's output for every resolved request, to show where a run loses data."""
    inputs = Inputs(spark, data_dir)
    rankings = rank_filings(inputs.chosen_filings, inputs.variables)
    per_variable = rankings.select(
        *FILING_VARIABLE_KEY,
        size(top_hits()).alias("hits"),
        offline_values().alias("values")
    )
    cases = materialize(inputs.per_run(per_variable))
    output_counts = cases.groupBy(*RUN_KEY).agg(
        F.sum("hits").alias("hits"), F.sum(size("values")).alias("extracted")
    )
    results = score_labels(
        inputs.labels,
        inputs.resolved.select(*RUN_KEY),
        cases.select(*CASE_KEY, "values"),
    )
    label_counts = (
        results.groupBy(*RUN_KEY).agg(*tallies()).withColumnRenamed("total", "labels")
    )
    count_cols = "sections", "chunks", "hits", "extracted", "labels", "matched"
    return (
        inputs.per_run(_filing_sizes(inputs.chosen_filings))
        .join(output_counts, RUN_KEY, "left")
        .join(label_counts, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            col("candidates").alias("filing_rows"),
            *[coalesce_zero(c).cast("bigint").alias(c) for c in count_cols]
        )
    )


def model_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable model calls per selected filing, for a full run and for one limited to labelled variables."""
    inputs = Inputs(spark, data_dir)
    cases = inputs.labels.select(*CASE_KEY).distinct().join(inputs.resolved, RUN_KEY)
    labelled = cases.select(
        *FILING_VARIABLE_KEY, lit(True).alias("labelled")
    ).distinct()
    per_variable = rank_filings(inputs.chosen_filings, inputs.variables).select(
        *FILING_VARIABLE_KEY,
        col("ranked.input_pos").alias("members"),
        array_sum(top_hits()["words"]).alias("context_words")
    )
    needs_call = size("members") > 0
    is_labelled_call = needs_call & isnotnull("labelled")
    call_counts = (
        per_variable.join(labelled, FILING_VARIABLE_KEY, "left")
        .groupBy("filing_id")
        .agg(
            count_if(needs_call).alias("chat_calls"),
            F.sum("context_words").alias("context_words"),
            size(
                array_distinct(
                    flatten(collect_list(when(is_labelled_call, col("members"))))
                )
            ).alias("needed"),
            count_if(is_labelled_call).alias("lean_chat_calls"),
        )
    )
    filing_stats = (
        _filing_sizes(inputs.chosen_filings)
        .join(call_counts, "filing_id", "left")
        .fillna(0)
    )

    def count_embedding_calls(num_chunks: Column, query_count_col: str) -> Column:
        return ceil(num_chunks / TEXTS_PER_CALL) + col(query_count_col)

    return filing_stats.select(
        "filing_id",
        "chunks",
        count_embedding_calls(col("chunks"), "chat_calls").alias("embedding_calls"),
        "chat_calls",
        "context_words",
        col("needed").cast("bigint").alias("needed_chunks"),
        count_embedding_calls(col("needed"), "lean_chat_calls").alias(
            "lean_embedding_calls"
        ),
        "lean_chat_calls",
    )
