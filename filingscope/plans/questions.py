"""Job that answers ad-hoc questions with paid models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, lit, size, when

from filingscope.cached_extraction import CachedExtraction
from filingscope.functions.values import format_values
from filingscope.inputs import Inputs
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.models.extractors import ChatExtractor, ChatModel
from filingscope.models.figure_finder import NumericTokenChatModel
from filingscope.models.pacing import with_rate_limit
from filingscope.operators.chunking import with_chunks
from filingscope.operators.retrieval import (
    FILING_VARIABLE_KEY,
    rejection_reason,
    with_query_pools,
    with_variable_settings,
)
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import salted_join
from filingscope.settings import DEFAULT_TOP_K, Chunking
from filingscope.sources.exports import save_with_quarantine
from filingscope.sources.files import (
    materialize,
    output_folder,
    report_folder,
    scratch_scope,
    write_json,
)

log = logging.getLogger(__name__)

_SEARCH_KEY = [*FILING_VARIABLE_KEY, "depth"]


def _replies_to_questions(inputs: Inputs, extraction: CachedExtraction) -> DataFrame:
    """Return each question with its reply or rejection ``reason``. Duplicate questions share a single search."""
    questions = inputs.questions.select(
        "question_id",
        *FILING_VARIABLE_KEY,
        coalesce("top_k", lit(DEFAULT_TOP_K)).alias("top_k"),
    )
    queries = (
        questions.dropna()
        .filter(col("top_k") >= 1)
        .select(*FILING_VARIABLE_KEY)
        .distinct()
    )
    queries = materialize(with_variable_settings(queries, inputs.catalog))
    chunked = materialize(
        with_chunks(semi_join(inputs.corpus, queries), extraction.chunking)
    )
    pools = materialize(with_query_pools(queries, chunked))
    with_pool_size = salted_join(
        questions,
        pools.select(*FILING_VARIABLE_KEY, size("pool").alias("members")),
        FILING_VARIABLE_KEY,
        "left",
    )
    depth = when(isnull("reason"), least("top_k", "members"))
    validated = materialize(
        with_pool_size.withColumn(
            "reason", rejection_reason(col("members"))
        ).withColumn("depth", depth)
    )
    searches = materialize(
        validated.select(*_SEARCH_KEY)
        .dropna()
        .distinct()
        .join(pools, FILING_VARIABLE_KEY)
    )
    return salted_join(
        validated.drop("members"),
        extraction.answer(searches, chunked),
        _SEARCH_KEY,
        "left",
    )


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = HashingEmbedder(),
    chat: ChatModel = NumericTokenChatModel(),
    calls_per_second: float | None = None,
    chunk_size: int = 500,
    overlap: int = 50,
) -> DataFrame:
    """Answer every ad-hoc question from its filing, deduplicating texts and model calls so each is billed once.

    Only queries and chunks in a candidate pool are embedded, and the whole job is rate-limited to ``calls_per_second``.
    A failed call leaves only its own questions' answers empty, and a rerun on the same folder retries only failed
    calls. For questions that share a call, ``paid_by`` is the lowest question ID. Answers are saved with their raw
    replies and the chunks ``shown``, whose texts are in the vector cache. Rejected questions are quarantined with
    their reason.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    models = with_rate_limit(embedder, calls_per_second), ChatExtractor(
        with_rate_limit(chat, calls_per_second)
    )
    extraction = CachedExtraction(spark, folder, *models, Chunking(chunk_size, overlap))
    report_dir = report_folder(folder, "answers")
    with scratch_scope(spark):
        replies = materialize(
            _replies_to_questions(inputs, extraction).drop("depth", "asked_in")
        )
        cost_attribution = replies.groupBy("call").agg(
            F.min("question_id").alias("paid_by")
        )
        attributed_replies = salted_join(replies, cost_attribution, ["call"], "left")
        answers = save_with_quarantine(
            attributed_replies, isnull("reason"), f"{report_dir}/questions"
        )
    write_json(spark, f"{report_dir}/summary.json", extraction.spent())
    log.info("finished %s: %s", report_dir, extraction.spent())
    return answers.select(
        "question_id",
        when(isnull("reason"), "answered").otherwise("rejected").alias("status"),
        format_values("shown.chunk_id").alias("chunk_ids"),
        format_values("values").alias("extracted_values"),
        "paid_by",
    )
