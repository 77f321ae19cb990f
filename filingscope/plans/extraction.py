"""Jobs that build prompts and extract values from retrieved chunks."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    upper,
)

from filingscope.functions.columns import coalesce_zero
from filingscope.functions.prompts import Prompt
from filingscope.functions.values import format_values
from filingscope.inputs import Inputs
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.models.extractors import (
    ChatExtractor,
    ChatModel,
    Extractor,
    PatternExtractor,
)
from filingscope.models.hosted import get_hosted_models
from filingscope.operators.chunking import with_chunks
from filingscope.operators.evidence import with_evidence
from filingscope.operators.extraction import (
    plan_calls,
    extract_with_adaptive_top_k,
    adaptive_top_k_values,
)
from filingscope.operators.recorded_vectors import (
    hybrid_hits,
    recorded_hits,
    vector_digests,
    with_recorded_scores,
)
from filingscope.operators.retrieval import (
    FILING_VARIABLE_KEY,
    rank_filings,
    rank_indexed_filings,
    top_hits,
)
from filingscope.operators.rows import filter_without_pushdown, unnest
from filingscope.operators.skew import HotKeys, salted_join_filings
from filingscope.retriever import Retriever
from filingscope.settings import DEFAULT_FILING_TYPE, DEFAULT_TOP_K, Chunking
from filingscope.sources.files import materialize, output_folder, report_folder, save
from filingscope.sources.schemas import RUN_KEY
from filingscope.stores.caches import ReplyCache
from filingscope.stores.model_output import (
    FILING_KEY,
    ReplyStore,
    create_retrieval_index,
)


def render_prompts(
    spark: SparkSession,
    data_dir: str,
    top_k: int = DEFAULT_TOP_K,
    prompt: Prompt = Prompt(),
    embedder: Embedder = HashingEmbedder(),
    out_dir: str | None = None,
) -> DataFrame:
    """Render the context and messages of every chat call the requests need, for inspection or batch submission."""
    inputs = Inputs(spark, data_dir)
    filing_type = coalesce("filing_type", lit(DEFAULT_FILING_TYPE))
    requests = inputs.requests.select(
        upper("company").alias("company"), "year", filing_type.alias("filing_type")
    )
    resolved_requests = materialize(
        HotKeys(requests, RUN_KEY).join(
            requests.distinct(), inputs.resolved.select(*RUN_KEY, "filing_id")
        )
    )
    rankings = Retriever(spark, embedder, out_dir).rank(
        inputs.chosen_filings, inputs.variables
    )
    calls = plan_calls(rankings, top_hits(top_k))
    system_message, user_message = prompt.messages(
        col("filing_type"), col("variable"), col("context")
    )
    return salted_join_filings(
        resolved_requests, filter_without_pushdown(calls, col("hits") > 0)
    ).select(
        *RUN_KEY,
        "filing_type",
        "variable",
        col("hits").alias("chunks"),
        "context",
        system_message.alias("system_message"),
        user_message.alias("user_message"),
    )


def _build_value_report(replies: DataFrame, *extra_cols: str | Column) -> DataFrame:
    value_cols = size("values").alias("value_count"), format_values("values").alias(
        "extracted_values"
    )
    return replies.select(*FILING_VARIABLE_KEY, *value_cols, "quote", *extra_cols)


def _open_reply_store(
    inputs: Inputs, folder: str, extractor: Extractor, ranking_name: str, top_k: int
) -> ReplyStore:
    return ReplyStore(
        inputs.spark,
        f"{folder}/replies",
        inputs.variables,
        extractor,
        (Chunking(), ranking_name, top_k),
    )


def extract_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = DEFAULT_TOP_K,
    extractor: Extractor = PatternExtractor(),
    embedder: Embedder = HashingEmbedder(),
) -> DataFrame:
    """Extract distinct values and a supporting quote for each filing and variable, and persist the raw replies."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    retriever = Retriever(spark, embedder, folder)

    def plan_extraction(filings: DataFrame) -> DataFrame:
        return plan_calls(
            retriever.rank(filings, inputs.variables, keep=FILING_KEY), top_hits(top_k)
        )

    store = _open_reply_store(inputs, folder, extractor, embedder.name, top_k)
    return _build_value_report(store.answer(inputs.corpus, plan_extraction))


def extract_values_hosted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = DEFAULT_TOP_K,
    chat: ChatModel | None = None,
) -> DataFrame:
    """Call a hosted chat model (the session's by default) once per filing and variable, and persist the raw replies.

    The context comes from the hybrid ranking, which uses the recorded vectors and needs no embedding calls. A failed
    call leaves only its own row empty. A rerun with the same output directory calls the model only where the reply
    was unusable, or where newly arrived vectors change the context.
    """
    extractor = ChatExtractor(chat or get_hosted_models(spark)[1])
    inputs = Inputs(spark, data_dir)

    def plan_extraction(filings: DataFrame) -> DataFrame:
        scored = with_recorded_scores(filings, inputs.vectors, inputs.variables)
        rankings = rank_filings(
            scored, inputs.variables, keep=[*FILING_KEY, "recorded"]
        )
        return plan_calls(rankings, hybrid_hits(inputs.variables, top_k))

    store = _open_reply_store(
        inputs, output_folder(spark, out_dir), extractor, "hybrid", top_k
    )
    replies = store.answer(
        inputs.corpus, plan_extraction, digests=vector_digests(inputs.vectors)
    )
    return _build_value_report(replies, "model", "status", "error_code")


def run_retrieval_trace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = DEFAULT_TOP_K,
    embedder: Embedder | None = None,
    extractor: Extractor = PatternExtractor(),
) -> DataFrame:
    """Write an audit trail for all requests: each chunk sent to the model and the extracted values it contains.

    Chunks are ranked by the recorded vectors, unless an ``embedder`` is given. A variable without hits has rank 0.
    A rerun with the same output directory re-ranks filings whose vectors have changed, and calls the model only for
    new contexts.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)

    def plan_with_recorded_vectors(filings: DataFrame) -> DataFrame:
        scored = with_recorded_scores(filings, inputs.vectors, inputs.variables)
        rankings = rank_indexed_filings(
            with_chunks(scored, keep=[*FILING_KEY, "recorded"]), inputs.variables
        )
        num_unscored = size(
            F.filter("ranked", lambda hit: col("recorded")[hit["input_pos"]].isNull())
        )
        return plan_calls(
            rankings.withColumn("unusable", num_unscored),
            recorded_hits(inputs.variables, top_k),
        )

    def plan_with_embedder(filings: DataFrame) -> DataFrame:
        index = create_retrieval_index(
            spark, f"{folder}/chunk_index", Chunking(), embedder
        )
        return plan_calls(
            index.rank(index.add(filings), inputs.variables), top_hits(top_k)
        )

    store = _open_reply_store(
        inputs, folder, extractor, embedder.name if embedder else "recorded", top_k
    )
    if embedder:
        replies = store.answer(inputs.chosen_filings, plan_with_embedder)
    else:
        replies = store.answer(
            inputs.chosen_filings,
            plan_with_recorded_vectors,
            digests=vector_digests(inputs.vectors),
        )
    values = materialize(unnest(replies, "values", FILING_VARIABLE_KEY, "value"))
    sorted_values = sort_array(collect_list(struct("pos", "value", "evidence"))).alias(
        "located"
    )
    value_evidence = (
        with_evidence(values, inputs.requested_corpus)
        .groupBy(*FILING_VARIABLE_KEY)
        .agg(sorted_values)
    )
    chunk_values = F.filter(
        "located", lambda value: array_contains(value["evidence"], col("hit.input_pos"))
    )["value"]
    hits = replies.join(value_evidence, FILING_VARIABLE_KEY, "left").select(
        "*", posexplode_outer("shown").alias("earlier", "hit")
    )
    trace = hits.select(
        "variable",
        coalesce_zero(col("earlier") + 1).alias("rank"),
        "filing_id",
        "pool_size",
        coalesce_zero("unusable").alias("unusable"),
        "hit.chunk_id",
        "hit.score",
        "hit.text_md5",
        format_values(chunk_values).alias("stated_values"),
    )
    return save(
        inputs.per_run(trace).select(*RUN_KEY, *trace.columns),
        report_folder(folder, "retrieval_trace"),
    )


def widen_until_found(
    spark: SparkSession,
    data_dir: str,
    first_top_k: int = DEFAULT_TOP_K,
    extractor: Extractor | None = None,
    embedder: Embedder = HashingEmbedder(),
    out_dir: str | None = None,
) -> DataFrame:
    """Retry each empty extraction, doubling top-k until a value is found or the candidate chunks are exhausted.

    Without an ``extractor``, the variables' regex patterns are used and all attempts run in a single pass. Extractor
    calls are rate limited and their replies are cached under ``out_dir``, so a rerun retries only unusable replies.
    """
    inputs = Inputs(spark, data_dir)
    variables = [
        variable
        for variable in inputs.variables
        if extractor or variable.pattern is not None
    ]
    rank_chunks = partial(Retriever(spark, embedder, out_dir).rank, variables=variables)
    if extractor:
        reply_cache = ReplyCache(
            spark, f"{output_folder(spark, out_dir)}/reply_cache", extractor
        )
        attempts = extract_with_adaptive_top_k(
            rank_chunks, reply_cache.answer, inputs.corpus, first_top_k
        )
    else:
        attempts = rank_chunks(inputs.corpus).withColumns(
            {"pool_size": size("ranked"), "last": adaptive_top_k_values(first_top_k)}
        )
    report = attempts.select(
        *FILING_VARIABLE_KEY,
        col("last.tries").alias("rounds"),
        "last.top_k",
        least("last.top_k", "pool_size").alias("chunks_read"),
        format_values("last.values").alias("extracted_values"),
    )
    return filter_without_pushdown(report, col("chunks_read") > 0)
