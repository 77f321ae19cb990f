"""Jobs that retrieve the top-ranked chunks of each filing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import literal, coalesce_zero
from filingscope.functions.vectors import format_counts
from filingscope.inputs import Inputs
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.operators.chunking import embed_text, with_chunks
from filingscope.operators.recorded_vectors import (
    rank_offline_and_stored,
    fused_hits,
    with_recorded_rank,
)
from filingscope.operators.retrieval import (
    FILING_VARIABLE_KEY,
    mmr_hits,
    explode_hits,
    rank_filings,
    rank_indexed_filings,
    rejection_reason,
    top_hits,
    with_variable_settings,
)
from filingscope.operators.rows import settings_table
from filingscope.operators.skew import salted_join
from filingscope.retriever import Retriever
from filingscope.settings import (
    DEEP_TOP_K,
    DEFAULT_TOP_K,
    TARGET_SECTIONS,
    Chunking,
    Variable,
    validate_top_k,
)
from filingscope.sources.exports import save_with_quarantine
from filingscope.sources.files import output_folder, report_folder


def variable_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query, scope, keywords and query vector used to search for each catalog or ad-hoc variable."""
    inputs = Inputs(spark, data_dir)
    variable_refs = inputs.questions.select("variable", "question_id").unionByName(
        inputs.catalog.select("variable"), allowMissingColumns=True
    )
    question_counts = (
        variable_refs.dropna(subset=["variable"])
        .groupBy("variable")
        .agg(count("question_id").alias("questions"))
    )
    return with_variable_settings(question_counts, inputs.catalog).select(
        "variable",
        "known",
        "query",
        array_join("sections", "|").alias("sections"),
        array_join("keywords", "|").alias("keywords"),
        format_counts(embed_text("query")).alias("counts"),
        "questions",
    )


def _rank_corpus(inputs: Inputs, embedder: Embedder, out_dir: str | None) -> DataFrame:
    return Retriever(inputs.spark, embedder, out_dir).rank(
        inputs.corpus, inputs.variables
    )


def retrieve_chunks(
    spark: SparkSession,
    data_dir: str,
    top_k: int = DEFAULT_TOP_K,
    embedder: Embedder = HashingEmbedder(),
    out_dir: str | None = None,
) -> DataFrame:
    """Retrieve the top-k chunks per filing and variable, using section scope, keywords and cosine similarity.

    With a paid embedder, only chunks in a candidate pool are embedded, and their vectors are cached under ``out_dir``.
    """
    rankings = _rank_corpus(Inputs(spark, data_dir), embedder, out_dir)
    return explode_hits(rankings, top_hits(top_k)).select(
        *FILING_VARIABLE_KEY, "rank", "chunk_id", "score"
    )


def scored_pools(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = HashingEmbedder(),
    out_dir: str | None = None,
) -> DataFrame:
    """Score every candidate chunk per filing and variable, and flag whether the scope and keyword filters applied."""
    rankings = _rank_corpus(Inputs(spark, data_dir), embedder, out_dir)
    candidates = explode_hits(
        rankings, "ranked", [*FILING_VARIABLE_KEY, "in_scope", "keyword_hit"]
    )
    return candidates.select(
        *FILING_VARIABLE_KEY, "chunk_id", "in_scope", "keyword_hit", "score"
    )


def retrieval_stats(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder = HashingEmbedder(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return the candidate pool size, fallbacks used and top three scores for each retrieval."""
    in_scope = col("in_scope")
    keyword_hit = col("keyword_hit")
    pool_kind = (
        when(size("chunks") == 0, "empty")
        .when(in_scope & keyword_hit, "scope_and_keyword")
        .when(in_scope, "scope_only")
        .when(keyword_hit, "keyword_only")
        .otherwise("all_chunks")
    )
    return _rank_corpus(Inputs(spark, data_dir), embedder, out_dir).select(
        *FILING_VARIABLE_KEY,
        size("chunks").alias("chunks"),
        size("ranked").alias("pool_size"),
        pool_kind.alias("pool_kind"),
        *[
            bround(get("ranked", rank - 1)["score"], 4).alias(f"score_{rank}")
            for rank in (1, 2, 3)
        ],
    )


def diverse_retrieval(
    spark: SparkSession,
    data_dir: str,
    top_k: int = DEFAULT_TOP_K,
    relevance: float = 0.7,
    embedder: Embedder = HashingEmbedder(),
    out_dir: str | None = None,
) -> DataFrame:
    """Retrieve chunks by maximal marginal relevance (MMR), to limit overlapping or duplicate text in the prompt."""
    inputs = Inputs(spark, data_dir)
    rankings = Retriever(spark, embedder, out_dir).rank_with_vectors(
        inputs.corpus, inputs.variables
    )
    hits = explode_hits(rankings, mmr_hits(top_k, relevance))
    return hits.select(*FILING_VARIABLE_KEY, "rank", "chunk_id", "score")


def retrieve_with_stored_vectors(
    spark: SparkSession, data_dir: str, top_k: int = DEEP_TOP_K
) -> DataFrame:
    """Retrieve each variable's top-k chunks by recorded hosted-model vectors, skipping chunks with no valid vector."""
    inputs = Inputs(spark, data_dir)
    candidates = explode_hits(
        rank_indexed_filings(with_chunks(inputs.corpus), inputs.variables), "ranked"
    ).drop("rank", "score")
    return (
        with_recorded_rank(candidates, inputs.vectors, inputs.variables)
        .withColumnsRenamed({"stored_rank": "rank", "stored_score": "score"})
        .filter(col("rank") <= validate_top_k(top_k))
        .select(*FILING_VARIABLE_KEY, "rank", "chunk_id", "vector_id", "score")
    )


def hybrid_retrieval(
    spark: SparkSession, data_dir: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Retrieve the top-k chunks by fusing the lexical and recorded-vector rankings. Tolerates missing vectors."""
    inputs = Inputs(spark, data_dir)
    ranks = rank_offline_and_stored(
        rank_filings(inputs.corpus, inputs.variables), inputs.vectors, inputs.variables
    )
    return fused_hits(ranks, top_k).select(
        *FILING_VARIABLE_KEY, "rank", "chunk_id", "offline_rank", "stored_rank", "fused"
    )


def retrieve_for_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = HashingEmbedder(),
) -> DataFrame:
    """Retrieve the top chunks for a batch of ad-hoc questions, each with its own filing, variable and ``top_k``.

    Each filing is embedded once and ranked once per variable, regardless of how many questions reference it.
    Unanswerable questions are quarantined with the reason. With a paid embedder, only the queries and candidate pools
    of the remaining questions are embedded.
    """
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    questions = inputs.questions.select(
        "question_id",
        *FILING_VARIABLE_KEY,
        coalesce("top_k", lit(DEFAULT_TOP_K)).alias("top_k"),
    )
    searches = (
        questions.dropna()
        .filter(col("top_k") >= 1)
        .groupBy(*FILING_VARIABLE_KEY)
        .agg(F.max("top_k").alias("depth"))
    )
    searches = with_variable_settings(searches, inputs.catalog)
    rankings = Retriever(spark, embedder, folder).rank_searches(searches, inputs.corpus)
    answers = (
        salted_join(
            questions,
            rankings.select(
                *FILING_VARIABLE_KEY, top_hits(col("depth")).alias("ranked")
            ),
            FILING_VARIABLE_KEY,
            "left",
        )
        .withColumn("reason", rejection_reason(array_size("ranked")))
        .withColumn("ranked", when(isnull("reason"), top_hits(col("top_k"))))
    )
    answers = save_with_quarantine(
        answers, isnull("reason"), report_folder(folder, "answers")
    )
    return explode_hits(answers, col("ranked"), ["question_id"]).select(
        "question_id", "rank", "chunk_id", "score"
    )


def document_retrieval(
    spark: SparkSession,
    data_dir: str,
    query: str = "thble thtion thing attion erble",
    keywords: Sequence[str] = ("thble", "thtion"),
    top_k: int = DEFAULT_TOP_K,
    embedder: Embedder = HashingEmbedder(),
    out_dir: str | None = None,
) -> DataFrame:
    """Retrieve the top-k passages for a single query from each plain-text document without sections."""
    documents = Inputs(spark, data_dir).documents.withColumnRenamed(
        "doc_id", "filing_id"
    )
    search = Variable("search", query=query, keywords=tuple(keywords))
    rankings = Retriever(spark, embedder, out_dir).rank(
        documents, [search], Chunking(sections=("text",))
    )
    hits = explode_hits(rankings, top_hits(top_k), [col("filing_id").alias("doc_id")])
    return hits.select(
        "doc_id", "rank", col("input_pos").alias("chunk_pos"), "words", "score"
    )


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per catalog keyword and section, flagging in-scope sections and keywords that can never match."""
    inputs = Inputs(spark, data_dir)
    keywords = sorted(
        {keyword for variable in inputs.variables for keyword in variable.keywords}
    )

    def get_lowercase_texts(section: str) -> Column:
        chunks = F.filter("chunks", lambda chunk: chunk["section"] == section)
        return transform(chunks, lambda chunk: lower(chunk["text"])).alias(section)

    def count_section_hits(section: str) -> Column:
        def count_keyword_hits(keyword: Column) -> Column:
            return struct(
                lit(section).alias("section"),
                keyword.alias("keyword"),
                size(section).alias("chunks"),
                size(F.filter(section, lambda text: text.contains(keyword))).alias(
                    "hits"
                ),
            )

        return transform(literal(keywords, "array<string>"), count_keyword_hits)

    hit_counts = (
        with_chunks(inputs.corpus)
        .select(*map(get_lowercase_texts, TARGET_SECTIONS))
        .select(inline(concat(*map(count_section_hits, TARGET_SECTIONS))))
        .groupBy("keyword", "section")
        .agg(
            F.sum("chunks").alias("chunks"),
            F.sum("hits").alias("hit_chunks"),
            count_if(col("hits") > 0).alias("hit_filings"),
        )
    )
    report_rows = [
        {
            "variable": variable.name,
            "keyword": keyword,
            "section": section,
            "in_scope": section in variable.sections,
        }
        for variable in inputs.variables
        for keyword in dict.fromkeys(variable.keywords)
        for section in TARGET_SECTIONS
    ]
    report = settings_table(
        spark,
        report_rows,
        "variable string, keyword string, section string, in_scope boolean",
    )
    return report.join(hit_counts, ["keyword", "section"], "left").select(
        "variable",
        "keyword",
        "section",
        *[
            coalesce_zero(column).alias(column)
            for column in ("chunks", "hit_chunks", "hit_filings")
        ],
        "in_scope",
        (col("keyword") != lower("keyword")).alias("never_hits"),
    )
