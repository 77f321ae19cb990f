"""Learn candidate keywords from labelled filings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from filingscope.functions.columns import let
from filingscope.functions.vectors import round_score
from filingscope.inputs import Inputs
from filingscope.operators.chunking import explode_chunks, with_chunks
from filingscope.operators.evidence import relevant_chunks
from filingscope.operators.resolve import join_filings
from filingscope.operators.rows import top_per_key, unnest
from filingscope.operators.skew import salted_join
from filingscope.sources.files import materialize

_ALL_CHUNKS_SENTINEL = ""


def _extract_bigrams(text_col: str) -> Column:
    """Return the distinct bigrams that contain no digits, plus ``_ALL_CHUNKS_SENTINEL``."""

    def build_bigram(first: Column, second: Column) -> Column:
        return when(
            (first != "") & (second != ""), concat_ws(" ", first, second)
        ).otherwise(_ALL_CHUNKS_SENTINEL)

    # Tokens containing a digit become empty strings, which prevents their neighbours from forming a bigram.
    tokens = regexp_extract_all(
        lower(text_col), lit("([a-z]++)(?![0-9])|[a-z0-9]++"), 1
    )
    bigrams = let(
        tokens,
        lambda tokens: zip_with(tokens, F.slice(tokens, 2, size(tokens)), build_bigram),
    )
    return array_union(bigrams, array(lit(_ALL_CHUNKS_SENTINEL)))


def learned_keywords(spark: SparkSession, data_dir: str, top_k: int = 10) -> DataFrame:
    """Return candidate keywords per variable: the bigrams that best identify chunks containing its labelled values.

    ``weight`` is the fraction of relevant chunks containing the bigram minus that of the same filings' other chunks.
    """
    inputs = Inputs(spark, data_dir)
    relevance_labels = materialize(
        relevant_chunks(inputs.catalog_labels, inputs.requested_corpus)
        .groupBy("filing_id")
        .agg(sort_array(collect_list(struct("variable", "relevant"))).alias("judged"))
    )
    filings = join_filings(inputs.requested_corpus, relevance_labels)
    chunks = explode_chunks(with_chunks(filings, keep=["filing_id", "judged"]), "text")

    def label_chunk(case: Column) -> Column:
        return case.withField(
            "states", array_contains(case["relevant"], col("input_pos"))
        ).dropFields("relevant")

    # Every chunk includes the empty sentinel phrase, so its counts give the total number of examples.
    examples = chunks.select(
        transform("judged", label_chunk).alias("verdicts"),
        _extract_bigrams("text").alias("phrases"),
    )
    cases = unnest(examples, "verdicts", ["phrases"], "verdict").select(
        "verdict.*", "phrases"
    )
    phrase_counts = materialize(
        unnest(cases, "phrases", ["variable", "states"], "phrase")
        .groupBy("variable", "phrase")
        .agg(
            count_if("states").alias("positives"),
            count_if(~col("states")).alias("negatives"),
        )
        .filter(col("positives") > 0)
    )
    totals = phrase_counts.filter(
        (col("phrase") == _ALL_CHUNKS_SENTINEL) & (col("negatives") > 0)
    ).select(
        "variable",
        col("positives").alias("all_positives"),
        col("negatives").alias("all_negatives"),
    )
    weight = col("positives") / col("all_positives") - col("negatives") / col(
        "all_negatives"
    )
    phrase_stats = salted_join(
        phrase_counts.filter(col("phrase") != _ALL_CHUNKS_SENTINEL),
        materialize(totals),
        ["variable"],
    )
    order_by = round_score("weight").desc(), "phrase"
    top_phrases = top_per_key(
        phrase_stats.withColumn("weight", weight), ["variable"], top_k, *order_by
    )
    return top_phrases.select(
        "variable", "rank", "phrase", "positives", "negatives", "weight"
    )
