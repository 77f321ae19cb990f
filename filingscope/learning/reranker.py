"""Train a reranker that predicts which candidate chunks contain a variable's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    regexp_count,
    size,
    transform,
)

from filingscope.inputs import Inputs
from filingscope.learning.classifier import (
    add_feature_crosses,
    feature,
    is_holdout,
    log2_bucket,
    ratio_bucket,
    train,
    with_probability,
)
from filingscope.operators.evidence import relevant_chunks
from filingscope.operators.recorded_vectors import with_recorded_rank
from filingscope.operators.retrieval import (
    FILING_VARIABLE_KEY,
    explode_hits,
    rank_filings,
)
from filingscope.operators.sieve import semi_join
from filingscope.settings import Variable
from filingscope.sources.files import materialize, output_folder, report_folder


def build_pool_features(
    filings: DataFrame, vectors: DataFrame, variables: Sequence[Variable]
) -> DataFrame:
    """Build ``features`` for each candidate chunk from both rankings, its section, length and pattern match count."""

    def enrich_hit(hit: Column) -> Column:
        chunk = col("chunks")[hit["input_pos"]]
        return hit.withField("section", chunk["section"]).withField(
            "matches", regexp_count(chunk["text"], "pattern")
        )

    keep_cols = [*FILING_VARIABLE_KEY, "keyword_hit", size("ranked").alias("pool_size")]
    candidates = explode_hits(
        rank_filings(filings, variables), transform("ranked", enrich_hit), keep_cols
    )
    features = array(
        feature("any"),
        feature("section", "section"),
        feature("length", log2_bucket("words")),
        feature("matches", log2_bucket("matches")),
        feature("pool", log2_bucket("pool_size"), "keyword_hit", col("matches") > 0),
        feature("rank", log2_bucket("rank")),
        feature("score", ratio_bucket(col("score"))),
        feature("stored_rank", log2_bucket("stored_rank")),
        feature("stored_score", ratio_bucket(col("stored_score"))),
    )
    return with_recorded_rank(candidates, vectors, variables).select(
        *FILING_VARIABLE_KEY,
        "input_pos",
        "chunk_id",
        add_feature_crosses("variable", features).alias("features")
    )


def learned_reranker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each candidate chunk of a labelled filing contains a labelled value.

    Intended to improve on ranking by cosine similarity alone. Saves the model and holds out 25% of the filings for
    evaluation.
    """
    inputs = Inputs(spark, data_dir)
    relevance_labels = relevant_chunks(inputs.catalog_labels, inputs.requested_corpus)
    labelled_filings = semi_join(inputs.requested_corpus, inputs.catalog_labels)
    candidates = build_pool_features(labelled_filings, inputs.vectors, inputs.variables)
    is_relevant = array_contains("relevant", col("input_pos")).alias("relevant")
    examples = materialize(
        candidates.join(relevance_labels, FILING_VARIABLE_KEY).select(
            *FILING_VARIABLE_KEY,
            "chunk_id",
            is_relevant,
            is_holdout("filing_id"),
            "features"
        )
    )
    model = train(
        examples.filter("not held_out"),
        "relevant",
        report_folder(output_folder(spark, out_dir), "reranker"),
    )
    return with_probability(examples, model).drop("features")
