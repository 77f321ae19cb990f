"""Jobs that explain why labels are missed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    arrays_overlap,
    avg,
    col,
    collect_list,
    count,
    count_if,
    exists,
    get,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import is_finite, let, coalesce_zero
from filingscope.functions.values import (
    amounts_match,
    amount_in_millions,
    canonical,
    canonical_forms,
    holds,
    classify_value,
)
from filingscope.inputs import Inputs
from filingscope.operators.evidence import with_evidence
from filingscope.operators.extraction import offline_values
from filingscope.operators.recorded_vectors import rank_offline_and_stored
from filingscope.operators.replies import latest_replies
from filingscope.operators.retrieval import FILING_VARIABLE_KEY, rank_filings, top_hits
from filingscope.operators.rows import filter_without_pushdown
from filingscope.operators.scoring import score_labels
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import HotKeys
from filingscope.settings import DEEP_TOP_K
from filingscope.sources.files import materialize
from filingscope.sources.schemas import CASE_KEY, RUN_KEY

_LABEL_KEY = [*CASE_KEY, "ground_truth"]


def miss_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the first failing pipeline stage for each label that the end-to-end job misses."""
    inputs = Inputs(spark, data_dir)
    stage_outputs = rank_filings(inputs.chosen_filings, inputs.variables).select(
        *FILING_VARIABLE_KEY,
        col("ranked.input_pos").alias("members"),
        top_hits()["input_pos"].alias("hits"),
        offline_values().alias("values"),
    )
    cases = inputs.per_run(stage_outputs).select(*CASE_KEY, "members", "hits", "values")
    results = score_labels(
        inputs.labels, inputs.resolved.select(*RUN_KEY, "filing_id"), cases
    )
    misses = materialize(
        filter_without_pushdown(results, ~col("match")).select(
            *_LABEL_KEY, "filing_id", "members", "hits"
        )
    )
    cause = (
        when(isnull("form"), "blank_label")
        .when(isnull("members"), "unknown_variable")
        .when(size("members") == 0, "no_chunks")
        .when(size("evidence") == 0, "not_stated")
        .when(~arrays_overlap("evidence", "members"), "filtered_out")
        .when(~arrays_overlap("evidence", "hits"), "ranked_out")
        .otherwise("not_extracted")
    )
    return with_evidence(misses, inputs.requested_corpus, "ground_truth").select(
        *_LABEL_KEY, cause.alias("cause")
    )


def retrieval_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate retrieval independently of extraction, by how each embedder ranks chunks containing the label value."""
    inputs = Inputs(spark, data_dir)
    embedders = ("offline", "stored")
    labels = inputs.catalog_labels
    rankings = rank_filings(
        semi_join(inputs.requested_corpus, labels), inputs.variables
    )

    def build_rank_map(embedder: str) -> Column:
        rank = col(f"{embedder}_rank")
        entry = when(rank <= DEEP_TOP_K, struct("input_pos", rank))
        return map_from_entries(collect_list(entry)).alias(embedder)

    def get_best_rank(embedder: str) -> Column:
        best_rank = array_min(transform("evidence", lambda pos: col(embedder)[pos]))
        return struct(lit(embedder).alias("embedder"), best_rank.alias("position"))

    rank_maps = (
        rank_offline_and_stored(rankings, inputs.vectors, inputs.variables)
        .groupBy(*FILING_VARIABLE_KEY)
        .agg(*map(build_rank_map, embedders))
    )
    label_evidence = filter_without_pushdown(
        with_evidence(labels, inputs.requested_corpus).select(
            *FILING_VARIABLE_KEY, "evidence"
        ),
        size("evidence") > 0,
    )
    return (
        HotKeys(labels, FILING_VARIABLE_KEY)
        .join(label_evidence, rank_maps)
        .select("variable", inline(array(*map(get_best_rank, embedders))))
        .groupBy("embedder", "variable")
        .agg(
            count("*").alias("labels"),
            *[
                count_if(col("position") <= k).alias(f"found_at_{k}")
                for k in (1, 3, DEEP_TOP_K)
            ],
            avg(coalesce_zero(1 / col("position"))).alias("mean_reciprocal_rank"),
        )
    )


def _join_labels_to_replies(inputs: Inputs, *reply_cols: Column) -> DataFrame:
    """Inner join distinct labels to the latest replies, adding ``form``, ``match``, ``values`` and ``forms``.

    Reply-level columns are computed before the join, so they are evaluated once per reply rather than once per label.
    """
    labels = inputs.labels.dropna().distinct().withColumn("form", canonical("value"))
    replies = latest_replies(inputs.replies).withColumn(
        "forms", canonical_forms("values")
    )
    return (
        HotKeys(inputs.labels, CASE_KEY)
        .join(
            labels.withColumnRenamed("value", "ground_truth"),
            replies.select(*CASE_KEY, "values", "forms", *reply_cols),
        )
        .withColumn("match", holds("forms", col("form")))
    )


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the extracted value closest to each missed label, to reveal typos, rounding and naming differences."""
    number = col("form.number")
    text = col("form.text")
    abs_diffs = transform(
        "forms.number",
        lambda candidate: when(is_finite(candidate), F.abs(number - candidate)),
    )
    edit_distances = transform(
        "forms.text", lambda candidate: levenshtein(text, candidate).cast("double")
    )

    def find_nearest(distances: Column, sort_keys: Column) -> Column:
        pos = array_position(sort_keys, array_min(sort_keys)).cast("int") - 1
        return struct(
            get("values", pos).alias("nearest_value"),
            get(distances, pos).alias("distance"),
        )

    nearest_number = let(
        abs_diffs,
        lambda diffs: find_nearest(diffs, transform(diffs, lambda d: F.round(d, 6))),
    )
    nearest_text = let(
        edit_distances, lambda distances: find_nearest(distances, distances)
    )
    nearest = (
        when(col("match"), None)
        .when(is_finite(number), nearest_number)
        .when(text.isNotNull(), nearest_text)
    )
    labels = _join_labels_to_replies(Inputs(spark, data_dir))
    with_nearest = labels.select(
        *_LABEL_KEY, classify_value(col("form")).alias("kind"), nearest.alias("nearest")
    )
    return filter_without_pushdown(with_nearest, isnotnull("nearest.distance")).select(
        *_LABEL_KEY, "kind", "nearest.*"
    )


def unit_mismatch_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-9
) -> DataFrame:
    """Find scoring errors caused by stripping units without scaling, or by parsing parenthesized losses as text."""
    label_amount = col("label_amount")
    amounts = array_compact(transform("values", amount_in_millions))
    with_amounts = _join_labels_to_replies(
        Inputs(spark, data_dir), amounts.alias("amounts")
    ).select(
        *_LABEL_KEY,
        "match",
        "amounts",
        amount_in_millions("ground_truth").alias("label_amount"),
    )
    is_scoring_error = label_amount.isNotNull() & (
        exists("amounts", lambda amount: amounts_match(amount, label_amount, tolerance))
        != col("match")
    )
    finding = when(col("match"), "false_match").otherwise("false_miss")
    return filter_without_pushdown(with_amounts, is_scoring_error).select(
        *_LABEL_KEY, finding.alias("finding"), label_amount
    )
