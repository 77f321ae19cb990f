"""Train a confidence model for extracted values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from filingscope.functions.values import canonical, classify_value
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
from filingscope.operators.replies import parse_distinct_replies
from filingscope.operators.rows import unnest
from filingscope.operators.scoring import label_forms
from filingscope.operators.skew import HotKeys
from filingscope.sources.files import materialize, output_folder, report_folder
from filingscope.sources.schemas import CASE_KEY


def build_value_features(replies: DataFrame) -> DataFrame:
    """Build ``features`` for each distinct value per case: type, source models, frequency, position and quote match."""

    def build_mention(value: Column) -> Column:
        is_quoted = coalesce(col("quote").contains(value), lit(False))
        return struct(
            value.alias("value"),
            canonical(value).alias("form"),
            is_quoted.alias("quoted"),
        )

    keep_cols = [*CASE_KEY, "model", size("values").alias("listed")]
    parsed = parse_distinct_replies(replies, *CASE_KEY, "model")
    mentions = unnest(
        parsed, transform(array_distinct("values"), build_mention), keep_cols, "one"
    )
    value_stats = (
        mentions.filter(isnotnull("one.form"))
        .groupBy(*CASE_KEY, "one.form")
        .agg(
            F.min("one.value").alias("value"),
            count("*").alias("mentions"),
            F.min("pos").alias("pos"),
            F.min("listed").alias("listed"),
            bool_or("one.quoted").alias("quoted"),
            sort_array(collect_set("model")).alias("models"),
        )
    )
    attempt_counts = replies.groupBy(*CASE_KEY).agg(
        count_distinct("reply_id").alias("attempts")
    )
    features = array(
        feature("kind", classify_value(col("form"))),
        feature("support", log2_bucket("mentions"), log2_bucket("attempts")),
        feature("share", ratio_bucket(col("mentions") / col("attempts"))),
        feature(
            "place",
            log2_bucket(col("pos") + 1),
            log2_bucket("listed"),
            col("pos") + 1 == col("listed"),
        ),
        feature("quoted", "quoted"),
    )
    features = concat(
        add_feature_crosses("variable", features),
        transform("models", lambda model: feature("model", model)),
    )
    return (
        HotKeys(replies, CASE_KEY)
        .join(value_stats, attempt_counts)
        .select(*CASE_KEY, "form", "value", features.alias("features"))
    )


def learned_value_confidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each extracted value is correct, to triage unlabelled values for manual review.

    Saves the model and holds out every fourth year for evaluation.
    """
    inputs = Inputs(spark, data_dir)
    labels = label_forms(inputs.labels)
    labelled_cases = labels.select(*CASE_KEY, lit(True).alias("labelled")).distinct()
    values = build_value_features(inputs.replies).join(
        labels.withColumn("hit", lit(True)), [*CASE_KEY, "form"], "left"
    )
    is_correct = when(col("labelled"), isnotnull("hit")).alias("correct")
    examples = materialize(
        HotKeys(inputs.replies, CASE_KEY)
        .join(values, labelled_cases, how="left")
        .select(*CASE_KEY, "value", is_correct, is_holdout("year"), "features")
    )
    training_examples = examples.filter("correct is not null and not held_out")
    model = train(
        training_examples,
        "correct",
        report_folder(output_folder(spark, out_dir), "value_confidence"),
    )
    return with_probability(examples, model).drop("features")
