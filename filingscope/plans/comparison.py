"""Jobs that compare accuracy across models and reruns against the ground truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import share
from filingscope.functions.values import distinct_forms, holds
from filingscope.inputs import Inputs
from filingscope.operators.replies import (
    REPLY_ORDER,
    parse_distinct_replies,
    latest_replies,
)
from filingscope.operators.scoring import label_forms
from filingscope.operators.skew import HotKeys, with_lag
from filingscope.sources.schemas import CASE_KEY


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the latest replies by model and variable, penalizing false positives."""
    inputs = Inputs(spark, data_dir)
    latest = latest_replies(inputs.replies).select(
        *CASE_KEY, "model", distinct_forms("values").alias("forms")
    )
    case_counts = (
        HotKeys(inputs.labels, CASE_KEY)
        .join(label_forms(inputs.labels), latest)
        .groupBy(*CASE_KEY, "model", size("forms").alias("extracted"))
        .agg(
            count("*").alias("labels"),
            count_if(holds("forms", col("form"))).alias("correct"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("labels", "extracted", "correct")]
    metrics = {
        "precision": share("correct", "extracted"),
        "recall": share("correct", "labels"),
        "f1": share(2 * col("correct"), col("labels") + col("extracted")),
    }
    return (
        case_counts.groupBy("model", "variable")
        .agg(count("*").alias("cases"), *sum_exprs)
        .withColumns(metrics)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the labels for which both have a reply.

    Labels are pre-aggregated by match pattern, so model pairs are generated per pattern rather than per label.
    """
    inputs = Inputs(spark, data_dir)
    latest = latest_replies(inputs.replies, [*CASE_KEY, "model"]).withColumn(
        "forms", distinct_forms("values")
    )
    answers = latest.groupBy(*CASE_KEY).agg(
        collect_list(struct("model", "forms")).alias("answers")
    )
    model_matches = transform(
        "answers",
        lambda a: struct(
            a["model"].alias("model"), holds(a["forms"], col("form")).alias("match")
        ),
    )
    pattern_counts = (
        HotKeys(inputs.labels, CASE_KEY)
        .join(label_forms(inputs.labels), answers)
        .groupBy("variable", sort_array(model_matches).alias("verdicts"))
        .count()
    )
    a, b = col("a.match"), col("b.match")
    outcomes = {
        "both_match": a & b,
        "only_a": a & ~b,
        "only_b": ~a & b,
        "neither": ~a & ~b,
    }
    return (
        pattern_counts.select("*", posexplode("verdicts").alias("pos", "a"))
        .withColumn("b", explode(F.slice("verdicts", col("pos") + 2, size("verdicts"))))
        .groupBy(
            col("a.model").alias("model_a"), col("b.model").alias("model_b"), "variable"
        )
        .agg(
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in outcomes.items()
            ]
        )
    )


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replies that gained or lost label matches compared with the previous reply for the same case."""
    inputs = Inputs(spark, data_dir)
    reply_key = [*CASE_KEY, *REPLY_ORDER, "model"]
    parsed = parse_distinct_replies(inputs.replies, *CASE_KEY, "replied_at", "model")
    extracted_forms = parsed.select(
        *reply_key, explode_outer(distinct_forms("values")).alias("form")
    )
    expected_forms = label_forms(inputs.labels).withColumn("matched", col("form"))
    matched = (
        HotKeys(inputs.replies, CASE_KEY)
        .join(extracted_forms, expected_forms, [*CASE_KEY, "form"], "left")
        .groupBy(*reply_key)
        .agg(collect_set("matched").alias("matched"))
    )
    with_previous = with_lag(
        matched, CASE_KEY, REPLY_ORDER, struct("reply_id", "model", "matched")
    )
    changes = with_previous.filter(isnotnull("previous")).select(
        "reply_id",
        col("previous.reply_id").alias("previous_reply_id"),
        *CASE_KEY,
        size(array_except("matched", "previous.matched")).alias("gained"),
        size(array_except("previous.matched", "matched")).alias("lost"),
        (col("model") != col("previous.model")).alias("model_changed"),
    )
    return changes.filter(col("gained") + col("lost") > 0)
