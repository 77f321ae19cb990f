"""Jobs that report token usage and outages for the hosted models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from filingscope.functions.columns import coalesce_zero, share
from filingscope.inputs import Inputs
from filingscope.operators.replies import (
    parse_distinct_replies,
    latest_replies,
    tokens_used,
)


def token_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token usage per model and variable, broken down by reply outcome.

    A valid reply is in use while it is the latest for its case, and superseded after that.
    """
    replies = Inputs(spark, data_dir).replies.withColumn("tokens", tokens_used())
    group_cols = ["model", "variable"]
    valid_tokens = coalesce_zero(F.sum(when(col("status") == "ok", col("tokens"))))
    total_usage = (
        parse_distinct_replies(replies, *group_cols, "tokens")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("calls"),
            F.sum("tokens").alias("tokens"),
            valid_tokens.alias("sound"),
        )
    )
    latest_usage = (
        latest_replies(replies, keep=["tokens"])
        .groupBy(*group_cols)
        .agg(valid_tokens.alias("in_use"))
    )
    in_use = coalesce_zero("in_use")
    return total_usage.join(latest_usage, group_cols, "left").select(
        *group_cols,
        "calls",
        "tokens",
        in_use.alias("in_use"),
        (col("sound") - in_use).alias("superseded"),
        (col("tokens") - col("sound")).alias("unusable"),
        share(col("tokens") - in_use, "tokens").alias("wasted_share"),
    )


def model_outages(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: int = 30,
    recovery_calls: int = 10,
    min_failure_share: float = 0.5,
    min_failed: int = 5,
) -> DataFrame:
    """Return the intervals in which most of a model's calls failed, to distinguish outages from sporadic errors.

    Minutes with a failure rate above ``min_failure_share`` are sessionized into intervals. An interval ends once
    ``gap_minutes`` pass or ``recovery_calls`` succeed before the next such minute. It is an outage only if the failure
    rate across all its calls also exceeds the threshold. Calls are pre-aggregated by minute to keep each model's
    window partition small.
    """
    calls = (
        Inputs(spark, data_dir)
        .replies.select("reply_id", "model", "replied_at", "error_code")
        .distinct()
    )
    calls_per_minute = calls.groupBy(
        "model", F.window("replied_at", "1 minute")["start"].alias("minute")
    ).agg(F.count("*").alias("calls"), F.count("error_code").alias("failed"))
    window = Window.partitionBy("model").orderBy("minute")
    counts = {"failed": col("failed"), "sound": col("calls") - col("failed")}
    running_totals = {
        f"{name}_after": F.sum(count).over(window) for name, count in counts.items()
    }
    running_totals |= {
        f"{name}_before": F.sum(count).over(window) - count
        for name, count in counts.items()
    }
    exceeds_threshold = col("failed") > min_failure_share * col("calls")
    is_within_gap = col("minute") <= lag("minute").over(window) + timedelta(
        minutes=gap_minutes
    )
    is_unrecovered = (
        col("sound_before") - lag("sound_after").over(window) < recovery_calls
    )
    failed, succeeded = (
        F.max(f"{name}_after") - F.min(f"{name}_before") for name in counts
    )
    return (
        calls_per_minute.withColumns(running_totals)
        .filter(exceeds_threshold)
        .withColumn("begins", when(is_within_gap & is_unrecovered, 0).otherwise(1))
        .withColumn("stretch", F.sum("begins").over(window))
        .groupBy("model", "stretch")
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            (failed + succeeded).alias("calls"),
            failed.alias("failed"),
        )
        .filter(exceeds_threshold & (col("failed") >= min_failed))
        .drop("stretch")
    )
