"""Score extracted values against labels."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, count, count_if, isnotnull

from filingscope.functions.columns import share
from filingscope.functions.values import (
    canonical,
    canonical_forms,
    format_values,
    holds,
)
from filingscope.operators.replies import latest_replies
from filingscope.operators.rows import filter_without_pushdown
from filingscope.operators.skew import HotKeys
from filingscope.sources.schemas import CASE_KEY, RUN_KEY

log = logging.getLogger(__name__)


def join_labels_to_cases(
    labels: DataFrame, runs: DataFrame, cases: DataFrame
) -> DataFrame:
    """Left join the labels of the distinct ``runs`` to ``cases``, renaming the label value to ``ground_truth``."""
    hot_keys = HotKeys(labels, RUN_KEY)
    run_labels = hot_keys.join(
        labels.select(*CASE_KEY, col("value").alias("ground_truth")), runs
    )
    return hot_keys.join(run_labels, cases, CASE_KEY, "left")


def score_labels(
    labels: DataFrame, runs: DataFrame, extractions: DataFrame
) -> DataFrame:
    """Return the result columns, ``values`` and their canonical ``forms`` for each label of the distinct ``runs``.

    ``extractions`` must have at most one row of ``values`` per case. A label matches if any value equals it, so extra
    values are not penalized.
    """
    cases = extractions.withColumn("forms", canonical_forms("values"))
    return join_labels_to_cases(labels, runs, cases).withColumns(
        {
            "extracted_values": format_values("values"),
            "match": holds("forms", canonical("ground_truth")),
        }
    )


def score_latest_replies(
    labels: DataFrame, replies: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Apply ``score_labels`` to the latest reply per case, for the runs in ``only`` or else all runs with replies.

    Replies are matched on the requested variable, not the variable name returned in the reply.
    """
    runs = replies.select(*RUN_KEY).distinct() if only is None else only
    return score_labels(
        labels, runs, latest_replies(replies, only=only).select(*CASE_KEY, "values")
    )


def label_forms(labels: DataFrame) -> DataFrame:
    """Return the distinct canonical ``form`` values of each case's labels, excluding blanks."""
    return filter_without_pushdown(
        labels.dropna().select(*CASE_KEY, canonical("value").alias("form")),
        isnotnull("form"),
    ).distinct()


def tallies() -> list[Column]:
    """Return aggregate expressions for the ``matched`` and ``total`` result counts."""
    return [count_if("match").alias("matched"), count("match").alias("total")]


def accuracy_pct() -> Column:
    """Compute label recall from the ``tallies`` columns, as a percentage rounded to one decimal place."""
    return bround(share(100 * col("matched"), "total"), 1).alias("accuracy_pct")


def overall_accuracy(results: DataFrame) -> dict:
    """Log and return ``matched, total, accuracy_pct`` over all results."""
    summary = results.agg(*tallies()).select("*", accuracy_pct()).first().asDict()
    log.info("%(matched)d of %(total)d labels matched (%(accuracy_pct).1f%%)", summary)
    return summary
