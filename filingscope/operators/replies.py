"""Deduplicate and parse logged chat replies."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from filingscope.functions.columns import coalesce_zero
from filingscope.functions.replies import parse_reply
from filingscope.operators.rows import last_per_key
from filingscope.sources.schemas import CASE_KEY, RUN_KEY

REPLY_ORDER = ("replied_at", "reply_id")


def with_parsed_reply(
    replies: DataFrame, parse: Callable[[Column, Column], Column] = parse_reply
) -> DataFrame:
    """Add ``status, values, echoed_variable, quote`` by parsing ``body`` and ``error_code``."""
    parsed = replies.withColumn("parsed", parse(col("body"), col("error_code")))
    return parsed.select(*replies.columns, "parsed.*")


def parse_distinct_replies(replies: DataFrame, *keep: str) -> DataFrame:
    """Drop duplicate deliveries and parse each reply, passing through the ``keep`` columns."""
    return with_parsed_reply(
        replies.select("reply_id", *keep, "body", "error_code").distinct()
    )


def latest_replies(
    replies: DataFrame,
    keys: Sequence[str] = tuple(CASE_KEY),
    only: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse just the latest reply per key, even if it failed. If given, ``only`` limits the result to those runs."""
    projected = replies.select(
        *CASE_KEY, "model", *REPLY_ORDER, "body", "error_code", *keep
    )
    latest = last_per_key(projected, keys, *REPLY_ORDER)
    return with_parsed_reply(latest if only is None else latest.join(only, RUN_KEY))


def tokens_used() -> Column:
    return coalesce_zero("prompt_tokens").cast("bigint") + coalesce_zero(
        "completion_tokens"
    )
