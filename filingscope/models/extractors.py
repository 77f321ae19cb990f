"""Regex and chat extraction models. Both use the same JSON reply format, so downstream stages handle them uniformly."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    expr,
    from_json,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    to_json,
    when,
)

from filingscope.functions.columns import built_once, let
from filingscope.functions.prompts import Prompt
from filingscope.functions.replies import PARSED_REPLY_SCHEMA, parse_reply
from filingscope.functions.strict_json import string_or_none
from filingscope.settings import DEFAULT_FILING_TYPE, Pacing, fingerprint

QUOTE_MARGIN = 120
_PROMPTS_PER_THREAD = 64

ChatCall = Callable[[str, str], str]


class Extractor(Protocol):
    name: str
    """Identifies the model and its prompt; stored replies are reused only under the same name."""

    model_name: str
    uses_pattern: bool

    def reply(self) -> Column:
        """Return ``struct<body, error_code>`` from ``variable, context, pattern``. A null context skips the call."""

    def parse(self, body: Column, error_code: Column) -> Column:
        """Parse a reply from this extractor, giving the same result as ``parse_reply``."""


class ChatModel(Protocol):
    """A picklable chat model specification. Paid models should also define ``pacing``."""

    name: str

    def open(self) -> ChatCall:
        """Connect, once per task, and return a thread-safe function that maps system and user messages to a reply."""


@lru_cache(maxsize=1024)
def usable_pattern(spark: SparkSession, pattern: str | None) -> str | None:
    """Return the pattern if Spark can compile it and it has a capture group.

    Otherwise return None, so that one invalid pattern does not fail the job.
    """
    if pattern is None:
        return None
    try:
        group_count = (
            getattr(spark._jvm, "java.util.regex.Pattern")
            .compile(pattern)
            .matcher("")
            .groupCount()
        )
    except IllegalArgumentException:
        return None
    return pattern if group_count else None


def pattern_values(context: Column, pattern: Column) -> Column:
    """Return the distinct values of capture group 1 in match order, or an empty array if either argument is null."""
    values = array_distinct(regexp_extract_all(context, pattern, 1))
    return coalesce(values, array().cast("array<string>"))


@built_once
def _pattern_reply() -> Column:
    context = col("context")
    pattern = col("pattern")
    first_match = expr("regexp_extract(context, pattern, 0)")

    def select_quote(value: Column, match: Column) -> Column:
        is_valid_quote = match.contains(value) & (
            length(match) <= length(value) + QUOTE_MARGIN
        )
        return when(is_valid_quote, match).otherwise(value)

    def build_body(values: Column) -> Column:
        quote = when(
            size(values) > 0,
            let(first_match, lambda match: select_quote(values[0], match)),
        )
        return to_json(
            struct("variable", values.alias("values"), quote.alias("context"))
        )

    body = when(context.isNotNull(), let(pattern_values(context, pattern), build_body))
    return struct(body.alias("body"), lit(None).cast("string").alias("error_code"))


class PatternExtractor:
    """Extracts values with each variable's regular expression. Runs in the JVM with no per-call cost."""

    name = model_name = "patterns"
    uses_pattern = free = True

    def reply(self) -> Column:
        return _pattern_reply()

    def parse(self, body: Column, error_code: Column) -> Column:
        """Parse a reply with Spark's built-in JSON parser, since this extractor's replies are always well-formed."""

        def build_result(reply: Column) -> Column:
            status = when(reply.isNull(), "failed").otherwise("ok")
            return struct(
                status,
                coalesce(reply["values"], array()),
                reply["variable"],
                reply["context"],
            )

        decoded = from_json(
            body, "variable string, values array<string>, context string"
        )
        return let(decoded, build_result).cast(f"struct<{PARSED_REPLY_SCHEMA}>")


@dataclass(frozen=True)
class ChatExtractor:
    """Extracts values with a chat model, ``calls_per_task`` calls at a time. A failed call affects only its own row."""

    model: ChatModel
    filing_type: str = DEFAULT_FILING_TYPE
    prompt: Prompt = Prompt()
    calls_per_task: int = 4

    uses_pattern = False
    parse = staticmethod(parse_reply)

    @property
    def model_name(self) -> str:
        return self.model.name

    @property
    def pacing(self) -> Pacing | None:
        return getattr(self.model, "pacing", None)

    @property
    def name(self) -> str:
        return f"{self.model.name}-{fingerprint(self.filing_type, self.prompt)}"

    def reply(self) -> Column:
        model = self.model
        calls_per_task = self.calls_per_task
        reply_type = pa.struct({"body": pa.string(), "error_code": pa.string()})

        def generate_replies(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            chat_fn = model.open()

            def try_call(
                system: str, user: str | None
            ) -> tuple[str | None, str | None]:
                if user is None:
                    return None, None
                try:
                    body = string_or_none(chat_fn(system, user))
                except Exception as error:
                    return None, type(error).__name__
                return body, "no_content" if body is None else None

            # Decode prompts in chunks, since a full batch takes several times as much memory as Python strings.
            chunk_size = calls_per_task * _PROMPTS_PER_THREAD
            with ThreadPoolExecutor(calls_per_task) as pool:
                for system, user in batches:
                    for start in range(0, len(user), chunk_size):
                        prompts = (
                            messages.slice(start, chunk_size).to_pylist()
                            for messages in (system, user)
                        )
                        yield pa.array(list(pool.map(try_call, *prompts)), reply_type)

        system, user = self.prompt.messages(
            lit(self.filing_type), col("variable"), col("context")
        )
        chat_udf = arrow_udf(
            generate_replies, "body string, error_code string"
        ).asNondeterministic()
        return chat_udf(system, when(isnotnull("context"), user))
