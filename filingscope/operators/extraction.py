"""Extract values from ranked chunks."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    log2,
    md5,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
)

from filingscope.functions.columns import built_once
from filingscope.functions.values import canonical_forms
from filingscope.models.extractors import Extractor, pattern_values
from filingscope.operators.replies import with_parsed_reply
from filingscope.operators.resolve import EDITION
from filingscope.operators.retrieval import FILING_VARIABLE_KEY, build_context, top_hits
from filingscope.operators.sieve import semi_join
from filingscope.settings import DEFAULT_TOP_K, validate_top_k
from filingscope.sources.files import materialize, scratch_scope

SHOWN_CHUNKS_SCHEMA = (
    "array<struct<input_pos int, chunk_id string, score double, text_md5 string>>"
)

Step = Callable[[DataFrame], DataFrame]


@built_once
def _shown_chunks() -> Column:
    def build_record(hit: Column) -> Column:
        digest = md5(col("chunks")[hit["input_pos"]]["text"])
        return struct(hit["input_pos"], hit["chunk_id"], hit["score"], digest)

    return transform("picked", build_record).cast(SHOWN_CHUNKS_SCHEMA).alias("shown")


def plan_calls(rankings: DataFrame, hits: Column, *keep: str) -> DataFrame:
    """Plan one call per filing and variable with ``pattern, pool_size, context``, a ``hits`` count and ``shown`` chunks.

    The ``keep`` columns are passed through, as are ``edition`` and the ``unusable`` chunk count if present.
    """
    return rankings.withColumn("picked", hits).select(
        *FILING_VARIABLE_KEY,
        *keep,
        *[name for name in (EDITION, "unusable") if name in rankings.columns],
        "pattern",
        size("ranked").alias("pool_size"),
        build_context(col("picked")).alias("context"),
        size("picked").alias("hits"),
        _shown_chunks(),
    )


def call_key(extractor: Extractor) -> Column:
    """Return a cache key that two planned calls share only if their extractor inputs are identical."""
    input_columns = ["variable", "shown.text_md5"] + [
        "pattern"
    ] * extractor.uses_pattern
    return md5(to_json(struct(lit(extractor.name), *input_columns)))


def execute_calls(
    calls: DataFrame, extractor: Extractor, cached_body: Column | None = None
) -> DataFrame:
    """Replace each call's context with the raw and parsed model reply. Calls with a cached body skip the model."""
    body = col("reply.body")
    if cached_body is not None:
        calls = calls.withColumn("context", when(cached_body.isNull(), col("context")))
        body = coalesce(cached_body, body)
    replies = calls.withColumn("reply", extractor.reply()).select(
        "*", body.alias("body"), "reply.error_code"
    )
    parsed = with_parsed_reply(
        replies.drop("reply", "context", "pattern"), extractor.parse
    )
    return parsed.withColumn(
        "status", when(col("hits") == 0, "not_asked").otherwise(col("status"))
    )


@built_once
def offline_values(top_k: Column | int = DEFAULT_TOP_K) -> Column:
    """Run the pattern extractor directly on the top hits, skipping the round trip through a JSON reply."""
    return pattern_values(build_context(top_hits(top_k)), col("pattern"))


@built_once
def offline_forms() -> Column:
    return canonical_forms(offline_values())


def adaptive_top_k_values(initial_top_k: int = DEFAULT_TOP_K) -> Column:
    """Return ``struct<tries, top_k, values>``, doubling ``top_k`` until a value is found or no candidates remain."""

    def try_extract(tries: Column, top_k: Column) -> Column:
        return struct(
            tries.alias("tries"),
            top_k.alias("top_k"),
            offline_values(top_k).alias("values"),
        )

    def retry_if_empty(acc: Column, _: Column) -> Column:
        is_done = (size(acc["values"]) > 0) | (acc["top_k"] >= size("ranked"))
        return when(is_done, acc).otherwise(
            try_extract(acc["tries"] + 1, acc["top_k"] * 2)
        )

    retry_steps = sequence(lit(0), log2(size("ranked") + 1).cast("int"))
    return aggregate(
        retry_steps,
        try_extract(lit(1), lit(validate_top_k(initial_top_k))),
        retry_if_empty,
    )


def extract_with_adaptive_top_k(
    rank: Step, extract: Step, filings: DataFrame, initial_top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Apply the ``adaptive_top_k_values`` strategy to any extractor, returning ``filing_id, variable, pool_size, last``.

    A model cannot be called from inside an expression, so each attempt is a separate pass: ``rank`` receives the
    pending filings and ``extract`` receives their ``plan_calls`` output. A failed or unparsable reply counts as empty.
    """
    top_k = validate_top_k(initial_top_k)
    completed = []
    pending = None
    while pending is None or not pending.isEmpty():
        calls = plan_calls(
            rank(filings if pending is None else semi_join(filings, pending)),
            top_hits(top_k),
        )
        if pending is not None:
            calls = calls.join(pending, FILING_VARIABLE_KEY, "left_semi")
        attempt = struct(
            lit(len(completed) + 1).alias("tries"), lit(top_k).alias("top_k"), "values"
        ).alias("last")
        with scratch_scope(filings.sparkSession) as in_outer_scope:
            results = in_outer_scope(
                materialize,
                extract(calls).select(*FILING_VARIABLE_KEY, "pool_size", attempt),
            )
        needs_retry = (size("last.values") == 0) & (col("pool_size") > top_k)
        completed.append(results.filter(~needs_retry))
        pending = materialize(results.filter(needs_retry).select(*FILING_VARIABLE_KEY))
        top_k = 2 * top_k
    return reduce(DataFrame.unionByName, completed)
