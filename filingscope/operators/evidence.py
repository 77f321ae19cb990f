"""Find the chunks of a filing that mention a value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    concat,
    explode_outer,
    get,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import built_once
from filingscope.functions.values import (
    canonical,
    extract_number,
    strip_currency_formatting,
)
from filingscope.operators.chunking import with_chunks
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import HotKeys, salted_join_filings
from filingscope.sources.files import materialize
from filingscope.sources.schemas import CASE_KEY, RUN_KEY

# Prefix that a word must match to be a candidate for numeric parsing.
NUMBER_START = r"[-+.,$]*+(?:[0-9]|[iI][,$]*+[nN][,$]*+[fF])"


def word_number(word: Column) -> Column:
    """Parse a word as a number, ignoring trailing punctuation. Return null if it is not numeric."""
    return extract_number(rtrim(word, lit(".,;:")))


def extract_numbers(text: Column) -> Column:
    """Return the numbers parsed from the distinct words of a cleaned text."""
    words = regexp_extract_all(
        concat(lit(" "), text), lit(f" ({NUMBER_START}[^ ]*+)"), 1
    )
    return array_compact(transform(array_distinct(words), word_number))


@built_once
def _chunk_mentions() -> Column:
    def extract_mentions(chunk: Column, pos: Column) -> Column:
        return struct(
            pos.alias("input_pos"),
            chunk["chunk_id"].alias("chunk_id"),
            extract_numbers(chunk["text"]).alias("numbers"),
            strip_currency_formatting(lower(chunk["text"])).alias("text"),
        )

    return transform("chunks", extract_mentions).alias("statements")


@built_once
def _evidence_positions() -> Column:
    def mentions_value(chunk: Column) -> Column:
        number = col("form.number")
        text = col("form.text")
        numeric_match = when(
            number.isNotNull(), array_contains(chunk["numbers"], number)
        )
        return numeric_match.when(text != "", chunk["text"].contains(text))

    return F.filter("statements", mentions_value)["input_pos"]


def with_evidence(
    values: DataFrame, filings: DataFrame, value_column: str = "value"
) -> DataFrame:
    """Add each value's canonical ``form``, the positions of matching chunks as ``evidence``, and ``first_chunk_id``.

    Numbers match whole words, so ``11,200`` does not match 1200. Text matches as a substring, ignoring case, commas
    and dollar signs. ``values`` should be materialized.
    """
    searchable = with_chunks(semi_join(filings, values)).select(
        "filing_id", _chunk_mentions()
    )
    return (
        salted_join_filings(
            values.withColumn("form", canonical(value_column)), searchable
        )
        .withColumn("evidence", _evidence_positions())
        .withColumn("first_chunk_id", get("statements", get("evidence", 0))["chunk_id"])
        .drop("statements")
    )


def resolve_labels(labels: DataFrame, resolved_runs: DataFrame) -> DataFrame:
    """Materialize the deduplicated, non-null labels of resolved runs with their ``filing_id``."""
    distinct = labels.select(*CASE_KEY, "value").dropna().distinct()
    return materialize(
        HotKeys(labels, RUN_KEY).join(
            distinct, resolved_runs.select(*RUN_KEY, "filing_id")
        )
    )


def relevant_chunks(labels: DataFrame, filings: DataFrame) -> DataFrame:
    """Return ``filing_id, variable, relevant``: the positions of chunks matching any label from ``resolve_labels``."""
    positions = with_evidence(labels, filings).select(
        "filing_id", "variable", explode_outer("evidence").alias("pos")
    )
    return positions.groupBy("filing_id", "variable").agg(
        collect_set("pos").alias("relevant")
    )
