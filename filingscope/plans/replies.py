"""Jobs that parse the chat reply log and validate replies without labels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    position,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import coalesce_zero
from filingscope.functions.text import clean_text
from filingscope.functions.values import (
    canonical,
    canonical_forms,
    format_values,
    names,
)
from filingscope.inputs import Inputs
from filingscope.operators.chunking import has_chunks, with_chunks
from filingscope.operators.evidence import with_evidence
from filingscope.operators.replies import parse_distinct_replies, latest_replies
from filingscope.operators.retrieval import lowered_texts
from filingscope.operators.rows import (
    cross_join_settings,
    filter_without_pushdown,
    unnest,
)
from filingscope.operators.sieve import semi_join
from filingscope.operators.skew import HotKeys, salted_join_filings, salted_join
from filingscope.sources.exports import save_with_quarantine
from filingscope.sources.files import materialize, output_folder, report_folder
from filingscope.sources.schemas import CASE_KEY, RUN_KEY


def parse_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the values from every logged reply. Failed and unparsable replies are quarantined with their raw body."""
    is_valid = col("status") == "ok"
    parsed = parse_distinct_replies(Inputs(spark, data_dir).replies).withColumn(
        "body", when(~is_valid, col("body"))
    )
    return save_with_quarantine(
        parsed, is_valid, report_folder(output_folder(spark, out_dir), "parsed_replies")
    ).select(
        "reply_id",
        "status",
        size("values").alias("value_count"),
        format_values("values").alias("extracted_values"),
        "echoed_variable",
        "quote",
    )


def extraction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls, malformed JSON, empty answers and missing or renamed variables per model and variable."""
    is_valid = col("status") == "ok"
    return (
        parse_distinct_replies(Inputs(spark, data_dir).replies, "model", "variable")
        .groupBy("model", "variable")
        .agg(
            count("*").alias("replies"),
            count_if(col("status") == "failed").alias("failed"),
            count_if(col("status") == "unparsable").alias("unparsable"),
            count_if(is_valid & (size("values") == 0)).alias("no_values"),
            count_if(is_valid & isnull("echoed_variable")).alias("echo_missing"),
            count_if(is_valid & (col("echoed_variable") != col("variable"))).alias(
                "echo_renamed"
            ),
        )
        .withColumn("error_rate", (col("failed") + col("unparsable")) / col("replies"))
    )


def get_latest_case_extractions(inputs: Inputs) -> DataFrame:
    """Return ``attempts, reply_id, status, values, retry`` for every resolved request and variable."""
    attempts = inputs.replies.groupBy(*CASE_KEY).agg(
        count_distinct("reply_id").alias("attempts")
    )
    runs = inputs.per_run(
        inputs.chosen_filings.select(
            "filing_id", has_chunks(inputs.filings).alias("has_chunks")
        )
    )
    cases = cross_join_settings(
        runs, [{"variable": name} for name in inputs.variable_names], "variable string"
    )
    status = coalesce("status", lit("missing"))
    return cases.join(
        latest_replies(inputs.replies).join(attempts, CASE_KEY), CASE_KEY, "left"
    ).select(
        *CASE_KEY,
        coalesce_zero("attempts").alias("attempts"),
        "reply_id",
        status.alias("status"),
        "values",
        ((status != "ok") & col("has_chunks")).alias("retry"),
    )


def latest_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest extraction for every resolved request and variable, and whether it needs a retry."""
    latest = get_latest_case_extractions(Inputs(spark, data_dir))
    return latest.withColumn("values", format_values("values")).withColumnRenamed(
        "values", "extracted_values"
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the values of each latest reply in order of first occurrence, since models can repeat values."""
    mentions = unnest(
        latest_replies(Inputs(spark, data_dir).replies), "values", CASE_KEY, "value"
    ).dropna(subset=["value"])
    value_counts = mentions.groupBy(*CASE_KEY, "value").agg(
        F.min("pos").alias("pos"), count("*").alias("occurrences")
    )
    value_pos = row_number().over(Window.partitionBy(*CASE_KEY).orderBy("pos")) - 1
    return value_counts.select(
        *CASE_KEY, value_pos.alias("value_pos"), "value", col("occurrences").cast("int")
    )


def consensus_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values found in more than half of a case's valid replies, using their most common spelling."""
    replies = Inputs(spark, data_dir).replies
    valid_replies = materialize(
        parse_distinct_replies(replies, *CASE_KEY)
        .filter(col("status") == "ok")
        .select(*CASE_KEY, "values")
    )

    def build_mention(value: Column) -> Column:
        return struct(canonical(value).alias("form"), value.alias("spelling"))

    # Sorting makes spellings of the same canonical value adjacent, so only the first in each reply counts as a vote.
    mentions = valid_replies.select(
        *CASE_KEY,
        sort_array(transform(array_distinct("values"), build_mention)).alias(
            "mentions"
        ),
    )
    flagged_mentions = transform(
        "mentions",
        lambda mention, pos: mention.withField(
            "votes", ~mention["form"].eqNullSafe(get("mentions", pos - 1)["form"])
        ),
    )
    votes = (
        unnest(mentions, flagged_mentions, CASE_KEY, "mention")
        .filter(isnotnull("mention.form"))
        .groupBy(*CASE_KEY, "mention.form", "mention.spelling")
        .agg(count("*").alias("uses"), count_if("mention.votes").alias("votes"))
        .groupBy(*CASE_KEY, "form")
        .agg(
            min_by("spelling", struct(-col("uses"), "spelling")).alias("value"),
            F.sum("votes").alias("votes"),
        )
    )
    reply_counts = valid_replies.groupBy(*CASE_KEY).agg(count("*").alias("voters"))
    vote_totals = HotKeys(valid_replies, CASE_KEY).join(votes, reply_counts)
    return vote_totals.filter(2 * col("votes") > col("voters")).select(
        *CASE_KEY, "value", "votes", "voters"
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return values that make up at least ``min_share`` of a variable's text answers, to detect boilerplate.

    Counts come from a fixed-size frequent-items sketch per variable, so the long tail of rare answers is never
    shuffled. The threshold is lowered by a margin well above the sketch's error to avoid false negatives.
    """
    threshold = 0.75 * min_share
    replies = parse_distinct_replies(Inputs(spark, data_dir).replies, "variable")
    texts = replies.select(
        "variable", explode(names(canonical_forms("values"))).alias("value")
    )
    sketch = call_function(
        "approx_top_k", col("value"), lit(int(2 / threshold)), lit(int(100 / min_share))
    )
    return (
        texts.groupBy("variable")
        .agg(sketch.alias("frequent"), count("*").alias("total"))
        .select("variable", inline("frequent").alias("value", "occurrences"), "total")
        .filter(col("occurrences") >= threshold * col("total"))
    )


def value_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each value in the latest replies appears in its filing. Ungrounded values may be hallucinated."""
    inputs = Inputs(spark, data_dir)
    non_blank_values = F.filter(
        array_distinct("values"), lambda value: canonical(value).isNotNull()
    )
    values = latest_replies(
        inputs.replies, only=inputs.resolved.select(*RUN_KEY, "filing_id")
    )
    values = materialize(
        values.select(*CASE_KEY, "filing_id", explode(non_blank_values).alias("value"))
    )
    return with_evidence(values, inputs.requested_corpus).select(
        *CASE_KEY,
        "value",
        "filing_id",
        isnotnull("first_chunk_id").alias("grounded"),
        "first_chunk_id",
    )


def quote_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each reply's supporting quote in its filing, ignoring differences in case and whitespace."""
    inputs = Inputs(spark, data_dir)
    quotes = parse_distinct_replies(inputs.replies, *RUN_KEY).select(
        "reply_id", *RUN_KEY, lower(clean_text("quote")).alias("quote")
    )
    quotes = HotKeys(inputs.replies, RUN_KEY).join(
        filter_without_pushdown(quotes, col("quote") != ""), inputs.resolved
    )
    quotes = materialize(quotes.select("reply_id", "filing_id", "quote"))
    chunked = with_chunks(semi_join(inputs.requested_corpus, quotes))
    searchable = chunked.select(
        "filing_id", arrays_zip("chunks.chunk_id", lowered_texts()).alias("chunks")
    )
    # Reruns produce the same quotes, so deduplicate before searching.
    searches = salted_join_filings(quotes.drop("reply_id").distinct(), searchable)
    first_match = get("found", 0)
    locations = searches.withColumn(
        "found",
        F.filter("chunks", lambda chunk: chunk["lowered"].contains(col("quote"))),
    ).select(
        "filing_id",
        "quote",
        size("found").alias("found_in"),
        first_match["chunk_id"].alias("chunk_id"),
        (position("quote", first_match["lowered"]) - 1).alias("char_offset"),
    )
    joined = salted_join(quotes, locations, ["filing_id", "quote"])
    return joined.select("reply_id", "filing_id", "found_in", "chunk_id", "char_offset")
