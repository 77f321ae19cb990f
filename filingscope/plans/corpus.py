"""Jobs that profile the corpus. Each reads the text once and shuffles only counts, sketches or vectors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    percentile_approx,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import array_sum, coalesce_zero
from filingscope.functions.identifiers import normalize_cik
from filingscope.functions.text import tokens, word_count
from filingscope.functions.vectors import cosine
from filingscope.inputs import Inputs
from filingscope.operators.chunking import (
    chunk_count,
    embed_all,
    valid_sections,
    explode_sections,
    with_embeddings,
)
from filingscope.operators.rows import first_per_key, unnest
from filingscope.settings import DEFAULT_SPLITS, TARGET_SECTIONS

QUANTILE_ACCURACY = 1000
SKETCH_LOG_SIZE = 14


def corpus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filers, valid sections and filers missing from the train split, by year and split."""
    corpus = Inputs(spark, data_dir).corpus
    num_chunks = array_sum(
        transform(
            transform("kept.text", word_count), lambda num_words: chunk_count(num_words)
        )
    )
    filings = corpus.withColumn("kept", valid_sections(corpus)).select(
        "year",
        "split",
        normalize_cik("cik").alias("filer"),
        "kept.section",
        num_chunks.alias("chunks"),
    )
    count_exprs = {
        **{
            f"with_{name.lower()}": count_if(array_contains("section", name))
            for name in TARGET_SECTIONS
        },
        "no_chunks": count_if(col("chunks") == 0),
        "chunks": F.sum("chunks"),
    }
    filer_counts = filings.groupBy("year", "filer", "split").agg(
        count("*").alias("filings"),
        *[expr.alias(name) for name, expr in count_exprs.items()],
    )
    in_train = bool_or(col("split").isin(*DEFAULT_SPLITS)).over(
        Window.partitionBy("year", "filer")
    )
    return (
        filer_counts.withColumn("in_train", in_train)
        .groupBy("year", "split")
        .agg(
            F.sum("filings").alias("filings"),
            count("filer").alias("filers"),
            coalesce_zero(F.sum(when(isnull("filer"), col("filings")))).alias(
                "no_filer"
            ),
            count_if(isnotnull("filer") & ~col("in_train")).alias("not_in_train"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
    )


def section_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each section's drift from the filer's previous report, to prioritize filings for review."""
    corpus = Inputs(spark, data_dir).corpus
    filings = corpus.select(
        "filing_id",
        normalize_cik("cik").alias("filer"),
        "year",
        valid_sections(corpus).alias("kept"),
    )
    # Embed before deduplicating by filer and year: the extra embeddings cost less than shuffling all the text.
    embedded = with_embeddings(
        filings.filter(isnotnull("filer")), "vector", "kept", embed_all
    ).select(
        "filing_id",
        "filer",
        "year",
        "kept.section",
        transform("kept.text", word_count).alias("words"),
        "vector",
    )
    deduplicated = first_per_key(embedded, ["filer", "year"], "filing_id")
    sections = unnest(
        deduplicated,
        arrays_zip("section", "words", "vector"),
        ["filer", "year"],
        "part",
    )
    previous = lag(struct("year", "words", "vector")).over(
        Window.partitionBy("filer", "section").orderBy("year")
    )
    return (
        sections.select("filer", "year", "part.*")
        .withColumn("earlier", previous)
        .filter(isnotnull("earlier"))
        .select(
            "filer",
            "year",
            "section",
            col("earlier.year").alias("previous_year"),
            cosine("vector", "earlier.vector").alias("similarity"),
            (col("words") - col("earlier.words")).alias("word_change"),
        )
    )


def approx_section_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate section length quantiles by year, to choose chunk sizes and estimate embedding cost."""
    return (
        explode_sections(Inputs(spark, data_dir).corpus, ["year"])
        .filter("kept")
        .groupBy("year", "section")
        .agg(
            count("*").alias("sections"),
            F.max("words").alias("max_words"),
            percentile_approx("words", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                f"p{percentile}_words": col("quantiles")[pos]
                for pos, percentile in enumerate((50, 90, 99))
            }
        )
        .drop("quantiles")
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each section's yearly and cumulative vocabulary size, to size the offline embedder.

    One HyperLogLog sketch is built per year and section, and the cumulative estimate merges those sketches.
    """
    sections = explode_sections(Inputs(spark, data_dir).corpus, ["year"]).filter("kept")
    sketches = (
        sections.select("year", "section", explode_outer(tokens("text")).alias("token"))
        .groupBy("year", "section")
        .agg(
            count("token").alias("tokens"),
            hll_sketch_agg("token", SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("section").orderBy("year")
    )
    return sketches.select(
        "year",
        "section",
        "tokens",
        hll_sketch_estimate("sketch").alias("distinct_tokens"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )
