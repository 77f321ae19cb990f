"""Jobs that maintain the ticker directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    min_by,
    regexp_replace,
    substr,
    upper,
    when,
)

from filingscope.functions.identifiers import pad_cik
from filingscope.inputs import Inputs
from filingscope.operators.components import connected_components
from filingscope.operators.resolve import deduplicate_directory
from filingscope.operators.rows import first_per_key, last_per_key
from filingscope.operators.skew import salted_join
from filingscope.sources.directory_json import validate_downloads, valid_entries
from filingscope.sources.exports import save_with_quarantine
from filingscope.sources.files import materialize, output_folder, report_folder
from filingscope.stores.batches import UpsertTable

_DOWNLOAD_ORDER = ("fetched_at", "download_id")


def ticker_directory_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each directory download's valid entries in document order, quarantining invalid bodies and entries."""
    validated = validate_downloads(
        Inputs(spark, data_dir).downloads.select("download_id", "body")
    )
    path = report_folder(output_folder(spark, out_dir), "directory_entries")
    return valid_entries(save_with_quarantine(validated, isnull("reason"), path))


def current_directory(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding each ticker's current entry. Entries with no source download sort as the oldest."""
    schema = "ticker string, cik string, title string, fetched_at timestamp_ntz, download_id bigint"
    return UpsertTable(spark, path, schema, ["ticker"], _DOWNLOAD_ORDER)


def merge_downloads(table: UpsertTable, downloads: DataFrame) -> None:
    """Upsert downloads into ``current_directory``. The merge is idempotent and handles out-of-order delivery."""
    entries = valid_entries(validate_downloads(downloads)).withColumn(
        "ticker", upper("ticker")
    )
    table.write(last_per_key(entries, ["ticker"], *_DOWNLOAD_ORDER, -col("entry_pos")))


def ticker_directory_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all downloads and return one entry per ticker, with its change type relative to the stored directory."""
    inputs = Inputs(spark, data_dir)
    table = current_directory(
        spark, f"{output_folder(spark, out_dir)}/ticker_directory"
    )
    existing = deduplicate_directory(inputs.directory)
    table.write(existing, batch=1)
    merge_downloads(table, inputs.downloads)
    change_type = when(isnull("stored_cik"), "inserted").when(
        col("stored_cik") != col("cik"), "updated"
    )
    return (
        table.read()
        .join(
            existing.select("ticker", col("cik").alias("stored_cik")), "ticker", "left"
        )
        .select(
            "ticker",
            "cik",
            "title",
            "download_id",
            change_type.otherwise("kept").alias("change"),
        )
    )


def filer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all historically linked tickers and CIKs into connected components, to track companies across renames."""
    inputs = Inputs(spark, data_dir)
    directory_edges = inputs.directory.select(
        "ticker", pad_cik("cik_str").alias("cik")
    ).dropna()
    edges = directory_edges.union(
        valid_entries(validate_downloads(inputs.downloads.select("body"))).select(
            "ticker", "cik"
        )
    )
    # The prefixes prevent ticker/CIK collisions and ensure that the minimum node of every component is a CIK.
    edge_cols = concat(lit("t"), upper("ticker")).alias("node"), concat(
        lit("c"), "cik"
    ).alias("parent")
    components = connected_components(materialize(edges.select(*edge_cols)))
    is_ticker = col("node").startswith("t")
    component_sizes = components.groupBy("parent").agg(
        count_if(is_ticker).alias("tickers"), (count_if(~is_ticker) + 1).alias("ciks")
    )
    return salted_join(
        components.filter(is_ticker), component_sizes, ["parent"]
    ).select(
        substr("node", lit(2)).alias("ticker"),
        substr("parent", lit(2)).alias("group_cik"),
        "tickers",
        "ciks",
    )


def ticker_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a listed ticker for each unknown ticker, so that its requests can be resubmitted.

    The input is normalized to uppercase alphanumerics and matched against tickers first, then company names.
    ``alternatives`` counts the other tickers that match equally well.
    """
    inputs = Inputs(spark, data_dir)
    entries = deduplicate_directory(inputs.directory)

    def normalize(col_name: str) -> Column:
        return regexp_replace(upper(col_name), r"[^\p{L}\p{N}]", "")

    match_keys = create_map(
        lit("ticker"), normalize("ticker"), lit("title"), normalize("title")
    )
    candidates = (
        entries.select(
            "ticker", "entry_pos", explode(match_keys).alias("matched_on", "skeleton")
        )
        .filter(col("skeleton") != "")
        .groupBy("skeleton", "matched_on")
        .agg(
            min_by("ticker", "entry_pos").alias("suggestion"),
            (count("*") - 1).alias("alternatives"),
        )
    )
    request_counts = inputs.requests.groupBy(upper("company").alias("ticker")).agg(
        count_distinct("request_id").alias("requests")
    )
    unmatched = materialize(
        request_counts.join(entries, "ticker", "left_anti").withColumn(
            "skeleton", normalize("ticker")
        )
    )
    return salted_join(
        unmatched, first_per_key(candidates, ["skeleton"], "matched_on"), ["skeleton"]
    ).select(
        col("ticker").alias("company"),
        "requests",
        "suggestion",
        "matched_on",
        "alternatives",
    )
