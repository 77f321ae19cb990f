"""Jobs that load, validate and extend the manually annotated labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from filingscope.functions.values import canonical, format_values
from filingscope.inputs import Inputs
from filingscope.operators.evidence import resolve_labels, with_evidence
from filingscope.operators.replies import latest_replies
from filingscope.operators.resolve import deduplicate_directory
from filingscope.operators.rows import top_per_key
from filingscope.operators.skew import HotKeys, salted_join
from filingscope.sources.exports import save_with_quarantine
from filingscope.sources.files import materialize, output_folder, report_folder
from filingscope.sources.label_csv import validate_uploads
from filingscope.sources.schemas import CASE_KEY, LABEL_LINES_SCHEMA, LABELS_SCHEMA
from filingscope.stores.batches import GroupTable


def _load_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    lines = validate_uploads(uploads).to(StructType.fromDDL(LABEL_LINES_SCHEMA))
    return save_with_quarantine(
        lines, col("status") == "ok", report_folder(folder, "label_lines")
    )


def label_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every uploaded label line with its status. Valid lines are saved; invalid ones are quarantined as is."""
    lines = _load_uploads(
        Inputs(spark, data_dir).uploads, output_folder(spark, out_dir)
    )
    return lines.select("upload_id", "line_no", "status", *CASE_KEY, "value")


def label_table(spark: SparkSession, path: str) -> GroupTable:
    """Open the persistent label table. Labels with no associated upload are treated as the oldest."""
    return GroupTable(
        spark,
        path,
        f"{LABELS_SCHEMA}, uploaded_at timestamp_ntz, upload_id bigint",
        CASE_KEY,
    )


def merge_label_lines(table: GroupTable, lines: DataFrame) -> None:
    """Upsert each case's labels from its latest upload in ``lines``, replacing existing labels only if older."""
    version = struct("uploaded_at", "upload_id")
    incoming = lines.groupBy(*CASE_KEY).agg(F.max(version).alias("offered"))
    existing = (
        table.history()
        .filter(isnotnull("upload_id"))
        .groupBy(*CASE_KEY)
        .agg(F.max(version).alias("held"))
    )
    updates = incoming.join(existing, CASE_KEY, "left").filter(
        isnull("held") | (col("offered") > col("held"))
    )
    table.write(
        salted_join(
            lines,
            updates.select(*CASE_KEY, "offered.upload_id"),
            [*CASE_KEY, "upload_id"],
        )
    )


def label_upload_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded labels by company, year and variable, and return the resulting label table."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    table = label_table(spark, f"{folder}/labels")
    table.write(inputs.labels, batch=1)
    merge_label_lines(
        table, _load_uploads(inputs.uploads, folder).filter(col("status") == "ok")
    )
    return table.read().select(*CASE_KEY, "value", "upload_id")


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that are duplicated or can never be scored or matched, each with its first failed check."""
    inputs = Inputs(spark, data_dir)
    label_counts = inputs.labels.groupBy(*CASE_KEY, "value").agg(
        count("*").alias("copies")
    )
    labels = materialize(label_counts.withColumn("form", canonical("value")))
    duplicates = (
        labels.groupBy(*CASE_KEY, "form")
        .agg(F.sum("copies").alias("equal"))
        .filter(col("equal") > 1)
    )
    tickers = deduplicate_directory(inputs.directory).select(
        col("ticker").alias("company"), "cik"
    )
    hot_keys = HotKeys(labels, ["company"])
    problem = (
        when(isnull("company") | isnull("year") | isnull("variable"), "incomplete")
        .when(col("company") != upper("company"), "company_case")
        .when(isnull("cik"), "unknown_ticker")
        .when(isnull("in_catalog"), "unknown_variable")
        .when(isnull("form"), "blank_value")
        .when(isnotnull("equal"), "repeated")
    )
    enriched = hot_keys.join(
        hot_keys.join(labels, duplicates, [*CASE_KEY, "form"], "left"),
        tickers,
        how="left",
    )
    return (
        HotKeys(labels, ["variable"])
        .join(
            enriched,
            inputs.catalog.select("variable", lit(True).alias("in_catalog")),
            how="left",
        )
        .select(*CASE_KEY, "value", "copies", problem.alias("problem"))
        .dropna(subset=["problem"])
    )


def label_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each labelled value in its filing, to validate labels and provide relevance judgments for retrieval."""
    inputs = Inputs(spark, data_dir)
    return with_evidence(
        resolve_labels(inputs.labels, inputs.resolved), inputs.requested_corpus
    ).select(
        *CASE_KEY,
        "value",
        "filing_id",
        size("evidence").alias("evidence_chunks"),
        "first_chunk_id",
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_group: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of unlabelled extractions to label next, up to ``per_group`` per model and variable.

    ``weight`` is the number of candidates that each sampled row represents.
    """
    inputs = Inputs(spark, data_dir)
    group_cols = ["model", "variable"]
    candidates = materialize(
        latest_replies(inputs.replies)
        .filter(size("values") > 0)
        .join(inputs.labels.select(*CASE_KEY).distinct(), CASE_KEY, "left_anti")
        .select(
            "reply_id",
            "model",
            *CASE_KEY,
            format_values("values").alias("extracted_values"),
        )
    )
    weights = candidates.groupBy(*group_cols).agg(
        (count("*") / least(count("*"), lit(per_group))).alias("weight")
    )
    sampled = top_per_key(
        candidates, group_cols, per_group, xxhash64(lit(seed), *CASE_KEY), "reply_id"
    )
    return sampled.join(weights, group_cols).select(*candidates.columns, "weight")
