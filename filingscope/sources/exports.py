"""Outputs for downstream tools: the results CSV, the chunk table and quarantined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, regexp_extract_all, when
from pyspark.sql.types import StructType

from filingscope.sources.files import check_replaceable, save
from filingscope.sources.schemas import CHUNKS_SCHEMA, RESULT_COLUMNS

RECORDS_PER_CSV_FILE = 100_000


def write_results_csv(results: DataFrame, path: str) -> None:
    """Write the six result columns as CSV with headers, overwriting any earlier export. Quoting follows RFC 4180."""
    check_replaceable(results.sparkSession, path, ".csv")
    formatted = results.select(*RESULT_COLUMNS).withColumn(
        "match", when(col("match"), "True").otherwise("False")
    )
    formatted.write.options(
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # A first field that starts with the comment character gets quoted, so choose one that is quoted anyway.
        comment="\r",
        maxRecordsPerFile=RECORDS_PER_CSV_FILE,
    ).csv(path, mode="overwrite")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw CSV ``record`` of an export, skipping headers. Line breaks inside quotes do not end a record."""
    records = regexp_extract_all("value", lit(r'((?:[^"\n]++|"[^"]*+")*+)\n'), 1)
    files = spark.read.text(path, wholetext=True)
    return (
        files.select(posexplode(records).alias("pos", "record"))
        .filter(col("pos") > 0)
        .drop("pos")
    )


def write_chunks(chunks: DataFrame, path: str) -> None:
    """Write one row per chunk as Parquet, overwriting any existing table."""
    check_replaceable(chunks.sparkSession, path, ".parquet")
    chunks.to(StructType.fromDDL(CHUNKS_SCHEMA)).write.parquet(path, mode="overwrite")


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHUNKS_SCHEMA).parquet(path)


def save_with_quarantine(df: DataFrame, is_valid: Column, path: str) -> DataFrame:
    """Write good rows to ``verdict=accepted`` and the others to ``verdict=quarantined``, in one pass.

    Returns all rows as read back.
    """
    verdict = when(is_valid, "accepted").otherwise("quarantined")
    return save(df.withColumn("verdict", verdict), path, "verdict").drop("verdict")
