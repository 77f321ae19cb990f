"""Readers and writers for the corpus, partitioned by year and split so that a run opens only the files it needs."""

import re
import zlib
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    from_json,
    inline_outer,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from filingscope.settings import DEFAULT_SPLITS
from filingscope.sources.files import file_sizes, glob, materialize
from filingscope.sources.schemas import FILINGS_SCHEMA, TEXT_COLUMNS

# Schema of a delivered JSON line. The provider's own filing ID, if any, is only passed through.
RAW_FILING_SCHEMA = (
    "source_id bigint, filename string, cik string, "
    + "".join(f"{column.replace('a', 'A')} string, " for column in TEXT_COLUMNS)
    + "landed_at timestamp_ntz"
)

_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}
_LINE_OPTIONS = _JSON_OPTIONS | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "fault",
    "allowSingleQuotes": False,
}
_DELIVERED_FILES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "bytes": pa.int64(),
        "year": pa.int32(),
        "split": pa.string(),
        "first_id": pa.int64(),
    }
)
_STANDARD_SPLITS = ("train", "validation", "test")
_YEAR_CODES = 1 << 16
_SPLIT_CODES = 1 << 11
_PLACES = 1 << 36
# The partition directory name Spark uses for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File extensions that Spark recognizes as compressed.
_COMPRESSION_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|lz4|snappy|zst)$"
_DELIVERY_PATH_PATTERN = re.compile(
    r"(?:year=)?(?P<year>-?[0-9]{1,10})/(?![._])(?:split=)?(?P<split>[^/]+?)(?:/[^/]+)?"
    rf"\.json(?:l|lines)?(?:{_COMPRESSION_SUFFIX_PATTERN})?"
)


def _first_id(year: int, split: str) -> int:
    """Return a partition's first filing ID. It depends only on year and split, so IDs are stable across later loads."""
    hashed_code = len(_STANDARD_SPLITS) + zlib.crc32(split.encode()) % (
        _SPLIT_CODES - len(_STANDARD_SPLITS)
    )
    split_code = (
        _STANDARD_SPLITS.index(split) if split in _STANDARD_SPLITS else hashed_code
    )
    return (year % _YEAR_CODES * _SPLIT_CODES + split_code) * _PLACES


def position_in_split(filing_id: Column | str) -> Column:
    """Return an ingested filing's zero-based position among the delivered lines of its year and split."""
    return pmod(filing_id, lit(_PLACES))


def uncompressed_name(file: Column | str) -> Column:
    """Strip the compression extension, so that a compressed copy of a file is not treated as a new delivery."""
    return regexp_replace(file, _COMPRESSION_SUFFIX_PATTERN, "")


def list_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty ``<year>/<split>.jsonl*`` and ``<year>/<split>/*.json*`` files without opening them.

    Returns each ``file``'s relative path, its ``bytes, year, split``, and the ``first_id`` of that year and split.
    The last three are null for files that are not valid deliveries: files outside a year folder or inside a hidden
    one, incomplete transfers with an extension such as ``.part``, and compressed duplicates of another file.
    """
    if not glob(spark, path):
        raise FileNotFoundError(f"there is no folder {path}")
    files, seen_names = [], set()
    for depth, pattern in ((2, "*/[^._]*.jsonl*"), (3, "*/*/[^._]*.json*")):
        for full_path, size in sorted(file_sizes(spark, f"{path}/{pattern}").items()):
            relative_path = "/".join(full_path.split("/")[-depth:])
            files.append({"file": relative_path, "bytes": size})
            name = re.sub(_COMPRESSION_SUFFIX_PATTERN, "", relative_path)
            path_match = _DELIVERY_PATH_PATTERN.fullmatch(relative_path)
            if path_match and size and name not in seen_names:
                year = int(path_match["year"])
                split = unquote(path_match["split"]).replace(
                    _HIVE_DEFAULT_PARTITION, ""
                )
                files[-1] |= {
                    "year": year,
                    "split": split,
                    "first_id": _first_id(year, split),
                }
                seen_names.add(name)
    return spark.createDataFrame(
        pa.Table.from_pylist(files, _DELIVERED_FILES_SCHEMA)
    ).filter(col("bytes") > 0)


def _parse_json_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each non-blank line's location with its parsed ``filing``, or with its ``raw`` text if it is malformed."""
    lines = spark.read.text(
        [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
    ).filter(r"value rlike '\\S'")
    indexed_lines = lines.select(
        col("_metadata.file_path").alias("address"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        "value",
    )
    # Spark's parser ignores trailing content after a JSON value. It reaches this sentinel field only if there is none.
    wrapped = concat(lit('{"filing":'), "value", lit(',"whole":true}'))
    parsed = from_json(
        wrapped,
        f"filing struct<{RAW_FILING_SCHEMA}>, whole boolean, fault string",
        _LINE_OPTIONS,
    )
    is_valid = (
        col("whole") & isnull("fault") & isnotnull("filing") & is_valid_utf8("value")
    )
    output_cols = {
        "filing": when(is_valid, col("filing")),
        "raw": when(is_valid, None).otherwise(col("value")),
    }
    return (
        indexed_lines.select("*", inline_outer(array(parsed)))
        .withColumns(output_cols)
        .drop("value", "whole", "fault")
    )


def read_deliveries(path: str, files: DataFrame) -> DataFrame:
    """Read delivered files into one row per non-blank line, with its ``file``, ``line``, year and split.

    ``files`` is the materialized output of ``list_delivered_files``. A line holding one JSON object that matches the
    schema populates the filing columns; any other line keeps its ``raw`` text. Each ``filing_id`` is assigned
    sequentially from ``first_id``, in file name order within a year and split, since the first filing is the one used.
    Large files are parsed in parallel, and only the per-block line counts are aggregated.
    """
    lines = materialize(
        _parse_json_lines(
            files.sparkSession, [f"{path}/{row.file}" for row in files.collect()]
        )
    )
    decoded_path = url_decode(replace("address", lit("+"), lit("%2B")))

    def block_offset(*partition_cols: str) -> Column:
        preceding_lines = F.sum("lines").over(
            Window.partitionBy(*partition_cols).orderBy("file", "block")
        ) - col("lines")
        return preceding_lines - col("first_serial")

    blocks = (
        lines.groupBy("address", "block")
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .withColumn(
            "file",
            explode(
                array(*[substring_index(decoded_path, "/", -depth) for depth in (2, 3)])
            ),
        )
        .join(files, "file")
        .withColumns(
            {
                "to_id": col("first_id") + block_offset("first_id"),
                "to_line": 1 + block_offset("first_id", "file"),
            }
        )
    )
    return lines.join(materialize(blocks), ["address", "block"]).select(
        (col("serial") + col("to_id")).alias("filing_id"),
        *[
            col("filing")[name].alias(name.lower())
            for name in lines.schema["filing"].dataType.names
        ],
        "year",
        "split",
        "file",
        (col("serial") + col("to_line")).alias("line"),
        "raw",
    )


def land_corpus(filings: DataFrame, path: str, file_format: str = "json") -> None:
    # Rebalancing writes few files per partition while still splitting a large year across many tasks.
    rebalanced = filings.hint("rebalance", "year", "split")
    rebalanced.write.partitionBy("year", "split").format(file_format).mode(
        "append"
    ).save(path)


def read_corpus(
    path: str,
    requests: DataFrame,
    splits: Sequence[str] = DEFAULT_SPLITS,
    file_format: str = "json",
) -> DataFrame:
    """Read the filings of the given splits for the years in ``requests``."""
    spark = requests.sparkSession
    available_years = [
        int(folder.rpartition("=")[2]) for folder in glob(spark, f"{path}/year=[-0-9]*")
    ]
    years = [
        row.year
        for row in requests.select("year")
        .filter(col("year").isin(available_years))
        .distinct()
        .collect()
    ]
    reader = (
        spark.read.schema(FILINGS_SCHEMA).format(file_format).options(**_JSON_OPTIONS)
    )
    return reader.load(path).filter(
        col("year").isin(years) & col("split").isin(*splits)
    )
