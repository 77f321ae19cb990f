"""Read and write WARC files (ISO 28500) on any file system that Spark supports.

Each record is a row with two binary columns. ``head`` holds the raw WARC header and any HTTP header, including their
terminating blank lines. ``payload`` holds the rest of the content block.
"""

import gzip
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    greatest,
    isnotnull,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    sha1,
    sort_array,
    struct,
    substring,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from filingscope.functions.columns import let
from filingscope.operators.skew import salted_join
from filingscope.sources.files import glob, materialize, move, scratch_scope
from filingscope.sources.pieces import (
    FRAGMENT_ORDER,
    read_fragments,
    with_preceding_aggregate,
)

BLANK_LINE = b"\r\n\r\n"
ROW_FIELD = "Source-Row-ID"

_RECORDS_SCHEMA = "file string, offset bigint, head binary, payload binary"
_RECORDS_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
_RECORD_BOUNDARY = BLANK_LINE + b"WARC/"
# This suffix of the record boundary cannot overlap itself, so tasks find the same split points from any start offset.
_SPLIT_DELIMITER = "\nWARC/"
_VERSION_LINE = re.compile(rb"WARC/[0-9]\.[0-9]+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http\b", re.IGNORECASE
)
_MEMBER_BYTES = (1 << 24) - 1
_MAX_ROW_BYTES = (1 << 31) - 1
_BATCH_BYTES = 1 << 22
# The base-32 alphabets of Spark's conv() and of RFC 4648.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def base32_sha1(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the algorithm prefix."""

    def encode(hex_digest: Column) -> Column:
        return concat(
            *[
                lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 41, 10)
            ]
        )

    return translate(let(sha1(payload), encode), _CONV_DIGITS, _BASE32_DIGITS)


def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header, including its terminating blank line. Fields with null values are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE.decode()))


def get_header_field(name: str, head_col: str = "head") -> Column:
    """Return the first value of a WARC header field, matched case-insensitively, or null if it is missing."""
    header = substring_index(col(head_col).cast("string"), BLANK_LINE.decode(), 1)
    return nullif(
        trim(regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)), lit("")
    )


def write_warc(records_df: DataFrame, path: str, compression_level: int = 4) -> None:
    """Write ``head, payload`` rows to a new directory of ``.warc.gz`` files, compressing each record separately.

    Spark's text writer commits the files, so a failed task leaves no partial output. The writer appends a separator
    to every row. A gzip member of under 16 MiB always ends with a zero byte, so that byte is stripped and written
    back as the separator.
    """

    @arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        def gzip_record(record: bytes) -> bytes:
            chunks = (
                record[start : start + _MEMBER_BYTES]
                for start in range(0, len(record), _MEMBER_BYTES)
            )
            return b"".join(
                gzip.compress(chunk, compression_level, mtime=0) for chunk in chunks
            )

        return pa.array(
            [gzip_record(record.as_py())[:-1] for record in records], pa.binary()
        )

    record_bytes = concat("head", coalesce("payload", lit(b"")), lit(BLANK_LINE))
    compressed_df = records_df.filter(isnotnull("head")).select(
        compress(record_bytes).cast("string")
    )
    compressed_df.write.text(path, compression="none", lineSep="\0")
    for file in glob(records_df.sparkSession, f"{path}/part-*.txt"):
        move(records_df.sparkSession, file, f"{file.removesuffix('.txt')}.warc.gz")


def _payload_bounds(
    buffer: bytearray, offset: int, has_more: bool
) -> tuple[int, int] | None:
    """Return the payload start and end of the first record in the buffer, or None if more bytes are needed."""
    if (header_end := buffer.find(BLANK_LINE)) >= 0:
        start = header_end + len(BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(buffer, 0, start)
        if not (buffer.startswith(b"WARC/") and length_match):
            raise ValueError(f"no WARC header at byte {offset}")
        end = start + int(length_match[1])
        if end > _MAX_ROW_BYTES:
            raise ValueError(
                f"the record at byte {offset} claims more bytes than a row can hold"
            )
        if len(buffer) >= end + len(BLANK_LINE):
            if not buffer.startswith(BLANK_LINE, end):
                raise ValueError(
                    f"the record at byte {offset} does not end where its length says"
                )
            if _HTTP_CONTENT_TYPE.search(buffer, 0, start):
                header_end = buffer.find(BLANK_LINE, start, end)
                start = end if header_end < 0 else header_end + len(BLANK_LINE)
            return start, end
    if has_more:
        return None
    raise ValueError(f"the record at byte {offset} is cut off")


def split_records(
    chunks: Iterable[bytes], offset: int = 0, salvage: bool = False
) -> Iterator[tuple[int, bytes | None, bytes]]:
    """Yield the offset, head and payload of each record in an arbitrarily chunked byte stream.

    Buffers one record's declared length at a time. Only ``Content-Length`` determines where a record ends, so a
    payload may itself look like an archive. Corrupt data raises an error. With ``salvage``, the bytes up to the next
    version line are instead yielded as a payload with no head.
    """
    buffer = bytearray()
    for chunk in chain(chunks, [None]):
        has_more = chunk is not None
        buffer += chunk or b""
        while buffer:
            try:
                if not (bounds := _payload_bounds(buffer, offset, has_more)):
                    break
                start, end = bounds
                head, size = bytes(buffer[:start]), end + len(BLANK_LINE)
            except ValueError:
                if not salvage:
                    raise
                next_header = _VERSION_LINE.search(buffer, 1)
                if has_more and not next_header:
                    break
                head, start = None, 0
                end = size = next_header.start() if next_header else len(buffer)
            yield offset, head, bytes(buffer[start:end])
            del buffer[:size]
            offset += size


def _parse_files(
    salvage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse ``file, start, piece`` rows into records.

    Consecutive rows with the same ``file`` and ``start`` are rejoined with the record boundary between them.
    """
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["file"].to_pylist(), batch["start"].to_pylist(), batch["piece"]
        )
    )
    records, batch_bytes = [], 0
    for (file, start), group in groupby(rows, itemgetter(0, 1)):
        chunks = (
            _RECORD_BOUNDARY * bool(index) + fragment.as_py()
            for index, (*_, fragment) in enumerate(group)
        )
        try:
            for offset, head, payload in split_records(chunks, start, salvage):
                records.append((file, offset, head, payload))
                if (
                    batch_bytes := batch_bytes + len(head or b"") + len(payload)
                ) >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*records)), _RECORDS_ARROW_SCHEMA)
                    records, batch_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{file}: {error}") from error
    if records:
        yield pa.record_batch(list(zip(*records)), _RECORDS_ARROW_SCHEMA)


def _filter_false_record_starts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop fragments that start inside an earlier record's payload.

    Expects the fragments whose declared end (``reach``) exceeds their actual end, sorted by ``file`` and ``start``.
    """
    current_file, record_end = None, 0
    for batch in batches:
        is_record = []
        for file, start, declared_end in zip(
            *(batch[name].to_pylist() for name in ("file", "start", "reach"))
        ):
            is_record.append(file != current_file or start >= record_end)
            if is_record[-1]:
                current_file, record_end = file, declared_end
        yield batch.filter(pa.array(is_record, pa.bool_()))


def _find_record_starts(fragments_df: DataFrame) -> DataFrame:
    """Map each fragment's ``serial`` to the ``start`` offset of the record it belongs to.

    Most fragments are complete records. A fragment whose header declares more bytes than it contains is merged with
    the following fragments, unless it is itself inside a payload. Only the offsets of these rare multi-fragment spans
    are processed sequentially.
    """
    text = col("text")
    prefix_length = len(_SPLIT_DELIMITER) - 1
    header = substring_index(text, BLANK_LINE.decode(), 1)
    content_length = (
        get_header_field("Content-Length", "text").try_cast("int").cast("bigint")
    )
    overrun = (
        octet_length(header)
        + 2 * len(BLANK_LINE)
        + content_length
        - octet_length(text)
        - 1
    )
    sizes_df = fragments_df.select(
        "file",
        *FRAGMENT_ORDER,
        octet_length(text).alias("size"),
        overrun.alias("overrun"),
    )
    offsets_df = with_preceding_aggregate(
        sizes_df, "before", F.sum, col("size") + len(_SPLIT_DELIMITER)
    ).fillna(0, ["before"])
    offsets_df = offsets_df.withColumn(
        "start", greatest(col("before") - prefix_length, lit(0))
    )
    declared_end = (col("before") + col("size") + 1 + col("overrun")).alias("reach")
    spans_df = offsets_df.filter(col("overrun") > 0).select(
        "file", "serial", "start", declared_end
    )
    spans_df = (
        spans_df.repartition("file")
        .sortWithinPartitions("file", "start")
        .mapInArrow(_filter_false_record_starts, spans_df.schema)
    )
    joined_df = materialize(
        offsets_df.join(spans_df.select("serial", "reach"), "serial", "left")
    )
    preceding_span_df = with_preceding_aggregate(
        joined_df, "claim", F.max, struct("reach", "start")
    )
    start = when(col("claim.reach") > col("start"), col("claim.start")).otherwise(
        col("start")
    )
    return preceding_span_df.select("serial", start.alias("start"))


def _reassemble_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble fragments of uncompressed files into ``file, start, piece`` rows, one per record."""
    sorted_texts = sort_array(collect_list(struct(*FRAGMENT_ORDER, "text")))["text"]
    joined_df = fragments_df.join(_find_record_starts(fragments_df), "serial")
    records_df = joined_df.groupBy("file", "start").agg(
        array_join(sorted_texts, _SPLIT_DELIMITER).alias("text")
    )
    text = col("text")
    # Restore the bytes consumed by the delimiter: the last byte of one record and the first bytes of the next.
    prefix = when(col("start") > 0, _SPLIT_DELIMITER[1:])
    suffix = when(text.endswith("\r"), _SPLIT_DELIMITER[0])
    return records_df.select(
        "file",
        "start",
        concat_ws("", prefix, text, suffix).cast("binary").alias("piece"),
    )


def read_warc(spark: SparkSession, path: str, salvage: bool = False) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under a path as ``file, offset, head, payload`` rows, one per record.

    A compressed file of any size is streamed by a single task. An uncompressed file is split across tasks that each
    buffer one record at a time; its final line feed may be missing. Offsets are in uncompressed bytes. An empty file
    yields no records, and a corrupt file raises an error.

    With ``salvage``, reading resumes at the next record, and each corrupt byte range becomes a row with a null ``head``
    and its bytes as ``payload``. Records nested in a corrupt record's payload are then treated as top-level records.
    Decompression errors still raise, since they are indistinguishable from read failures.
    """
    gzip_options, plain_options = (
        {"pathGlobFilter": pattern, "recursiveFileLookup": True}
        for pattern in ("*.warc.gz", "*.warc")
    )
    fragments_df = spark.read.text(
        path, lineSep=_RECORD_BOUNDARY.decode(), **gzip_options
    ).select(
        col("_metadata.file_path").alias("file"),
        lit(0).cast("bigint").alias("start"),
        col("value").cast("binary").alias("piece"),
    )
    if spark.read.text(path, **plain_options).inputFiles():
        with scratch_scope(spark) as in_outer_scope:
            fragments_df = fragments_df.union(
                in_outer_scope(
                    materialize,
                    _reassemble_records(
                        read_fragments(spark, path, _SPLIT_DELIMITER, **plain_options)
                    ),
                )
            )
    return fragments_df.mapInArrow(partial(_parse_files, salvage), _RECORDS_SCHEMA)


def describe_records(records_df: DataFrame) -> DataFrame:
    """Return ``record_id, row_id, url, record_type, refers_to, payload_bytes, payload_digest, intact`` per record.

    Size and digest are computed from the payload. A revisit record takes both from the record it references, along
    with that record's ``row_id`` as ``refers_to``; all three are null if the referenced record is missing. ``intact``
    indicates whether the computed digest matches the one declared in the header.
    """
    payload_stats = octet_length("payload").cast("bigint").alias("size"), base32_sha1(
        "payload"
    ).alias("digest")
    row_id = get_header_field(ROW_FIELD).try_cast("bigint").alias("row_id")
    metadata_df = materialize(
        records_df.select(
            get_header_field("WARC-Record-ID").alias("record_id"),
            get_header_field("WARC-Target-URI").alias("url"),
            get_header_field("WARC-Type").alias("record_type"),
            get_header_field("WARC-Refers-To").alias("named"),
            get_header_field("WARC-Payload-Digest").alias("declared"),
            struct(row_id, *payload_stats).alias("own"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals_df = (
        metadata_df.filter(~is_revisit)
        .groupBy(col("record_id").alias("named"))
        .agg(F.min("own").alias("original"))
    )
    revisits_df = salted_join(
        metadata_df.filter(is_revisit), originals_df, ["named"], "left"
    )
    resolved_stats = when(is_revisit, col("original")).otherwise(col("own"))
    return revisits_df.unionByName(
        metadata_df.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "record_id",
        "own.row_id",
        "url",
        "record_type",
        col("original.row_id").alias("refers_to"),
        resolved_stats["size"].alias("payload_bytes"),
        resolved_stats["digest"].alias("payload_digest"),
        (upper("declared") == concat(lit("SHA1:"), resolved_stats["digest"])).alias(
            "intact"
        ),
    )
