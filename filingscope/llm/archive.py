"""A content-addressed web archive that deduplicates payloads and preserves record headers byte for byte."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from filingscope.llm.steps import shuffles_released, stored
from filingscope.llm.text import coalesce_empty
from filingscope.llm.warc import ROW_FIELD, base32_sha1, format_header
from filingscope.operators.rows import first_per_key
from filingscope.operators.sieve import bitmap_filter
from filingscope.operators.skew import salted_join
from filingscope.sources.files import scratch_scope
from filingscope.stores.batches import BatchTable
from filingscope.stores.buckets import BucketedTable

# WARC 1.1 profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_LOCATION_COLUMNS = ["file", "offset", "head"]


class DigestCollisionError(ValueError):
    """Raised when two different payloads share a content address, since storing either would lose the other."""


def content_address(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


def _payload_digest_columns(payload: Column) -> list[Column]:
    size = octet_length(payload).cast("bigint")
    return [
        content_address(payload).alias("address"),
        size.alias("size"),
        base32_sha1(payload).alias("sha1"),
    ]


def _target_uri() -> Column:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def escape(character: Column) -> Column:
        return when(
            character.rlike(unsafe_pattern), format_string("%%%02X", F.ascii(character))
        ).otherwise(character)

    escaped = when(
        col("url").rlike(unsafe_pattern),
        array_join(transform(split("url", ""), escape), ""),
    )
    return coalesce(escaped, nullif("url", lit("")), lit("about:blank"))


def _record_id(*parts: Column | str) -> Column:
    hex_digest = md5(to_json(struct(*parts)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_headers(
    pages: DataFrame, date: str, min_revisit_bytes: int
) -> DataFrame:
    """Build a ``heads`` table row for each ``page_id, url, payload`` row. Only digests are shuffled, never payloads."""
    pages_with_ids = pages.withColumn("row", monotonically_increasing_id())
    page_digests = pages_with_ids.select(
        "page_id",
        "row",
        _target_uri().alias("uri"),
        *_payload_digest_columns(col("payload")),
    )
    captures = stored(
        page_digests.withColumn(
            "record_id", _record_id(lit(date), "page_id", "row", "uri", "address")
        )
    )
    first_captures = first_per_key(
        captures, ["address"], isnull("page_id"), "page_id", "uri", "row"
    )
    first_captures = first_captures.select(
        "address", struct("record_id", "uri").alias("first")
    )

    is_revisit = (col("record_id") != col("first.record_id")) & (
        col("size") >= min_revisit_bytes
    )
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD),
        "WARC-Refers-To": when(is_revisit, col("first.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        ROW_FIELD: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    payload_metadata = when(
        is_revisit, struct(*_payload_digest_columns(lit(b"")))
    ).otherwise(struct("address", "size", "sha1"))
    header = concat(format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    headers = salted_join(captures, first_captures, ["address"]).select(
        header.alias("head"), payload_metadata.alias("carried")
    )
    _check_digest_collisions(captures)
    return headers.select("head", "carried.*")


def _check_digest_collisions(digests: DataFrame) -> None:
    """Raise ``DigestCollisionError`` if payloads with the same address differ in size or SHA-1 digest."""
    address_counts = (
        digests.select("address", "size", "sha1").distinct().groupBy("address").count()
    )
    if collision := address_counts.filter(col("count") > 1).first():
        raise DigestCollisionError(
            f"different payloads have the address {collision.address.hex()}"
        )


def _has_valid_address() -> Column:
    return content_address("payload").eqNullSafe(col("address"))


def _deduplicate_payloads(
    df: DataFrame, addresses: DataFrame | None = None
) -> DataFrame:
    """Return ``address, payload`` per distinct non-empty payload, optionally limited to materialized ``addresses``."""
    payloads = df.filter(length("payload") > 0).select(
        content_address("payload").alias("address"), "payload"
    )
    if addresses is None:
        return payloads.dropDuplicates(["address"])
    return (
        bitmap_filter(payloads, addresses, "address")
        .dropDuplicates(["address"])
        .join(addresses, "address", "left_semi")
    )


class ContentArchive:
    """Two persistent tables under ``path``: ``heads`` for record headers and ``payloads`` keyed by SHA-256 ``address``.

    Addresses are verified against size and SHA-1 on write, and by rehashing the stored bytes on read. Payloads are
    bucketed by address, so rebuilding records shuffles only the headers, unless so many records share a payload that
    the join has to be salted. Payloads are committed before their headers, so an interrupted write adds no records.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        header_schema = "file string, offset bigint, head binary, address binary, size bigint, sha1 string"
        self.heads = BatchTable(spark, f"{path}/heads", header_schema)
        payload_schema = "address binary, payload binary"
        self.payloads = BucketedTable(
            spark,
            f"{path}/payloads",
            payload_schema,
            "address",
            buckets,
            compression="zstd",
        )

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        if self.heads.last_batch():
            _check_digest_collisions(
                bitmap_filter(self.heads.read(), headers, "address").unionByName(
                    headers, allowMissingColumns=True
                )
            )
        new_addresses = None
        if self.payloads.last_batch():
            new_addresses = stored(
                headers.select("address")
                .distinct()
                .join(self.payloads.read(), "address", "left_anti")
            )
        with shuffles_released(self.spark):
            self.payloads.write(_deduplicate_payloads(payloads, new_addresses))
        self.heads.write(headers)

    def add_records(self, records: DataFrame) -> int:
        """Archive ``read_warc`` rows unchanged and return the number of new records.

        Records already archived from the same file and offset are skipped, so a growing folder can be re-ingested
        idempotently. Null payloads are treated as empty, and rows with a null ``head`` are dropped.
        """
        payload = coalesce("payload", lit(b""))
        dedup_keys = [*_RECORD_LOCATION_COLUMNS, "address"]
        records = records.filter(isnotnull("head"))
        with scratch_scope(self.spark):
            headers = stored(
                records.select(
                    *_RECORD_LOCATION_COLUMNS, *_payload_digest_columns(payload)
                )
            )
            if self.heads.last_batch():
                existing_records = bitmap_filter(
                    self.heads.read(), headers, "file"
                ).select(*dedup_keys)
                headers = stored(
                    headers.join(existing_records, dedup_keys, "left_anti")
                )
            if num_added := headers.count():
                _check_digest_collisions(headers)
                self._store(headers, records)
            return num_added

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
    ) -> None:
        """Archive one record per ``page_id, url, html`` row, with the full UTF-8 encoded HTML as its payload.

        Among input rows with identical payloads of at least ``min_revisit_bytes``, the lowest ID becomes a
        ``response`` and the rest become ``revisit`` records. Null IDs sort last, ties are broken by URL, and only one
        of a set of duplicate rows becomes the response. Null HTML is treated as empty, and a null or empty URL becomes
        ``about:blank``. Other columns are ignored, and empty input adds nothing. ``captured_at`` defaults to now.
        """
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        pages = pages.select(
            "page_id", "url", coalesce_empty("html").cast("binary").alias("payload")
        )
        with scratch_scope(self.spark):
            self._store(
                stored(_build_page_headers(pages, date, min_revisit_bytes)), pages
            )

    def records(self, condition: Column | None = None) -> DataFrame:
        """Return ``file, offset, head, payload`` for each record, optionally filtered by a ``condition`` on ``heads``.

        Records are byte-identical to those added. A missing or corrupt payload raises an error.
        """
        headers = self.heads.read()
        payloads = self.payloads.read()
        if condition is not None:
            headers = stored(headers.filter(condition))
            payloads = bitmap_filter(payloads, headers, "address")
        payloads = payloads.filter(_has_valid_address()).select("address", "payload")
        payload_error = raise_error(
            concat(lit("missing or damaged payload "), lower(F.hex("address")))
        )
        is_empty = col("size") == 0
        joined = salted_join(
            headers.filter(~is_empty).select(*_RECORD_LOCATION_COLUMNS, "address"),
            payloads,
            ["address"],
            "left",
        )
        rebuilt = joined.select(
            *_RECORD_LOCATION_COLUMNS,
            coalesce("payload", payload_error).alias("payload"),
        )
        return rebuilt.union(
            headers.filter(is_empty).select(*_RECORD_LOCATION_COLUMNS, lit(b""))
        )

    def audit(self) -> DataFrame:
        """Return ``file, offset, head, address, fault`` for each record whose payload is ``missing`` or ``damaged``.

        Each stored payload is hashed once, without being shuffled. An empty result means all records can be rebuilt.
        """
        payload_validity = (
            self.payloads.read()
            .groupBy("address")
            .agg(bool_or(_has_valid_address()).alias("sound"))
        )
        headers = (
            self.heads.read()
            .filter(col("size") > 0)
            .select(*_RECORD_LOCATION_COLUMNS, "address")
        )
        fault = (
            when(isnull("sound"), "missing")
            .when(~col("sound"), "damaged")
            .alias("fault")
        )
        audit_results = salted_join(
            headers, payload_validity, ["address"], "left"
        ).select(*headers.columns, fault)
        return audit_results.filter(isnotnull("fault"))

    def repair(self, replacements: DataFrame) -> None:
        """Restore payloads flagged by ``audit`` from any DataFrame with a ``payload`` column, such as a later crawl.

        A matching content address is enough to verify a replacement. Other payloads are ignored; no records are added.
        """
        with scratch_scope(self.spark):
            addresses_to_repair = stored(self.audit().select("address").distinct())
            if not addresses_to_repair.isEmpty():
                self.payloads.write(
                    _deduplicate_payloads(replacements, addresses_to_repair)
                )
