"""Parsers for ticker directories in their published format: one JSON object whose values are the entries."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    when,
)

from filingscope.functions.columns import coalesce_zero
from filingscope.functions.identifiers import pad_cik
from filingscope.functions.strict_json import (
    make_decoder,
    replace_unpaired_surrogates,
    string_or_none,
)
from filingscope.sources.files import materialize, scratch_scope
from filingscope.sources.pieces import (
    assemble_records,
    read_fragments,
    with_preceding_aggregate,
)

ENTRY_SCHEMA = "is_object boolean, cik_str string, ticker string, title string"
_ENTRY_ARROW_TYPE = pa.struct(
    {
        "is_object": pa.bool_(),
        "cik_str": pa.string(),
        "ticker": pa.string(),
        "title": pa.string(),
    }
)


def _parse_entry(value) -> tuple:
    if not isinstance(value, tuple):
        return False, None, None, None
    fields = dict(value)
    cik = fields.get("cik_str")
    raw_cik = replace_unpaired_surrogates(str(cik)) if isinstance(cik, str) else None
    return (
        True,
        raw_cik,
        string_or_none(fields.get("ticker")),
        string_or_none(fields.get("title")),
    )


def _decode_bodies(bodies: pa.Array) -> pa.Array:
    # Decode objects as tuples of pairs to preserve the values of duplicate keys.
    decode = make_decoder(object_pairs_hook=tuple)
    documents = (decode(body or "") for body in bodies.to_pylist())
    entries = [
        (
            [_parse_entry(value) for _, value in pairs]
            if isinstance(pairs, tuple)
            else None
        )
        for pairs in documents
    ]
    return pa.array(entries, pa.list_(_ENTRY_ARROW_TYPE))


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per entry in document order, with a ``reason`` on invalid rows.

    A malformed body yields a single row with its text in ``raw``. The other input columns are passed through, and
    ``entry_pos, ticker, cik, title`` are added.
    """
    passthrough_cols = [column for column in downloads.columns if column != "body"]
    decode = arrow_udf(
        _decode_bodies, f"array<struct<{ENTRY_SCHEMA}>>"
    ).asNondeterministic()
    # A malformed body becomes one null entry.
    entries = posexplode_outer(coalesce("entries", array(lit(None)))).alias(
        "entry_pos", "entry"
    )
    reason = (
        when(isnull("entry_pos"), "no_entries")
        .when(isnull("entry"), "not_one_json_object")
        .when(~col("entry.is_object"), "entry_not_an_object")
        .when(coalesce("entry.ticker", lit("")) == "", "bad_ticker")
        .when(~coalesce("entry.cik_str", lit("")).rlike(r"\A[0-9]+\z"), "bad_cik")
    )
    cik = pad_cik("entry.cik_str")
    return (
        downloads.withColumn("entries", decode("body"))
        .withColumn("raw", when(isnull("entries"), col("body")))
        .select(*passthrough_cols, "raw", entries)
        .select(
            *passthrough_cols,
            "entry_pos",
            "entry.ticker",
            cik.alias("cik"),
            "entry.title",
            reason.alias("reason"),
            "raw",
        )
    )


def valid_entries(validated: DataFrame) -> DataFrame:
    return validated.filter(isnull("reason")).drop("reason", "raw")


def _members(spark: SparkSession, path: str) -> DataFrame:
    """Split a file's top-level JSON object into one standalone object per member.

    ``opens`` and ``closes`` flag the members that start and end the top-level object. The file is split at every
    comma, and the commas outside strings and nested values mark the member boundaries.
    """

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    without_escapes = regexp_replace("text", r"(?s)\\.", "")
    fragments = with_preceding_aggregate(
        read_fragments(spark, path, ","),
        "quotes",
        F.sum,
        count_matches(without_escapes, '"'),
    )
    in_string = coalesce_zero("quotes") % 2 == 1
    without_strings = regexp_replace(
        concat_ws("", when(in_string, '"'), without_escapes), '"[^"]*+"?', ""
    )
    depth_delta = count_matches(without_strings, r"[{\[]") - count_matches(
        without_strings, r"[}\]]"
    )
    depth = coalesce_zero("depth")
    boundary_flags = bool_or(depth == 0).alias("opens"), bool_or(
        depth + depth_delta == 0
    ).alias("closes")
    members = assemble_records(
        with_preceding_aggregate(fragments, "depth", F.sum, depth_delta),
        ~in_string & (depth <= 1),
        ",",
        *boundary_flags,
    )
    body = concat_ws("", when(~col("opens"), "{"), "text", when(~col("closes"), "}"))
    return members.select("position", "opens", "closes", body.alias("body"))


def read_directory_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid entries of one file as a ticker directory table. No task holds more than one block of the file.

    Raises ``ValueError`` if the file is not a single complete JSON object.
    """
    with scratch_scope(spark) as in_outer_scope:
        validated = in_outer_scope(
            materialize, validate_downloads(_members(spark, path)).drop("entry_pos")
        )
    opens = col("opens")
    closes = col("closes")
    reason = col("reason")
    is_malformed = (reason == "not_one_json_object") | (
        (reason == "no_entries") & ~(opens & closes)
    )
    if tuple(
        validated.agg(count_if(opens), count_if(closes), count_if(is_malformed)).first()
    ) != (1, 1, 0):
        raise ValueError(f"{path} does not hold one whole JSON object")
    entries = valid_entries(validated)
    return entries.select(
        col("position").alias("entry_pos"),
        col("cik").alias("cik_str"),
        "ticker",
        "title",
    )
