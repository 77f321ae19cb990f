"""Hand-made label files: CSV headed ``company,year,variable,value``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    trim,
    when,
)

from filingscope.functions.columns import coalesce_zero
from filingscope.operators.rows import first_per_key
from filingscope.sources.files import materialize, scratch_scope
from filingscope.sources.pieces import (
    FRAGMENT_ORDER,
    assemble_records,
    read_fragments,
    with_preceding_aggregate,
)
from filingscope.sources.schemas import LABELS_SCHEMA

HEADER = "company,year,variable,value"

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
)
_HEADER_PATTERN = rf"\A\x{{FEFF}}?{HEADER}(?:\r?\n|\z)"
# A quote starts a quoted field only if it is the field's first character.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def _read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as one fragment per record. A line break inside quotes does not end a record.

    Each line preserves the in-quotes state, toggles it, or resets it to a fixed value regardless of the prior state.
    The state at the start of a line is therefore determined by the last reset and the number of toggles since.
    """
    lines = read_fragments(spark, path, "\n")
    opens_quote = col("text").rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_quoted = concat(lit('"'), "text").rlike(_UNCLOSED_QUOTE_PATTERN)
    if lines.filter(opens_quote).isEmpty():
        return lines
    lines = with_preceding_aggregate(
        lines, "flips", F.sum, (opens_quote & ~stays_quoted).cast("int")
    )
    toggle_count = coalesce_zero("flips")
    state_reset = when(
        opens_quote == stays_quoted,
        struct(
            *FRAGMENT_ORDER, (toggle_count + opens_quote.cast("int")).alias("parity")
        ),
    )
    outside_quotes = (toggle_count + coalesce_zero("settled.parity")) % 2 == 0
    return assemble_records(
        with_preceding_aggregate(lines, "settled", F.max, state_reset),
        outside_quotes,
        "\n",
    )


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read trusted label files, keeping values as strings. Raises on a missing file, wrong header or malformed line.

    Supports LF and CRLF line endings. Large files are read in parallel, even if values contain quoted line breaks.
    """
    with scratch_scope(spark) as run_in_parent:
        records = _read_multiline_records(spark, path).withColumn(
            "text", regexp_replace("text", r"\r\z", "")
        )
        records = records.filter(trim("text") != "")
        headers = materialize(first_per_key(records, ["file"], *FRAGMENT_ORDER))
        if (
            invalid_header := headers.filter(lower(replace("text", lit('"'))) != HEADER)
            .select("file")
            .first()
        ):
            raise ValueError(
                f"{invalid_header.file} does not begin with the header {HEADER}"
            )
        label = from_csv(
            "text", LABELS_SCHEMA, {"escape": '"', "mode": "FAILFAST"}
        ).alias("label")
        return run_in_parent(
            materialize,
            records.join(headers, "serial", "left_anti")
            .select(label)
            .select("label.*"),
        )


def _parse_field(position: int) -> Column:
    raw_field = regexp_extract("line", _RECORD_PATTERN, position)
    return replace(regexp_replace(raw_field, r'\A"|"\z', ""), lit('""'), lit('"'))


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Validate each uploaded ``body``, returning one row per data line, or a single row if the header is invalid.

    Keeps the other upload columns and adds ``line_no``, ``status``, the four label columns and the ``raw`` text of
    invalid lines and files. Lines are matched directly against the CSV grammar, because ``from_csv`` would silently
    repair the stray quotes and commas that this validation is meant to detect.
    """
    passthrough_cols = [column for column in uploads.columns if column != "body"]
    has_header = col("headed")
    raw_lines = when(has_header, split("body", r"\r?\n")).otherwise(array("body"))
    label_cols = HEADER.split(",")
    lines = (
        uploads.withColumn(
            "headed", coalesce(col("body").rlike(_HEADER_PATTERN), lit(False))
        )
        .select(
            *passthrough_cols, has_header, posexplode(raw_lines).alias("pos", "line")
        )
        .filter(~has_header | ((col("pos") > 0) & (col("line") != "")))
        .withColumns(
            {
                name: _parse_field(position)
                for position, name in enumerate(label_cols, 1)
            }
        )
    )
    status = (
        when(~has_header, "bad_header")
        .when(~col("line").rlike(_RECORD_PATTERN), "bad_fields")
        .when(
            (col("company") == "")
            | (col("variable") == "")
            | ~col("year").rlike(r"\A[0-9]{4}\z"),
            "bad_key",
        )
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    return (
        lines.withColumn("status", status)
        .select(
            *passthrough_cols,
            (col("pos") + 1).alias("line_no"),
            "status",
            *[
                when(is_valid & (col(name) != ""), col(name)).alias(name)
                for name in label_cols
            ],
            when(~is_valid, col("line")).alias("raw"),
        )
        .withColumn("year", col("year").cast("int"))
    )
