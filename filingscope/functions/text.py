"""Text cleaning and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

from filingscope.functions.columns import built_once, let

# Unicode White_Space and the separators U+001C to U+001F. Spark's built-in trim and \s cover only a few of them.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A single range check rejects printable ASCII, which is several times faster than the character class alone.
_SPECIAL_WHITE_SPACE_RUN = f"[^ -~](?<={WHITE_SPACE_CLASS}){WHITE_SPACE_CLASS}*+"


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


@built_once
def clean_text(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim the text. Null becomes an empty string."""
    normalized = regexp_replace(coalesce(text, lit("")), _SPECIAL_WHITE_SPACE_RUN, " ")

    def collapse_spaces(col: Column) -> Column:
        return trim(
            when(col.contains("  "), regexp_replace(col, "  +", " ")).otherwise(col)
        )

    # A literal replace handles nearly all texts, so few need a second regex pass.
    return let(replace(normalized, lit("  "), lit(" ")), collapse_spaces)


def word_count(cleaned: Column) -> Column:
    return (
        octet_length(cleaned)
        - octet_length(replace(cleaned, lit(" ")))
        + (cleaned != "").cast("int")
    )


def tokens(text: Column | str) -> Column:
    """Lowercase the text and extract ASCII alphanumeric tokens, matching the offline embedder's tokenization."""
    return regexp_extract_all(lower(text), lit("[a-z0-9]+"), 0)


def truncate_text(text: Column | str, width: int) -> Column:
    """Truncate the text for display to at most ``width`` characters, including the ellipsis."""
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return coalesce(when(length(text) > width, truncated), text)
