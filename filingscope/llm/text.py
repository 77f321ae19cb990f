"""Column expressions for document text. All of them treat null text as an empty string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DIGEST_BYTES = 16


def coalesce_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str = "text", pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(coalesce_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    return regexp_count(coalesce_empty(text), lit(pattern)).cast("bigint")


def text_digest(text: Column | str = "text") -> Column:
    """Return a truncated SHA-256 digest, a compact binary key for matching identical texts."""
    return substring(unhex(sha2(coalesce_empty(text), 256)), 1, _DIGEST_BYTES)
