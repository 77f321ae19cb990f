"""Normalization of tickers and filer numbers (CIKs) for use as join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    nullif,
    regexp_replace,
)

from filingscope.functions.text import strip

CIK_WIDTH = 10


def pad_cik(cik: Column | str) -> Column:
    """Zero-pad a CIK to ten characters without truncating longer values."""
    return lpad(cik, greatest(length(cik), lit(CIK_WIDTH)), "0")


def unpad_cik(cik: Column | str) -> Column:
    """Strip leading zeros. An all-zero CIK becomes ``"0"``."""
    return regexp_replace(cik, r"(?s)\A0+(?=.)", "")


def normalize_cik(cik: Column | str) -> Column:
    """Strip surrounding whitespace and leading zeros, returning null if the result is empty."""
    return nullif(ltrim(strip(cik), lit("0")), lit(""))


def cache_key(ticker: Column | str, year: Column | str) -> Column:
    return concat(lower(ticker), lit("_"), year)
