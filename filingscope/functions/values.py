"""Normalization of labels and extracted values to a canonical form for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    create_map,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    struct,
    transform,
    when,
)

from filingscope.functions.columns import built_once, is_finite, let
from filingscope.functions.text import WHITE_SPACE_CLASS, strip

# Strings treated as null.
NULL_WORDS = ("none", "null", "")
# Unit suffixes and the multipliers that convert them to millions.
UNIT_WORDS = {
    "million": 1.0,
    "billion": 1000.0,
    "thousand": 0.001,
    "mn": 1.0,
    "bn": 1000.0,
}

_UNIT_TO_END = (
    rf"(?iu)({'|'.join(UNIT_WORDS)})(?![\p{{L}}\p{{N}}_])[^\n]*+{WHITE_SPACE_CLASS}*+\z"
)
_DIGITS = "[0-9]++(?:_[0-9]++)*+"
# Stricter than a cast, which also accepts "1d", "0x1p3" and "NaN".
_NUMBER = rf"(?i)\A[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?|inf(?:inity)?)\z"
_PLAIN_FIGURE = r"\A-?\$?[0-9][0-9,]*+(?:\.[0-9]++)?\z"


def _strip_currency_and_unit(value: Column | str) -> Column:
    # Fast path: most values are plain numbers with no unit suffix or surrounding whitespace.
    fast_path = when(rlike(value, lit(_PLAIN_FIGURE)), strip_currency_formatting(value))
    return fast_path.otherwise(strip(regexp_replace(value, f"[,$]|{_UNIT_TO_END}", "")))


def strip_currency_formatting(text: Column | str) -> Column:
    return replace(replace(text, lit(",")), lit("$"))


def _parse_number(text: Column) -> Column:
    # Adding zero turns -0 into 0.
    return when(text.rlike(_NUMBER), replace(text, lit("_")).try_cast("double") + 0.0)


def extract_number(value: Column | str) -> Column:
    """Parse a value as a number, ignoring currency formatting and units. Return null if it is not numeric."""
    return let(_strip_currency_and_unit(value), _parse_number)


@built_once
def canonical(value: Column | str) -> Column:
    """Normalize a value to ``struct<number, text>`` with exactly one field set, or to null if it is null-like.

    Separators, currency signs and unit suffixes are removed without scaling, so ``$1,200 million`` equals ``1200``.
    Values that are still not numeric are compared as lowercase text.
    """

    def build_struct(stripped: Column, number: Column) -> Column:
        fields = struct(
            number.alias("number"), when(number.isNull(), lower(stripped)).alias("text")
        )
        return when(number.isNotNull() | ~lower(strip(value)).isin(*NULL_WORDS), fields)

    return let(
        _strip_currency_and_unit(value),
        lambda stripped: let(
            _parse_number(stripped), lambda number: build_struct(stripped, number)
        ),
    )


def classify_value(form: Column) -> Column:
    return (
        when(form.isNull(), "null")
        .when(form["number"].isNotNull(), "number")
        .otherwise("text")
    )


@built_once
def canonical_forms(values: Column | str) -> Column:
    """Return the canonical form of each value, preserving array positions."""
    return transform(values, canonical)


@built_once
def distinct_forms(values: Column | str) -> Column:
    """Return the distinct non-null canonical forms of the values."""

    def deduplicate_sorted(forms: Column) -> Column:
        return F.filter(forms, lambda form, pos: ~form.eqNullSafe(get(forms, pos - 1)))

    # array_distinct would compare every pair of structs. Nulls sort first and get(-1) is null, so all are dropped.
    return let(sort_array(canonical_forms(array_distinct(values))), deduplicate_sorted)


def finite_numbers(forms: Column) -> Column:
    """Return the distinct finite numbers from canonical forms, preserving order."""
    return array_distinct(F.filter(forms["number"], is_finite))


def names(forms: Column) -> Column:
    """Return the distinct non-empty text values from canonical forms, preserving order."""
    return array_distinct(F.filter(forms["text"], lambda text: text != ""))


def holds(forms: Column | str, form: Column) -> Column:
    """Check whether ``forms`` contains ``form``. Return false rather than null if either is null."""
    return coalesce(array_contains(forms, form), lit(False))


def format_values(values: Column | str) -> Column:
    """Format the values as a comma-separated string for display."""
    return coalesce(array_join(values, ", ", "None"), lit(""))


def amount_in_millions(value: Column | str) -> Column:
    """Parse an amount and scale it to millions, treating accounting parentheses as negative. Return null if invalid."""

    def parse_signed_number(stripped: Column) -> Column:
        parenthesized = regexp_extract(stripped, r"(?s)\A\((.*)\)\z", 1)
        return coalesce(_parse_number(stripped), 0.0 - _parse_number(parenthesized))

    multipliers = create_map(
        *[lit(item) for pair in UNIT_WORDS.items() for item in pair]
    )
    scale = coalesce(
        multipliers[lower(regexp_extract(value, _UNIT_TO_END, 1))], lit(1.0)
    )
    return let(
        let(_strip_currency_and_unit(value), parse_signed_number),
        lambda amount: when(is_finite(amount), amount * scale),
    )


def amounts_match(left: Column, right: Column, tolerance: float = 1e-9) -> Column:
    """Check whether two amounts are equal within a relative tolerance."""
    return F.abs(left - right) <= tolerance * greatest(F.abs(left), F.abs(right))
