import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from filingscope.functions.identifiers import normalize_cik, pad_cik, unpad_cik
from filingscope.functions.prompts import Prompt
from filingscope.functions.text import (
    clean_text,
    truncate_text,
    strip,
    tokens,
    word_count,
)
from filingscope.functions.values import amount_in_millions, canonical
from filingscope.functions.vectors import cosine, is_usable
from filingscope.operators.replies import with_parsed_reply
from tests.helpers import make_df

WHITESPACE_CHARS = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]


def evaluate_expression(spark, inputs, expression, data_type="string") -> list:
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select(expression)
        .collect()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            [*WHITESPACE_CHARS, *"   aZ9é,", "\N{ZERO WIDTH SPACE}", "\N{KELVIN SIGN}"]
        ),
        min_size=100,
        max_size=200,
    )
)
def test_text_functions_match_python_equivalents(spark, texts):
    expression = struct(
        clean_text("x"), word_count(clean_text("x")), strip("x"), tokens("x")
    )
    expected = [
        (
            " ".join(t.split()),
            len(t.split()),
            t.strip(),
            re.findall("[a-z0-9]+", t.lower()),
        )
        for t in texts
    ]
    assert evaluate_expression(spark, texts, expression) == expected


def test_clean_text_normalizes_all_whitespace_characters(spark):
    assert len(WHITESPACE_CHARS) == 29
    assert evaluate_expression(
        spark, [f"{s}a{s}b{s * 5}" for s in WHITESPACE_CHARS] + [None], clean_text("x")
    ) == ["a b"] * 29 + [""]


def test_text_is_truncated_only_when_over_max_width(spark):
    assert evaluate_expression(
        spark, [None, "", "abcde", "abcdef"], truncate_text("x", 5)
    ) == [None, "", "abcde", "ab..."]


def test_cik_padding_and_normalization(spark):
    cik_formats = struct(pad_cik("x"), unpad_cik("x"), normalize_cik("x"))
    assert evaluate_expression(
        spark, ["42", "000", "012345678901", None], cik_formats
    ) == [
        ("0000000042", "42", "42"),
        ("0000000000", "0", None),
        ("012345678901", "12345678901", "12345678901"),
        (None, None, None),
    ]


def test_canonical_forms(spark):
    numbers = {
        "$12,345 million": 12345,
        "12345.00": 12345,
        "-$6": -6,
        "1.5 billion": 1.5,
        "3bn": 3,
        "1e3": 1000,
    }
    numbers |= {
        "1_000": 1000,
        "5 Million dollars": 5,
        "5 million\rx": 5,
        "5 mn\n": 5,
        ".5": 0.5,
        "5.": 5,
        "-0": 0,
    }
    numbers |= {"-Infinity": float("-inf"), "+inf": float("inf"), "1e999": float("inf")}
    texts = {
        text: text
        for text in (
            "5 millions",
            "(6)",
            "5%",
            "1d",
            "0x1p3",
            "1__0",
            "5 million\nx",
            "5 bné",
            "٣",
        )
    }
    texts |= {
        "Far East": "far east",
        "Autumn": "autu",
        "million": "",
        "$": "",
        "$none": "none",
        "NaN": "nan",
    }
    expected = {value: (number, None) for value, number in numbers.items()}
    expected |= {value: (None, text) for value, text in texts.items()} | dict.fromkeys(
        (None, "", "None", " NULL\t")
    )
    assert (
        dict(zip(expected, evaluate_expression(spark, expected, canonical("x"))))
        == expected
    )


def test_amount_in_millions_scales_units_and_negates_parenthesized_values(spark):
    expected = {
        "1.5 billion": 1500,
        "$(2) BN": -2000,
        "500 thousand": 0.5,
        "(-3)": 3,
        "7": 7,
    }
    expected |= dict.fromkeys(("(5 million)", "( 5)", "inf", "(inf)", "text", None))
    assert (
        dict(
            zip(expected, evaluate_expression(spark, expected, amount_in_millions("x")))
        )
        == expected
    )


def test_cosine_similarity_and_vector_validation(spark):
    query = array(lit(2.0), lit(0.0))
    assert evaluate_expression(
        spark, [[3, 4], [0, 0], [-1, 0]], cosine("x", query), "array<float>"
    ) == [0.6, 0.0, -1.0]
    vectors = [
        [0, 0],
        [1, -2],
        None,
        [],
        [1],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [float("-inf"), 1],
    ]
    assert (
        evaluate_expression(spark, vectors, is_usable("x", 2), "array<float>")
        == [True] * 2 + [False] * 7
    )


def test_prompt_substitutes_placeholder_values_literally(spark):
    prompt = Prompt(system="Form <filing_type>", user="{<variable>} 100% <context>")
    messages = struct(*prompt.messages(lit("20-F"), lit("<context>"), col("x")))
    assert evaluate_expression(spark, ["%s {0} <variable>"], messages) == [
        ("Form 20-F", "{<context>} 100% %s {0} <variable>")
    ]


# Synthetic model replies mapped to their expected parsed values.
VALID_REPLIES = {
    '{"values": ["1,200", "7", "7", null]}': ["1,200", "7", "7", None],
    '{"values": [2.50, 1E7, -0, 10000000.0]}': ["2.50", "1E7", "-0", "10000000.0"],
    '{"values": [123456789012345678901]}': ["123456789012345678901"],
    '{"values": [true, [1.0, "é"], {"a" : {"b": null}}]}': [
        "true",
        '[1.0,"é"]',
        '{"a":{"b":null}}',
    ],
    '{"values": "49,746"}': ["49,746"],
    '{"values": false}': ["false"],
    '{"values": ["a"], "values": ["b"]}': ["b"],
    '{"values": ["\\ud800", "a\\nb"]}': ["?", "a\nb"],
    ' {"value": "0"}\n': ["0"],
    '{"value": " none"}': [" none"],
    '{"value": [1, 2]}': ["1", "2"],
    **{
        f'{{"value": {empty_value}}}': []
        for empty_value in (
            "0",
            "-0.0e3",
            "false",
            '""',
            "{}",
            "null",
            '"None"',
            '"NULL"',
        )
    },
    **dict.fromkeys(
        (
            '{"values": null, "value": "7"}',
            '{"values": [], "value": "7"}',
            '{"Values": [1]}',
            "{}",
        ),
        [],
    ),
}
MALFORMED_REPLIES = [
    "",
    "null",
    "[{}]",
    "{",
    "{} {}",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\t"}',
    "[" * 100_000,
]


@pytest.mark.parametrize(
    ("error_code", "wanted"),
    [
        (None, {body: ("ok", values) for body, values in VALID_REPLIES.items()}),
        (
            None,
            dict.fromkeys(MALFORMED_REPLIES, ("unparsable", []))
            | {None: ("failed", [])},
        ),
        ("timeout", {'{"values": ["7"]}': ("failed", [])}),
    ],
    ids=["sound", "broken", "failed"],
)
def test_replies_are_parsed(spark, error_code, wanted):
    parsed = with_parsed_reply(
        make_df(
            spark,
            "body string, error_code string",
            [(body, error_code) for body in wanted],
        )
    )
    assert {row.body: (row.status, row["values"]) for row in parsed.collect()} == wanted
