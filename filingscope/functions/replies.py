"""Parsing of chat model JSON replies, which often deviate from the requested schema."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from filingscope.functions.strict_json import (
    Number,
    compact,
    make_decoder,
    replace_unpaired_surrogates,
    string_or_none,
)
from filingscope.functions.values import NULL_WORDS

PARSED_REPLY_SCHEMA = (
    "status string, values array<string>, echoed_variable string, quote string"
)
_PARSED_REPLY_ARROW_SCHEMA = pa.struct(
    {
        "status": pa.string(),
        "values": pa.list_(pa.string()),
        "echoed_variable": pa.string(),
        "quote": pa.string(),
    }
)
_FAILED = ("failed", [], None, None)
_UNPARSABLE = ("unparsable", [], None, None)


def _is_null_value(value) -> bool:
    if isinstance(value, Number):
        return float(value) == 0
    return value.lower() in NULL_WORDS if isinstance(value, str) else not value


def _extract_answers(reply: dict) -> list:
    if "values" in reply:
        answer = reply["values"]
    else:
        answer = None if _is_null_value(reply.get("value")) else reply["value"]
    if answer is None:
        return []
    return answer if isinstance(answer, list) else [answer]


def _parse_reply(reply) -> tuple:
    if not isinstance(reply, dict):
        return _UNPARSABLE
    try:
        values = [
            (
                a
                if a is None
                else replace_unpaired_surrogates(a if type(a) is str else compact(a))
            )
            for a in _extract_answers(reply)
        ]
    except RecursionError:
        return _UNPARSABLE
    return (
        "ok",
        values,
        string_or_none(reply.get("variable")),
        string_or_none(reply.get("context")),
    )


def _parse_bodies(bodies: pa.Array) -> pa.Array:
    decode = make_decoder()
    return pa.array(
        [
            _FAILED if body is None else _parse_reply(decode(body))
            for body in bodies.to_pylist()
        ],
        _PARSED_REPLY_ARROW_SCHEMA,
    )


def parse_reply(body: Column, error_code: Column) -> Column:
    """Parse a reply into ``struct<status, values, echoed_variable, quote>``.

    The status is ``ok``, ``failed`` or ``unparsable``. A scalar is wrapped in a single-element list. If ``values`` is
    missing, ``value`` is used as a fallback unless it is null-like.
    """
    # Marked non-deterministic so that the optimizer never copies the call into a filter and parses twice.
    parse_udf = arrow_udf(_parse_bodies, PARSED_REPLY_SCHEMA).asNondeterministic()
    return parse_udf(when(error_code.isNull(), body))
