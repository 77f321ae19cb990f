"""Strict JSON decoding for external input.

``from_json`` accepts trailing text, reformats numbers (``2.50`` becomes ``2.5``) and cannot tell ``0`` from ``"0"``.
All three affect the extracted answers, so bodies are decoded in Arrow batches with Python's built-in C decoder.
"""

import json
from collections.abc import Callable


class Number(str):
    """A JSON number that preserves its original text."""


def _reject_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def make_decoder(**options) -> Callable[[str], object]:
    """Create a decoder that parses exactly one standard JSON value and returns None for any other input."""
    decode = json.JSONDecoder(
        parse_int=Number, parse_float=Number, parse_constant=_reject_constant, **options
    ).decode

    def decode_or_none(text: str):
        try:
            return decode(text)
        except (ValueError, RecursionError):
            return None

    return decode_or_none


def replace_unpaired_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks. JSON can escape them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def string_or_none(value) -> str | None:
    return replace_unpaired_surrogates(value) if type(value) is str else None


def compact(value) -> str:
    """Serialize a decoded value as JSON with no whitespace between tokens."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)
