"""Helpers for rewriting the catalog's regular expressions."""

import re

_QUOTED_OR_CLASS = r"\\Q.*?(?:\\E|\Z)|\[\^?\]?(?:\\.|[^\]])*\]"
_TOKEN = re.compile(
    rf"{_QUOTED_OR_CLASS}|\\(?P<reference>[1-9])|\\.|(?P<group>\((?!\?)|\(\?<(?=[A-Za-z]))",
    re.DOTALL,
)


def capture_to_end(pattern: str) -> str:
    """Add a group 1 that captures from the original group 1's start to the end of the text, preserving matches."""
    group_count = 0

    def rewrite_token(token: re.Match) -> str:
        nonlocal group_count
        if token["reference"]:
            return f"\\{int(token['reference']) + 1}"
        group_count += bool(token["group"])
        return (
            f"(?=((?s:.*))){token[0]}"
            if token["group"] and group_count == 1
            else token[0]
        )

    return _TOKEN.sub(rewrite_token, pattern)
