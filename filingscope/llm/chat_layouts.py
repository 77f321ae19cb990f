"""Reading chat records of many JSON layouts as canonical turns, in built-in functions only.

A record's nested field paths are hashed into a schema fingerprint. The fingerprint selects a layout, which declares
where that kind of record keeps its roles and texts.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from filingscope.functions.columns import let, literal
from filingscope.llm.text import coalesce_empty

TURNS_SCHEMA = "array<struct<role string, text string>>"
_FINGERPRINT_DIGITS = 16


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce_empty(role).alias("role"), coalesce_empty(text).alias("text")
    )


@dataclass(frozen=True)
class FieldTurn:
    """One turn of a fixed role, if any of the fields is set. Its text is the non-empty ones, a blank line between."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = array_compact(
            array(*[_get_variant_field(record, path) for path in self.paths])
        )
        turn = _make_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(F.size(texts) > 0, array(turn)).otherwise(array())


@dataclass(frozen=True)
class ListTurns:
    """One turn per object of a list. With ``part``, a text may also be a list of objects that hold it in that field."""

    path: str
    role: str
    text: str
    part: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        fields = [self.role, self.text] + (
            [f"{self.text}[].{self.part}"] if self.part else []
        )
        return tuple(f"{self.path}[].{name}" for name in fields)

    def turns(self, record: Column) -> Column:
        def turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            text = _get_variant_field(message, self.text)
            if self.part:
                parts = transform(
                    _get_variant_field(message, self.text, "array<variant>"),
                    lambda one: _get_variant_field(one, self.part),
                )
                text = coalesce(array_join(parts, ""), text)
            return _make_turn(
                coalesce(
                    literal(dict(self.role_names), "map<string,string>")[role], role
                ),
                text,
            )

        return transform(_get_variant_field(record, self.path, "array<variant>"), turn)


@dataclass(frozen=True)
class Layout:
    """The turns of one kind of record, in order. It has all their paths, except perhaps the ``optional`` ones."""

    name: str
    parts: tuple[FieldTurn | ListTurns, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths} | set(self.optional)

    @property
    def fingerprints(self) -> list[str]:
        absences = chain.from_iterable(
            combinations(self.optional, size) for size in range(len(self.optional) + 1)
        )
        return [fingerprint_schema(self.paths - set(absent)) for absent in absences]

    def turns(self, record: Column) -> Column:
        return concat(*[part.turns(record).cast(TURNS_SCHEMA) for part in self.parts])


def _make_single_turn_layout(
    name: str, asked: tuple[str, ...], answered: str
) -> Layout:
    parts = (_SYSTEM, FieldTurn("user", asked), FieldTurn("assistant", (answered,)))
    return Layout(name, parts, optional=("system", *asked[1:]))


_SYSTEM = FieldTurn("system", ("system",))
STANDARD_LAYOUTS = (
    _make_single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _make_single_turn_layout("prompt_response", ("prompt",), "response"),
    _make_single_turn_layout("instruction", ("instruction", "input"), "output"),
    _make_single_turn_layout("nested_question", ("question.text",), "answer.text"),
    Layout(
        "messages",
        (_SYSTEM, ListTurns("messages", "role", "content", part="text")),
        optional=("system", "prompt", "messages[].content[].text"),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM,
            ListTurns(
                "conversations",
                "from",
                "value",
                role_names={"human": "user", "gpt": "assistant"},
            ),
        ),
        optional=("system",),
    ),
)


def fingerprint_schema(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[
        :_FINGERPRINT_DIGITS
    ]


def _extract_nested_paths(
    value: Column, depth: int, skip_nulls: bool = False
) -> Column:
    """The paths inside a variant, with ``.name`` for a field and ``[]`` for the items of a list."""
    if not depth:
        return array().cast("array<string>")

    def behind(step: Column, inner: Column) -> Column:
        return concat(
            array(step),
            transform(
                _extract_nested_paths(inner, depth - 1), lambda path: concat(step, path)
            ),
        )

    fields = map_entries(_get_variant_field(value, "", "map<string,variant>"))
    if skip_nulls:
        fields = F.filter(fields, lambda entry: ~is_variant_null(entry["value"]))
    of_fields = transform(
        fields, lambda entry: behind(concat(lit("."), entry["key"]), entry["value"])
    )
    of_items = transform(
        _get_variant_field(value, "", "array<variant>"),
        lambda item: behind(lit("[]"), item),
    )
    return coalesce(array_distinct(flatten(coalesce(of_fields, of_items))), array())


def schema_fingerprint(record: Column, layouts: Sequence[Layout]) -> Column:
    """The hash of a parsed record's paths. Paths that no layout names, and null fields at the top, do not count."""
    known = sorted(set().union(*(layout.paths for layout in layouts)))
    depth = max(1 + path.count(".") + path.count("[]") for path in known)
    found = transform(
        _extract_nested_paths(record, depth, skip_nulls=True),
        lambda path: substr(path, lit(2)),
    )
    listed = array_join(sort_array(array_intersect(found, lit(known))), "\n")
    return substring(sha2(listed, 256), 1, _FINGERPRINT_DIGITS)


def normalize_chat(
    json_text: Column | str, layouts: Sequence[Layout] = STANDARD_LAYOUTS
) -> Column:
    """A struct of the record's ``schema_fingerprint``, and of the ``layout`` and ``turns`` that this selects."""
    claimed = [fingerprint for layout in layouts for fingerprint in layout.fingerprints]
    if not claimed or len(set(claimed)) < len(claimed):
        raise ValueError(
            "there must be layouts, and no two of them may accept the same paths"
        )

    def convert(record: Column, fingerprint: Column) -> Column:
        chosen = [(fingerprint.isin(layout.fingerprints), layout) for layout in layouts]
        return struct(
            fingerprint.alias("schema_fingerprint"),
            coalesce(*[when(fits, layout.name) for fits, layout in chosen]).alias(
                "layout"
            ),
            coalesce(
                *[when(fits, layout.turns(record)) for fits, layout in chosen]
            ).alias("turns"),
        )

    def read(record: Column) -> Column:
        return let(
            schema_fingerprint(record, layouts),
            lambda fingerprint: convert(record, fingerprint),
        )

    return let(try_parse_json(json_text), read)
