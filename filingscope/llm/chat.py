"""Formatting chats as training text with a loss mask, in built-in functions only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    get,
    inline,
    isnull,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

from filingscope.functions.columns import let, coalesce_zero
from filingscope.llm.chat_layouts import STANDARD_LAYOUTS, Layout, normalize_chat
from filingscope.llm.text import coalesce_empty


def _prefix_sums(numbers: Column) -> Column:
    """The sums of an array's beginnings, by doubling, which stays fast for a chat of very many turns."""

    def add_earlier(sums: Column, doublings: Column) -> Column:
        distance = F.pow(lit(2), doublings).cast("int")
        return transform(
            sums, lambda total, at: total + coalesce_zero(get(sums, at - distance))
        )

    return aggregate(
        sequence(lit(0), log2(F.size(numbers) + 1).cast("int")), numbers, add_earlier
    )


@dataclass(frozen=True)
class Template:
    """Writes each turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    No role or text can forge a marker, or one of the ``reserved`` control strings of other templates: such a string
    gets the ``escape`` character after its first character, and that character itself is doubled.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|says|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(one) < 2 or self.escape in one for one in self._controls
        ):
            raise ValueError(
                "control strings need two characters or more, and the escape must be one that they lack"
            )
        markers = self._controls[:3]
        if any(
            other.endswith(one[:size])
            for one in markers
            for other in markers
            for size in range(1, len(one))
        ):
            raise ValueError("no marker may end as another begins")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escaped(self, text: Column) -> Column:
        doubled = replace(text, lit(self.escape), lit(2 * self.escape))
        opens_control = "(?s)(?=" + "|".join(map(re.escape, self._controls)) + ")."
        return regexp_replace(doubled, opens_control, f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def render(self, turns: Column) -> Column:
        """The ``formatted`` text and its ``loss_spans``: ``start`` from 0 and ``length``, in UTF-8 bytes."""

        def write(turn: Column) -> Column:
            head = concat(
                lit(self.turn_start), self.escaped(turn["role"]), lit(self.text_start)
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            return struct(
                head.alias("head"),
                self.escaped(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        def span(turn: Column, end: Column) -> Column:
            length = octet_length(turn["body"])
            start = end - len(self.turn_end.encode()) - length
            return when(
                turn["trained"], struct(start.alias("start"), length.alias("length"))
            )

        def join(written: Column) -> Column:
            pieces = transform(
                written,
                lambda turn: concat(turn["head"], turn["body"], lit(self.turn_end)),
            )
            ends = let(
                transform(pieces, lambda piece: octet_length(piece)), _prefix_sums
            )
            spans = array_compact(zip_with(written, ends, span))
            return struct(
                array_join(pieces, "").alias("formatted"), spans.alias("loss_spans")
            )

        return let(transform(turns, write), join)

    def parse(self, formatted: Column) -> Column:
        """The turns that a formatted text was rendered from."""

        def read(turn: Column) -> Column:
            role, text = (
                split_part(turn, lit(self.text_start), lit(side)) for side in (1, 2)
            )
            role = substr(role, lit(len(self.turn_start) + 1))
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), read
        )

    def texts_under_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """What each span covers in the formatted text, unescaped."""

        def cut(data: Column, span: Column) -> Column:
            return self.unescaped(
                substring(data, span["start"] + 1, span["length"]).cast("string")
            )

        return let(
            formatted.cast("binary"),
            lambda data: transform(loss_spans, lambda span: cut(data, span)),
        )


def collect_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``. A chat is one training text, so it is one row.

    Every row is a turn, also a repeated one. Rows without a turn number come last, ties go by role and text, and a null
    role or text is empty. Other columns are ignored, and an empty table gives an empty one.
    """
    turn = struct(
        coalesce_empty("role").alias("role"), coalesce_empty("text").alias("text")
    )
    placed = struct(isnull("turn"), col("turn").alias("number"), turn.alias("turn"))
    return rows.groupBy("conv_id").agg(
        sort_array(collect_list(placed))["turn"].alias("turns")
    )


def to_messages_json(turns: Column | str = "turns") -> Column:
    """Turns as a JSON record in the commonest layout, ready for ``format_chats``."""
    messages = transform(
        turns,
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("content")),
    )
    return to_json(struct(messages.alias("messages")))


def format_chats(
    records: DataFrame,
    template: Template = Template(),
    layouts: Sequence[Layout] = STANDARD_LAYOUTS,
) -> DataFrame:
    """Adds, or replaces, ``schema_fingerprint, layout, turns, formatted, loss_spans`` for the JSON text in ``record``.

    Each row is converted alone and whole, so repeated rows stay and nothing is shuffled. A null role or text in a list
    of turns is empty. A record that is null, not JSON, without turns or of no known layout keeps its row, with only
    the fingerprint set. An empty table gives an empty one.
    """

    def finish(chat: Column) -> Column:
        def beside(rendered: Column) -> Column:
            return chat.withField("formatted", rendered["formatted"]).withField(
                "loss_spans", rendered["loss_spans"]
            )

        return let(template.render(chat["turns"]), beside)

    others = records.drop(
        "schema_fingerprint", "layout", "turns", "formatted", "loss_spans"
    )
    return others.select(
        "*", inline(array(let(normalize_chat("record", layouts), finish)))
    )


def summarize_formatted_chats(
    chats: DataFrame, template: Template = Template()
) -> DataFrame:
    """Counts and digests of each chat's turns and of its text under the loss mask, read from the formatted text."""
    formatted = col("formatted")
    trained = array_join(
        template.texts_under_loss(formatted, col("loss_spans")), ""
    ).alias("trained")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return chats.select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        trained,
        "layout",
        formatted,
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
        "layout",
        formatted,
    )
