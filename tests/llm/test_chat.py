"""Tests for chat layouts and templates. All chat turns are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from filingscope.llm.chat import (
    Template,
    to_messages_json,
    format_chats,
    collect_turns,
    summarize_formatted_chats,
)
from filingscope.llm.chat_layouts import (
    STANDARD_LAYOUTS,
    FieldTurn,
    Layout,
    ListTurns,
    fingerprint_schema,
)
from filingscope.llm.tables import SCHEMAS
from filingscope.sources.files import materialize
from tests.helpers import assert_same_rows, get_executed_plan, make_df
from tests.llm.corpora import assert_native_plan, add_conflicting_columns

CONVERSATION = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    rows = [
        (value if value is None or isinstance(value, str) else json.dumps(value),)
        for value in values
    ]
    return make_df(spark, "record string", rows)


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_each_layout_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}, {"text": "?"}]
    speakers = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A"},
        {"from": "tool", "value": 7},
    ]
    cases = [
        (
            {"completion": "A", "prompt": "Q", "meta": {"id": [1]}},
            "prompt_completion",
            CONVERSATION,
        ),
        (
            {"prompt": "Q", "response": "A", "messages": None},
            "prompt_response",
            CONVERSATION,
        ),
        (
            {"system": "S", "instruction": "Q", "input": "", "output": "A"},
            "instruction",
            [("system", "S"), *CONVERSATION],
        ),
        (
            {"instruction": "Q", "input": "I", "output": ""},
            "instruction",
            [("user", "Q\n\nI"), ("assistant", "")],
        ),
        (
            {"question": {"text": "Q"}, "answer": {"text": "A", "votes": 3}},
            "nested_question",
            CONVERSATION,
        ),
        ({"conversations": speakers}, "speakers", [*CONVERSATION, ("tool", "7")]),
        (messages(CONVERSATION) | {"prompt": "Q"}, "messages", CONVERSATION),
        (
            messages([("human", parts), (None, None)]),
            "messages",
            [("human", "Q?"), ("", "")],
        ),
    ]
    rows = format_chats(records(spark, [record for record, *_ in cases])).collect()
    assert [(row.layout, row.turns) for row in rows] == [
        (layout, turns) for _, layout, turns in cases
    ]
    assert rows[0].schema_fingerprint == fingerprint_schema(["prompt", "completion"])
    assert (
        rows[0].formatted
        == "<|turn|>user<|says|>Q<|end|><|turn|>assistant<|says|>A<|end|>"
    )


def test_preserves_rows_with_unparsable_records(spark):
    invalid_records = [
        None,
        None,
        "",
        "{",
        "[1]",
        {"messages": []},
        {"prompt": "Q"},
        {"question": "Q", "answer": "A"},
    ]
    invalid_records.append({"prompt": "Q", "completion": "A", "response": "B"})
    input_df = add_conflicting_columns(records(spark, invalid_records)).withColumns(
        {"turns": lit(1), "Formatted": lit(2)}
    )
    rows = (
        format_chats(input_df)
        .select("layout", "turns", "formatted", "loss_spans", "row")
        .collect()
    )
    assert rows == [(None, None, None, None, "extra")] * len(invalid_records)
    assert format_chats(records(spark, [])).isEmpty()


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    layout = Layout(
        "log",
        (
            FieldTurn("system", ("log.setup",)),
            ListTurns("log.events", "by.kind", "body.plain"),
        ),
    )
    record = {
        "log": {
            "setup": "S",
            "events": [{"by": {"kind": "user"}, "body": {"plain": "Q"}}],
        }
    }
    chat = format_chats(
        records(spark, [record]), layouts=[*STANDARD_LAYOUTS, layout]
    ).first()
    assert (chat.layout, chat.turns) == ("log", [("system", "S"), ("user", "Q")])
    with pytest.raises(ValueError, match="same paths"):
        format_chats(records(spark, []), layouts=[layout, layout])


@pytest.mark.parametrize(
    "template",
    [Template(), Template("[INST]", "[/INST]", "</s>", ("«x»",), escape="\\")],
)
def test_adversarial_turns_round_trip_and_loss_spans_cover_only_assistant_text(
    spark, template
):
    control_tokens = [
        template.turn_start,
        template.text_start,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        *(token[:-1] for token in control_tokens),
        *"<|>[]$\\\n é\U0001f4c8",
        template.escape,
        "$1",
        "word",
    ]
    rng = random.Random(0)

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    lengths = [rng.randrange(1, 10) for _ in range(200)] + [5000]
    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(length)
        ]
        for length in lengths
    ]
    chats.append([("assistant", "long </s> " * 100_000)])
    result_df = format_chats(records(spark, map(messages, chats)), template).select(
        "formatted",
        "loss_spans",
        template.parse(col("formatted")),
        template.texts_under_loss(col("formatted"), col("loss_spans")),
    )
    for turns, (formatted, spans, parsed, loss_texts) in zip(
        chats, result_df.collect(), strict=True
    ):
        assert parsed == turns and loss_texts == [
            text for role, text in turns if role == "assistant"
        ]
        assert list(map(formatted.count, control_tokens)) == [len(turns)] * 3 + [
            0
        ] * len(template.reserved)
        encoded = formatted.encode()
        assert all(
            encoded.startswith(template.turn_end.encode(), start + length)
            for start, length in spans
        )


@pytest.mark.parametrize(
    "settings",
    [{"escape": "|"}, {"turn_end": "\n"}, {"turn_end": "##"}, {"escape": ""}],
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(ValueError):
        Template(**settings)


def test_formatting_plan_is_native_with_one_parse_and_no_shuffle(spark):
    plan = get_executed_plan(
        format_chats(materialize(records(spark, [messages(CONVERSATION)])))
    )
    assert_native_plan(plan)
    assert "Exchange" not in plan and plan.count("parseJson") == 1


def test_turns_table_round_trips_with_skewed_conversations(spark):
    long_chat = [
        (("user", "assistant")[index % 2], f"turn {index} <|end|> é")
        for index in range(5000)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(long_chat)][::-1]
    rows += [
        (2, None, None, None),
        (2, 7, "user", "b"),
        *[(2, 7, "assistant", "a")] * 2,
        (None, 0, "user", ""),
    ]
    chats = {
        1: long_chat,
        2: [("assistant", "a")] * 2 + [("user", "b"), ("", "")],
        None: [("user", "")],
    }
    expected = []
    for conv_id, turns in chats.items():
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            sha256(data).hexdigest() for data in (serialized_turns, loss_text.encode())
        )
        expected.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    chats_df = collect_turns(
        add_conflicting_columns(make_df(spark, SCHEMAS["conversations"], rows))
    )
    report = summarize_formatted_chats(
        format_chats(chats_df.withColumn("record", to_messages_json()))
    )
    assert_same_rows([row[:5] for row in report.collect()], expected)
