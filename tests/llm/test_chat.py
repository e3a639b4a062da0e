"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quotewright.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_records,
    concat_segments,
    parse_formatted_segments,
)
from quotewright.llm.chat_layouts import (
    Messages,
    Turn,
    to_json_records,
    normalize_turns,
    count_layouts,
    detect_layouts,
)
from tests.comparison import collect_sorted_rows
from tests.llm.builders import assert_built_in_only, table, with_conflicting_columns

RECORD_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "position": pa.int64(), "record": pa.string()}
)
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records(spark, payloads):
    texts = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return table(spark, ((n, 0, text) for n, text in enumerate(texts)), RECORD_SCHEMA)


def formatted(spark, rows, *options):
    turns_df = with_conflicting_columns(table(spark, rows, TURN_SCHEMA))
    return format_conversations(
        normalize_turns(to_json_records(turns_df, F.col("turn"))), *options
    )


def test_detects_layout_from_record_fields(spark):
    messages = [
        {"role": "user", "content": "Q", "id": 1},
        {"content": "A", "role": "assistant"},
    ]
    speakers = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        ({"prompt": "Q", "completion": "A"}, "completion", EXCHANGE),
        (
            {"completion": "A", "meta": {"text": 1}, "prompt": "Q"},
            "completion",
            EXCHANGE,
        ),
        (
            {"messages": messages, "system": "S"},
            "messages",
            [("system", "S"), *EXCHANGE],
        ),
        ({"conversations": speakers, "system": None}, "speakers", EXCHANGE),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"question": "Q", "context": "C", "answer": 4},
            "question",
            [("user", "Q\n\nC"), ("assistant", "4")],
        ),
        ({"role": None, "text": None}, "turn", [("", "")]),
        ({"messages": [{"speaker": "user", "content": "Q"}]}, None, []),
        ({"messages": "not a list"}, None, []),
        ({"prompt": "Q"}, None, []),
        ('{"prompt": "cut off', None, []),
        (None, None, []),
    ]
    actual = sorted(
        detect_layouts(make_records(spark, [case[0] for case in cases])).collect()
    )
    assert [(row.layout, row.turns) for row in actual] == [case[1:] for case in cases]
    assert actual[0].fingerprint == actual[1].fingerprint != actual[2].fingerprint


def test_preserves_turns_with_overlapping_layout_fields_and_multipart_content(spark):
    parts = [{"type": "text", "text": "Q"}, {"type": "image", "url": "x"}, "more"]
    messages = [
        {"role": "user", "content": parts},
        {"role": "bot", "content": json.dumps(parts)},
    ]
    cases = [
        ({"instruction": "Q", "input": "", "output": "A", "text": "Q A"}, EXCHANGE),
        (
            {"prompt": "Q", "response": "A", "messages": messages},
            [("user", "Q\nmore"), ("assistant", json.dumps(parts))],
        ),
        (
            {"system": "S", "instruction": "Q", "context": "C", "response": "A"},
            [("system", "S"), ("user", "Q\n\nC"), ("assistant", "A")],
        ),
    ]
    actual = sorted(
        detect_layouts(make_records(spark, [record for record, _ in cases])).collect()
    )
    assert [row.turns for row in actual] == [turns for _, turns in cases]
    extra_cols = "context output instruction input content messages".split()
    df = table(spark, [(1, 0, "user", "Q")], TURN_SCHEMA).withColumns(
        dict.fromkeys(extra_cols, F.lit("own"))
    )
    assert (
        collect_sorted_rows(
            normalize_turns(to_json_records(df), strict=True), "role", "text"
        )
        == EXCHANGE[:1]
    )


def test_unknown_layouts_are_counted_and_rejected_in_strict_mode(spark):
    records_df = make_records(
        spark, [{"ask": "Q"}, {"ask": "R"}, None, {"question": "Q", "answer": "A"}]
    )
    counts = collect_sorted_rows(
        count_layouts(records_df), "layout", "records", "example"
    )
    assert counts == [(None, 1, 2), (None, 2, 0), ("question", 1, 3)]
    with pytest.raises(SparkRuntimeException, match="no known layout"):
        normalize_turns(records_df, strict=True).collect()


def test_parses_and_concatenates_segments_per_conversation(spark):
    rows = [(1, pos, EXCHANGE[pos % 2][0], f"</s>{pos}") for pos in range(5)]
    (conversation,) = concat_segments(
        parse_formatted_segments(formatted(spark, rows, ChatTemplate(), 2))
    ).collect()
    assert (conversation.n_turns, conversation.learned) == (5, "</s>1</s>3")
    assert conversation.said == "".join(f"{role}\n{text}\n" for *_, role, text in rows)


def test_supports_declarative_nested_layouts(spark):
    layout = [
        Turn("system", ("setup.rules",)),
        Messages("author.kind", "body", "thread.posts"),
    ]
    posts = [{"author": {"kind": role}, "body": text} for role, text in EXCHANGE]
    records_df = make_records(
        spark, [{"setup": {"rules": "S"}, "thread": {"posts": posts}}]
    )
    actual = collect_sorted_rows(
        normalize_turns(records_df, {"forum": layout}), "step", "role", "text"
    )
    assert actual == [(0, "system", "S"), (1, *EXCHANGE[0]), (2, *EXCHANGE[1])]
    with pytest.raises(ValueError, match="same field paths"):
        detect_layouts(records_df, {"forum": layout, "twin": layout})


def test_adversarial_text_round_trips_without_injecting_control_tokens(at_scale):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "|>",
        "<\\",
        "\n",
        "\r",
        " ",
        "$1",
        '"',
        "é😀\x00",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]
    conversations.append([("assistant", "</s>😀\\" * 100_000)])
    rows = [
        (n, pos, *turn)
        for n, turns in enumerate(conversations)
        for pos, turn in enumerate(turns)
    ]
    result_df = formatted(at_scale, rng.sample(rows, len(rows))).withColumns(
        {
            "turns": template.read_turns(F.col("formatted")),
            "learned": template.read_learned(F.col("formatted"), F.col("loss_spans")),
        }
    )
    assert_built_in_only(result_df)
    for row, turns in zip(sorted(result_df.collect()), conversations, strict=True):
        assert row.turns == turns
        assert row.learned == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            list(map(row.formatted.count, template.controls))
            == [len(turns)] * 3 + [0] * 5
        )


def test_orders_null_and_tied_turns_deterministically_and_splits_long_conversations(
    spark,
):
    template = ChatTemplate("<t>", "<:>", "</t>", learn_closing=True)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 2, None, None),
    ]
    rows += [
        (1, 1, "assistant", "é"),
        (1, 1, "assistant", "é"),
        (None, 0, "assistant", None),
    ]
    assert [
        row[:1] + row[2:]
        for row in collect_sorted_rows(formatted(spark, rows, template, 2))
    ] == [
        (None, "<t>assistant<:></t>", [(15, 4)]),
        (
            1,
            "<t>user<:>a</t><t>user<:>b</t>" + "<t>assistant<:>é</t>" * 2,
            [(45, 5), (65, 5)],
        ),
        (1, "<t><:></t>", []),
        (1, "<t>user<:>last</t>", []),
    ]


def test_splits_turns_with_null_positions_into_bounded_ordered_segments(at_scale):
    unnumbered = [("user", f"{number:03d}") for number in range(300)] + [
        ("assistant", "again")
    ] * 305
    rows = [(1, None, *turn) for turn in unnumbered] + [
        (1, 7, "user", "first"),
        (2, None, "user", "Q"),
    ]
    segments_df = parse_formatted_segments(
        formatted(at_scale, rows, ChatTemplate(), 10)
    )
    assert collect_sorted_rows(segments_df, "conv_id", "n_turns") == [
        (1, 1),
        (1, 5),
        *[(1, 10)] * 60,
        (2, 1),
    ]
    transcript = "".join(
        f"{role}\n{text}\n" for role, text in [("user", "first"), *sorted(unnumbered)]
    )
    assert collect_sorted_rows(concat_segments(segments_df), "conv_id", "said") == [
        (1, transcript),
        (2, "user\nQ\n"),
    ]


@pytest.mark.parametrize("by_records", [False, True])
def test_splits_turns_with_tied_positions_into_bounded_ordered_segments(
    at_scale, by_records
):
    tied = [("user", f"{number:03d}") for number in range(200)] + [
        ("assistant", "again")
    ] * 203
    rows = [(None, 5, *turn) for turn in tied] + [(2, 5, "user", "Q")]
    rows += [
        (None, -40, "user", "first"),
        (None, 900, "user", "late"),
        (None, None, "user", "end"),
    ]
    records_df = to_json_records(table(at_scale, rows, TURN_SCHEMA), F.col("turn"))
    formatter, source = (
        (format_records, records_df)
        if by_records
        else (partial(formatted, at_scale), rows)
    )
    segments_df = parse_formatted_segments(formatter(source, ChatTemplate(), 10))
    assert_built_in_only(segments_df)
    assert collect_sorted_rows(segments_df, "conv_id", "n_turns") == [
        (None, 6),
        *[(None, 10)] * 40,
        (2, 1),
    ]
    ordered_turns = [
        ("user", "first"),
        *sorted(tied),
        ("user", "late"),
        ("user", "end"),
    ]
    transcript = "".join(f"{role}\n{text}\n" for role, text in ordered_turns)
    assert collect_sorted_rows(concat_segments(segments_df), "conv_id", "said") == [
        (None, transcript),
        (2, "user\nQ\n"),
    ]


def test_handles_empty_input_and_rejects_ambiguous_marker(spark):
    assert formatted(spark, []).collect() == []
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(closing="###")
