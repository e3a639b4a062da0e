"""Tests for conversation repair against an exhaustive search. All conversations are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from quotewright.llm import repair_plans
from quotewright.llm.chat import ChatTemplate, format_conversations
from quotewright.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from quotewright.llm.repair_plans import COMPLETE, EditCosts, traverse_paths
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.builders import table, with_conflicting_columns
from tests.llm.repairs_by_hand import expected_report_row

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns(spark, conversations):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    return with_conflicting_columns(
        table(spark, random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)
    )


def assert_repair_matches_reference(spark, conversations, **options):
    repaired_df = repair_conversations(make_turns(spark, conversations), **options)
    expected = [
        (conv_id, *expected_report_row(turns))
        for conv_id, turns in conversations.items()
    ]
    assert_same_rows(build_repair_report(repaired_df).collect(), expected)
    return repaired_df


def random_conversation(rng, num_turns):
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
    texts = [None, "", " \t\n", "Again.", "cut", "Done!\r\n", "é😀?", "odd. "]
    return [
        (
            rng.choice([None, pos, pos, pos, pos, pos + 1, 3 * pos]),
            rng.choice(roles),
            (
                rng.choice(texts)
                if rng.random() < 0.3
                else f"Turn {pos}" + rng.choice("..! ")
            ),
        )
        for pos in range(num_turns)
    ]


def test_repairs_and_formats_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello."),
    ]
    messages += [("user", " "), ("user", "And the")]
    turns = [
        (turn, *row) for turn, row in zip([0, 1, 1, 2, 3, 6], messages, strict=True)
    ]
    repaired_df = repair_conversations(make_turns(spark, {7: turns}))
    # KKDRDKI has the same cost, but ties are broken lexicographically.
    assert collect_sorted_rows(repaired_df.drop("turns")) == [
        (7, 0, 1, 2, 1, 1, 1, 4, 11, "KKDIKDR")
    ]
    formatted_df = format_conversations(
        explode_repaired_turns(repaired_df), ChatTemplate("<t>", "<:>", "</t>")
    )
    assert formatted_df.first().formatted == (
        "<t>system<:>Be brief.</t><t>user<:>Hi?</t><t>assistant<:></t>"
        "<t>user<:>Hello.</t><t>assistant<:>And the</t>"
    )


def test_all_short_signatures_get_min_cost_repair_with_lexicographic_tie_break(spark):
    turn_types = [
        *product(("system", "user", "assistant", "tool"), (".", "")),
        ("user", None),
    ]
    signatures = (
        signature
        for size in range(1, 5)
        for signature in product(turn_types, repeat=size)
    )
    conversations = (
        [
            (pos, role, None if suffix is None else f"{pos}{suffix}")
            for pos, (role, suffix) in enumerate(signature)
        ]
        for signature in signatures
    )
    assert_repair_matches_reference(spark, dict(enumerate(conversations)))


@pytest.mark.parametrize("segment_turns", [1, 7])
def test_segmented_repair_matches_full_conversation_repair(at_scale, segment_turns):
    rng = random.Random(segment_turns)
    conversations = {
        conv_id: random_conversation(rng, rng.randint(1, 25))
        for conv_id in [None, *range(80)]
    }
    conversations |= {
        -1: random_conversation(rng, 500),
        -2: [(0, "user", "Stuck.")] * 300,
    }
    conversations[-3] = [(0, "user", "long " * 200_000), (1, "assistant", "Yes.")]
    repaired_df = assert_repair_matches_reference(
        at_scale, conversations, segment_turns=segment_turns
    )
    max_input_turns = repaired_df.selectExpr(
        "max(length(replace(audit, 'I', '')))"
    ).first()[0]
    assert max_input_turns == segment_turns


def test_shared_suffixes_are_computed_once(monkeypatch):
    calls, original_extend = [], repair_plans.extend
    monkeypatch.setattr(
        repair_plans, "extend", lambda *args: calls.append(1) or original_extend(*args)
    )
    paths = sorted(
        f"{COMPLETE}auau{''.join(start)}" for start in product("uax", repeat=4)
    )
    solutions = dict(traverse_paths(paths, EditCosts()))
    assert len(calls) == len(
        {path[:end] for path in paths for end in range(2, len(path) + 1)}
    )
    assert all(
        dict(traverse_paths([path], EditCosts()))[path] == solutions[path]
        for path in paths
    )


def test_custom_costs_change_selected_edits(spark):
    turns_df = make_turns(spark, {1: [(0, "user", "One?"), (1, "user", "Two?")]})
    audits = [
        collect_sorted_rows(repair_conversations(turns_df, costs), "cost", "audit")
        for costs in (EditCosts(), EditCosts(rerole=9), EditCosts(rerole=9, delete=1))
    ]
    assert audits == [[(2, "KR")], [(4, "KIKI")], [(2, "DD")]]
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(repair_conversations(make_turns(spark, {}))).collect() == []
    )
