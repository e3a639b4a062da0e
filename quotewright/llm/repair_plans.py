"""Minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

A repair plan depends only on the conversation's signature: one symbol per turn, encoding its role
and any defect. The optimal plan from a given turn onwards depends only on the remaining suffix and
the grammar state. Signatures are therefore reversed and merged into a trie with one node per
distinct suffix. Each node stores the remaining cost and the best audit suffix for each state.

A trie path is a reversed signature. Sorting makes paths that share nodes adjacent, so each task
builds its range of the trie in a single pass, holding one path in memory at a time. Only nodes on
a partition boundary are computed by both adjacent tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import batched, chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.llm.words import Batches

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# A segment of turns must end in a given state, or be COMPLETE if it ends the conversation.
COMPLETE = len(STATES)

# State transitions for an unchanged turn (_KEPT) and a turn assigned the expected role (_FILLED).
_KEPT = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_FILLED = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_UNUSABLE, _OTHER_ROLE = "x", "o"
_IMPOSSIBLE = 2**60
_PLANS = pa.list_(pa.struct({"cost": pa.int64(), "audit": pa.string()}))

Node = list[tuple[int, str]]
"""Per state, the minimum remaining cost and the lexicographically smallest audit with that cost."""


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a turn is free; retaining a truncated one costs extra."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and inserting must cost something"
            )


def symbol(role: Column, is_usable: Column, is_truncated: Column) -> Column:
    """Encode a turn as a signature symbol: its role's initial, uppercased if it is truncated."""
    initial = F.left(role, F.lit(1))
    role_symbol = F.when(initial.isin(*"sua"), initial).otherwise(_OTHER_ROLE)
    return (
        F.when(~is_usable, _UNUSABLE)
        .when(is_truncated, F.upper(role_symbol))
        .otherwise(role_symbol)
    )


def build_trie_path(signature: str, ending: str) -> Column:
    """Build a signature's trie path: its end state followed by its symbols in reverse order."""
    return F.concat(F.col(ending).cast("string"), F.reverse(signature))


def compute_repair_plans(paths: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each distinct ``path`` and its ``plans``: a ``cost`` and ``audit`` per start state."""

    def plan_partition(batches: Batches) -> Batches:
        partition_paths = chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        )
        for results in batched(traverse_paths(partition_paths, costs), 4096):
            batch_paths, nodes = zip(*results, strict=True)
            yield pa.record_batch(
                {"path": batch_paths, "plans": pa.array(nodes, _PLANS)}
            )

    sorted_paths = paths.select("path").distinct().orderBy("path")
    return sorted_paths.mapInArrow(
        plan_partition, "path string, plans array<struct<cost: long, audit: string>>"
    )


def traverse_paths(
    paths: Iterable[str], costs: EditCosts
) -> Iterator[tuple[str, Node]]:
    """Yield each path with its node, reusing nodes on the prefix shared with the previous path."""
    previous_path, nodes = "", []
    for path in paths:
        del nodes[len(commonprefix([previous_path, path])) :]
        for char in path[len(nodes) :]:
            nodes.append(
                extend(nodes[-1], char, costs)
                if nodes
                else _build_terminal_node(int(char), costs)
            )
        yield path, nodes[-1]
        previous_path = path


def extend(rest: Node, turn: str, costs: EditCosts) -> Node:
    """Compute the node obtained by prepending ``turn`` to the suffix represented by ``rest``."""

    def prepend_edit(
        node: Node, edit: str, cost: int, next_state: int
    ) -> tuple[int, str]:
        return cost + node[next_state][0], edit + node[next_state][1]

    def generate_candidates(state: int) -> Iterator[tuple[int, str]]:
        yield prepend_edit(rest, "D", costs.delete, state)
        if turn != _UNUSABLE:
            truncation_cost = costs.truncated * turn.isupper()
            yield prepend_edit(
                rest, "R", costs.rerole + truncation_cost, _FILLED[state]
            )
            if turn.lower() in _KEPT[state]:
                yield prepend_edit(
                    rest, "K", truncation_cost, _KEPT[state][turn.lower()]
                )

    node = [min(generate_candidates(state)) for state in STATES]
    # Two passes suffice: a third consecutive insertion would reach the same state as the first.
    for _ in range(2):
        node = [
            min(node[s], prepend_edit(node, "I", costs.insert, _FILLED[s]))
            for s in STATES
        ]
    return node


def _build_terminal_node(ending: int, costs: EditCosts) -> Node:
    if ending != COMPLETE:
        return [(0 if state == ending else _IMPOSSIBLE, "") for state in STATES]
    missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return [
        (costs.insert * missing_turns[state], "I" * missing_turns[state])
        for state in STATES
    ]
