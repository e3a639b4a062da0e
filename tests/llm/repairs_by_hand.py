"""Pure-Python reference implementation that repairs one conversation in a forward pass."""

import re
from hashlib import sha256
from itertools import pairwise

WELL_FORMED = re.compile("(s?(ua)+)?")


def find_faults(rows):
    """Return the fault type of each (role, text) row, or None if the row has no fault."""
    seen, faults = set(), []
    for role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in seen
        truncation = "truncated" if last_char not in ".!?" else None
        faults.append(
            "blank" if not last_char else "duplicate" if is_duplicate else truncation
        )
        seen.add((role, text))
    return faults


def min_cost_repair(rows):
    """Return (cost, audit, turns) for the minimum-cost repair over all edits and roles."""

    def prune(candidates):
        """Keep the best viable candidate per last role. All must have consumed the same rows."""
        best_by_role = {}
        for candidate in sorted(candidates):
            initials = "".join(role[:1] or "?" for role, _ in candidate[2])
            if any(
                WELL_FORMED.fullmatch(initials + suffix) for suffix in ("", "a", "ua")
            ):
                best_by_role.setdefault(initials[-1:], candidate)
        return list(best_by_role.values())

    def with_insertions(candidates):
        for _ in range(3):
            yield from candidates
            candidates = [
                (cost + 2, audit + "I", [*turns, (role, "")])
                for cost, audit, turns in candidates
                for role in ("user", "assistant")
            ]

    def generate_edits(row, fault):
        yield 3, "D", []
        if fault in (None, "truncated"):
            yield bool(fault), "K", [row]
            yield from (
                (2 + bool(fault), "R", [(role, row[1])])
                for role in ("user", "assistant")
            )

    candidates = [(0, "", [])]
    for row, fault in zip(rows, find_faults(rows), strict=True):
        candidates = prune(
            (cost + edit_cost, audit + edit, turns + new_turns)
            for cost, audit, turns in with_insertions(candidates)
            for edit_cost, edit, new_turns in generate_edits(row, fault)
        )
    repairs = with_insertions(candidates)
    return min(
        repair
        for repair in repairs
        if WELL_FORMED.fullmatch("".join(r[0] for r, _ in repair[2]))
    )


def expected_report_row(conversation):
    """Compute the expected report row from one conversation's (turn, role, text) rows."""
    filled = ((turn, role or "", text or "") for turn, role, text in conversation)
    ordered = sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    rows = [row[1:] for row in ordered]
    positions = {row[0] for row in ordered} - {None}
    cost, audit, turns = min_cost_repair(rows)
    return (
        max(positions) - min(positions) + 1 - len(positions) if positions else 0,
        *map(find_faults(rows).count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
