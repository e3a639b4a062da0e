"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq


def read_table(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of row dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def normalize_code(text: str | None) -> str | None:
    """Strip trailing spaces from a code and convert it to uppercase."""
    return text and text.rstrip(" ").upper()


def word_set(text: str | None) -> frozenset[str]:
    """Tokenize a description into a set of lowercase alphanumeric words."""
    return frozenset(word.lower() for word in re.findall("[A-Za-z0-9]+", text or ""))


def jaccard(left: frozenset, right: frozenset) -> float:
    """Return the Jaccard similarity of two sets, or 0.0 if both are empty."""
    return len(left & right) / len(left | right) if left or right else 0.0


def reachable(children: dict, start) -> set:
    """Return the nodes reachable from ``start`` via at least one edge."""
    visited, stack = set(), [start]
    while stack:
        unvisited = set(children.get(stack.pop(), ())) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records character by character. Return None on malformed quoting."""
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    records = []
    record = []
    field = ""
    state = "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), None]:
        if state == "quoted":
            if token is None:
                return None
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token == ",":
            record = [*record, field]
            field = ""
            state = "start"
        elif token in ("\n", "\r\n", None):
            if record or state != "start":
                records.append([*record, field])
            record, field, state = [], "", "start"
        elif token == '"' and state != "bare":
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif state == "closed":
            return None
        else:
            field, state = field + token, "bare"
    return records


def read_rfq_file(text: str) -> tuple[str, list[dict]]:
    """Parse an RFQ file into its status and row dicts, with None for empty or missing fields."""
    records = split_csv(text)
    if records == []:
        return "EMPTY", []
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "MALFORMED", []
    header, *body = records
    if "part_number" not in header:
        return "MISSING_COLUMN", []
    padded = [record + [""] * len(header) for record in body]
    lines = [
        {name: record[header.index(name)] or None for name in header}
        for record in padded
    ]
    return "OK" if extract_part_numbers(lines) else "NO_PARTS", lines


def extract_part_numbers(lines: list[dict]) -> list[str]:
    """Return the normalized, non-blank part numbers in ``lines``, including duplicates."""
    return [part for line in lines if (part := normalize_code(line["part_number"]))]


def net_requirements(data_dir: str) -> list[tuple]:
    """Compute each node's direct, on-hand, gross and net quantity by recursing over its parents."""
    children = defaultdict(set)
    parents = defaultdict(dict)
    on_hand = defaultdict(Decimal)
    for row in read_table(data_dir, "inboms"):
        parent = normalize_code(row["fparent"]), normalize_code(row["fparentrev"])
        child = normalize_code(row["fcomponent"]), normalize_code(row["fcomprev"])
        children[parent].add(child)
        parents[child].setdefault(parent, set()).add(row["fqty"] or 0)
    for row in read_table(data_dir, "inmast"):
        on_hand[normalize_code(row["fpartno"]), normalize_code(row["frev"])] += (
            row["fonhand"] or 0
        )

    lines_by_part = defaultdict(list)
    for line in sorted(read_table(data_dir, "rfq"), key=lambda line: line["line_no"]):
        lines_by_part[normalize_code(line["part_number"])].append(line)
    cycle_nodes = {node for node in children if node in reachable(children, node)}
    direct_demand = {}
    for part, (first, *others) in lines_by_part.items():
        has_revision = any(line["revision"] is not None for line in (first, *others))
        node, units = (
            part,
            normalize_code(first["revision"]) if has_revision else "05",
        ), int(first["quantity"] or 0)
        if (
            part
            and node[1] is not None
            and units > 0
            and not reachable(children, node) & cycle_nodes
        ):
            direct_demand[node] = units
    planned = set(direct_demand).union(
        *(reachable(children, node) for node in direct_demand)
    )

    @cache
    def compute_gross(node):
        demands = (
            compute_net(assembly) * sum(quantities)
            for assembly, quantities in parents[node].items()
            if assembly in planned
        )
        return direct_demand.get(node, 0) + sum(
            qty.quantize(Decimal("1e-5"), ROUND_HALF_UP) for qty in demands
        )

    def compute_net(node):
        return Decimal(max(compute_gross(node) - max(on_hand[node], 0), 0))

    return [
        (
            *n,
            direct_demand.get(n, 0),
            max(on_hand[n], 0),
            compute_gross(n),
            compute_net(n),
        )
        for n in planned
    ]
