"""Finding the faults of conversations and repairing their structure at the least cost.

Texts are shuffled once, to put the turns of a conversation in order. The edits are then chosen from
its signature alone, in an automaton that all conversations share (see ``repair_plans``).

A long conversation is cut into segments that different tasks handle. Each segment is planned for
every state in which it could begin and end. Two passes over these plans, back and forth, then pick
the states that give the same edits as repairing the conversation in one piece.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotewright.functions.columns import exprs
from quotewright.llm.corpus import materialize_distinct_ids
from quotewright.llm.repair_plans import (
    AFTER_USER,
    COMPLETE,
    START,
    STATES,
    EditCosts,
    build_trie_path,
    compute_repair_plans,
    symbol,
)
from quotewright.llm.words import Batches
from quotewright.operators.joins import skew_join
from quotewright.operators.sliced_window import (
    group_sum,
    last_before,
    over_large_groups,
    running_sum,
)
from quotewright.sources.scratch import materialize, materialize_measured

SEGMENT_TURNS = 256

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_TURN_ORDER = ("turn", "role", "text")
_TURN_SUMMARY_SQL = "struct(turn, left(role, 1) AS initial)"

# Each turn gives its insertions and then itself, unless deleted. A made-up last turn, which is
# deleted, takes the insertions at the end. A role that is to be chosen is null for now.
_APPLY_EDITS_SQL = """flatten(zip_with(turns, regexp_extract_all(concat(audit, 'D'), 'I*[DKR]', 0),
    (turn, edits) -> concat(
        array_repeat(struct(string(NULL) AS role, '' AS text), length(edits) - 1),
        array_repeat(struct(if(endswith(edits, 'K'), turn.role, NULL) AS role, turn.text AS text),
            int(NOT endswith(edits, 'D'))))))"""
_ASSIGN_ROLES_SQL = f"""transform(edited, (turn, at) -> struct(
    coalesce(turn.role,
        if((size(edited) - at + int(ending = {AFTER_USER})) % 2 = 0, 'user', 'assistant')) AS role,
    turn.text AS text))"""

Records = Iterator[dict]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Give every ``conv_id`` an optional system turn and then pairs of user and assistant turns.

    Rows have a ``turn`` number, a ``role``, of which only the initial counts, and a ``text``. A row
    has the first of these faults that applies: it is ``blank``, a ``duplicate`` of an earlier role
    and text, or ``truncated``, which is not ending in ``.``, ``!`` or ``?``. Blank rows and
    duplicates are deleted. Any other is kept, given another role or deleted, and turns with an
    empty text are inserted, whichever is cheapest overall.

    The result has the repaired ``turns``, the count of each fault, the ``gaps`` in the numbering,
    the ``illegal`` neighbours, the ``cost`` and the ``audit``, which is a letter per edit: Keep,
    Rerole, Delete or Insert. Of equally cheap audits the alphabetically first wins. A conversation
    takes one row for every ``segment_turns`` turns, numbered in ``segment`` from 0 up to its number
    of ``segments``.

    Null roles and texts are empty, and texts of any length are kept whole. Turns without a number
    come first, turns that tie go by role and text, and a repeated row is a duplicate. Null is an id
    like any other. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') role",
        "coalesce(text, '') text",
    )
    segments, found = materialize_measured(
        _diagnose_segments(_assign_segments(rows, segment_turns)),
        continued=F.expr("count_if(segments > 1)"),
    )
    endings = F.when(F.expr("segment + 1 < segments"), F.lit(list(STATES)))
    requests = segments.withColumn(
        "ending", F.explode(endings.otherwise(F.lit([COMPLETE])))
    )
    path = build_trie_path("signature", "ending")
    requests = requests.select(
        "conv_id", "segment", "segments", "ending", path.alias("path")
    )
    plans = materialize(compute_repair_plans(requests, costs))
    routed = segments.where("segments = 1").selectExpr(
        "*", f"{START} entry", f"{COMPLETE} ending"
    )
    if found["continued"]:
        routes = _resolve_segment_states(
            skew_join(requests.where("segments > 1"), plans, ["path"], "inner")
        )
        routes = routes.withColumnsRenamed(
            {"conv_id": "routed_id", "segment": "routed_segment"}
        )
        same = F.expr("conv_id <=> routed_id AND segment = routed_segment")
        continued = segments.where("segments > 1").join(routes, same)
        routed = routed.union(continued.select(*routed.columns))
    return (
        skew_join(routed.withColumn("path", path), plans, ["path"], "inner")
        .withColumns(
            {name: F.expr(f"plans[entry].{name}") for name in ("cost", "audit")}
        )
        .withColumn("edited", F.expr(_APPLY_EDITS_SQL))
        .selectExpr(
            "conv_id",
            "segment",
            "segments",
            *COUNTS,
            "audit",
            f"{_ASSIGN_ROLES_SQL} AS turns",
        )
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """One row per repaired ``conv_id``: its counts, its whole ``audit`` and ``repaired_sha256``.

    That is the digest of its turns as ``role:text``, joined by line feeds. A digest cannot be taken
    in parts, so the segments of a long conversation stream through it one by one.
    """
    lines = F.expr(
        "array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\\n')"
    )
    rows = repaired.withColumn("lines", lines).drop("turns")
    whole = rows.where("segments = 1").select(
        "conv_id", *COUNTS, "audit", F.sha2("lines", 256).alias("repaired_sha256")
    )
    schema = whole.drop("conv_id").schema
    return whole.union(
        _map_sorted_conversations(
            rows.where("segments > 1"), F.asc("segment"), _aggregate_segments, schema
        )
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """One row per repaired turn, as ``format_conversations`` takes them with one position each."""
    numbered = repaired.selectExpr(
        "conv_id", "segment", "posexplode(turns) AS (at, turn)"
    )
    return numbered.selectExpr(
        "conv_id", "shiftleft(segment, 32) + at AS position", "0 AS step", "turn.*"
    )


def _assign_segments(rows: DataFrame, length: int) -> DataFrame:
    """Add each turn's ``segment``, and what it has to know about the segments before its own.

    That is the number and initial of the turn ``before`` it, and whether it was ``seen`` there.
    """
    sizes = rows.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = materialize_distinct_ids(
        sizes.where(f"count > {length}").select("long_id")
    )
    alone = (
        "*",
        "0L AS segment",
        "1L AS segments",
        "0L AS rank",
        "NULL before",
        "false AS seen",
    )
    if long_ids.isEmpty():
        return rows.selectExpr(*alone)
    short, long = (
        rows.join(long_ids, F.expr("conv_id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    )
    # The numbers let an endlessly repeated row spread over many tasks.
    numbered = materialize(long.withColumn("number", F.monotonically_increasing_id()))
    ranked = over_large_groups(
        numbered,
        ["conv_id"],
        [*_TURN_ORDER, "number"],
        rank=running_sum(F.lit(1)),
        size=group_sum(F.lit(1)),
        before=last_before(_TURN_SUMMARY_SQL),
    )
    ranked = materialize(
        ranked.selectExpr(
            "*",
            f"(rank - 1) div {length} AS segment",
            f"(size - 1) div {length} + 1 AS segments",
            "unhex(sha2(to_json(struct(conv_id, role, text)), 256)) AS content",
        )
    )
    firsts = ranked.groupBy("content").agg(F.min("segment").alias("first_segment"))
    continued = skew_join(ranked, firsts, ["content"]).selectExpr(
        "*", "segment > first_segment seen"
    )
    short = short.selectExpr(*alone)
    return short.union(continued.select(*short.columns))


def _diagnose_segments(rows: DataFrame) -> DataFrame:
    """One row per segment, with its ``turns`` in order, their ``signature`` and their faults."""
    segment = ["conv_id", "segment", "segments"]
    in_order = Window.partitionBy(*segment).orderBy("rank", *_TURN_ORDER)
    copies = Window.partitionBy(*segment, "role", "text").orderBy("place")
    last_character = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_character == "", "blank")
        .when(F.col("seen") | (F.row_number().over(copies) > 1), "duplicate")
        .when(~last_character.isin(*".!?"), "truncated")
        .otherwise("none")
    )
    usable = F.col("fault").isin("none", "truncated")
    truncated = F.col("fault") == "truncated"
    entry = F.struct(
        "place",
        symbol(F.col("role"), usable, truncated).alias("symbol"),
        F.struct("role", "text").alias("turn"),
    )
    return (
        rows.withColumns(
            {
                "place": F.row_number().over(in_order),
                "before": F.coalesce(
                    F.lag(F.expr(_TURN_SUMMARY_SQL)).over(in_order), "before"
                ),
            }
        )
        .withColumn("fault", fault)
        .groupBy(*segment)
        .agg(
            *exprs(
                "sum(greatest(try_subtract(turn, before.turn) - 1, 0)) AS gaps",
                *(f"count_if(fault = '{name}') AS {name}" for name in FAULTS),
                "count_if(before.initial || left(role, 1) NOT IN ('su', 'ua', 'au')) AS illegal",
            ),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .selectExpr(
            "*", "entries.turn AS turns", "array_join(entries.symbol, '') AS signature"
        )
        .drop("entries")
    )


def _resolve_segment_states(options: DataFrame) -> DataFrame:
    """The state of ``entry`` and the ``ending`` of each segment, from its plans for each ending."""

    def backwards(rows: Records) -> Records:
        to_go = {COMPLETE: 0}
        for segment, endings in groupby(rows, itemgetter("segment")):
            ways = [
                [
                    (plan["cost"] + to_go[ending], plan["audit"], ending)
                    for plan in plans
                ]
                for ending, plans in map(itemgetter("ending", "plans"), endings)
            ]
            # No audit of a segment begins with another, so ties are settled within the segment.
            best = [min(from_state) for from_state in zip(*ways, strict=True)]
            to_go = {state: cost for state, (cost, _, _) in enumerate(best)}
            yield {"segment": segment, "endings": [ending for _, _, ending in best]}

    def forwards(rows: Records) -> Records:
        state = START
        for row in rows:
            yield {
                "segment": row["segment"],
                "entry": state,
                "ending": row["endings"][state],
            }
            state = row["endings"][state]

    options = options.select("conv_id", "segment", "ending", "plans")
    choices = StructType.fromDDL("segment long, endings array<int>")
    routes = StructType.fromDDL("segment long, entry int, ending int")
    chosen = _map_sorted_conversations(options, F.desc("segment"), backwards, choices)
    return materialize(
        _map_sorted_conversations(chosen, F.asc("segment"), forwards, routes)
    )


def _aggregate_segments(segments: Records) -> Records:
    totals, audits, digest, separator = dict.fromkeys(COUNTS, 0), [], sha256(), ""
    for segment in segments:
        totals = {name: total + segment[name] for name, total in totals.items()}
        audits.append(segment["audit"])
        if segment["lines"]:
            digest.update((separator + segment["lines"]).encode())
            separator = "\n"
    yield totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _map_sorted_conversations(
    rows: DataFrame,
    order: Column,
    visit: Callable[[Records], Records],
    made: StructType,
) -> DataFrame:
    """Stream the rows of each ``conv_id`` through ``visit`` in order, without holding them all."""
    result = StructType([rows.schema["conv_id"], *made]).toNullable()
    schema = to_arrow_schema(result)

    def run(batches: Batches) -> Batches:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        visited = (
            {"conv_id": conv_id} | row
            for conv_id, own in groupby(records, itemgetter("conv_id"))
            for row in visit(own)
        )
        for some in batched(visited, 1024):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", order)
    return in_order.mapInArrow(run, result)
