"""Format chat turns as training text with a loss mask, and parse that text back into turns.

A control string inside a message must not terminate its turn. Roles and texts are therefore escaped
by doubling every backslash and inserting one after the first character of each control string.
Unescaping drops the leading backslash of each escape sequence. Only built-in functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewright.llm.chat_layouts import normalize_turns
from quotewright.llm.corpus import materialize_distinct_ids
from quotewright.operators.sliced_window import over_groups, running_sum
from quotewright.sources.scratch import materialize

SEGMENT_POSITIONS = 256
# A segment is oversized if it averages more than this many turns per position.
TURNS_PER_POSITION = 4

# Turns not assigned by position go to overflow segments, which start here so that they sort last.
_FIRST_OVERFLOW_SEGMENT = 2**63 - 2**48


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``."""

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    """Additional strings that a tokenizer would treat as control tokens."""
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False
    """Whether each loss span also includes the turn's closing marker."""

    def __post_init__(self) -> None:
        for control in self.controls:
            if len(control) < 2 or "\\" in control or control[0] in control[1:]:
                raise ValueError(
                    f"{control!r} cannot be escaped: a control string needs two or more "
                    "characters, no backslash, and a first character that it does not repeat"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped inside a turn."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.separator, 1), self.opening, -1
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def read_learned(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text of all loss spans, unescaped and concatenated without a separator."""
        span_texts = F.transform(
            loss_spans,
            lambda span: F.substr(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescape(F.array_join(span_texts, ""))


def segment_for_position(
    position: str, segment_positions: int = SEGMENT_POSITIONS
) -> Column:
    """Return the segment for a turn position, or the first overflow segment if it is null."""
    return F.expr(
        f"coalesce({position} div {segment_positions}, {_FIRST_OVERFLOW_SEGMENT})"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_positions: int = SEGMENT_POSITIONS,
    records: DataFrame | None = None,
) -> DataFrame:
    """Format canonical turns in ``position``, ``step`` order, one row per ``conv_id`` and segment.

    A new segment starts every ``segment_positions`` positions so that a very long conversation
    cannot overload one task. Concatenating its rows in ``segment`` order gives the full text. Each
    row has the ``formatted`` text and its ``loss_spans`` (zero-based ``start`` and ``length``, in
    code points), one per turn whose role is in ``learned_roles``. If shared positions would make a
    segment oversized, the conversation is split every ``segment_positions`` turns instead.
    Detecting this scans the turns, or only the ids and positions of ``records`` if provided.

    Null roles and texts become empty strings, and long texts are not truncated. Turns with a null
    position come last, ``segment_positions`` per row. Ties are broken by role and text, and
    duplicate turns are kept. A null ``conv_id`` is treated as a regular id. Other columns are
    ignored, and empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    segmented = turns.select(
        "conv_id",
        segment_for_position("position", segment_positions).alias("segment"),
        "position",
        "step",
        role.alias("role"),
        text.alias("text"),
    )
    oversized_ids = _find_oversized_conversation_ids(
        turns if records is None else records, segment_positions
    )
    window = Window.partitionBy("conv_id", "segment").orderBy(*_turn_order())
    opening, separator, closing, *_ = map(F.lit, template.controls)
    body = template.escape(F.col("text"))
    turn = F.concat(opening, template.escape(F.col("role")), separator, body, closing)
    with_offsets = _assign_overflow_segments(
        segmented, oversized_ids, segment_positions
    ).withColumn(
        "end",
        F.sum(F.length(turn)).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    span = F.struct(
        (F.col("end") - len(template.closing) - F.length(body)).alias("start"),
        (F.length(body) + template.learn_closing * len(template.closing)).alias(
            "length"
        ),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("end", turn.alias("turn"))))[
        "turn"
    ]
    loss_span = F.when(F.col("role").isin(*template.learned_roles), span)
    return with_offsets.groupBy("conv_id", "segment").agg(
        F.array_join(sorted_turns, "").alias("formatted"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )


def format_records(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_positions: int = SEGMENT_POSITIONS,
) -> DataFrame:
    """Run ``format_conversations`` on records in the standard layouts, parsing them only once."""
    return format_conversations(
        normalize_turns(records), template, segment_positions, records
    )


def parse_formatted_segments(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted segment independently to recover its content for auditing.

    ``said`` holds every role and text, each followed by a newline. ``learned`` holds the text of
    all loss spans. ``n_turns`` and ``formatted_chars`` count the segment's turns and code points.
    """
    formatted = F.col("formatted")
    transcript_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return segments.withColumn("turns", template.read_turns(formatted)).select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.expr(transcript_sql).alias("said"),
        template.read_learned(formatted, F.col("loss_spans")).alias("learned"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def concat_segments(parsed_segments: DataFrame) -> DataFrame:
    """Concatenate the output of ``parse_formatted_segments`` into one row per conversation.

    Each conversation must fit in a single task.
    """
    return (
        parsed_segments.groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.expr("sort_array(collect_list(struct(segment, said, learned))) AS parts"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
        .withColumns(
            {name: F.array_join(f"parts.{name}", "") for name in ("said", "learned")}
        )
        .drop("parts")
    )


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("position"), "step", "role", "text"]


def _find_oversized_conversation_ids(df: DataFrame, segment_size: int) -> DataFrame:
    positioned = df.filter("position IS NOT NULL")
    segments = positioned.groupBy(
        F.expr("conv_id AS crowded_id"), segment_for_position("position", segment_size)
    )
    oversized = segments.count().filter(
        F.col("count") > segment_size * TURNS_PER_POSITION
    )
    return materialize_distinct_ids(oversized.select("crowded_id"))


def _assign_overflow_segments(
    turns: DataFrame, oversized_ids: DataFrame, segment_size: int
) -> DataFrame:
    """Assign null-position turns and oversized conversations to overflow segments, in order."""
    columns = turns.columns
    is_overflow = F.isnull("position")
    if not oversized_ids.isEmpty():
        flagged_ids = oversized_ids.withColumn("mark", F.lit(True))
        turns = turns.join(flagged_ids, F.expr("conv_id <=> crowded_id"), "left")
        is_overflow |= F.isnotnull("mark")
    overflow_turns = turns.filter(is_overflow).select(*columns)
    if overflow_turns.isEmpty():
        return turns.select(*columns)
    # A unique tiebreaker lets a heavily duplicated turn be distributed across tasks.
    numbered = materialize(
        overflow_turns.withColumn("number", F.monotonically_increasing_id())
    )
    sort_keys = [*_turn_order(), "number"]
    ranked = over_groups(numbered, ["conv_id"], sort_keys, rank=running_sum(F.lit(1)))
    segment = F.expr(f"{_FIRST_OVERFLOW_SEGMENT} + (rank - 1) div {segment_size}")
    reassigned = ranked.withColumn("segment", segment)
    return (
        turns.filter(~is_overflow).select(*columns).union(reassigned.select(*columns))
    )
