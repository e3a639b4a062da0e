"""Normalize mixed-layout prompts, instructions and messages to turns with built-in functions only.

A fingerprint is a hash of nested field paths, such as ``messages[].role``. It selects a layout,
which declares the fields that hold roles and texts. Supporting a new source only requires a layout.

Records often have extra fields, such as ids or a preformatted ``text``. Each record is therefore
fingerprinted on the paths that a layout requires, and the most specific matching layout is used.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OBJECT = "map<string, variant>"


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed ``role`` whose text is the non-empty ``fields`` joined by blank lines.

    Nested fields use dot notation, as in ``outer.inner``. An ``optional`` turn is omitted if its
    text is empty.
    """

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    def paths(self) -> list[str]:
        """Return the required field paths."""
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: Column) -> Column:
        """Extract this turn from a record as an array."""
        texts = (F.nullif(_get_text(record, name), F.lit("")) for name in self.fields)
        turns = F.array(_build_turn(F.lit(self.role), F.concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Turns with their own role field, read from the ``within`` array or the record itself."""

    role: str
    text: str
    within: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    """Maps source-specific role names to canonical roles."""

    def paths(self) -> list[str]:
        """Return the required field paths."""
        prefix = f"{self.within}[]." if self.within else ""
        return [prefix + self.role, prefix + self.text]

    def turns(self, record: Column) -> Column:
        """Extract these turns from a record as an array."""

        def normalize_message(message: Column) -> Column:
            role = _get_value(message, self.role).try_cast("string")
            mapped_roles = [
                F.when(role == alias, name) for alias, name in self.aliases.items()
            ]
            return _build_turn(
                F.coalesce(*mapped_roles, role), _get_text(message, self.text)
            )

        messages = _get_objects(record, self.within) if self.within else F.array(record)
        return F.transform(messages, normalize_message)


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", ("system",), optional=True)
_INSTRUCTION = Turn("user", ("instruction", "input", "context"))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Field names used by common instruction and chat datasets.
LAYOUTS: Layouts = {
    "turn": [Messages("role", "text")],
    "message": [Messages("role", "content")],
    "messages": [_SYSTEM, Messages("role", "content", "messages", _ROLE_ALIASES)],
    "speakers": [_SYSTEM, Messages("from", "value", "conversations", _ROLE_ALIASES)],
    "completion": [
        _SYSTEM,
        Turn("user", ("prompt",)),
        Turn("assistant", ("completion",)),
    ],
    "response": [_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("response",))],
    "instruction": [_SYSTEM, _INSTRUCTION, Turn("assistant", ("output",))],
    "context": [_SYSTEM, _INSTRUCTION, Turn("assistant", ("response",))],
    "question": [
        _SYSTEM,
        Turn("user", ("question", "context")),
        Turn("assistant", ("answer",)),
    ],
}


def to_json_records(df: DataFrame, position: Column | None = None) -> DataFrame:
    """Convert a typed table with a ``conv_id`` to JSON records that can be unioned with others."""
    return df.select(
        "conv_id",
        (F.lit(0) if position is None else position).cast("long").alias("position"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"),
    )


def detect_layouts(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return each ``record`` (a JSON string) with its ``fingerprint``, ``layout`` and ``turns``.

    If several layouts match, the one with the most and deepest paths is used, with ties broken by
    declaration order. Multipart text is joined with newlines, skipping non-text parts like images.
    ``conv_id`` and ``position`` are passed through. Null roles and texts become empty strings.
    Null, malformed or unrecognized records get a null layout and no turns, so they can be
    quarantined; their fingerprint is computed from all their top-level field names.
    """
    required_paths = {
        name: tuple(sorted({path for spec in specs for path in spec.paths()}))
        for name, specs in layouts.items()
    }
    if len(set(required_paths.values())) < len(required_paths):
        raise ValueError("Two layouts have the same field paths")
    record = F.col("fields")
    layout = F.lit(None)
    turns = F.array().cast("array<struct<role: string, text: string>>")
    for name, specs in layouts.items():
        is_match = F.col("fingerprint") == F.xxhash64(F.lit(list(required_paths[name])))
        layout = F.when(is_match, name).otherwise(layout)
        layout_turns = F.concat(*(spec.turns(record) for spec in specs))
        turns = F.when(F.col("layout") == name, layout_turns).otherwise(turns)
    return (
        records.select("conv_id", "position", "record")
        .withColumn("fields", F.from_json("record", _OBJECT))
        .withColumn(
            "fingerprint",
            F.xxhash64(_fingerprint_paths(record, required_paths.values())),
        )
        .withColumn("layout", layout)
        .withColumn("turns", turns)
        .drop("fields")
    )


def count_layouts(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Count ``records`` by ``fingerprint`` and ``layout``, with an ``example`` id for each group.

    Records with a null layout produce no turns. Their fingerprints identify undeclared layouts.
    """
    return (
        detect_layouts(records, layouts)
        .groupBy("layout", "fingerprint")
        .agg(F.count("*").alias("records"), F.min("conv_id").alias("example"))
    )


def normalize_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS, strict: bool = False
) -> DataFrame:
    """Return one row per turn with ``conv_id``, ``position``, ``step``, ``role`` and ``text``.

    Records with no matching layout are dropped; use ``count_layouts`` to count them. If ``strict``
    is set, they fail the job instead.
    """
    turns = F.col("turns")
    if strict:
        error_message = F.format_string(
            "A record of conversation %s has no known layout", "conv_id"
        )
        turns = F.when(F.isnull("layout"), F.raise_error(error_message)).otherwise(
            turns
        )
    return (
        detect_layouts(records, layouts)
        .select("conv_id", "position", F.posexplode_outer(turns).alias("step", "turn"))
        .filter("step IS NOT NULL")
        .select("conv_id", "position", "step", "turn.*")
    )


def _fingerprint_paths(record: Column, path_sets: Iterable[tuple[str, ...]]) -> Column:
    """Return the most specific path set a record fully matches, or else its top-level keys."""
    by_specificity = sorted(
        path_sets, key=lambda paths: -sum(path.count(".") + 1 for path in paths)
    )
    matches = (
        F.when(
            reduce(and_, (_has_path(record, path) for path in paths)),
            F.lit(list(paths)),
        )
        for paths in by_specificity
    )
    return F.coalesce(*matches, F.sort_array(F.map_keys(record)))


def _has_path(record: Column, path: str) -> Column:
    array_path, _, subpath = path.partition("[].")
    if subpath:
        return F.exists(
            _get_objects(record, array_path),
            lambda element: _has_path(element, subpath),
        )
    return F.map_contains_key(*_resolve_parent(record, path))


def _get_value(record: Column, path: str) -> Column:
    parent, field_name = _resolve_parent(record, path)
    return parent[field_name]


def _get_text(record: Column, path: str) -> Column:
    def get_part_text(part: Column) -> Column:
        plain_text = F.when(
            F.schema_of_variant(part) == "STRING", part.try_cast("string")
        )
        return F.coalesce(F.try_variant_get(part, "$.text", "string"), plain_text)

    value = _get_value(record, path)
    parts = F.transform(value.try_cast("array<variant>"), get_part_text)
    return F.coalesce(F.array_join(parts, "\n"), value.try_cast("string"))


def _resolve_parent(record: Column, path: str) -> tuple[Column, str]:
    """Return the parent object and leaf field name of a dotted path."""
    *parent_keys, field_name = path.split(".")
    for key in parent_keys:
        record = record[key].try_cast(_OBJECT)
    return record, field_name


def _get_objects(record: Column, path: str) -> Column:
    return _get_value(record, path).try_cast(f"array<{_OBJECT}>")


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
