"""Match RFQ lines to known parts by exact part number, edit distance or description similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.codes import strip_non_alphanumeric
from quotewright.functions.columns import exprs
from quotewright.functions.text import words
from quotewright.operators.joins import (
    anti_join,
    skew_join,
    prefilter_if_broadcastable,
    semi_join,
    union_all,
)
from quotewright.operators.ranking import first_per_group
from quotewright.operators.similarity import find_most_similar_set, find_within_one_edit
from quotewright.plans import facts
from quotewright.plans.requests import part_keys, scope_to_parts
from quotewright.settings import Lookback
from quotewright.sources.erp import Erp

# Null-safe join key: nulls compare equal inside an array, so lines without a revision still
# match their part's history.
_STATED_REVISION = "array(revision) AS stated"


def get_latest_order_lines(order_lines: DataFrame) -> DataFrame:
    """Return each part's first line on its highest-numbered order, regardless of date or status."""
    return first_per_group(
        order_lines, ["part_number"], [F.desc("order_no"), "order_line"]
    )


def part_match(erp: Erp, parts: DataFrame | None = None) -> DataFrame:
    """Return the parts' item master rows, each joined to the part's latest order line.

    The order line may be for any revision, and its columns are null if the part was never ordered.
    Parts missing from the item master are omitted.
    """
    erp, parts = scope_to_parts(erp, parts)
    latest_lines = get_latest_order_lines(
        prefilter_if_broadcastable(erp.order_lines, parts)
    )
    renamed_lines = latest_lines.withColumnRenamed("revision", "ordered_revision")
    return skew_join(
        semi_join(erp.items, parts), renamed_lines, ["part_number"]
    ).selectExpr(
        "part_number AS FPARTNO",
        "revision AS FREV",
        "base_price AS BASE_PRICE",
        "on_hand AS FONHAND",
        "on_order AS FONORDER",
        "booked AS FBOOK",
        "unit_labor AS FDISPLCOST",
        "unit_material AS FDISPMCOST",
        "unit_overhead AS FDISPOCOST",
        "description AS DESCRIPTION",
        "order_no AS FSONO",
        "ordered_revision AS LAST_ORDER_REV",
        "line_price AS SO_PRICE",
        "quantity AS LAST_ORDER_QTY",
    )


def classify_rfq_lines(erp: Erp, lookback: Lookback = Lookback()) -> DataFrame:
    """Classify each RFQ line by its part's history, to indicate how much estimating it needs.

    ``line_class`` is REPEAT if the part was built at that revision in the lookback period,
    OTHER_REVISION if built only at other revisions, KNOWN if it is only in the item master or was
    sold, NEW if none of these apply, and NO_PART if the line has no part number.
    """
    erp.require("rfq", "inmast", "jomast", "somast", "soitem")
    erp, _ = scope_to_parts(erp, since=lookback.start)
    lines = erp.rfq.selectExpr("*", _STATED_REVISION)
    return skew_join(
        lines, _summarize_part_history(erp, lookback), ["part_number", "stated"]
    ).selectExpr(
        "line_no",
        "part_number",
        "revision",
        "in_master IS TRUE AS in_master",
        "revision_in_master IS TRUE AS revision_in_master",
        "coalesce(builds, 0) AS builds",
        "coalesce(revision_builds, 0) AS revision_builds",
        "last_built",
        "sold_before IS TRUE AS sold_before",
        """CASE
            WHEN coalesce(part_number, '') = '' THEN 'NO_PART'
            WHEN revision_builds > 0 THEN 'REPEAT'
            WHEN builds > 0 THEN 'OTHER_REVISION'
            WHEN in_master OR sold_before THEN 'KNOWN'
            ELSE 'NEW'
        END AS line_class""",
    )


def suggest_part_numbers(erp: Erp, suggestions: int = 3) -> DataFrame:
    """Suggest known parts for requested part numbers that are missing from the item master.

    Matching ignores punctuation and allows one insertion, deletion or substitution. ``distance``
    is 0 if only the punctuation differs and 1 otherwise.
    """
    known_parts = erp.require("rfq", "inmast").items.select("part_number").distinct()
    unmatched_parts = part_keys(erp.rfq).join(known_parts, "part_number", "left_anti")
    unmatched_parts = unmatched_parts.withColumn(
        "text", strip_non_alphanumeric("part_number")
    )
    matches = find_within_one_edit(
        unmatched_parts.select("text").distinct(),
        known_parts.select(
            strip_non_alphanumeric("part_number").alias("text"),
            F.expr("part_number AS candidate"),
        ),
        suggestions,
    )
    return skew_join(unmatched_parts, matches, ["text"], "inner").selectExpr(
        "part_number",
        "rank AS suggestion_rank",
        "candidate AS suggested_part",
        "distance",
    )


def similar_parts(erp: Erp, threshold: float = 0.6) -> DataFrame:
    """Find the known part with the most similar description for each unmatched RFQ line.

    That part's history is a starting point for the estimate. ``similarity`` is the Jaccard
    similarity of the two word sets; lines with no match at or above ``threshold`` are omitted.
    """
    word_set = F.sort_array(words("description")).alias("words")
    known_parts = erp.require("rfq", "inmast").items.select("part_number").distinct()
    unmatched_lines = anti_join(erp.rfq, known_parts).select("line_no", word_set)
    candidates = erp.items.select(word_set, F.expr("part_number AS candidate"))
    matches = find_most_similar_set(unmatched_lines, candidates, threshold)
    return skew_join(unmatched_lines, matches, ["words"], "inner").selectExpr(
        "line_no", "candidate AS similar_part", "similarity"
    )


def rfq_line_classification_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification of each RFQ line in ``data_dir``."""
    return classify_rfq_lines(Erp.from_folder(spark, data_dir))


def part_number_suggestions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three suggestions for each unmatched part number in ``data_dir``."""
    return suggest_part_numbers(Erp.from_folder(spark, data_dir))


def similar_parts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar known part for each unmatched RFQ line in ``data_dir``."""
    return similar_parts(Erp.from_folder(spark, data_dir))


def _summarize_part_history(erp: Erp, lookback: Lookback) -> DataFrame:
    """Summarize the ERP history of each requested part and revision, scanning each table once."""
    item_key = ("part_number", "revision")
    part_records = union_all(
        [
            erp.rfq.selectExpr(*item_key, "true AS asked"),
            erp.items.selectExpr(*item_key, "true AS listed"),
            facts.get_builds(erp, lookback.start).select(*item_key, "released_at"),
            facts.get_dated_order_lines(erp, lookback.start).selectExpr(
                "part_number", "true AS sold"
            ),
        ],
        fill_missing=True,
    )
    part_window = "OVER (PARTITION BY part_number)"
    return (
        part_records.filter("part_number <> ''")
        .groupBy(*item_key)
        .agg(
            *exprs(*(f"any({flag}) AS {flag}" for flag in ("asked", "listed", "sold"))),
            *exprs("count(released_at) AS jobs", "max(released_at) AS newest"),
        )
        .selectExpr(
            "part_number",
            _STATED_REVISION,
            "asked",
            f"any(listed) {part_window} AS in_master",
            "listed AS revision_in_master",
            f"sum(jobs) {part_window} AS builds",
            "if(revision IS NULL, 0, jobs) AS revision_builds",
            f"max(newest) {part_window} AS last_built",
            f"any(sold) {part_window} AS sold_before",
        )
        .filter("asked")
    )
