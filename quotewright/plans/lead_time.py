"""Cumulative lead times of quoted parts, rolled up through the bill of materials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.operators import paths
from quotewright.operators.joins import skew_join
from quotewright.operators.ranking import first_per_group
from quotewright.plans import facts
from quotewright.plans.bom_graph import ITEM_KEY, BomGraph, find_reachable_rows
from quotewright.settings import Lookback
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize


def compute_part_lead_days(erp: Erp, lookback: Lookback = Lookback()) -> DataFrame:
    """Compute each part's mean days from release to due date, rounded up.

    Jobs due before their release date are excluded.
    """
    return (
        facts.get_builds(erp, lookback.start)
        .selectExpr("part_number", "datediff(due_at, released_at) AS span")
        .filter("span >= 0")
        .groupBy("part_number")
        .agg(F.expr("(sum(span) + count(*) - 1) div count(*) AS own_days"))
    )


def lead_times(erp: Erp, lookback: Lookback = Lookback()) -> DataFrame:
    """Return ``lead_days`` and the critical-path component for each quoted part and revision.

    Components are made in parallel, so a part's lead time is its own duration plus the longest
    component lead time. A part with no build history has zero duration. The lead time is null if
    the part's BOM contains a cycle.
    """
    quoted_items = (
        erp.require("rfq", "inboms", "jomast").rfq.select(*ITEM_KEY).dropna().distinct()
    )
    graph = BomGraph.of(find_reachable_rows(erp, quoted_items))
    scoped_erp = erp.for_parts(graph.parts_with(quoted_items), lookback.start)
    durations = materialize(compute_part_lead_days(scoped_erp, lookback))
    node_days = skew_join(graph.nodes, durations, ["part_number"]).selectExpr(
        "node", "coalesce(own_days, 0) AS days"
    )
    weighted_edges = materialize(
        skew_join(graph.edges, node_days.toDF("source", "step"), ["source"], "inner")
    )
    longest_paths = paths.aggregate_bottom_up(
        weighted_edges, node_days, days=("days + step", F.max)
    )
    cumulative_days = longest_paths.selectExpr(
        "node AS target", "if(height IS NULL, NULL, days) AS wait"
    )
    component_days = skew_join(
        graph.edges,
        graph.named(cumulative_days, "target", "part", "rev"),
        ["target"],
        "inner",
    )
    critical_components = first_per_group(
        component_days, ["source"], [F.desc_nulls_first("wait"), "part", "rev"]
    )
    return (
        skew_join(quoted_items, durations, ["part_number"])
        .join(graph.named(critical_components, "source", *ITEM_KEY), ITEM_KEY, "left")
        .selectExpr(
            *ITEM_KEY,
            "own_days",
            "coalesce(own_days, 0) + if(source IS NULL, 0, wait) AS lead_days",
            "if(wait IS NULL, NULL, part) AS critical_part",
            "if(wait IS NULL, NULL, rev) AS critical_rev",
        )
    )


def lead_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time of each quoted part in ``data_dir``."""
    return lead_times(Erp.from_folder(spark, data_dir))
