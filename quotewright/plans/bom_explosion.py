"""Multi-level BOM explosion for costing and material requirements planning."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.codes import (
    DEFAULT_FACILITY,
    PURCHASED,
    normalize_code,
    parent_label,
)
from quotewright.functions.columns import exprs
from quotewright.functions.money import scaled_quantity
from quotewright.operators import paths
from quotewright.operators.joins import anti_join, is_short_list, skew_join, semi_join
from quotewright.operators.longest_paths import compute_heights
from quotewright.plans import facts
from quotewright.plans.average_cost import get_cost_sample, compute_trimmed_averages
from quotewright.plans.bom_graph import (
    ITEM_KEY,
    BomGraph,
    to_named_edges,
    to_named_roots,
    find_reachable_rows,
    fetch_descendant_rows,
)
from quotewright.plans.requests import first_request_per_part
from quotewright.settings import DEFAULT_AS_OF, TrimRule
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize, materialize_measured

logger = logging.getLogger(__name__)

# Lookback period for a component's average cost, and the maximum BOM depth.
COST_LOOKBACK_DAYS = 730
MAX_LEVELS = 100

COMPONENT = ["component", "component_rev"]

_ROOT = ("root.part_number AS root_part", "root.revision AS root_rev")
_PER_PARENT = "coalesce(quantity, 0)"
_NET = "greatest(gross - greatest(on_hand, 0), 0)"


@dataclass(frozen=True)
class ExplosionResult:
    """Output rows for the valid assemblies, along with the rejected assemblies.

    ``rejected`` has ``root_part``, ``root_rev`` and ``reason`` (CYCLE or TOO_DEEP). A rejected
    assembly produces no output rows, since a partial explosion would understate its totals.
    """

    rows: DataFrame
    rejected: DataFrame


def filter_manufactured_items(items: DataFrame) -> DataFrame:
    """Return the default facility's non-purchased items, excluding those with a null flag."""
    return items.filter(
        f"facility = '{DEFAULT_FACILITY}' AND purchased <> '{PURCHASED}'"
    )


def component_costs(
    erp: Erp,
    after: datetime,
    rule: TrimRule = TrimRule(),
    parts: DataFrame | None = None,
) -> DataFrame:
    """Return the standard and recent average cost of each manufactured ``component``.

    If ``parts`` is given, only those parts are included.
    """
    erp = erp if parts is None else erp.for_parts(parts, after)
    items = filter_manufactured_items(
        erp.items if parts is None else semi_join(erp.items, parts)
    )
    return (
        items.select(*ITEM_KEY, "standard_cost")
        .distinct()
        .join(
            compute_trimmed_averages(get_cost_sample(erp, after, rule, parts), rule),
            ITEM_KEY,
            "left",
        )
        .withColumnsRenamed(dict(zip(ITEM_KEY, COMPONENT, strict=True)))
    )


def explode_bom(
    erp: Erp, roots: DataFrame | None = None, max_levels: int = MAX_LEVELS
) -> ExplosionResult:
    """Return the distinct BOM rows under each root, once per ``level`` at which they occur.

    ``roots`` has ``part_number`` and ``revision`` and defaults to the RFQ. Each root appears as its
    own component at level 0. Quantities are per direct parent.
    """
    roots = _resolve_roots(erp, roots)
    bom = _load_bom_for_roots(erp, roots)
    return _explode_bom_lines(bom, _build_bom_lines(bom, roots), roots, max_levels)


def bom_cost(
    erp: Erp,
    roots: DataFrame | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = COST_LOOKBACK_DAYS,
    max_levels: int = MAX_LEVELS,
    rule: TrimRule = TrimRule(),
) -> ExplosionResult:
    """Return each assembly's manufactured components with their standard and recent average cost.

    Purchased components are filtered out after the explosion, so their manufactured descendants
    are still included.
    """
    roots = _resolve_roots(erp.require("inboms", "inmast", *facts.JOB_TABLES), roots)
    bom = _load_bom_for_roots(erp, roots)
    bom_lines = _build_bom_lines(bom, roots)
    parts = bom_lines.selectExpr("component AS part_number").distinct()
    costs = component_costs(
        erp,
        as_of - timedelta(days=days),
        rule,
        parts if is_short_list(parts, erp.jobs) else None,
    )
    # Join costs once per BOM line, before the explosion fans the lines out across their roots.
    exploded = _explode_bom_lines(
        bom, skew_join(bom_lines, costs, COMPONENT, "inner"), roots, max_levels
    )
    rows = exploded.rows.select(
        "root_part",
        "root_rev",
        parent_label("parent").alias("fparent"),
        *exprs(
            "parent_rev AS fparentrev",
            "component AS fcomponent",
            "component_rev AS fcomprev",
            "quantity AS fqty",
            "level AS bomlvl",
            "standard_cost AS fstdcost",
            "average_cost AS Average_Cost",
            "job_count AS JobCount",
        ),
    )
    return ExplosionResult(rows, exploded.rejected)


def gross_requirements(erp: Erp, roots: DataFrame | None = None) -> ExplosionResult:
    """Compute the total quantity of every component, at any depth, per unit of each assembly."""
    roots = _resolve_roots(erp, roots)
    edges = materialize(to_named_edges(_load_bom_for_roots(erp, roots)).distinct())
    traversal = paths.traverse_descendants(
        edges,
        to_named_roots(roots).withColumn("units", F.lit(1.0)),
        units=(f"units * {_PER_PARENT}", F.sum),
    )
    agg_exprs = exprs(
        "sum(units) AS units", "min(level) AS min_level", "max(level) AS max_level"
    )
    totals = (
        traversal.levels.filter("level > 0").groupBy("root", "node").agg(*agg_exprs)
    )
    assemblies = edges.selectExpr("source AS node", "true AS is_assembly").distinct()
    rows = skew_join(totals, assemblies, ["node"]).selectExpr(
        *_ROOT,
        "node.part_number AS component",
        "node.revision AS component_rev",
        "units AS total_qty",
        "min_level",
        "max_level",
        "is_assembly IS NULL AS is_leaf",
    )
    return ExplosionResult(rows, _get_rejected_roots(traversal))


def rejected_roots(
    erp: Erp, roots: DataFrame | None = None, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Return the assemblies that would be rejected if the estimators' draft BOMs were merged in.

    ``reason`` is CYCLE, or otherwise TOO_DEEP if any path has more than ``max_levels`` edges.
    """
    roots = _resolve_roots(erp.require("inboms", "draft_boms"), roots)
    edges = _get_subassembly_edges(erp.bom.union(erp.draft_bom))
    return _with_rejection_reasons(
        paths.find_roots_exceeding_depth(
            edges, to_named_roots(roots), _subassembly_depth_limit(max_levels)
        )
    )


def net_requirements(erp: Erp) -> ExplosionResult:
    """Compute the quantities to make or buy for the RFQ, net of on-hand stock at every level.

    Only an assembly's net demand propagates to its components. A node needs the demand from all
    its parents before it can be netted, so nodes are processed in descending height order.
    """
    demands = (
        first_request_per_part(erp.require("rfq", "inboms", "inmast").rfq)
        .filter("RFQQty > 0 AND CurrentRevision IS NOT NULL")
        .selectExpr(
            "part_number",
            "CurrentRevision AS revision",
            _cast_quantity_sql("RFQQty", "direct"),
        )
    )
    graph = BomGraph.of(find_reachable_rows(erp, demands))
    items = erp.for_parts(graph.parts_with(demands)).items
    stock = items.groupBy(*ITEM_KEY).agg(F.expr("sum(on_hand) AS on_hand"))
    nodes_with_height = graph.nodes.join(
        compute_heights(graph.edges, graph.nodes), "node"
    )
    nodes = materialize(nodes_with_height.join(stock, ITEM_KEY, "left"))
    valid_roots, rejected = _split_valid_roots(demands, nodes)
    gross_demand = _propagate_demand(
        valid_roots.filter("node IS NOT NULL"), nodes, graph.edges
    )
    demand_cols = [*ITEM_KEY, "direct", "on_hand", "gross"]
    non_bom_roots = (
        valid_roots.filter("node IS NULL").drop("on_hand").join(stock, ITEM_KEY, "left")
    )
    rows = (
        graph.named(gross_demand, "node", *ITEM_KEY)
        .select(*demand_cols)
        .union(non_bom_roots.withColumn("gross", F.col("direct")).select(*demand_cols))
        .selectExpr(
            *ITEM_KEY,
            "direct AS direct_qty",
            _cast_quantity_sql("greatest(on_hand, 0)", "stock_qty"),
            "gross AS gross_qty",
            _cast_quantity_sql(_NET, "net_qty"),
        )
    )
    return ExplosionResult(rows, rejected)


def cost_rollup(erp: Erp) -> DataFrame:
    """Roll up each node's cost bottom-up and return it alongside the recorded standard cost.

    Purchased items and leaf items use their standard cost. An assembly's cost is its own labor and
    overhead plus its component costs. ``status`` is INCOMPLETE if a value was missing anywhere in
    the rollup and defaulted to 0, and CYCLE if a cycle leaves the cost undefined.
    """
    graph = BomGraph.of(erp.require("inboms", "inmast").bom)
    item_costs = (
        erp.items.filter(F.col("facility") == DEFAULT_FACILITY)
        .groupBy(*ITEM_KEY)
        .agg(
            *exprs(
                f"max(purchased) = '{PURCHASED}' AS bought",
                "max(standard_cost) AS standard_cost",
                "max(unit_labor) AS labor",
                "max(unit_overhead) AS overhead",
            )
        )
    )
    nodes = materialize(
        graph.nodes.join(item_costs, ITEM_KEY, "left").selectExpr(
            "*", "is_assembly AND bought IS NOT TRUE AS assembled"
        )
    )
    edges = anti_join(
        graph.edges, nodes.filter("is_assembly AND bought").selectExpr("node AS source")
    )
    base_costs = nodes.selectExpr(
        "node",
        """double(if(assembled, coalesce(labor, 0) + coalesce(overhead, 0),
            coalesce(standard_cost, 0))) AS cost""",
        "if(assembled, labor + overhead, standard_cost) IS NULL AS missing",
    )
    rolled_costs = paths.aggregate_bottom_up(
        edges,
        base_costs,
        cost=(f"cost * {_PER_PARENT}", F.sum),
        missing=("missing", F.bool_or),
    )
    return rolled_costs.join(nodes, "node").selectExpr(
        *ITEM_KEY,
        "standard_cost",
        "if(height IS NULL, NULL, cost) AS rolled_cost",
        "if(height IS NULL, 'CYCLE', if(missing, 'INCOMPLETE', 'OK')) AS status",
    )


def bom_cost_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufactured components and costs of every quoted assembly in ``data_dir``."""
    return bom_cost(Erp.from_folder(spark, data_dir)).rows


def explode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full multi-level BOM of every quoted assembly in ``data_dir``."""
    return explode_bom(Erp.from_folder(spark, data_dir)).rows


def gross_requirements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component quantities per unit of every quoted assembly in ``data_dir``."""
    return gross_requirements(Erp.from_folder(spark, data_dir)).rows


def rejected_roots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quoted assemblies in ``data_dir`` that cannot be exploded, draft BOMs included."""
    return rejected_roots(Erp.from_folder(spark, data_dir))


def net_requirements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net material requirements for the RFQ in ``data_dir``."""
    return net_requirements(Erp.from_folder(spark, data_dir)).rows


def cost_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolled-up cost of every BOM node in ``data_dir``."""
    return cost_rollup(Erp.from_folder(spark, data_dir))


def _resolve_roots(erp: Erp, roots: DataFrame | None) -> DataFrame:
    items = (
        erp.rfq
        if roots is None
        else roots.withColumns({c: normalize_code(c) for c in ITEM_KEY})
    )
    return items.select(*ITEM_KEY).dropna().distinct()


def _load_bom_for_roots(erp: Erp, roots: DataFrame) -> DataFrame:
    """Load the rows under a small root set without shuffling the table, or else the full BOM."""
    return (
        fetch_descendant_rows(erp, roots) if is_short_list(roots, erp.bom) else erp.bom
    )


def _build_bom_lines(bom: DataFrame, roots: DataFrame) -> DataFrame:
    """Union the distinct BOM rows (level offset ``below`` = 1) with a self-reference per root."""
    root_lines = roots.selectExpr(*ITEM_KEY, *ITEM_KEY, "CAST(1 AS decimal(15,5))", "0")
    return bom.distinct().selectExpr("*", "1 AS below").union(root_lines)


def _get_subassembly_edges(bom: DataFrame) -> DataFrame:
    """Return the edges to subassemblies, so traversals skip the far more numerous leaf edges."""
    edges = to_named_edges(bom).drop("quantity")
    return materialize(
        semi_join(edges, edges.selectExpr("source AS target").distinct())
    )


def _subassembly_depth_limit(max_levels: int) -> int:
    if max_levels < 1:
        raise ValueError(f"max_levels must be at least 1, got {max_levels}")
    return max_levels - 1


def _explode_bom_lines(
    bom: DataFrame, bom_lines: DataFrame, roots: DataFrame, max_levels: int
) -> ExplosionResult:
    """Emit each BOM line once per root that contains it and per level at which it occurs."""
    traversal = paths.traverse_descendants(
        _get_subassembly_edges(bom),
        to_named_roots(roots),
        _subassembly_depth_limit(max_levels),
    )
    parents = traversal.levels.selectExpr(
        *_ROOT, "node.part_number AS parent", "node.revision AS parent_rev", "level"
    )
    rows = (
        skew_join(parents, bom_lines, ["parent", "parent_rev"], "inner")
        .filter("level = 0 OR below = 1")
        .selectExpr(
            "root_part", "root_rev", *bom_lines.columns, "level + below AS level"
        )
        .drop("below")
    )
    return ExplosionResult(rows, _get_rejected_roots(traversal))


def _get_rejected_roots(traversal: paths.TraversalResult) -> DataFrame:
    if traversal.faulty_count:
        logger.warning(
            "Leaving out %d assemblies with a cycle or too many levels",
            traversal.faulty_count,
        )
    return _with_rejection_reasons(traversal.faulty)


def _with_rejection_reasons(faulty: DataFrame) -> DataFrame:
    return faulty.selectExpr(*_ROOT, "if(endless, 'CYCLE', 'TOO_DEEP') AS reason")


def _split_valid_roots(
    roots: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split roots into valid and rejected. Valid roots keep the columns of any matching node."""
    reason = F.when(F.expr("node IS NOT NULL AND height IS NULL"), "CYCLE")
    checked_roots, metrics = materialize_measured(
        roots.join(nodes, ITEM_KEY, "left").withColumn("reason", reason),
        faulty=F.expr("count(reason)"),
        example=F.expr(
            "min(concat(part_number, ' revision ', revision, ': ', reason))"
        ),
    )
    if metrics["faulty"]:
        logger.warning(
            "Leaving out %(faulty)d faulty assemblies, such as %(example)s", metrics
        )
    rejected = checked_roots.filter("reason IS NOT NULL")
    return (
        checked_roots.filter("reason IS NULL"),
        rejected.selectExpr(
            "part_number AS root_part", "revision AS root_rev", "reason"
        ),
    )


def _propagate_demand(
    demands: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute the ``gross`` demand of the nodes in ``demands`` and all their descendants.

    Each iteration operates on a frontier of unprocessed nodes. Nodes that are ``due`` propagate
    their net demand to their components, and the rest carry over through a self-edge. This makes
    each iteration an inner join, which can be split to handle skew from a high-fan-out assembly.
    Demand that is not due before the next checkpoint stays where it was materialized and is read
    back later, so that such an assembly's components are not carried through every iteration of a
    deep sibling branch.
    """
    edge_quantities = edges.groupBy("source", F.expr("target AS node")).agg(
        F.expr(f"sum({_PER_PARENT}) AS quantity")
    )
    next_node_sql = "struct(node, height, on_hand) AS next"
    child_edges = skew_join(edge_quantities, nodes, ["node"], "inner")
    transitions = materialize(
        child_edges.selectExpr(
            "source AS node", "true AS due", next_node_sql, "quantity"
        ).union(
            nodes.selectExpr("node", "false AS due", next_node_sql, "NULL AS quantity")
        )
    ).filter("next.node IS NOT NULL")
    required_qty = F.when(F.col("due"), scaled_quantity(_NET, "quantity")).otherwise(
        F.col("gross")
    )
    agg_exprs = [
        F.expr(_cast_quantity_sql("sum(if(due, 0, direct))", "direct")),
        F.sum(required_qty).cast("decimal(28,5)").alias("gross"),
    ]

    def propagate_level(frontier: DataFrame) -> DataFrame:
        flagged_nodes = frontier.selectExpr("*", "height <=> turn AS due")
        return (
            skew_join(flagged_nodes, transitions, ["node", "due"], "inner")
            .groupBy(
                "next.node", "next.height", "next.on_hand", F.expr("turn - 1 AS turn")
            )
            .agg(*agg_exprs)
        )

    def get_next_frontier(
        frontier: DataFrame, levels: DataFrame, last_level: int
    ) -> DataFrame:
        current_height = max_height - last_level
        interval = paths.LEVELS_PER_WRITE
        is_checkpoint = F.col("level").isin(list(range(interval, last_level, interval)))
        deferred = levels.filter(
            is_checkpoint & (F.col("height") < current_height)
        ).drop("level")
        pending = frontier.unionByName(
            deferred.withColumn("turn", F.lit(current_height))
        )
        return pending.filter(F.col("height") >= current_height - interval)

    max_height = demands.selectExpr("coalesce(max(height), 0)").first()[0]
    initial_frontier = demands.selectExpr(
        "node",
        "height",
        "on_hand",
        f"{max_height} AS turn",
        "direct",
        "direct AS gross",
    )
    levels, _ = paths.expand_levels(
        initial_frontier, propagate_level, go_on=get_next_frontier
    )
    return levels.filter("height = turn")


def _cast_quantity_sql(value: str, name: str) -> str:
    return f"CAST({value} AS decimal(28,5)) AS {name}"
