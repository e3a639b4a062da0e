"""BOM structure analysis: low-level codes, where-used, cycles, part families and revision diffs.

These queries do not assume that the BOM is acyclic or has a maximum depth.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.codes import PURCHASED
from quotewright.functions.columns import exprs
from quotewright.operators import longest_paths, paths
from quotewright.operators.components import (
    connected_components,
    find_cyclic_components,
)
from quotewright.operators.joins import skew_join
from quotewright.plans.bom_graph import ITEM_KEY, BomGraph
from quotewright.session import map_concurrently
from quotewright.sources.erp import Erp


def low_level_codes(erp: Erp) -> DataFrame:
    """Compute each node's maximum depth and height; either is null if a cycle makes it unbounded.

    Planning runs in ascending ``low_level_code`` order, so all demand for a part is known before it
    is netted. Costing runs in ascending ``height`` order, so components precede their assemblies.
    """
    graph = BomGraph.of(erp.bom)
    depths, heights = map_concurrently(
        erp.spark,
        lambda edges: longest_paths.compute_heights(edges, graph.nodes),
        [paths.reverse_edges(graph.edges), graph.edges],
    )
    return (
        depths.withColumnRenamed("height", "low_level_code")
        .join(heights, "node")
        .join(graph.nodes, "node")
        .select(*ITEM_KEY, "low_level_code", "height")
    )


def where_used(erp: Erp) -> DataFrame:
    """Return the top-level products that contain each component, with its minimum level in each."""
    graph = BomGraph.of(erp.bom)
    roots = graph.nodes.filter("NOT is_component").selectExpr("node AS root")
    usages = paths.shortest_paths(graph.edges, roots).filter("level > 0")
    usages = graph.named(usages, "node", "component", "component_rev")
    return graph.named(usages, "root", "top_part", "top_rev").selectExpr(
        "component", "component_rev", "top_part", "top_rev", "level AS min_level"
    )


def find_cycles(erp: Erp) -> DataFrame:
    """Return the nodes on cycles, grouped by strongly connected component to be fixed together."""
    graph = BomGraph.of(erp.bom)
    members = find_cyclic_components(graph.edges).join(graph.nodes, "node")
    self_loops = graph.edges.filter("source = target").selectExpr(
        "source AS node", "true AS direct"
    )
    return (
        _with_group_stats(members, "struct(part_number, revision)")
        .join(self_loops.distinct(), "node", "left")
        .selectExpr(
            *ITEM_KEY,
            "least.part_number AS group_part",
            "least.revision AS group_rev",
            "size AS group_size",
            "direct IS TRUE AS self_loop",
        )
    )


def find_part_families(erp: Erp) -> DataFrame:
    """Group manufactured parts into connected components of the BOM graph, ignoring revisions.

    Purchased parts are excluded: a common screw would otherwise merge everything into one family.
    """
    erp.require("inboms", "inmast")
    purchased = (
        erp.items.filter(F.col("purchased") == PURCHASED)
        .select("part_number")
        .distinct()
    )
    part_pairs = erp.bom.select("parent", "component")
    for role in ("parent", "component"):
        flags = purchased.selectExpr(f"part_number AS {role}", f"true AS {role}_bought")
        part_pairs = skew_join(part_pairs, flags, [role])
    # An edge with one purchased endpoint becomes a self-loop, to preserve single-part families.
    edges = part_pairs.filter(
        "parent_bought IS NULL OR component_bought IS NULL"
    ).selectExpr(
        "if(parent_bought, component, parent) AS source",
        "if(component_bought, parent, component) AS target",
    )
    return _with_group_stats(connected_components(edges), "node").selectExpr(
        "node AS part_number", "least AS family", "size AS family_size"
    )


def revision_differences(erp: Erp) -> DataFrame:
    """Return the components added, removed or changed in quantity between consecutive revisions."""
    assembly_key = ["parent", "parent_rev"]
    window_sql = "OVER (PARTITION BY parent ORDER BY parent_rev)"
    adjacent_revisions = (
        erp.bom.select(*assembly_key)
        .distinct()
        .selectExpr(
            "*",
            f"lag(parent_rev) {window_sql} AS earlier",
            f"lead(parent_rev) {window_sql} AS later",
        )
        .filter("earlier IS NOT NULL OR later IS NOT NULL")
    )
    # Rows with different quantities are separate BOM lines to sum; identical rows are duplicates.
    quantities = erp.bom.groupBy(*assembly_key, "component", "component_rev").agg(
        F.expr("coalesce(sum(DISTINCT quantity), 0) AS quantity")
    )
    # Each revision is the new side of one comparison and the old side of the next.
    comparison_rows = skew_join(
        quantities, adjacent_revisions, assembly_key, "inner"
    ).selectExpr(
        "parent AS part_number",
        "component",
        "component_rev",
        """stack(2, earlier, parent_rev, NULL, quantity, parent_rev, later, quantity, NULL)
            AS (old_rev, new_rev, old_qty, new_qty)""",
    )
    comparison_key = ["part_number", "old_rev", "new_rev", "component", "component_rev"]
    return (
        comparison_rows.dropna(subset=["old_rev", "new_rev"])
        .groupBy(*comparison_key)
        .agg(
            *exprs(
                *(
                    f"CAST(max({c}) AS decimal(28,5)) AS {c}"
                    for c in ("old_qty", "new_qty")
                )
            )
        )
        .filter("old_qty IS DISTINCT FROM new_qty")
        .selectExpr(
            *comparison_key,
            """CASE
                WHEN old_qty IS NULL THEN 'ADDED'
                WHEN new_qty IS NULL THEN 'REMOVED'
                ELSE 'QUANTITY'
            END AS change""",
            "old_qty",
            "new_qty",
        )
    )


def low_level_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning and costing order of every BOM node in ``data_dir``."""
    return low_level_codes(Erp.from_folder(spark, data_dir))


def where_used_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level products that use each component in ``data_dir``."""
    return where_used(Erp.from_folder(spark, data_dir))


def cycles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BOM cycles in ``data_dir``."""
    return find_cycles(Erp.from_folder(spark, data_dir))


def families_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the families of manufactured parts in ``data_dir``."""
    return find_part_families(Erp.from_folder(spark, data_dir))


def revision_differences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive revisions of every assembly in ``data_dir``."""
    return revision_differences(Erp.from_folder(spark, data_dir))


def _with_group_stats(members: DataFrame, key_sql: str) -> DataFrame:
    """Add the minimum key (``least``) and row count (``size``) of each member's ``label`` group."""
    stats = members.groupBy("label").agg(
        *exprs(f"min({key_sql}) AS least", "count(*) AS size")
    )
    return skew_join(members, stats, ["label"])
