"""Directed graph representation of the bills of materials.

A node is a (part, revision) pair, and an edge points from an assembly to one of its components.
Iterative whole-graph algorithms use numeric node IDs, which sort and shuffle far faster than two
strings. Traversals from given roots use the natural keys instead and skip the ID assignment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.operators import paths
from quotewright.operators.joins import is_short_list, skew_join, semi_join, union_all
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize, materialize_counted

ITEM_KEY = ["part_number", "revision"]

_ASSEMBLY_KEY = ["parent", "parent_rev"]


@dataclass(frozen=True)
class BomGraph:
    """A BOM graph stored as materialized node and edge tables.

    ``nodes`` has ``node``, ``part_number``, ``revision``, ``is_assembly`` and ``is_component``.
    ``edges`` has ``source``, ``target`` and ``quantity``, with one row per distinct BOM line: a
    component listed with two quantities has two edges, while identical rows are deduplicated.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, bom: DataFrame) -> BomGraph:
        """Build the graph from normalized BOM rows."""
        endpoints_sql = """stack(2, parent, parent_rev, true, component, component_rev, false)
            AS (part_number, revision, is_parent)"""
        nodes = materialize(
            bom.selectExpr(endpoints_sql)
            .groupBy(*ITEM_KEY)
            .agg(
                *exprs(
                    "any(is_parent) AS is_assembly",
                    "any(NOT is_parent) AS is_component",
                )
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        for role, id_col in (("parent", "source"), ("component", "target")):
            ids = nodes.selectExpr(
                f"node {id_col}", f"part_number {role}", f"revision {role}_rev"
            )
            bom = skew_join(bom, ids, [role, f"{role}_rev"], "inner")
        return cls(
            nodes, materialize(bom.select("source", "target", "quantity").distinct())
        )

    def parts_with(self, roots: DataFrame) -> DataFrame:
        """Return the ``part_number`` of every node and root, since a root may not be in any BOM."""
        return self.nodes.select("part_number").union(roots.select("part_number"))

    def named(
        self, df: DataFrame, id_col: str, part_col: str, rev_col: str
    ) -> DataFrame:
        """Add the part and revision of the node in ``id_col`` as ``part_col`` and ``rev_col``."""
        lookup = self.nodes.selectExpr(
            f"node {id_col}", f"part_number {part_col}", f"revision {rev_col}"
        )
        return skew_join(df, lookup, [id_col], "inner")


def to_named_edges(bom: DataFrame) -> DataFrame:
    """Convert BOM rows to ``source``, ``target`` and ``quantity``, with natural-key structs."""
    return bom.selectExpr(
        "struct(parent AS part_number, parent_rev AS revision) AS source",
        "struct(component AS part_number, component_rev AS revision) AS target",
        "quantity",
    )


def to_named_roots(items: DataFrame) -> DataFrame:
    """Convert item keys to ``root`` structs that match the nodes of ``to_named_edges``."""
    return items.select(F.struct(*ITEM_KEY).alias("root"))


def find_reachable_rows(erp: Erp, roots: DataFrame) -> DataFrame:
    """Return the BOM rows reachable from any number of distinct roots."""
    if is_short_list(roots, erp.bom):
        return fetch_descendant_rows(erp, roots)
    reachable_nodes = paths.find_reachable_nodes(
        to_named_edges(erp.bom), to_named_roots(roots)
    )
    return materialize(
        semi_join(erp.bom, reachable_nodes.select("node.*").toDF(*_ASSEMBLY_KEY))
    )


def fetch_descendant_rows(erp: Erp, roots: DataFrame) -> DataFrame:
    """Fetch the BOM rows reachable from a small set of distinct roots, breadth-first.

    Database and snapshot sources are queried for one level's assemblies at a time. Plain files
    are scanned and filtered on those keys. In both cases the BOM table is never shuffled.
    """

    def fetch_bom_lines(assemblies: DataFrame) -> tuple[DataFrame, int]:
        scoped_erp = erp.for_parts(assemblies.toDF(*ITEM_KEY))
        return materialize_counted(semi_join(scoped_erp.bom, assemblies))

    level, count = fetch_bom_lines(roots.select(*ITEM_KEY).toDF(*_ASSEMBLY_KEY))
    levels = [level]
    while count:
        children = (
            level.select("component", "component_rev").toDF(*_ASSEMBLY_KEY).distinct()
        )
        level, count = fetch_bom_lines(
            children.join(union_all(levels), _ASSEMBLY_KEY, "left_anti")
        )
        levels.append(level)
    return union_all(levels)
