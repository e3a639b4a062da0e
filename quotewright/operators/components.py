"""Connected and strongly connected components of a graph of ``source`` and ``target`` edges.

Both algorithms rank nodes by hash. This is deterministic and keeps the iteration count logarithmic
in the length of the longest path or cycle, even when node IDs are sequential along it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.operators.joins import skew_join, semi_join, union_all
from quotewright.operators.paths import LEVELS_PER_WRITE, get_nodes, reverse_edges
from quotewright.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Pruning is only an optimization, so stop once a pass retains more than this fraction of edges.
_TRIM_RATIO_THRESHOLD = 0.7


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``label`` identifying its connected component.

    Edges are treated as undirected. Each iteration merges every node into its lowest-ranked
    neighbor and rewrites the edges between merged nodes, contracting the graph until none remain.
    """
    active_edges, edge_count = materialize_counted(_to_undirected(edges))
    label_maps = [get_nodes(edges).withColumn("label", F.col("node"))]
    while edge_count:
        min_ranked = F.least(
            F.min(F.expr(_ranked_node_sql("target"))),
            F.expr(_ranked_node_sql("source")),
        )
        parents = materialize(
            active_edges.unionByName(reverse_edges(active_edges))
            .groupBy("source")
            .agg(min_ranked["node"].alias("label"))
            .withColumnRenamed("source", "node")
        )
        # A node's parent may itself be merged, so pointer jumping saves whole iterations.
        label_maps.append(
            materialize(_remap_labels(_remap_labels(parents, parents), parents))
        )
        labeled_edges = _with_endpoint_labels(active_edges, label_maps[-1])
        active_edges, edge_count = materialize_counted(
            _to_undirected(
                labeled_edges.selectExpr(
                    "source_label AS source", "target_label AS target"
                )
            )
        )
    # Compose the mappings in reverse, smallest first, to keep most of these joins small.
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = _remap_labels(label_map, labels)
    return materialize(labels)


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with the ``label`` of its strongly connected component.

    For each node, find the lowest-ranked node it can reach and the lowest that can reach it. If
    they are the same, that node labels the component. Nodes that differ in either cannot share a
    cycle, so the edges between them are dropped and the search repeats on the remaining graph.
    """
    active_edges, edge_count = _prune_sources_and_sinks(
        edges.select("source", "target")
    )
    components = [active_edges.selectExpr("source AS node", "source AS label").limit(0)]
    while edge_count:
        is_resolved = F.expr("source_label.below = source_label.above")
        internal_edges, metrics = materialize_measured(
            _with_endpoint_labels(
                active_edges, _propagate_min_labels(active_edges)
            ).filter("source_label = target_label"),
            undecided=F.count_if(~is_resolved),
        )
        # A node is on a cycle if and only if it has an edge within its own component.
        components.append(
            internal_edges.filter(is_resolved).selectExpr(
                "source AS node", "source_label.below AS label"
            )
        )
        active_edges = internal_edges.filter(~is_resolved).select("source", "target")
        edge_count = metrics["undecided"]
    return union_all(components).distinct()


def _ranked_node_sql(node_col: str) -> str:
    return f"named_struct('rank', xxhash64({node_col}), 'node', {node_col})"


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("source <> target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges,
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            [endpoint],
        )
    return edges


def _remap_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each label using ``mapping``, leaving unmapped labels unchanged."""
    joined = skew_join(
        labels, mapping.selectExpr("node AS label", "label AS onward"), ["label"]
    )
    return joined.selectExpr("node", "coalesce(onward, label) AS label")


def _prune_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Iteratively prune nodes with no incoming or no outgoing edges (nearly all nodes in a BOM)."""
    prev_count = None
    while True:
        internal_nodes = (
            edges.selectExpr("stack(2, source, 1, target, 2) AS (node, role)")
            .groupBy("node")
            .agg(F.expr("bit_or(role) AS roles"))
            .filter("roles = 3")
        )
        for endpoint in ("source", "target"):
            edges = semi_join(edges, internal_nodes.selectExpr(f"node AS {endpoint}"))
        edges, edge_count = materialize_counted(edges)
        if edge_count == 0 or (
            prev_count and edge_count > _TRIM_RATIO_THRESHOLD * prev_count
        ):
            return edges, edge_count
        prev_count = edge_count


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its lowest-ranked descendant (``below``) and ancestor (``above``).

    In each direction, a node takes the minimum of its own and its neighbors' labels until the
    labels converge.
    """
    neighbors = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (down, node, asked)"
    )
    labels = get_nodes(edges).selectExpr(
        "explode(array(true, false)) AS down",
        "node",
        f"{_ranked_node_sql('node')} AS label",
    )
    changed = True
    while changed:
        # Pointer jumping: also look up the current label's label to converge faster on long paths.
        pointers = labels.selectExpr(
            "down", "node", "explode(array(node, label.node)) AS asked"
        )
        lookups = neighbors.unionByName(pointers)
        for _ in range(LEVELS_PER_WRITE):
            current_labels = labels.selectExpr("down", "node AS asked", "label")
            labels = (
                skew_join(lookups, current_labels, ["down", "asked"], "inner")
                .groupBy("down", "node")
                .agg(
                    *exprs(
                        "min(label) AS label",
                        "min(if(asked = node, label, NULL)) AS before",
                    )
                )
            )
        labels, metrics = materialize_measured(
            labels, changed=F.expr("count_if(label <> before)")
        )
        changed = metrics["changed"] > 0
    return labels.groupBy("node").agg(
        F.struct(
            F.expr("min(label.node) FILTER (WHERE down) AS below"),
            F.expr("min(label.node) FILTER (WHERE NOT down) AS above"),
        ).alias("label")
    )
