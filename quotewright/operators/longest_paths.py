"""Compute the longest path from each node of a possibly cyclic ``source``/``target`` edge list.

Each node has a single label, and no intermediate table has more rows than there are edges and
nodes. The cost of a sub-assembly with thousands of parents and thousands of components is therefore
proportional to their sum, never their product.

Most nodes are shallow and are resolved in one job by propagating heights for a few iterations. The
rest are resolved by graph contraction (pointer jumping). In each pass, an edge is closed if its
target has no open outgoing edges, or skips its target if that has a single successor. Jump lengths
double along a chain, even one that branches and rejoins, while edges in a cycle never close. Once a
pass closes no edges, every node with an open edge leads to another such node, and so to a cycle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.operators.joins import (
    skew_join,
    semi_join,
    skew_join_condition,
    union_all,
)
from quotewright.sources.scratch import materialize, materialize_measured

# Most paths in a bill of materials end before this depth. Only affects performance.
TYPICAL_DEPTH = 7

# Cap on jump lengths, which would double indefinitely in a cycle. No acyclic path is this long.
_INFINITE_HEIGHT = 2**29


def compute_heights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Materialize each requested ``node`` with its ``height``, the edge count of its longest path.

    The height is 0 for a node with no outgoing edges, and null for one that can reach a cycle.
    """
    requested = nodes.selectExpr("node", "0 AS height", "true AS asked")
    is_at_cap = F.col("height") == TYPICAL_DEPTH
    labels, metrics = materialize_measured(
        requested.union(
            _compute_capped_heights(edges).withColumn("asked", F.lit(False))
        )
        .groupBy("node")
        .agg(*exprs("max(height) AS height", "any(asked) AS asked"))
        .filter(is_at_cap | F.col("asked")),
        undecided=F.count_if(is_at_cap & F.col("asked")),
    )
    capped_heights = labels.filter("asked").drop("asked")
    if not metrics["undecided"]:
        return capped_heights
    extra_heights = _compute_heights_by_contraction(
        semi_join(edges, labels.filter(is_at_cap).selectExpr("node AS target"))
    )
    return materialize(
        capped_heights.join(
            extra_heights.toDF("node", "further", "endless"), "node", "left"
        ).selectExpr(
            "node", "if(endless, NULL, height + coalesce(further, 0)) AS height"
        )
    )


def _compute_capped_heights(edges: DataFrame) -> DataFrame:
    """Return the ``height`` of each ``node`` with an outgoing edge, capped at ``TYPICAL_DEPTH``."""
    # Self-loops make each step an inner join, so skewed partitions can be split on either side.
    weighted_edges = edges.selectExpr("source", "target", "1 AS length").union(
        edges.selectExpr("source", "source", "0")
    )
    labels = edges.selectExpr("source AS node", "1 AS height").distinct()
    for _ in range(TYPICAL_DEPTH - 1):
        labels = (
            labels.join(weighted_edges, skew_join_condition(["node"], ["target"]))
            .groupBy(F.expr("source AS node"))
            .agg(F.expr("max(height + length) AS height"))
        )
    return labels


def _compute_heights_by_contraction(edges: DataFrame) -> DataFrame:
    """Return every ``node`` with its ``height``, which is undefined when ``endless`` is true."""
    graph = edges.selectExpr("source AS node", "target", "1 AS length", "0 AS height")
    finished = []
    while True:
        graph, metrics = materialize_measured(
            _contract_once(graph), closed=F.expr("count_if(state = 'closed')")
        )
        labels = graph.selectExpr(
            "node", "height", "state = 'waiting' AS endless", "state"
        )
        if not metrics["closed"]:
            return union_all([*finished, labels.filter("state <> 'open'")]).drop(
                "state"
            )
        finished.append(labels.filter("state = 'finished'"))
        graph = graph.filter("state <> 'finished'").drop("state")


def _contract_once(graph: DataFrame) -> DataFrame:
    """Run one contraction pass.

    Each input row holds a lower bound on a ``node``'s ``height`` and an optional open ``target``.
    The result has one row per previously open edge, now ``open`` or ``closed``, and one per node.
    A node is ``waiting`` if it has open outgoing edges, ``settled`` if it only has open incoming
    edges, and ``finished`` if it has neither.
    """
    open_edges = graph.filter("target IS NOT NULL")
    labels = (
        graph.selectExpr("*", "false AS wanted")
        .union(open_edges.selectExpr("target", "NULL", "NULL", "0", "true"))
        .groupBy("node")
        .agg(
            *exprs(
                "max(height) AS below",
                "min(target) AS first",
                "max(target) AS last",
                "max(length) AS onward",
                "any(wanted) AS wanted",
            )
        )
    )
    labeled_edges = skew_join(
        open_edges, labels.withColumnRenamed("node", "target"), ["target"], "inner"
    )
    return labeled_edges.selectExpr(
        "node",
        "if(first <=> last, first, target) AS target",
        f"""CASE WHEN first = last THEN least(length + onward, {_INFINITE_HEIGHT})
            WHEN first <> last THEN length END AS length""",
        f"least(length + below, {_INFINITE_HEIGHT}) AS height",
        "if(first IS NULL, 'closed', 'open') AS state",
    ).union(
        labels.selectExpr(
            "node",
            "NULL",
            "NULL",
            "below",
            "if(first IS NOT NULL, 'waiting', if(wanted, 'settled', 'finished'))",
        )
    )
