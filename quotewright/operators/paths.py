"""Level-by-level traversal of a directed graph.

A graph is a table of edges from ``source`` to ``target``. Each level is aggregated to one row per
node, or per root and node, before the next is expanded. Shared branches therefore never multiply
the work, as they would in a recursive query that enumerates paths.
"""

from collections.abc import Callable
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.operators.joins import (
    anti_join,
    skew_join,
    semi_join,
    skew_join_condition,
    union_all,
)
from quotewright.operators.longest_paths import TYPICAL_DEPTH, compute_heights
from quotewright.sources.files import join_path
from quotewright.sources.scratch import materialize, materialize_measured, scratch_path

# Levels expanded between checkpoints. They share one shuffle or broadcast of the edges.
LEVELS_PER_WRITE = 5
# Values propagate from all nodes at once for this many levels, then one height at a time.
# Only affects performance.
SHALLOW_LEVELS = 2 * LEVELS_PER_WRITE

MergeFn = Callable[[Column], Column]
FrontierFn = Callable[[DataFrame, DataFrame, int], DataFrame]


class TraversalResult(NamedTuple):
    """The ``levels`` below valid roots, and the ``faulty`` roots (``endless`` flags a cycle)."""

    levels: DataFrame
    faulty: DataFrame
    faulty_count: int


def expand_levels(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    *,
    until_stable: bool = False,
    up_to: float = inf,
    go_on: FrontierFn | None = None,
) -> tuple[DataFrame, int]:
    """Apply ``step`` iteratively, beginning with ``start``, until a level is empty.

    Returns the rows of all levels, numbered from 0 in ``level``, and the last level number. Levels
    are checkpointed to a scratch table every few iterations. Iteration also stops at the checkpoint
    that includes level ``up_to`` or, with ``until_stable``, once the last two levels have the same
    row count. After a checkpoint, ``go_on`` receives the frontier, all levels and the last level
    number, and returns the frontier to continue from.
    """
    spark = start.sparkSession
    checkpoint_dir = scratch_path(spark, "levels")
    frontier, pending, last_level = start, {0: start}, 0
    while True:
        for _ in range(LEVELS_PER_WRITE):
            last_level += 1
            frontier = pending[last_level] = step(frontier)
        checkpoint, row_counts = materialize_measured(
            union_all(df.selectExpr("*", f"{n} AS level") for n, df in pending.items()),
            join_path(checkpoint_dir, f"up-to-{last_level}"),
            last=F.expr(f"count_if(level = {last_level})"),
            before=F.expr(f"count_if(level = {last_level - 1})"),
        )
        levels = spark.read.schema(checkpoint.schema).parquet(
            checkpoint_dir, recursiveFileLookup=True
        )
        is_stable = until_stable and row_counts["last"] == row_counts["before"]
        if row_counts["last"] == 0 or is_stable or last_level >= up_to:
            return levels, last_level
        frontier, pending = checkpoint.filter(f"level = {last_level}").drop("level"), {}
        if go_on:
            frontier = go_on(frontier, levels, last_level)


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that is the source or target of an edge."""
    return edges.selectExpr("explode(array(source, target)) AS node").distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the ``source`` and ``target`` of each edge."""
    return edges.withColumns({"source": F.col("target"), "target": F.col("source")})


def aggregate_bottom_up(
    edges: DataFrame, nodes: DataFrame, **value_specs: tuple[str, MergeFn]
) -> DataFrame:
    """Aggregate each node's own values with those at the end of every path from it.

    ``nodes`` has one row per ``node`` of the graph, with the named value columns. Each value spec
    pairs a SQL expression that propagates the value up one edge, and may use the edge's columns,
    with an aggregate that merges incoming values. The result also has ``height``, the length of the
    node's longest path. If the node can reach a cycle, its height is null and its values undefined.

    Level k holds the nodes that start a path of k edges. That set only shrinks, and once it
    converges, the remaining nodes all reach a cycle, whatever its length. Nodes still unresolved
    after ``SHALLOW_LEVELS`` are processed once each in height order, so that thousands of
    assemblies above one deep chain are not rewritten for every edge in it.
    """
    edges = _drop_null_endpoints(edges)
    levels, last_level = expand_levels(
        nodes,
        lambda children: _propagate_to_parents(children, edges, value_specs),
        until_stable=True,
        up_to=SHALLOW_LEVELS,
    )
    unresolved = levels.filter(f"level = {last_level}").drop("level")
    previous_count, last_count = levels.selectExpr(
        *(f"count_if(level = {n})" for n in (last_level - 1, last_level))
    ).first()
    if 0 < last_count < previous_count:
        deep_values = _propagate_by_height(
            semi_join(edges, unresolved.selectExpr("node AS target")),
            unresolved,
            value_specs,
        )
    else:
        deep_values = unresolved.selectExpr("*", "int(NULL) AS height")
    return (
        levels.filter(f"level < {last_level}")
        .unionByName(
            deep_values.selectExpr(
                "node", *value_specs, f"height + {last_level} AS level"
            )
        )
        .groupBy("node")
        .agg(
            F.expr("if(any(level IS NULL), NULL, max(level)) AS height"),
            *(
                merge_fn(F.col(name)).alias(name)
                for name, (_, merge_fn) in value_specs.items()
            ),
        )
    )


def traverse_descendants(
    edges: DataFrame,
    roots: DataFrame,
    max_depth: int | None = None,
    **value_specs: tuple[str, MergeFn],
) -> TraversalResult:
    """Return one row per ``root``, ``node`` and ``level`` at which a path from the root ends.

    Level 0 is the root itself. Values are specified as in ``aggregate_bottom_up``, initialized from
    the ``roots`` columns of the same name and propagated down the edges. A root that reaches a
    cycle or exceeds ``max_depth`` is reported in ``faulty`` and has no rows. Such roots are found
    by height before the traversal starts, so every row it produces is part of the result.
    """
    heights = compute_heights(edges, roots.selectExpr("root AS node"))
    invalid_roots = _select_invalid_roots(heights, max_depth)
    invalid_count, max_height = heights.agg(
        F.count_if(~_has_valid_height(max_depth)),
        F.max(F.when(_has_valid_height(max_depth), F.col("height"))),
    ).first()
    valid_roots = (
        anti_join(roots, invalid_roots.select("root")) if invalid_count else roots
    )
    edges = _drop_null_endpoints(edges)
    frontier = valid_roots.selectExpr("*", "root AS node")
    checkpoints = []
    pending = [frontier.selectExpr("*", "0 AS level")]
    for level in range(1, (max_height or 0) + 1):
        if len(pending) == TYPICAL_DEPTH:
            checkpoints.append(materialize(union_all(pending)))
            frontier = checkpoints[-1].filter(f"level = {level - 1}").drop("level")
            pending = []
        frontier = _propagate_to_children(frontier, edges, value_specs)
        pending.append(frontier.selectExpr("*", f"{level} AS level"))
    return TraversalResult(
        union_all(checkpoints + pending), invalid_roots, invalid_count
    )


def find_roots_exceeding_depth(
    edges: DataFrame, roots: DataFrame, max_depth: int
) -> DataFrame:
    """Return each ``root`` with a path longer than ``max_depth``; ``endless`` flags a cycle."""
    return _select_invalid_roots(
        compute_heights(edges, roots.selectExpr("root AS node")), max_depth
    )


def shortest_paths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the minimum ``level`` per ``root`` and reachable ``node``. Cycles are allowed."""
    levels = _breadth_first_search(edges, roots.selectExpr("*", "root AS node"))
    return levels.groupBy("root", "node").agg(F.min("level").alias("level"))


def find_reachable_nodes(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` that is a ``root`` or is reachable from one. Cycles are allowed."""
    return (
        _breadth_first_search(edges, roots.selectExpr("0 AS root", "root AS node"))
        .select("node")
        .distinct()
    )


def _has_valid_height(max_depth: int | None) -> Column:
    return (
        F.isnotnull("height")
        if max_depth is None
        else F.expr(f"(height <= {max_depth:d}) IS TRUE")
    )


def _select_invalid_roots(heights: DataFrame, max_depth: int | None) -> DataFrame:
    return heights.filter(~_has_valid_height(max_depth)).selectExpr(
        "node AS root", "height IS NULL AS endless"
    )


def _breadth_first_search(edges: DataFrame, start: DataFrame) -> DataFrame:
    def drop_visited(
        frontier: DataFrame, levels: DataFrame, last_level: int
    ) -> DataFrame:
        return frontier.join(
            levels.filter(f"level < {last_level}"), frontier.columns, "left_anti"
        )

    edges = _drop_null_endpoints(edges)
    return expand_levels(
        start,
        lambda parents: _propagate_to_children(parents, edges, {}),
        go_on=drop_visited,
    )[0]


def _drop_null_endpoints(edges: DataFrame) -> DataFrame:
    # Each level is used twice: it is written, and it feeds the next level. The optimizer would infer
    # this filter for the second use only, and then compute the level twice instead of reusing it.
    return edges.filter("source IS NOT NULL AND target IS NOT NULL")


def _propagate_by_height(
    edges: DataFrame, nodes: DataFrame, value_specs: dict[str, tuple[str, MergeFn]]
) -> DataFrame:
    """Return each ``node``'s own and propagated values, unaggregated, with its ``height``.

    A node has received the values of all its children once all lower heights are processed. Edges
    and messages are partitioned by iteration, so each is written once and every iteration reads
    only its own partition.
    """
    edges = materialize(edges)
    heights = compute_heights(edges, nodes)
    node_values = nodes.join(heights, "node")
    finite_heights = heights.filter("height IS NOT NULL")
    for endpoint, name in (("source", "height"), ("target", "turn")):
        edges = skew_join(
            edges, finite_heights.toDF(endpoint, name), [endpoint], "inner"
        )
    edge_table = _PartitionedTable(edges, "turn")
    messages = _PartitionedTable(node_values.filter("height IS NOT NULL"), "height")
    identity_specs = {
        name: (name, merge_fn) for name, (_, merge_fn) in value_specs.items()
    }
    for height in range(
        finite_heights.selectExpr("coalesce(max(height), 0)").first()[0]
    ):
        resolved = _merged(messages.under(height), ["node"], identity_specs)
        messages.add(
            _propagate_to_parents(
                resolved, edge_table.under(height), value_specs, "height"
            )
        )
    return messages.whole().unionByName(node_values.filter("height IS NULL"))


class _PartitionedTable:
    """A scratch table partitioned by one column, whose partitions can be read individually."""

    def __init__(self, df: DataFrame, column: str):
        self.spark = df.sparkSession
        self.schema = df.schema
        self.column = column
        self.folder = scratch_path(self.spark, column)
        self.add(df)

    def add(self, df: DataFrame) -> None:
        typed = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        rebalanced = typed.hint("rebalance", self.column)
        rebalanced.write.parquet(self.folder, mode="append", partitionBy=self.column)

    def under(self, value: int) -> DataFrame:
        return self._read(join_path(self.folder, f"{self.column}={value}")).drop(
            self.column
        )

    def whole(self) -> DataFrame:
        return self._read(self.folder)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)


def _propagate_to_parents(
    children: DataFrame,
    edges: DataFrame,
    value_specs: dict[str, tuple[str, MergeFn]],
    *extra_keys: str,
) -> DataFrame:
    joined = edges.join(children, skew_join_condition(["target"], ["node"]))
    return _merged(joined, ["source AS node", *extra_keys], value_specs)


def _propagate_to_children(
    parents: DataFrame, edges: DataFrame, value_specs: dict[str, tuple[str, MergeFn]]
) -> DataFrame:
    joined = parents.join(edges, skew_join_condition(["node"], ["source"]))
    return _merged(joined, ["root", "target AS node"], value_specs)


def _merged(
    df: DataFrame, keys: list[str], value_specs: dict[str, tuple[str, MergeFn]]
) -> DataFrame:
    if not value_specs:
        return df.selectExpr(*keys).distinct()
    return df.groupBy(*exprs(*keys)).agg(
        *(
            merge_fn(F.expr(value_expr)).alias(name)
            for name, (value_expr, merge_fn) in value_specs.items()
        )
    )
