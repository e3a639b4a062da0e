"""Test graph traversals and components against plain Python references on adversarial graphs."""

import random
from collections import defaultdict
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotewright.operators import paths
from quotewright.operators.components import (
    connected_components,
    find_cyclic_components,
)
from quotewright.operators.longest_paths import compute_heights
from quotewright.sources import scratch
from quotewright.sources.scratch import materialize
from tests.brute_force import reachable
from tests.comparison import collect_sorted_rows, working_tables


def make_graph(spark, edges):
    sources, targets = zip(*edges, strict=True)
    return materialize(
        spark.createDataFrame(pa.table({"source": sources, "target": targets}))
    )


def build_adjacency(edges):
    children = defaultdict(set)
    for source, target in edges:
        children[source].add(target)
    return children


def get_component_sets(labels_df):
    groups = defaultdict(set)
    for row in labels_df.collect():
        groups[row.label].add(row.node)
    return set(map(frozenset, groups.values()))


def make_cycle_edges(start, length):
    return [(start + n, start + (n + 1) % length) for n in range(length)]


def test_height_is_longest_path_or_null_if_node_reaches_cycle(spark):
    edges = make_graph(
        spark,
        [
            (1, 2),
            (2, 3),
            (1, 3),
            (4, 100),
            (150, 2),
            (5, 5),
            *make_cycle_edges(100, 300),
        ],
    )
    heights = dict(collect_sorted_rows(compute_heights(edges, paths.get_nodes(edges))))
    assert {node: height for node, height in heights.items() if height is not None} == {
        1: 2,
        2: 1,
        3: 0,
    }
    assert len(heights) == 305


def compute_heights_recursively(edges):
    children = build_adjacency(edges)
    descendants = {node: reachable(children, node) for edge in edges for node in edge}
    cyclic_nodes = {node for node, nodes in descendants.items() if node in nodes}

    @cache
    def get_height(node):
        return max((1 + get_height(child) for child in children[node]), default=0)

    return {
        node: None if nodes & cyclic_nodes else get_height(node)
        for node, nodes in descendants.items()
    }


def test_heights_match_recursive_reference_on_random_graphs(at_scale):
    rng, edges = random.Random(5), []
    for offset in range(0, 1000, 50):
        max_step, edge_count = rng.choice([1, 2, 5]), rng.randint(30, 110)
        sources = rng.choices(range(offset, offset + 24), k=edge_count)
        edges += [(source, source + rng.randint(1, max_step)) for source in sources]
        edges += [
            (source, source - rng.randrange(9))
            for source in sources[: rng.randrange(2)]
        ]
    expected = compute_heights_recursively(edges) | {-99: 0}
    nodes = at_scale.createDataFrame(pa.table({"node": list(expected)}))
    assert (
        dict(collect_sorted_rows(compute_heights(make_graph(at_scale, edges), nodes)))
        == expected
    )
    assert None in expected.values() and max(filter(None, expected.values())) > 15


@pytest.mark.alone
def test_intermediate_tables_stay_within_graph_size_when_hub_reaches_cycle_or_chain(
    spark,
):
    def make_hub_edges(hub, target):
        parents, children = (
            range(hub + offset, hub + offset + 5000) for offset in (1, 5001)
        )
        child_edges = [
            edge for child in children for edge in ((hub, child), (child, target))
        ]
        return [(parent, hub) for parent in parents] + child_edges

    # The chain branches and merges again at every second node.
    chain = [
        edge
        for n in range(100, 700, 2)
        for edge in ((n, n + 1), (n + 1, n + 2), (n, n + 2))
    ]
    edges = make_graph(
        spark,
        [
            *make_hub_edges(100_000, 0),
            *make_cycle_edges(0, 3),
            *make_hub_edges(200_000, 100),
            *chain,
        ],
    )
    nodes = materialize(paths.get_nodes(edges))
    with working_tables() as materialized:
        heights = dict(collect_sorted_rows(compute_heights(edges, nodes)))
    assert (heights[100_001], heights[200_001], heights[100]) == (None, 603, 600)
    assert len(materialized) < 30
    assert (
        max(table.count() for table in materialized[:3])
        <= edges.count() + nodes.count()
    )


def compute_path_metrics(spark, edges):
    """Map each node to (height, path count, max path weight), or None if it reaches a cycle."""
    edges_df = make_graph(spark, edges)
    nodes = paths.get_nodes(edges_df).selectExpr(
        "node", "1L AS routes", "node % 7 AS weight"
    )
    result_df = paths.aggregate_bottom_up(
        edges_df, nodes, routes=("routes", F.sum), weight=("weight + source % 7", F.max)
    )
    return {
        node: None if metrics[0] is None else tuple(metrics)
        for node, *metrics in result_df.collect()
    }


def test_bottom_up_aggregation_matches_recursive_reference_on_deep_graph(at_scale):
    rng = random.Random(6)
    edges = {(n, n + 1) for n in range(16)} | {
        (30, 0),
        (30, 15),
        (31, 3),
        (31, 40),
        *make_cycle_edges(40, 3),
    }
    edges |= {
        (source, source + rng.randint(2, 5)) for source in rng.choices(range(15), k=20)
    }
    children = build_adjacency(edges)
    heights = compute_heights_recursively(edges)

    @cache
    def compute_expected(node):
        if heights[node] is None:
            return None
        _, path_counts, weights = zip((0, 1, 0), *map(compute_expected, children[node]))
        return heights[node], sum(path_counts), node % 7 + max(weights)

    assert compute_path_metrics(at_scale, edges) == {
        node: compute_expected(node) for node in heights
    }


@pytest.mark.parametrize(
    "length", [paths.SHALLOW_LEVELS + offset for offset in (-1, 0, 1)]
)
def test_aggregates_full_chain_at_shallow_level_boundary_with_disconnected_cycle(
    spark, length
):
    metrics = compute_path_metrics(
        spark, [*((n, n + 1) for n in range(length)), (50, 50)]
    )
    assert metrics[0] == (length, length + 1, sum(n % 7 for n in range(length + 1)))
    assert metrics[50] is None and len(metrics) == length + 2


def test_hub_parents_are_not_rewritten_at_every_chain_level(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_application_folder", lambda _: str(tmp_path))
    parents, length = range(1000, 6000), 30
    metrics = compute_path_metrics(
        spark,
        [*((parent, 0) for parent in parents), *((n, n + 1) for n in range(length))],
    )
    assert {metrics[parent][:2] for parent in parents} == {(length + 1, length + 2)}
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    rows_written = sum(
        footer.num_rows for footer in footers if "routes" in footer.schema.names
    )
    assert rows_written <= (paths.SHALLOW_LEVELS + 3) * len(metrics)


def test_counts_paths_through_shared_branches_without_enumerating_them(spark):
    width, depth = 10, 9
    layers = [
        [0],
        *(range(1 + level * width, 1 + (level + 1) * width) for level in range(depth)),
    ]
    edges = [
        (a, b) for upper, lower in zip(layers, layers[1:]) for a in upper for b in lower
    ]
    roots = spark.range(1).selectExpr("id AS root", "1L AS routes")
    levels_df = paths.traverse_descendants(
        make_graph(spark, edges), roots, routes=("routes", F.sum)
    ).levels
    assert levels_df.count() == 1 + width * depth
    assert set(collect_sorted_rows(levels_df.filter(f"level = {depth}"), "routes")) == {
        (width ** (depth - 1),)
    }


def test_path_doubling_distinguishes_excessive_depth_from_long_cycles(spark):
    chain = [(n, n + 1) for n in range(102)]
    edges = make_graph(
        spark, [*chain, (0, 102), (500, 1000), *make_cycle_edges(1000, 130), (1005, 50)]
    )
    assert collect_sorted_rows(
        paths.find_roots_exceeding_depth(
            edges, paths.get_nodes(edges).toDF("root"), 100
        )
    ) == [
        (0, False),
        (1, False),
        *((node, True) for node in [500, *range(1000, 1130)]),
    ]


def test_shortest_paths_visit_cycle_nodes_once(spark):
    edges = make_graph(spark, [(0, 1), *make_cycle_edges(1, 7), (0, 5), (7, 8), (8, 8)])
    result_df = paths.shortest_paths(edges, spark.range(1).selectExpr("id AS root"))
    levels = [level for _, level in collect_sorted_rows(result_df, "node", "level")]
    assert levels == [0, 1, 2, 3, 4, 1, 2, 3, 4]


def test_connected_components_of_long_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(1000)]
        + [(2000, 2001 + n) for n in range(200)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(130)
    ]
    neighbours = build_adjacency([*edges, *((b, a) for a, b in edges)])
    expected = {frozenset(reachable(neighbours, node)) for node in neighbours}
    assert (
        get_component_sets(connected_components(make_graph(spark, edges))) == expected
    )


def test_cyclic_components_of_long_cycles_bridges_and_random_graph(spark):
    rng = random.Random(4)
    bridge = [(10, 500), (500, 501), (501, 200), (201, 600), (600, 600), (600, 601)]
    edges = [*make_cycle_edges(0, 150), *make_cycle_edges(200, 3), *bridge]
    edges += [(rng.randrange(700, 730), rng.randrange(700, 730)) for _ in range(45)]
    children = build_adjacency(edges)
    descendants = {node: reachable(children, node) for node in children}
    expected = {
        frozenset(other for other in nodes if node in descendants.get(other, ()))
        for node, nodes in descendants.items()
        if node in nodes
    }
    assert (
        get_component_sets(find_cyclic_components(make_graph(spark, edges))) == expected
    )


def test_acyclic_graph_has_no_cyclic_components(spark):
    chain = [(n, n + 1) for n in range(12)]
    assert find_cyclic_components(make_graph(spark, chain)).count() == 0
