"""Find near-duplicate vectors with an exact, tiled similarity join and early pruning.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates energy in the leading coordinates. The dot product of those coordinates plus the product
of the suffix norms is an upper bound on the cosine. More coordinates are evaluated only while that
bound meets the threshold. Vectors are range-partitioned into blocks by their first coordinate, and
block pairs (tiles) too far apart on it are skipped. Bounds use single precision with a rounding
tolerance; the remaining candidate pairs are verified in double precision.

There are no false negatives, and pairs are never shuffled: each tile returns one row per linked
vector. The cost of exactness is a tile count quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.llm.classes import (
    find_connected_components,
    map_ids_to_roots,
    union_components,
)
from quotewright.llm.corpus import read_table
from quotewright.operators.joins import skew_join
from quotewright.operators.sliced_window import (
    group_sum,
    over_large_groups,
    running_sum,
)
from quotewright.sources.scratch import materialize

THRESHOLD = 0.9
BLOCK_VALUES = 2**22

_LEAST_BLOCK_VALUES = 2**19

# The first matrix product uses the axes covering this fraction of the energy; the rest follow in steps.
_LEADING_ENERGY = 0.55
_STEPS = 3
# Tiles are processed in square submatrices of this size so the bounds fit in the CPU cache.
_PATCH = 768
# Tolerances exceed the worst-case rounding error, so pruning never drops a true match.
_SLACK = 1e-9
_SLACK_PER_FACTOR = 2.0**-20


def link_embeddings(
    vectors: DataFrame, threshold: float = THRESHOLD, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with its degree (``n_links``), the lowest id in its connected
    component (``component_id``) and whether it has that id (``kept``). An ``embedding`` that is null,
    empty or all zeros, or contains a null or non-finite value, is invalid and has no links. Vectors
    of different dimensions are never linked. Duplicate ids are reduced to the valid embedding whose
    serialized values have the lowest SHA-256. Rows with a null id are dropped. Other columns are
    ignored, and empty input returns an empty result.

    Identical vectors are compared once. A task holds two blocks of up to ``block_values`` values each.
    """
    is_valid = """exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"""
    hashed = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"if({is_valid}, unhex(sha2(array_join(embedding, ' '), 256)), NULL) AS digest",
        "embedding",
    )
    hashed = materialize(
        hashed.groupBy("vec_id").agg(
            *exprs("min(digest) AS digest", "min_by(embedding, digest) AS embedding")
        )
    )
    nodes = materialize(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *exprs(
                "min(vec_id) AS node",
                "count(*) AS copies",
                "first(embedding) AS embedding",
            )
        )
        .withColumn("width", F.size("embedding"))
    )
    axes = _compute_principal_axes(nodes)
    linked = materialize(
        _tiles(nodes, axes, threshold, block_values)
        .groupBy("width", "low", "high")
        .applyInArrow(
            lambda tile: _cluster_tile(tile, axes, threshold),
            "node long, links long, root long",
        )
    )
    roots = find_connected_components(
        linked.filter("root <> node").selectExpr("node AS source", "root AS target")
    )
    degrees = linked.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = nodes.join(degrees, "node", "left").selectExpr(
        "digest", "copies - 1 + coalesce(links, 0) AS n_links", "node AS component"
    )
    return (
        skew_join(hashed, map_ids_to_roots(node_stats, "component", roots), ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def embedding_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link count and connected component of each embedding in ``data_dir``."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


@dataclass(frozen=True)
class _PrincipalAxes:
    """Principal axes (the columns of ``rotation``) and the number of ``leading`` axes."""

    rotation: np.ndarray
    leading: int

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalize the vectors and, if the dimensions match, rotate them onto these axes."""
        normalized = _l2_normalize(vectors)
        return (
            normalized @ self.rotation
            if normalized.shape[1] == len(self.rotation)
            else normalized
        )

    def factors(self, vectors: np.ndarray, sign: int) -> list[np.ndarray]:
        """Return one matrix per step: its coordinates, suffix norm and signed previous suffix norm.

        Multiplying left and right factors built with opposite signs gives that step's update to the
        upper bound.
        """
        coordinates = self.coordinates(vectors)
        width = coordinates.shape[1]
        boundaries = np.linspace(min(self.leading, width), width, _STEPS + 1).astype(
            int
        )
        factors = []
        previous_norm = np.zeros(len(vectors))
        for start, stop in pairwise(np.unique([0, *boundaries])):
            suffix_norm = np.linalg.norm(coordinates[:, stop:], axis=1)
            factor = np.column_stack(
                [coordinates[:, start:stop], suffix_norm, sign * previous_norm]
            )
            factors.append(factor.astype(np.float32))
            previous_norm = suffix_norm
        return factors


def _compute_principal_axes(nodes: DataFrame) -> _PrincipalAxes:
    """Compute principal axes from the summed second moments of vectors of the most common width."""
    most_common = (
        nodes.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    if not most_common:
        return _PrincipalAxes(np.zeros((0, 0)), 1)
    width = most_common.width

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            normalized = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            total += normalized.T @ normalized
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    moments = (
        nodes.filter(f"width = {width}")
        .select("embedding")
        .mapInArrow(sum_second_moments, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    eigenvalues, rotation = np.linalg.eigh(
        moments["moment"].to_numpy().reshape(width, width)
    )
    num_leading = (
        np.searchsorted(eigenvalues[::-1].cumsum(), _LEADING_ENERGY * eigenvalues.sum())
        + 1
    )
    return _PrincipalAxes(rotation[:, ::-1].copy(), int(num_leading))


def _tiles(
    nodes: DataFrame, axes: _PrincipalAxes, threshold: float, block_values: int
) -> DataFrame:
    """Replicate each vector to every tile (``low``, ``high``) that includes its ``block``.

    A vector is shuffled once per block, so blocks are as large as possible while each core gets a tile.
    """

    def project_first_axis(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in batch["width"].unique():
                same_width = batch.filter(pc.equal(batch["width"], width))
                projection = axes.coordinates(
                    _to_scaled_matrix(same_width["embedding"])
                )[:, 0]
                yield same_width.select(["node", "width"]).append_column(
                    "first", pa.array(projection)
                )

    vectors = nodes.drop("digest")
    projected = vectors.mapInArrow(
        project_first_axis, "node long, width int, first double"
    )
    target_blocks = ceil(sqrt(2 * nodes.sparkSession.sparkContext.defaultParallelism))
    target_size = (
        f"greatest(n div {target_blocks} + 1, {_LEAST_BLOCK_VALUES} div width)"
    )
    block_size = f"least({target_size}, greatest({block_values} div width, 1))"
    one = F.lit(1)
    blocks = materialize(
        over_large_groups(
            projected,
            ["width"],
            ["first", "node"],
            rank=running_sum(one),
            n=group_sum(one),
        )
        .withColumn("block", F.expr(f"(rank - 1) div {block_size}"))
        .withColumn("last_block", F.expr(f"(n - 1) div {block_size}"))
        .drop("rank", "n")
    )
    ranges = blocks.groupBy("width", "block", "last_block").agg(
        *exprs("min(first) AS least", "max(first) AS most")
    )
    # Maximum distance between linked unit vectors along any axis.
    max_distance = sqrt(max(2 - 2 * threshold, 0) + _SLACK)
    tile_blocks = (
        ranges.selectExpr(
            "width",
            "block AS low",
            "most",
            "explode(sequence(block, last_block)) AS high",
        )
        .join(ranges.selectExpr("width", "block AS high", "least"), ["width", "high"])
        .filter(F.expr("least - most") <= max_distance)
        .selectExpr(
            "width", "low", "high", "explode(array_distinct(array(low, high))) AS block"
        )
    )
    return vectors.join(blocks.select("node", "block"), "node").join(
        tile_blocks, ["width", "block"]
    )


def _cluster_tile(tile: pa.Table, axes: _PrincipalAxes, threshold: float) -> pa.Table:
    """Return the link count and component ``root`` of each linked vector within a tile."""
    tile = tile.sort_by("node")
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low_idx, high_idx = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in _find_similar_pairs(vectors, low_idx, high_idx, axes, threshold):
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        roots = union_components(roots, left, right)
    return pa.table({"node": ids, "links": degrees, "root": ids[roots]}).filter(
        degrees > 0
    )


def _find_similar_pairs(
    vectors: np.ndarray,
    low_idx: np.ndarray,
    high_idx: np.ndarray,
    axes: _PrincipalAxes,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield linked index pairs between ``low_idx`` and ``high_idx``, one submatrix at a time."""
    steps = list(
        zip(
            axes.factors(vectors[low_idx], 1),
            axes.factors(vectors[high_idx], -1),
            strict=True,
        )
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    is_diagonal = low_idx[0] == high_idx[0]
    min_bound = threshold - _SLACK_PER_FACTOR * sum(
        factor.shape[1] for factor, _ in steps
    )
    for rows, columns in _iter_submatrices(len(low_idx), len(high_idx), is_diagonal):
        bounds = steps[0][0][rows] @ steps[0][1][columns].T
        for left_factor, right_factor in steps[1:]:
            rows, columns, bounds = _prune_candidates(rows, columns, bounds, min_bound)
            bounds += left_factor[rows] @ right_factor[columns].T
        rows, columns, _ = _prune_candidates(rows, columns, bounds, min_bound)
        rows, columns = low_idx[rows], high_idx[columns]
        norms = np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
        is_similar = vectors[rows] @ vectors[columns].T / norms >= threshold
        left, right = np.nonzero(
            is_similar & (rows[:, None] < columns) if is_diagonal else is_similar
        )
        if len(left):
            yield rows[left], columns[right]


def _iter_submatrices(
    height: int, width: int, is_diagonal: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each submatrix's row and column indices. Diagonal tiles need only the upper triangle."""
    rows = np.arange(height)
    columns = np.arange(width)
    for row_start in range(0, height, _PATCH):
        for col_start in range(row_start if is_diagonal else 0, width, _PATCH):
            yield rows[row_start : row_start + _PATCH], columns[
                col_start : col_start + _PATCH
            ]


def _prune_candidates(
    rows: np.ndarray, columns: np.ndarray, bounds: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop rows and columns whose upper bounds are all below ``least``."""
    is_candidate = bounds >= least
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    return rows[row_mask], columns[column_mask], bounds[np.ix_(row_mask, column_mask)]


def _to_scaled_matrix(lists: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two to avoid overflow when squared."""
    vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
