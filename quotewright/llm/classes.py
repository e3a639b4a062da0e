"""Connected components of linked ids, within a task (to sparsify dense graphs) and cluster-wide."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.operators.components import connected_components
from quotewright.operators.joins import skew_join
from quotewright.sources.scratch import materialize, materialize_counted


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge linked components (union-find). ``roots`` maps each index to its component's lowest."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of ``source``/``target`` edges to its component's lowest id (``root``)."""
    edges, edge_count = materialize_counted(edges)
    if not edge_count:
        return edges.selectExpr("source AS node", "target AS root").limit(0)
    labels = connected_components(edges)
    roots = labels.groupBy("label").agg(F.min("node").alias("root"))
    return materialize(
        skew_join(labels, roots, ["label"], "inner").select("node", "root")
    )


def map_ids_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component roots. Ids with no edges are unchanged."""
    joined = skew_join(df, roots.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, F.coalesce("root", column)).select(*df.columns)
