"""Group near-duplicate documents into classes using LSH banding of DartMinHash signatures.

Signatures only generate candidates; every edge is verified against the texts. The pairs in a bucket
are never enumerated, because one group of duplicates or one shared passage can put a third of the
corpus in a single bucket. Instead:

1. Collapse exact duplicates into a single node.
2. Compare each node with the leader of each of its buckets. This takes linear time and merges
   almost all true near-duplicates into classes.
3. Treat a bucket as resolved if its non-leader nodes now share a class. In the remaining buckets,
   prune nodes that share too few shingles with other classes to match, such as those with only
   boilerplate in common.
4. Compare the remaining nodes in tiles of bounded size, emitting one edge per merged class.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.llm.classes import (
    find_connected_components,
    map_ids_to_roots,
    union_components,
)
from quotewright.llm.corpus import read_table, filter_by_ids, exclude_ids
from quotewright.llm.darts import (
    compute_band_keys,
    compute_dart_signatures,
    pair_similarities,
    build_shingle_sets,
    similarity_matrix,
)
from quotewright.llm.words import lengths_to_offsets, to_list_array, map_texts
from quotewright.operators.joins import skew_join, semi_join
from quotewright.sources.scratch import materialize, materialize_counted

# Approximate shingles per block (one side of a tile), and the fixed overhead added per text.
_BLOCK_SHINGLES = 400_000
_TEXT_SHINGLES = 1000

_DIGEST = "unhex(sha2(coalesce(text, ''), 256))"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    With the default bands, the false negative rate at the threshold is three in a million.
    Five-word shingles at a threshold of 0.8 tolerate about one changed word in fifty; see
    ``EDITED_COPIES`` for a looser preset.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity of the lowercase shingles, weighted by their counts."""
    bands: int = 32
    band_width: int = 5


# Also matches texts with scattered edits to as many as about 10% of their words.
EDITED_COPIES = NearDuplicateConfig(
    shingle_words=3, threshold=0.5, bands=64, band_width=3
)


def near_duplicate_classes(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, ``kept`` flag and ``n_rows``.

    A class is a connected component of the near-duplicate graph. Its id is its lowest ``doc_id``,
    and that document is kept. Null text is treated as empty, and all texts with no words are
    duplicates of each other. A text shorter than a shingle only matches texts with the same words,
    and long texts are not truncated. Rows with the same id count as one document, represented by
    the text with the lowest SHA-256. Rows with a null id are omitted. Columns other than ``doc_id``
    and ``text`` are ignored, and empty input produces an empty result.
    """
    signatures = materialize(_compute_signatures(docs, rule))
    nodes = materialize(
        signatures.groupBy("digest").agg(
            *exprs(
                "min(doc_id) AS node",
                "first(weight) AS weight",
                "first(bands) AS bands",
            )
        )
    )
    members = materialize(_find_candidate_buckets(nodes))
    texts = materialize(
        filter_by_ids(docs.select("doc_id", "text"), members.select("node"))
        .groupBy(F.col("doc_id").alias("node"))
        .agg(F.expr(f"min_by(text, {_DIGEST}) AS text"))
    )
    roots = find_connected_components(_match_bucket_leaders(members, texts, rule))
    classes = map_ids_to_roots(
        nodes.selectExpr("digest", "node AS class_id"), "class_id", roots
    )
    unresolved, unresolved_count = materialize_counted(
        _find_unresolved_members(members, roots)
    )
    if unresolved_count:
        candidates = materialize(
            semi_join(unresolved, _filter_by_shingle_overlap(unresolved, texts, rule))
        )
        classes = map_ids_to_roots(
            classes,
            "class_id",
            find_connected_components(_find_bucket_edges(candidates, texts, rule)),
        )
    return skew_join(signatures, classes, ["digest"], "inner").selectExpr(
        "doc_id", "class_id", "doc_id = class_id AS kept", "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate to one row per class, keeping all columns. Rows with a null id pass through."""
    classes = materialize(
        near_duplicate_classes(docs, rule).filter("NOT kept OR n_rows > 1")
    )
    deduplicated = (
        filter_by_ids(docs, classes.filter("kept").select("doc_id"))
        .select("doc_id", F.expr(f"{_DIGEST} AS digest"), F.struct("*").alias("row"))
        .groupBy("doc_id")
        .agg(F.expr("min_by(row, struct(digest, to_json(row))) AS row"))
    )
    return exclude_ids(docs, classes.select("doc_id")).union(
        deduplicated.select("row.*")
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class of every document in ``data_dir``."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def _compute_signatures(docs: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Compute each document's ``digest``, shingle count (``weight``) and LSH keys (``bands``)."""

    def hash_batch(texts: pa.Array) -> list:
        shingle_sets = build_shingle_sets(texts, rule.shingle_words)
        band_keys = compute_band_keys(
            compute_dart_signatures(shingle_sets, rule.bands * rule.band_width),
            rule.bands,
        )
        return [
            shingle_sets.totals,
            to_list_array(
                band_keys.ravel(), np.arange(len(band_keys) + 1) * rule.bands
            ),
        ]

    hashed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{_DIGEST} AS digest", "text"
    )
    return (
        map_texts(
            hashed_docs.filter("doc_id IS NOT NULL"),
            hash_batch,
            "weight long, bands array<long>",
        )
        .groupBy("doc_id")
        .agg(
            *exprs("count(*) AS n_rows", "min(struct(digest, weight, bands)) AS first")
        )
        .select("doc_id", "n_rows", "first.*")
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of every bucket with multiple nodes, along with the bucket's ``leader``.

    The leader is the node with the largest total bucket size. Among variants of a text, this is the
    original or the closest to it, so it also connects variants too dissimilar to match directly.
    """
    node_buckets = nodes.selectExpr("node", "weight", "explode(bands) AS bucket")
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(skew_join(node_buckets, bucket_sizes, ["bucket"], "inner"))
    leaders = (
        members.withColumn("company", F.sum("size").over(Window.partitionBy("node")))
        .groupBy("bucket")
        .agg(F.expr("max(struct(company, node, weight)) AS best"))
        .selectExpr("bucket", "best.node AS leader", "best.weight AS leader_weight")
    )
    return skew_join(members, leaders, ["bucket"], "inner")


def _match_bucket_leaders(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    def score_pairs(*text_arrays: pa.Array) -> list:
        return [
            pair_similarities(
                *(
                    build_shingle_sets(array, rule.shingle_words)
                    for array in text_arrays
                )
            )
        ]

    similarity_upper_bound = F.expr(
        "least(weight, leader_weight) / greatest(weight, leader_weight)"
    )
    pairs = (
        members.filter(
            (F.col("node") != F.col("leader"))
            & (similarity_upper_bound >= rule.threshold)
        )
        .select("node", "leader")
        .distinct()
    )
    pairs = skew_join(pairs, texts.toDF("leader", "leader_text"), ["leader"], "inner")
    pairs = skew_join(pairs, texts, ["node"], "inner")
    return (
        map_texts(pairs, score_pairs, "similarity double", ["text", "leader_text"])
        .filter(F.col("similarity") >= rule.threshold)
        .selectExpr("node AS source", "leader AS target")
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-leader nodes of buckets where those nodes span multiple classes."""
    non_leaders = members.filter("node <> leader AND size > 2").selectExpr(
        "bucket", "node", "weight", "node AS class_id"
    )
    non_leaders = materialize(map_ids_to_roots(non_leaders, "class_id", roots))
    return semi_join(non_leaders, _find_multi_class_keys(non_leaders, "bucket"))


def _filter_by_shingle_overlap(
    unsettled: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return the nodes whose fraction of shingles shared with other classes meets the threshold."""

    def extract_shingle_units(texts: pa.Array) -> list:
        shingle_sets = build_shingle_sets(texts, rule.shingle_words)
        return [
            to_list_array(
                shingle_sets.units().elements.view(np.int64),
                lengths_to_offsets(shingle_sets.totals),
            )
        ]

    nodes = unsettled.drop("bucket").distinct().join(texts, "node")
    shingle_units = map_texts(
        nodes, extract_shingle_units, "units array<long>"
    ).selectExpr("node", "weight", "class_id", "explode(units) AS unit")
    return (
        semi_join(shingle_units, _find_multi_class_keys(shingle_units, "unit"))
        .groupBy("node", "weight")
        .count()
        .filter(F.col("count") / F.col("weight") >= rule.threshold)
        .select("node")
    )


def _find_multi_class_keys(df: DataFrame, key: str) -> DataFrame:
    flagged_keys = df.groupBy(key).agg(
        F.expr("min(class_id) < max(class_id) AS several")
    )
    return flagged_keys.filter("several").select(key)


def _find_bucket_edges(
    contenders: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return edges between classes that have near-duplicates in the same bucket."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), rule.shingle_words
        )
        class_ids, class_indices = np.unique(
            tile["class_id"].to_numpy(), return_inverse=True
        )
        left, right = np.nonzero(similarity_matrix(shingle_sets) >= rule.threshold)
        roots = class_ids[
            union_components(
                np.arange(len(class_ids)), class_indices[left], class_indices[right]
            )
        ]
        return pa.table(
            {"source": class_ids[roots < class_ids], "target": roots[roots < class_ids]}
        )

    return (
        skew_join(_tiles(contenders), texts, ["node"], "inner")
        .groupBy("crowd", "low", "high")
        .applyInArrow(find_tile_edges, "source long, target long")
    )


def _tiles(contenders: DataFrame) -> DataFrame:
    """Hash-partition buckets into blocks and replicate each node to every tile with its block.

    A tile is a pair of blocks. The largest class gets dedicated blocks, which are never paired with
    each other. Buckets with identical nodes are deduplicated by their ``crowd`` fingerprint.
    """
    load_expr = f"sum(weight + {_TEXT_SHINGLES}) AS load"
    buckets = (
        contenders.groupBy("bucket", "class_id")
        .agg(*exprs(load_expr, "bit_xor(xxhash64(node)) AS crowd"))
        .groupBy("bucket")
        .agg(
            *exprs(
                "bit_xor(crowd) AS crowd",
                "max(struct(load, class_id)).class_id AS largest",
                f"ceil(max(load) / {_BLOCK_SHINGLES}) AS inner_blocks",
                f"ceil((sum(load) - max(load)) / {_BLOCK_SHINGLES}) AS outer_blocks",
            )
        )
        .filter("outer_blocks > 0")
    )
    return (
        skew_join(contenders, buckets, ["bucket"], "inner")
        .selectExpr(
            "crowd",
            "node",
            "class_id",
            """if(class_id = largest, outer_blocks + pmod(xxhash64(node), inner_blocks),
                  pmod(xxhash64(node), outer_blocks)) AS own""",
            """explode(sequence(0, outer_blocks + if(class_id = largest, 0, inner_blocks) - 1))
               AS other""",
        )
        .selectExpr(
            "crowd",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "node",
            "class_id",
        )
        .distinct()
    )
