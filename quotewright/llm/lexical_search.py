"""Exact top-k BM25 search using MaxScore, with upper bounds tightened by term pairs.

MaxScore stops reading posting lists once the remaining terms cannot put a document in the top k.
Summing per-term maximum scores gives a loose bound, since rare terms seldom reach their maximums in
the same document. When the index has a joint maximum for two terms, it replaces their sum.

Queries are hash-partitioned into blocks and joined with the posting lists they need, so neither
side passes through the driver. Each task searches one shard for one block, and only its top hits
are merged. A sample of shards is searched first. Its k-th best score for each query is the initial
threshold for the remaining shards, which can then prune more and return only top-k candidates.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.llm.corpus import read_table
from quotewright.llm.lexical_index import (
    LexicalIndex,
    block_count,
    build_index,
    prune_index,
    build_term_pairs,
    add_pair_postings,
)
from quotewright.llm.postings import (
    POSTING_DTYPE,
    ShardPostings,
    max_score_top_k,
    get_doc_indices,
    compute_prefix_bounds,
)
from quotewright.operators.joins import skew_join
from quotewright.operators.ranking import top_per_group
from quotewright.sources.scratch import materialize

HITS = 10
# One in N shards is sampled for the first pass. The rest then return about N * k hits per query,
# regardless of index size. This only affects performance.
SHARDS_PER_SCOUT = 12

# Score the top few documents of each pair first to raise the pruning threshold early.
_SEEDS_PER_PAIR = 2
_HIT = pa.schema({"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


def search(index: LexicalIndex, queries: DataFrame, hits: int = HITS) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top hits for each ``item_id``'s ``text``.

    Each distinct query term counts once. Only positive scores are returned, so null or empty
    queries and documents never match. Texts are not truncated, and ties are broken by ascending
    ``doc_id``, nulls first. Duplicate documents are ranked separately. Rows of ``queries`` with the
    same id, including null, form a single query. Other columns are ignored, and the result is empty
    if either input is empty. Pair postings affect performance but never the result.
    """
    if hits < 1:
        raise ValueError(f"hits must be at least 1, got {hits}")
    index, terms_df = prune_index(index, queries)
    num_blocks = block_count(terms_df.count())
    block_col = F.pmod(F.xxhash64("item_id"), num_blocks).alias("block")

    def group_item_ids(df: DataFrame, *group_cols: str) -> DataFrame:
        item_ids = F.collect_list(F.struct("item_id"))["item_id"].alias("items")
        return materialize(df.groupBy(block_col, *group_cols).agg(item_ids))

    term_postings_df = skew_join(
        index.lists, group_item_ids(terms_df, "term", "weight"), ["term"], "inner"
    )
    pair_keys = ["term", "partner"]
    pair_postings_df = skew_join(
        index.pairs,
        group_item_ids(build_term_pairs(terms_df), *pair_keys),
        pair_keys,
        "inner",
    )
    seed_postings = F.substring("postings", 1, _SEEDS_PER_PAIR * POSTING_DTYPE.itemsize)
    postings_df = term_postings_df.withColumn(
        "peak", F.expr("peak * weight")
    ).unionByName(
        pair_postings_df.withColumn("postings", seed_postings), allowMissingColumns=True
    )
    block_ids = F.expr(f"explode(sequence(0L, {num_blocks - 1}L))")
    tasks_df = materialize(index.shards.withColumn("block", block_ids))

    def search_shards(shard_filter: Column, shard_tasks_df: DataFrame) -> DataFrame:
        return (
            postings_df.filter(shard_filter)
            .groupBy("shard", "block")
            .cogroup(shard_tasks_df.filter(shard_filter).groupBy("shard", "block"))
            .applyInArrow(
                lambda rows, shard: _search_shard(rows, shard, hits),
                "item_id long, doc_id long, score long",
            )
        )

    def select_top_k(hits_df: DataFrame) -> DataFrame:
        return top_per_group(
            hits_df, ["item_id"], [F.desc("score"), "doc_id"], hits, "rank"
        )

    is_sampled = F.pmod(F.xxhash64("shard"), SHARDS_PER_SCOUT) == 0
    sample_hits_df = materialize(select_top_k(search_shards(is_sampled, tasks_df)))
    thresholds_df = (
        sample_hits_df.filter(F.col("rank") == hits)
        .groupBy(block_col)
        .agg(F.collect_list(F.struct("item_id", "score")).alias("bars"))
    )
    remaining_hits_df = search_shards(
        ~is_sampled, skew_join(tasks_df, thresholds_df, ["block"])
    )
    return select_top_k(remaining_hits_df.union(sample_hits_df.drop("rank"))).select(
        "item_id", "rank", "doc_id", "score"
    )


def rank_documents(docs: DataFrame, queries: DataFrame, hits: int = HITS) -> DataFrame:
    """Index and ``search`` the documents, using ``queries`` as the query log for pair postings."""
    return search(add_pair_postings(build_index(docs), queries), queries, hits)


def lexical_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item in ``data_dir``."""
    docs, queries = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, queries)


def _search_shard(rows: pa.Table, shard: pa.Table, hits: int) -> pa.Table:
    """Return a shard's top hits per query in ``items``, applying any thresholds in ``bars``."""
    if not len(rows):
        return _HIT.empty_table()
    term_rows = rows.filter(rows["partner"].is_null())
    pair_rows = rows.filter(rows["partner"].is_valid())
    shard_postings = ShardPostings(term_rows)
    max_scores = term_rows["peak"].to_numpy().tolist()
    term_to_idx = {term: idx for idx, term in enumerate(term_rows["term"].to_numpy())}
    pair_term_indices = [
        [term_to_idx[term] for term in pair_rows[col_name].to_numpy()]
        for col_name in ("term", "partner")
    ]
    pair_bounds = list(
        zip(zip(*pair_term_indices), pair_rows["peak"].to_numpy().tolist())
    )
    seed_postings = pair_rows["postings"].to_numpy()
    pairs_by_item = _group_rows_by_item(pair_rows)
    threshold_rows = shard["bars"][0].as_py() if "bars" in shard.column_names else None
    thresholds = {row["item_id"]: row["score"] for row in threshold_rows or ()}
    item_ids, results = [], []
    for item_id, term_indices in _group_rows_by_item(term_rows).items():
        term_indices.sort(key=max_scores.__getitem__)
        bounds = compute_prefix_bounds(
            term_indices,
            max_scores,
            dict(pair_bounds[row_idx] for row_idx in pairs_by_item[item_id]),
        )
        seed_docs = np.unique(
            get_doc_indices(
                b"".join(seed_postings[row_idx] for row_idx in pairs_by_item[item_id])
            )
        )
        results.append(
            max_score_top_k(
                shard_postings,
                term_indices,
                bounds,
                seed_docs,
                hits,
                thresholds.get(item_id, 1),
            )
        )
        item_ids += [item_id] * len(results[-1][0])
    doc_indices, scores = np.hstack(results)
    return pa.table(
        [item_ids, shard["doc_ids"][0].values.take(doc_indices), scores], schema=_HIT
    )


def _group_rows_by_item(rows: pa.Table) -> dict[int | None, list[int]]:
    item_lists = rows["items"].combine_chunks()
    rows_by_item = defaultdict(list)
    row_indices = item_lists.value_parent_indices().to_numpy().tolist()
    for item_id, row_idx in zip(
        item_lists.flatten().to_pylist(), row_indices, strict=True
    ):
        rows_by_item[item_id].append(row_idx)
    return rows_by_item
