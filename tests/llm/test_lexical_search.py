"""Tests for lexical search against brute-force BM25, and for its pruning bounds."""

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotewright.llm import lexical_index, lexical_search
from quotewright.llm.lexical_index import (
    Bm25,
    LexicalIndex,
    build_index,
    add_pair_postings,
)
from quotewright.llm.lexical_search import lexical_search_query, rank_documents, search
from quotewright.llm.lexical_search_sql import BEST_DOCUMENTS
from quotewright.llm.postings import (
    USE_BITS,
    ShardPostings,
    to_binary_array,
    max_score_top_k,
    get_doc_indices,
    compute_prefix_bounds,
)
from tests.comparison import assert_matches_sql, assert_same_rows, first_plan
from tests.llm.builders import (
    TextGenerator,
    make_documents,
    table,
    with_conflicting_columns,
)

QUERY_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def extract_terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, queries, hits=10, k1=8, b=90):
    corpus = [
        (doc_id, tf) for doc_id, text in docs if (tf := Counter(extract_terms(text)))
    ]
    doc_freqs = Counter(t for _, tf in corpus for t in tf)
    total_tokens = sum(tf.total() for _, tf in corpus)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def score_document(tf, terms):
        length_norm = 100 - b + b * tf.total() * len(corpus) // total_tokens
        return sum(
            math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms & tf.keys()
        )

    for item_id, terms in query_terms.items():
        scored = [
            (doc_id, score)
            for doc_id, tf in corpus
            if (score := score_document(tf, terms))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(scored[:hits], 1))


def skewed_texts(text_gen, count, max_words):
    """Generate texts whose word frequencies follow a Zipf distribution."""
    vocabulary = TextGenerator(0).words(1500)
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(vocabulary) + 1)))
    sizes = (text_gen.randint(1, max_words) for _ in range(count))
    return [
        " ".join(text_gen.choices(vocabulary, cum_weights=cum_weights, k=size))
        for size in sizes
    ]


def random_shard(seed, num_terms=12, num_docs=600):
    rng = np.random.default_rng(seed)
    tf_scores = rng.integers(1, 10**6, (num_terms, num_docs)) * (
        rng.random((num_terms, num_docs)) < 0.08
    )
    weights, (_, doc_indices) = rng.integers(2000, 4000, num_terms), np.nonzero(
        tf_scores
    )
    postings = to_binary_array(
        doc_indices << USE_BITS | tf_scores[tf_scores > 0], (tf_scores > 0).sum(axis=1)
    )
    return (
        ShardPostings(pa.table({"weight": weights, "postings": postings})),
        tf_scores * weights[:, None],
    )


@pytest.mark.parametrize("seed", range(8))
def test_pair_bounds_are_valid_and_reduce_posting_list_reads(seed, monkeypatch):
    shard, impacts = random_shard(seed)
    max_impacts = impacts.max(axis=1).tolist()
    pairs = list(combinations(range(len(impacts)), 2))
    pair_maxima, intersections = shard.intersect(*map(np.array, zip(*pairs)))
    for (a, b), pair_max, postings in zip(
        pairs, pair_maxima, intersections.to_pylist(), strict=True
    ):
        sums = (impacts[a] + impacts[b]) * (impacts[a] > 0) * (impacts[b] > 0)
        assert sums[get_doc_indices(postings)].tolist() == sorted(
            sums[sums > 0], reverse=True
        )
        assert pair_max == sums.max()
    terms = sorted(range(len(impacts)), key=max_impacts.__getitem__)
    loose, tight = (
        compute_prefix_bounds(terms, max_impacts, pair_bounds)
        for pair_bounds in ({}, dict(zip(pairs, pair_maxima)))
    )
    assert (impacts[terms].cumsum(axis=0).max(axis=1) <= tight[1:]).all()
    assert np.less_equal(tight, loose).all() and tight[-1] < 0.8 * loose[-1]

    original_read, read_counts = shard.read, []
    for bounds in (loose, tight):
        calls = []
        monkeypatch.setattr(
            shard, "read", lambda term: calls.append(term) or original_read(term)
        )
        doc_indices, scores = max_score_top_k(shard, terms, bounds, np.arange(0), 3)
        assert scores.tolist() == sorted(impacts.sum(axis=0), reverse=True)[:3]
        assert (impacts.sum(axis=0)[doc_indices] == scores).all()
        read_counts.append(len(calls))
    assert read_counts[1] < read_counts[0] < len(terms)


@pytest.mark.parametrize("seed", range(4))
def test_score_threshold_is_inclusive_and_skips_reads_when_unreachable(seed):
    shard, impacts = random_shard(seed)
    max_impacts = impacts.max(axis=1).tolist()
    totals = sorted(impacts.sum(axis=0), reverse=True)
    terms = sorted(range(len(impacts)), key=max_impacts.__getitem__)
    bounds = compute_prefix_bounds(terms, max_impacts, {})
    seed_docs = np.arange(20)
    for threshold in (totals[40], totals[2], totals[2] + 1, totals[0] + 1, bounds[-1]):
        _, scores = max_score_top_k(shard, terms, bounds, seed_docs, 5, threshold)
        assert scores.tolist() == [total for total in totals[:5] if total >= threshold]
    assert not len(
        max_score_top_k(None, terms, bounds, seed_docs, 5, bounds[-1] + 1)[0]
    )


@pytest.mark.parametrize("per_scout", [1, 3, 10**9])
def test_search_across_shards_and_blocks_matches_brute_force(
    at_scale, monkeypatch, per_scout
):
    monkeypatch.setattr(lexical_search, "SHARDS_PER_SCOUT", per_scout)
    monkeypatch.setattr(lexical_index, "BLOCK_TERMS", 200)
    text_gen = TextGenerator(1)
    texts = skewed_texts(text_gen, 500, 80)
    texts += [texts[0]] * 250
    docs = list(zip(text_gen.sample(range(len(texts)), len(texts)), texts, strict=True))
    queries = list(enumerate([texts[0], *skewed_texts(text_gen, 40, 30)]))
    query_log_df = table(at_scale, queries[:25], QUERY_SCHEMA)
    index = add_pair_postings(
        build_index(make_documents(at_scale, docs), shard_documents=120), query_log_df
    )
    assert index.shards.count() > 6 and index.pairs.filter("peak > 0").count() > 100
    result_df = search(index, table(at_scale, queries, QUERY_SCHEMA), hits=3)
    assert_same_rows(result_df.collect(), brute_force_bm25(docs, queries, hits=3))


def test_edge_cases_and_ties_are_deterministic(spark):
    long_text = TextGenerator(2).text(100_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ÉTÉ Été été_x"),
        (5, "a-b\x00C 😀 d"),
        (6, long_text),
    ]
    docs += [(n, "Tie") for n in (*range(40, 20, -1), 21, None)]
    queries = [
        (1, "tie TIE"),
        (2, "Été X"),
        (3, None),
        (4, "unknown"),
        (5, "c"),
        (5, "😀 D c"),
    ]
    queries += [(None, "b"), (6, long_text), (7, "")]
    input_dfs = with_conflicting_columns(
        make_documents(spark, docs)
    ), with_conflicting_columns(table(spark, queries, QUERY_SCHEMA))
    assert_same_rows(
        rank_documents(*input_dfs).collect(), brute_force_bm25(docs, queries)
    )


def test_persisted_index_preserves_bm25_parameters(spark, tmp_path):
    docs, queries = (
        list(enumerate(skewed_texts(TextGenerator(n), n, 40))) for n in (60, 5)
    )
    build_index(make_documents(spark, docs), Bm25(12, 75)).write(str(tmp_path))
    result_df = search(
        LexicalIndex.read(spark, str(tmp_path)), table(spark, queries, QUERY_SCHEMA)
    )
    assert_same_rows(result_df.collect(), brute_force_bm25(docs, queries, k1=12, b=75))


def test_pushes_small_term_filter_down_to_sorted_index_scan(spark, tmp_path):
    docs = list(
        enumerate([*skewed_texts(TextGenerator(3), 90, 40), "flange gasket", "gasket"])
    )
    queries = [(1, "Flange, gasket?")]
    queries_df = table(spark, queries, QUERY_SCHEMA)
    add_pair_postings(
        build_index(make_documents(spark, docs), shard_documents=20), queries_df
    ).write(str(tmp_path))
    stored_terms = pq.read_table(sorted((tmp_path / "lists").glob("*.parquet")))[
        "term"
    ].to_pylist()
    assert stored_terms == sorted(stored_terms)
    result_df = search(LexicalIndex.read(spark, str(tmp_path)), queries_df)
    assert "In(term, [" in first_plan(result_df)
    assert_same_rows(result_df.collect(), brute_force_bm25(docs, queries))


@pytest.mark.parametrize(
    ("docs", "queries"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_input_returns_no_hits(spark, docs, queries):
    assert (
        rank_documents(
            make_documents(spark, docs), table(spark, queries, QUERY_SCHEMA)
        ).collect()
        == []
    )


def test_top_hits_match_reference_sql_on_realistic_data(spark, data_dir):
    assert assert_matches_sql(
        lexical_search_query(spark, data_dir), BEST_DOCUMENTS, data_dir
    )
