"""Tests for embedding deduplication against the full cosine similarity matrix."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from quotewright.llm import embeddings
from quotewright.llm.duplicates_sql import EMBEDDING_COMPONENTS
from quotewright.llm.embeddings import embedding_dedup_query, link_embeddings
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.builders import table, with_conflicting_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def brute_force_duplicates(vectors, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    labels, prev_labels = np.arange(len(vectors)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(vectors)).min(axis=1),
            labels,
        )
    return [
        (n, adjacency[n].sum() - 1, labels[n], n == labels[n])
        for n in range(len(vectors))
    ]


@pytest.mark.parametrize(("width", "threshold"), [(48, 0.9), (3, 0.995)])
def test_links_and_components_match_brute_force(
    at_scale, monkeypatch, width, threshold
):
    tile_dfs, original_tiles = [], embeddings._tiles
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(40, width)) * np.linspace(2, 0.5, width)
    noisy = centroids[rng.integers(0, 40, 300)] + rng.normal(
        0, width / 110, (300, width)
    )
    vectors = rng.permutation(np.concatenate([noisy, noisy[:20] * 3, noisy[[0] * 150]]))
    vectors_df = with_conflicting_columns(
        table(at_scale, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    result_df = link_embeddings(vectors_df, threshold, block_values=40 * width)
    assert collect_sorted_rows(result_df) == brute_force_duplicates(vectors, threshold)
    # Eight blocks would produce 36 tiles, but blocks too far apart on the first axis are not paired.
    assert 8 < tile_dfs[0].select("low", "high").distinct().count() < 36


def test_resolves_similarities_within_float32_error_of_threshold(spark):
    rng, num_pairs = np.random.default_rng(1), 900
    base, orthogonal = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = 0.9 + rng.choice([-1e-12, 1e-12], (num_pairs, 1))
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = collect_sorted_rows(
        link_embeddings(vectors_df, block_values=num_pairs * 64)
    )
    assert actual == brute_force_duplicates(vectors, 0.9)
    assert sum(n_links for _, n_links, *_ in actual) == 2 * (cosines > 0.9).sum()


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [1, 0]),
        (21, [4, 3]),
    ]
    rows += [(22, [0, 1e300]), (23, [0, 1e-300]), (24, [1, 0, 0]), (25, [7]), (26, [2])]
    assert collect_sorted_rows(
        link_embeddings(table(spark, rows, VECTOR_SCHEMA), threshold=0.8)
    ) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        (24, 0, 24, True),
        (25, 1, 25, True),
        (26, 1, 25, False),
    ]


def test_duplicate_ids_keep_valid_vector_with_lowest_digest(spark):
    candidates = {2: [1.0, 0.0], 3: [0.0, 1.0]}
    expected_id = min(
        candidates,
        key=lambda n: sha256(" ".join(map(str, candidates[n])).encode()).digest(),
    )
    rows = [
        (1, None),
        (1, [0, 0]),
        *((1, vector) for vector in candidates.values()),
        *candidates.items(),
    ]
    result_df = link_embeddings(table(spark, rows, VECTOR_SCHEMA)).filter(
        "component_id = 1"
    )
    assert collect_sorted_rows(result_df, "vec_id") == [(1,), (expected_id,)]


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_components_match_reference_sql_on_realistic_data(spark, data_dir):
    result_df = embedding_dedup_query(spark, data_dir)
    assert assert_matches_sql(result_df, EMBEDDING_COMPONENTS, data_dir)
