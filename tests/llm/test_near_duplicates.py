"""Tests for MinHash signatures, and for near-duplicate clustering against an all-pairs search."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotewright.llm import near_duplicates
from quotewright.llm.darts import (
    WeightedSets,
    compute_dart_signatures,
    pair_similarities,
    build_shingle_sets,
    similarity_matrix,
)
from quotewright.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.comparison import collect_sorted_rows
from tests.llm.builders import TextGenerator, make_documents, with_conflicting_columns


def shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts):
    multisets, cluster_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        low, high = sorted((cluster_ids[left], cluster_ids[right]))
        if low != high and jaccard(multisets[left], multisets[right]) >= 0.8:
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("elements", [1, 7, 5000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    rng = np.random.default_rng(elements)
    keys = rng.integers(0, 2**64, elements, np.uint64)
    left, right = rng.exponential(2, (2, elements))
    sets = WeightedSets(
        np.tile(keys, 2), np.append(left, right), np.repeat([0, 1], elements)
    )
    left_signature, right_signature = compute_dart_signatures(sets, 4096)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([None, "one", *(TextGenerator(n).text(3**n) for n in range(9))])
    batched = compute_dart_signatures(build_shingle_sets(texts, 5), 160)
    for i in range(len(texts)):
        assert (
            compute_dart_signatures(build_shingle_sets(texts[i : i + 1], 5), 160)
            == batched[i]
        ).all()


def test_exact_similarities_count_repeated_shingles():
    gen = TextGenerator(1)
    texts = [" ".join(gen.choices("aAb", k=gen.randrange(60))) for _ in range(30)]
    texts += [long_text := gen.text(6000), gen.edited(long_text, 50)]
    expected = np.array(
        [[jaccard(shingles(a), shingles(b)) for b in texts] for a in texts]
    )
    sets, reversed_sets = (
        build_shingle_sets(pa.array(batch), 5) for batch in (texts, texts[::-1])
    )
    assert (similarity_matrix(sets) == expected).all()
    assert (
        pair_similarities(sets, reversed_sets) == expected[:, ::-1].diagonal()
    ).all()


def test_clusters_match_brute_force(at_scale, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 20_000)
    gen = TextGenerator(2)
    texts = [None, "", " \n", "two words", "TWO  words", "two more words"]
    base, boilerplate, chained_text = gen.text(200), gen.text(100), gen.text(150)
    # Copies on both sides of the threshold; comparing only with bucket leaders cannot cluster them.
    texts += [base] * 20 + [gen.edited(base, gen.randint(2, 6)) for _ in range(60)]
    texts += [gen.edited(text, 1) for text in texts[-25:]]
    texts += [f"{boilerplate} {gen.text(gen.randint(5, 60))}" for _ in range(60)]
    texts += [chained_text := gen.edited(chained_text, 2) for _ in range(12)]
    texts += [
        boundary := gen.text(44),
        f"{boundary} {gen.text(10)}",
        f"{gen.text(11)} {boundary}",
    ]
    gen.shuffle(texts)
    cluster_ids = brute_force_clusters(texts)
    result = near_duplicate_classes(
        with_conflicting_columns(make_documents(at_scale, enumerate(texts)))
    )
    assert collect_sorted_rows(result) == [
        (n, min_id, n == min_id, 1) for n, min_id in enumerate(cluster_ids)
    ]


def test_boilerplate_and_variants_of_one_text_skip_tiled_comparison(spark, monkeypatch):
    tile_inputs = []
    original_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda df: tile_inputs.append(df) or original_tiles(df),
    )
    gen = TextGenerator(3)
    boilerplate = gen.text(100)
    original = gen.text(200)
    texts = [f"{boilerplate} {gen.text(40)}" for _ in range(600)]
    # Each variant is a near-duplicate of the original, but rarely of another variant.
    texts += [*(gen.edited(original, 4) for _ in range(600)), original]
    assert (
        near_duplicate_classes(make_documents(spark, enumerate(texts)))
        .filter("kept")
        .count()
        == 601
    )
    assert [df.count() for df in tile_inputs] == [0]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    gen = TextGenerator(4)
    long_text, other = gen.text(100_000), gen.text(30)
    rows = [
        (7, long_text),
        (-2, gen.edited(long_text, 300)),
        (5, other),
        (5, other),
        (None, other),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped, "doc_id", "row") == [
        (None, "own row"),
        (-2, "own row"),
        (5, "own row"),
    ]


def test_edited_copies_rule_clusters_texts_with_up_to_8_percent_of_words_changed(spark):
    gen = TextGenerator(5)
    originals = [gen.text(200) for _ in range(60)]
    edited = [gen.edited(text, 6 + n % 11) for n, text in enumerate(originals)]
    docs = make_documents(spark, enumerate(originals + edited))
    result = near_duplicate_classes(docs, near_duplicates.EDITED_COPIES)
    assert collect_sorted_rows(result, "doc_id", "class_id") == [
        (n, n % 60) for n in range(120)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(make_documents(spark, [])).collect() == []
