"""Tests for part matching, RFQ deduplication, typo suggestions and description similarity."""

import random
from collections import defaultdict

import pytest

from quotewright.errors import InputError
from quotewright.operators import similarity as similarity_module
from quotewright.operators.similarity import find_most_similar_set
from quotewright.plans import matching
from quotewright.plans.requests import requested_parts
from tests.brute_force import normalize_code, jaccard, read_table, word_set
from tests.builders import ErpBuilder
from tests.comparison import collect_sorted_rows


def test_latest_order_is_highest_order_number_regardless_of_date_or_releases(spark):
    builder = (
        ErpBuilder()
        .request("a-1 ")
        .request("A-1")
        .request("NEVER-SOLD")
        .request("UNLISTED")
    )
    builder.item("A-1", "01").item("A-1", "02").item("NEVER-SOLD").item("NOT-ASKED")
    builder.sale("A-1", 1, 10, order_no="000008", ordered_at="2025-01-01")
    builder.sale("A-1", 2, order_no="000009", order_line="002", ordered_at="2010-01-01")
    builder.sale("A-1", 3, order_no="000009", order_line="001")
    actual = collect_sorted_rows(
        matching.part_match(builder.erp(spark)),
        "FPARTNO",
        "FREV",
        "FSONO",
        "LAST_ORDER_QTY",
    )
    assert actual == [
        ("A-1", "01", "000009", 3),
        ("A-1", "02", "000009", 3),
        ("NEVER-SOLD", "01", None, None),
    ]


def test_default_revision_applies_only_if_no_line_specifies_one(spark):
    builder = (
        ErpBuilder()
        .request("A", None, "2.9")
        .request("A", "07")
        .request("B", None, None)
    )
    builder.request("B", None).request("C", "  ").request("  ").request(None)
    parts_df = requested_parts(builder.erp(spark).stored("rfq"))
    assert collect_sorted_rows(parts_df) == [
        ("A", 2, 1, None, 2),
        ("B", 2, 3, "05", 0),
        ("C", 1, 5, "", 1),
    ]


def test_rfq_requires_only_configured_key_column(spark):
    rfq_df = spark.createDataFrame(
        [(1, "0012"), (2, "NA"), (3, "0012")], "line_no long, `Item No.` string"
    )
    parts_df = requested_parts(rfq_df, key_column="Item No.", default_revision="A")
    assert collect_sorted_rows(parts_df) == [
        ("0012", 2, 1, "A", 0),
        ("NA", 1, 2, "A", 0),
    ]
    with pytest.raises(InputError, match="Item No."):
        requested_parts(rfq_df)


def test_suggestions_ignore_punctuation_and_allow_one_edit_but_no_transposition(spark):
    builder = (
        ErpBuilder().request("AB.12").request("XZY").request("--").request("AB-12")
    )
    for part in ("AB-12", "AB/12", "AB-1", "AB-123", "AB-13", "XYZ", "X", "++"):
        builder.item(part)
    assert collect_sorted_rows(
        matching.suggest_part_numbers(builder.erp(spark), suggestions=4)
    ) == [
        ("AB.12", 1, "AB-12", 0),
        ("AB.12", 2, "AB/12", 0),
        ("AB.12", 3, "AB-1", 1),
        ("AB.12", 4, "AB-123", 1),
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.35])
def test_most_similar_set_matches_brute_force_for_small_and_large_sets(
    spark, threshold
):
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(45)]

    def perturb_words(words):
        retained_words = [word for word in words if rng.random() < 0.85]
        return sorted({*retained_words, *rng.sample(vocabulary, rng.randrange(4))})

    candidates = [sorted(rng.sample(vocabulary, rng.randrange(26))) for _ in range(120)]
    candidates += [perturb_words(words) for words in candidates]
    phrases = [vocabulary[:7], vocabulary[:12], vocabulary[5:25]]
    for _ in range(200):
        candidates.append(
            sorted({*rng.choice(phrases), *rng.sample(vocabulary, rng.randrange(6))})
        )
    queries = {tuple(perturb_words(rng.choice(candidates))) for _ in range(200)}
    matches = find_most_similar_set(
        spark.createDataFrame(
            [(list(words),) for words in queries], "words array<string>"
        ),
        spark.createDataFrame(
            list(enumerate(candidates)), "candidate int, words array<string>"
        ),
        threshold,
    ).collect()
    best_scores = {
        words: max(jaccard(set(words), set(candidate)) for candidate in candidates)
        for words in queries
    }
    assert {tuple(row.words): row.similarity for row in matches} == {
        words: similarity
        for words, similarity in best_scores.items()
        if similarity >= threshold
    }
    assert all(
        row.similarity == jaccard(set(row.words), set(candidates[row.candidate]))
        for row in matches
    )


def test_long_texts_with_small_vocabulary_generate_few_candidate_pairs(
    spark, monkeypatch
):
    pair_dfs = []
    original_word_pairs = similarity_module._word_pairs

    def capture_word_pairs(*args):
        pair_dfs.append(original_word_pairs(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(similarity_module, "_word_pairs", capture_word_pairs)
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(150)]
    candidates = [sorted(rng.sample(vocabulary, 14)) for _ in range(1500)]
    queries = [
        sorted({*rng.sample(words, 11), *rng.sample(vocabulary, 4)})
        for words in candidates
    ]
    matches = find_most_similar_set(
        spark.createDataFrame([(words,) for words in queries], "words array<string>"),
        spark.createDataFrame(
            list(enumerate(candidates)), "candidate int, words array<string>"
        ),
        0.6,
    ).collect()
    assert sum(row.words == queries[row.candidate] for row in matches) >= 0.99 * len(
        queries
    )
    assert sum(df.distinct().count() for df in pair_dfs) < 0.005 * len(queries) * len(
        candidates
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_every_unmatched_line_gets_its_most_similar_part(spark, request, folder):
    folder = request.getfixturevalue(folder)
    word_sets_by_part = defaultdict(set)
    for item in read_table(folder, "inmast"):
        word_sets_by_part[normalize_code(item["fpartno"])].add(
            word_set(item["fdescript"])
        )
    unmatched_lines = {
        line["line_no"]: word_set(line["description"])
        for line in read_table(folder, "rfq")
        if normalize_code(line["part_number"]) not in word_sets_by_part
    }
    candidates = set().union(*word_sets_by_part.values())
    best_scores = {
        n: max(jaccard(words, candidate) for candidate in candidates)
        for n, words in unmatched_lines.items()
    }

    matches = collect_sorted_rows(matching.similar_parts_query(spark, folder))
    assert matches
    assert [(n, score) for n, _, score in matches] == sorted(
        entry for entry in best_scores.items() if entry[1] >= 0.6
    )
    for line_no, part, similarity in matches:
        assert similarity == max(
            jaccard(unmatched_lines[line_no], candidate)
            for candidate in word_sets_by_part[part]
        )
