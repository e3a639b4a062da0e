"""Tests for substring deduplication against brute-force n-gram counting."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from quotewright.llm.duplicates_sql import REMOVED_REPEATS
from quotewright.llm.substrings import (
    assign_shards,
    remove_repeats,
    substring_dedup_query,
)
from tests.brute_force import read_table
from tests.comparison import assert_matches_sql, final_plan, collect_sorted_rows
from tests.llm.builders import TextGenerator, make_documents, with_conflicting_columns


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(texts, window):
    tokenized = [split_words(text) for text in texts]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(tokenized, doc_ngrams, strict=True):
        starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        covered = {i + offset for i in starts for offset in range(window)}
        yield len(words), [word for i, word in enumerate(words) if i not in covered]


def assert_matches_brute_force(spark, texts, window, **options):
    result = remove_repeats(make_documents(spark, enumerate(texts)), window, **options)
    rows = sorted(result.select("doc_id", "n_words", "n_removed", "text").collect())
    assert [
        (row.n_words, row.n_words - row.n_removed, split_words(row.text))
        for row in rows
    ] == [
        (count, len(retained), retained)
        for count, retained in brute_force_deduplicate(texts, window)
    ]


def test_detects_repeats_at_any_offset_and_ignores_those_shorter_than_window(at_scale):
    gen = TextGenerator(1)
    texts = [None, "", " \t", "x " * 35, "y " * 36]
    for offset in range(19):
        for length in (34, 35, 36, 70):
            passage = gen.text(length)
            for prefix_len in (offset, gen.randrange(40)):
                texts.append(
                    f"{gen.text(prefix_len)}\n{passage}\x0b{gen.text(gen.randrange(3))}"
                )
    shared_words = gen.words(120)
    for _ in range(40):
        start = gen.randrange(60)
        texts.append(
            " ".join([gen.text(9), *shared_words[start : start + gen.randint(20, 60)]])
        )
    texts.append(f"{gen.text(60_000)} {texts[-1]} {gen.text(60_000)}")
    assert_matches_brute_force(at_scale, texts, 35, shard_bytes=100_000)


@pytest.mark.parametrize("window", [1, 12, 15])
def test_repetitive_random_text_matches_brute_force_across_window_sizes(spark, window):
    gen = TextGenerator(window)
    texts = [
        " ".join(gen.choices(["a", "A\xa0"], k=gen.randrange(50))) for _ in range(150)
    ]
    assert_matches_brute_force(spark, [*texts, "alone"], window, shard_bytes=2000)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, " one\ttwo a b c\n\nthree a b c d"),
        (2, "x  y "),
        (3, None),
        *[(None, "p q r")] * 2,
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = remove_repeats(docs, window=3)
    assert result.columns == [
        *docs.drop("n_removed").columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "removed_spans", "shard") == [
        *[(None, "", [(0, 3)], "own shard")] * 2,
        (1, " one\ttwo three d", [(2, 5), (6, 9)], "own shard"),
        (2, "x  y ", [], "own shard"),
        (3, None, [], "own shard"),
    ]


def test_heavily_duplicated_rows_do_not_skew_shards(at_scale):
    gen = TextGenerator(2)
    duplicate = gen.text(40)
    unique_texts = [gen.text(40) for _ in range(600)]
    rows = [
        *enumerate(unique_texts),
        (600, f"alone {duplicate}"),
        *[(None, duplicate)] * 600,
        *[(7, None)] * 5000,
    ]
    docs = make_documents(at_scale, rows)
    sharded, num_shards = assign_shards(docs, 40_000)
    assert (
        max(Counter(collect_sorted_rows(sharded, "shard")).values())
        < 1.5 * len(rows) / num_shards
    )
    actual = collect_sorted_rows(
        remove_repeats(docs, shard_bytes=40_000), "doc_id", "text"
    )
    assert Counter(actual) == Counter(enumerate(unique_texts)) + Counter(
        {(600, "alone "): 1, (None, ""): 600, (7, None): 5000}
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_realistic_corpus_digests_match_brute_force_with_single_scan(spark, data_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")
    )
    expected = brute_force_deduplicate([text for _, text in docs], 35)
    result = substring_dedup_query(spark, data_dir).drop("n_spans")
    assert collect_sorted_rows(result) == [
        (
            doc_id,
            count,
            count - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (doc_id, _), (count, retained) in zip(docs, expected, strict=True)
    ]
    assert final_plan(result).count("FileScan") == 1


def test_digests_match_sql_reference(spark, small_dir):
    assert assert_matches_sql(
        substring_dedup_query(spark, small_dir), REMOVED_REPEATS, small_dir
    )
