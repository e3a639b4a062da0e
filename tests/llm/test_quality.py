"""Tests for importance resampling: weights, held-out accuracy and sample selection."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quotewright.llm import quality
from quotewright.llm.corpus import read_table
from quotewright.llm.words import GOLDEN_RATIO_64, MIX_MULTIPLIERS
from quotewright.sources.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.builders import (
    TextGenerator,
    make_documents,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
SAMPLE_KEY_SCHEMA = pa.schema({"doc_id": pa.int64(), "sample_key": pa.float64()})


def word_shape(word):
    def classify_byte(byte):
        char = chr(byte)
        char_classes = {
            string.ascii_uppercase: "A",
            string.digits: "0",
            string.punctuation: char,
        }
        return ord(
            next(
                (symbol for chars, symbol in char_classes.items() if char in chars), "a"
            )
        )

    value = int.from_bytes(
        map(classify_byte, (word[0], word[:2][-1], word[-2:][0], word[-1])), "little"
    )
    for shift, factor in zip(
        (30, 27, 31), (*map(int, MIX_MULTIPLIERS), 1), strict=True
    ):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_features(text):
    """Yield hashed unigram and bigram features for words and word shapes, one word at a time."""
    previous = (1, 1)
    for word in (text or "").encode().split():
        word_hash = xxhash.xxh3_64_intdigest(word)
        current = (word_hash, word_shape(word) + (word_hash == previous[0]))
        for token, predecessor in zip(current, previous, strict=True):
            for ngram in (token, token + predecessor * int(MIX_MULTIPLIERS[0])):
                yield ngram * int(GOLDEN_RATIO_64) % 2**64 >> 64 - quality.FEATURE_BITS
        previous = current


def test_counts_ratios_weights_and_ranks_match_python_reference(at_scale):
    gen = TextGenerator(2)
    edge_case_words = ["A", "a", "x1!", "LOUD!!", "é", "12", "the the", "\n", " \t"]
    texts = [
        " ".join(gen.choices(edge_case_words + gen.words(9), k=n * 7))
        for n in range(40)
    ]
    docs = make_documents(at_scale, [*enumerate(texts), (99, None)])
    labels = table(at_scale, [(n, int(n % 3 == 0)) for n in range(30)], LABEL_SCHEMA)
    raw, target = (
        Counter(f for t in subset for f in reference_features(t))
        for subset in (texts, texts[:30:3])
    )
    counts = quality._count_features(docs, quality.FEATURE_BITS)
    assert {feature: counts[feature] for feature in np.flatnonzero(counts)} == raw
    share = target.total() / raw.total()
    prior = quality.PRIOR_COUNT
    log_ratios = {
        f: math.log((target[f] + prior) / (raw[f] * share + prior)) for f in raw
    }
    weights = [sum(map(log_ratios.get, reference_features(text))) for text in texts[1:]]
    empty_row, *scored, null_row = sorted(
        quality.classify_quality(docs, labels, size=15).collect()
    )
    assert [row.log_weight for row in scored] == pytest.approx(weights, abs=1e-9)
    ranked = sorted(scored, key=lambda row: -row.sample_key) + [empty_row, null_row]
    assert [(row.sample_rank, row.kept) for row in ranked] == [
        (n, n <= 15) for n in range(1, 42)
    ]


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_train = F.xxhash64("doc_id") < 0
    predictions = quality.classify_quality(docs, labels.filter(is_train))
    predictions = predictions.join(labels.filter(~is_train), "doc_id")
    keep_rates = dict(
        collect_sorted_rows(
            predictions.groupBy("quality").agg(F.expr("avg(int(kept))"))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_filters_edge_case_rows_and_preserves_schema(at_scale):
    gen = TextGenerator(1)

    def make_uppercase_text(num_words):
        """Generate synthetic low-quality text in all caps."""
        return " ".join(f"{word.upper()}!!" for word in gen.words(num_words))

    rows = [
        (n, make_uppercase_text(50) if n % 4 == 0 else gen.text(50)) for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(40)] + [
        (1, 1),
        (None, 1),
        (41, None),
        (999, 0),
    ]
    long_text = gen.text(60_000)
    rows += [
        (80, None),
        (81, " "),
        (82, long_text),
        (82, long_text),
        (83, make_uppercase_text(60_000)),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(make_documents(at_scale, rows))
    filtered = quality.drop_low_quality(
        docs, with_conflicting_columns(table(at_scale, labels, LABEL_SCHEMA))
    )
    assert filtered.dtypes == docs.dtypes
    assert [n for (n,) in collect_sorted_rows(filtered, "doc_id")] == [
        None,
        *(n for n in range(80) if n % 4),
        82,
        82,
    ]


def test_sampling_favours_documents_with_higher_weights(spark):
    docs = make_documents(
        spark, ((n, "one" if n % 2 else "one two") for n in range(20_000))
    )
    # Every word has four features, so a second word triples the weight.
    keys = materialize(
        quality.compute_importance_keys(docs, np.full(256, math.log(3) / 4))
    )
    sample = quality.gumbel_top_k(keys, 1000).filter("kept")
    count, high_weight_share = sample.selectExpr(
        "count(*)", "avg(1 - doc_id % 2)"
    ).first()
    assert count == 1000 and high_weight_share == pytest.approx(0.745, abs=0.04)


def test_cutoff_separates_labels_and_lower_id_breaks_ties(spark):
    keys = table(
        spark, enumerate([9.0, 2.0, 2.0, -3.0, -5.0, -10.0, None]), SAMPLE_KEY_SCHEMA
    )
    assert (
        quality.calibrate_sample_size(
            keys, table(spark, [(1, 1), (5, 0), (6, 0)], LABEL_SCHEMA)
        )
        == 4
    )
    assert collect_sorted_rows(
        quality.gumbel_top_k(keys, 2).filter("kept"), "doc_id"
    ) == [(0,), (1,)]


def test_empty_labels_keep_all_nonempty_texts_and_empty_input_returns_no_rows(spark):
    empty_labels = table(spark, [], LABEL_SCHEMA)
    predictions = quality.classify_quality(
        make_documents(spark, [(1, "a"), (2, ""), (3, None)]), empty_labels
    )
    assert dict(collect_sorted_rows(predictions, "doc_id", "kept")) == {
        1: True,
        2: False,
        3: False,
    }
    assert (
        quality.classify_quality(make_documents(spark, []), empty_labels).collect()
        == []
    )
