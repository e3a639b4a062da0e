"""Tests that fingerprint similarity estimates the weighted Jaccard similarity of texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from quotewright.llm import fingerprints
from quotewright.llm.fingerprints import (
    SAMPLES,
    fingerprint_texts,
    fingerprint_similarity,
)
from quotewright.sources.scratch import materialize
from tests.comparison import collect_sorted_rows, working_tables
from tests.llm.builders import (
    TextGenerator,
    assert_built_in_only,
    make_documents,
    with_conflicting_columns,
)


def generalised_jaccard(*texts):
    counts = (Counter(re.findall(r"\w+", text.lower())) for text in texts)
    left, right = (
        Counter({t: 1 + math.log(n) for t, n in freqs.items()}) for freqs in counts
    )
    return (left & right).total() / (left | right).total()


def spark_hash(*values):
    """Return the unsigned ``xxhash64`` of (number, width in bytes) pairs."""
    seed = 42
    for number, width in values:
        seed = xxhash.xxh64_intdigest(number.to_bytes(width, "little"), seed)
    return seed


def sampled_in_full(text):
    """Fingerprint the text with standard consistent weighted sampling, without pruning."""
    counts = Counter(
        xxhash.xxh64_intdigest(word, 42) for word in re.findall(r"\w+", text.lower())
    )

    def draw_sample(term, count, sample):
        bits = spark_hash((term, 8), (sample, 4))
        u = [((bits >> 16 * part & 0xFFFF) + 0.5) / 2**16 for part in range(4)]
        r = -math.log(u[0] * u[1])
        c = -math.log(u[2] * u[3])
        b = ((spark_hash((sample, 4), (term, 8)) & 0xFFFF) + 0.5) / 2**16
        t = math.floor(math.log(1 + math.log(count)) / r + b)
        return (
            c / math.exp(r * (t - b + 1)),
            spark_hash((term, 8), (sample, 4), (t, 8)) & 0xFFFF,
        )

    terms = (counts or {0: 1}).items()
    minima = (
        min(draw_sample(*term, sample) for term in terms) for sample in range(SAMPLES)
    )
    return "".join(f"{sample_hash:04x}" for _, sample_hash in minima)


@pytest.mark.parametrize("bar", [fingerprints._FIRST_BAR, 4, 0.001])
def test_samples_match_reference_regardless_of_pruning_threshold(
    spark, monkeypatch, bar
):
    monkeypatch.setattr(fingerprints, "_FIRST_BAR", bar)
    text_gen = TextGenerator(4)
    texts = [
        " ".join(text_gen.choices(text_gen.words(size), k=2 * size))
        for size in range(0, 120, 3)
    ]
    docs_df = make_documents(spark, enumerate(texts))
    with working_tables() as intermediate_dfs:
        result_df = fingerprint_texts(docs_df)
    assert collect_sorted_rows(result_df) == list(
        enumerate(map(sampled_in_full, texts))
    )
    for df in (*intermediate_dfs, result_df):
        assert_built_in_only(df)


def test_similarity_estimate_is_unbiased_with_binomial_variance(at_scale):
    text_gen, pairs = TextGenerator(1), []
    for _ in range(150):
        text, words = text_gen.text(text_gen.randint(10, 400)), text_gen.words(
            text_gen.randint(1, 30)
        )
        pairs.append(
            (text, text_gen.edited(text, text_gen.randint(0, len(text.split()))))
        )
        # These texts have the same terms and differ only in term weights.
        pairs.append(
            tuple(
                "".join(f"{w} " * 4 ** text_gen.randrange(4) for w in words)
                for _ in "ab"
            )
        )
    docs_df = make_documents(
        at_scale, enumerate(text for pair in pairs for text in pair)
    )
    fingerprints_df = materialize(fingerprint_texts(docs_df))
    pairs_df = fingerprints_df.join(
        fingerprints_df.selectExpr("doc_id - 1 AS doc_id", "fingerprint AS other"),
        "doc_id",
    )
    similarity_df = pairs_df.filter("doc_id % 2 = 0").select(
        "doc_id", fingerprint_similarity("fingerprint", "other")
    )
    actual = np.array([value for _, value in collect_sorted_rows(similarity_df)])
    expected = np.array([generalised_jaccard(*pair) for pair in pairs])
    for subset in (slice(0, None, 2), slice(1, None, 2)):
        errors = (actual - expected)[subset]
        variances = (expected * (1 - expected))[subset] / SAMPLES
        assert abs(errors.mean()) < 0.015
        assert (errors**2).mean() == pytest.approx(variances.mean(), rel=0.35)


def test_fingerprint_depends_only_on_term_frequencies(spark):
    long_text = TextGenerator(2).text(60_000)
    rows = [
        (1, "One, two; TWO"),
        (2, "two one two"),
        (2, "two one two"),
        (None, "one two"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, " ?! "),
        (6, long_text),
        (7, f"{long_text} {TextGenerator(3).text(60_000)}x"),
    ]
    result_df = fingerprint_texts(with_conflicting_columns(make_documents(spark, rows)))
    assert_built_in_only(result_df)
    actual = collect_sorted_rows(result_df)
    by_doc_id = dict(actual)
    assert len(actual) == 8 and all(
        re.fullmatch("[0-9a-f]{256}", fp) for fp in by_doc_id.values()
    )
    assert by_doc_id[1] == by_doc_id[2] and by_doc_id[3] == by_doc_id[4] == by_doc_id[5]
    assert len(set(by_doc_id.values())) == 5


def test_handles_empty_input_and_null_fingerprints(spark):
    assert fingerprint_texts(make_documents(spark, [])).collect() == []
    similarity_cols = [
        fingerprint_similarity("'00aa11bb'", other)
        for other in ("'00aa22bb'", "string(NULL)")
    ]
    assert tuple(spark.range(1).select(*similarity_cols).first()) == (0.5, None)
