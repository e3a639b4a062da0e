"""Document selection by importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted, one to text of the target quality and one to the whole
corpus. A document's importance weight is the ratio of its likelihood under the first to that under
the second. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement in proportion to their weights.

The features are unigrams and bigrams of both words and word shapes. Low-quality documents rarely
share vocabulary, but they do share patterns such as all caps, symbols and repeated words.
"""

import string
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.llm.corpus import read_table, filter_by_ids, exclude_ids
from quotewright.llm.words import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    Batches,
    TokenizedTexts,
    map_bounded_batches,
    map_texts,
    mix64,
    split_words,
)
from quotewright.operators.sliced_window import over_large_groups, running_sum
from quotewright.sources.scratch import materialize

FEATURE_BITS = 16
PRIOR_COUNT = 10.0

# Histogram bins per factor of e for labelled sample keys. Gives under 3,000 bins for any corpus.
_BINS_PER_UNIT = 64

# Maps each byte to its shape: A for uppercase, 0 for digits, punctuation unchanged, otherwise a.
_CHAR_SHAPE_TABLE = np.frombuffer(
    "".join(
        (
            "A"
            if char in string.ascii_uppercase
            else (
                "0"
                if char in string.digits
                else char if char in string.punctuation else "a"
            )
        )
        for char in map(chr, range(256))
    ).encode(),
    np.uint8,
)


def fit_log_ratios(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    bits: int = FEATURE_BITS,
    prior: float = PRIOR_COUNT,
) -> np.ndarray:
    """Return the log ratio of target to raw relative frequency for each of ``2 ** bits`` features.

    Both models count every n-gram of every ``text``. ``prior`` is added to the observed and
    expected target counts as smoothing, so that rare features carry little weight. If there is no
    target text, all ratios are one (log ratios are zero).
    """
    raw_counts = _count_features(raw_docs, bits)
    target_counts = _count_features(target_docs, bits)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + prior) / (expected_counts + prior))


def compute_importance_keys(
    docs: DataFrame, log_ratios: np.ndarray, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight`` and ``sample_key`` (log weight + Gumbel noise).

    The weight and key are null if the text is null or has no words. The noise is derived from a
    hash of the id and the seed, so it is deterministic across task retries.
    """
    bits = len(log_ratios).bit_length() - 1

    def compute_log_weights(texts: pa.Array) -> list:
        words = split_words(texts)
        word_scores = sum(
            log_ratios[features] for features in _extract_features(words, bits)
        )
        doc_indices = np.repeat(np.arange(len(texts)), words.counts)
        return [
            pa.array(
                np.bincount(doc_indices, word_scores, len(texts)),
                pa.float64(),
                words.counts == 0,
            )
        ]

    uniform_sql = f"(shiftrightunsigned(xxhash64(doc_id, {seed}), 12) + 0.5D) / {2**52}"
    weights = map_texts(
        docs.select("doc_id", "text"), compute_log_weights, "log_weight double"
    )
    return weights.withColumn(
        "sample_key", F.expr(f"log_weight - ln(-ln({uniform_sql}))")
    )


def calibrate_sample_size(sample_keys: DataFrame, labels: DataFrame) -> int:
    """Return the sample size that best matches ``quality`` labels (1 good, 0 bad, others ignored).

    The cutoff lies midway between the last labelled key included and the first one excluded. Ties
    go to the largest size, so nothing is rejected when there are no negative examples.
    """
    bins = (
        sample_keys.filter("sample_key IS NOT NULL")
        .join(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct(),
            "doc_id",
        )
        .groupBy(F.floor(F.asinh("sample_key") * _BINS_PER_UNIT))
        .agg(
            *exprs(
                "sum(if(quality = 1, 1, -1)) AS gain",
                "min(sample_key) AS lowest",
                "max(sample_key) AS highest",
            )
        )
        .collect()
    )
    bins.sort(key=lambda row: -row.highest)
    cumulative_gains = accumulate((row.gain for row in bins), initial=0)
    _, num_selected = max((gain, count) for count, gain in enumerate(cumulative_gains))
    if num_selected == len(bins):
        return sample_keys.filter("sample_key IS NOT NULL").count()
    cutoff = (
        (bins[num_selected - 1].lowest + bins[num_selected].highest) / 2
        if num_selected
        else bins[0].highest
    )
    return sample_keys.filter(F.col("sample_key") > cutoff).count()


def gumbel_top_k(sample_keys: DataFrame, size: int) -> DataFrame:
    """Add a 1-based ``sample_rank`` and a ``kept`` flag that marks the top ``size`` rows.

    Ties go to the lower id. Rows with a null key are never kept.
    """
    order = [F.desc_nulls_last("sample_key"), "doc_id"]
    ranked = over_large_groups(
        sample_keys.withColumn("corpus", F.lit(0)),
        ["corpus"],
        order,
        sample_rank=running_sum(F.lit(1)),
    )
    is_kept = F.expr(f"sample_rank <= {size} AND sample_key IS NOT NULL")
    return ranked.drop("corpus").withColumn("kept", is_kept)


def classify_quality(
    docs: DataFrame, labels: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Resample the corpus, using documents labelled ``quality`` 1 as the target distribution.

    Returns ``doc_id``, ``log_weight``, ``sample_key``, ``sample_rank`` and ``kept`` for every row,
    including duplicates and rows with a null id. ``size`` rows are kept; by default the size is
    calibrated from the labels. Texts are scored without truncation, and those that are null or have
    no words are rejected. Other columns are ignored, and empty input gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    target_docs = filter_by_ids(docs, labels.filter("quality = 1").select("doc_id"))
    sample_keys = materialize(
        compute_importance_keys(docs, fit_log_ratios(docs, target_docs), seed)
    )
    return gumbel_top_k(
        sample_keys,
        calibrate_sample_size(sample_keys, labels) if size is None else size,
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, size: int | None = None
) -> DataFrame:
    """Drop the documents rejected by ``classify_quality``, preserving all columns.

    Rows that share an id are dropped only if all of them are rejected. Null-id rows are kept.
    """
    classified = classify_quality(docs, labels, size)
    rejected = (
        classified.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("NOT kept")
    )
    return exclude_ids(docs, rejected.select("doc_id"))


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance weight and ``kept`` flag of every document in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels)


def _count_features(docs: DataFrame, bits: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(2**bits, np.int64)
        for batch in batches:
            for features in _extract_features(split_words(batch["text"]), bits):
                counts += np.bincount(features, minlength=len(counts))
        seen_features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen_features, "n": counts[seen_features]})

    partial_counts = map_bounded_batches(
        docs.select("text"), count_partition, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["feature"].to_numpy(), totals["n"].to_numpy(), 2**bits)


def _extract_features(words: TokenizedTexts, bits: int) -> Iterator[np.ndarray]:
    """Yield four hashed features per word: the unigram and bigram of the word and of its shape."""
    doc_starts = words.bounds[:-1][words.counts > 0]

    def lag_tokens(tokens: np.ndarray) -> np.ndarray:
        shifted = np.roll(tokens, 1)
        shifted[doc_starts] = 1
        return shifted

    word_hashes = words.hashes()
    is_repeat = word_hashes == lag_tokens(word_hashes)
    for tokens in (
        word_hashes,
        _hash_word_shapes(words.vocabulary)[words.codes] + is_repeat,
    ):
        for ngrams in (tokens, tokens + lag_tokens(tokens) * MIX_MULTIPLIERS[0]):
            yield (ngrams * GOLDEN_RATIO_64 >> 64 - bits).view(np.int64)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash the shapes of each word's first two and last two bytes."""
    _, offsets, data = vocabulary.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(vocabulary) + 1)
    shapes = np.append(_CHAR_SHAPE_TABLE[np.frombuffer(data, np.uint8)], np.uint8(0))
    first, last = offsets[:-1], offsets[1:] - 1
    indices = np.stack(
        [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last], 1
    )
    return mix64(shapes[indices].view(np.uint32).ravel().astype(np.uint64))
