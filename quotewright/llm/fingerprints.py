"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions only.

A text is a bag of lower-cased terms, each weighted ``1 + ln(count)``. For each sample, a hash of
the term fixes ``r`` and ``c`` from Gamma(2, 1) and a uniform ``b``. With weight ``S``:

    t = floor(ln S / r + b)        ln a = ln c - r * (t - b + 1)

The sample is the pair (term, ``t``) with the least ``a``. Two texts draw the same sample with the
probability ``sum(min(S, S')) / sum(max(S, S'))``, their generalised Jaccard similarity.

Terms are counted inside their row and sampled by a partial aggregate, so no term is shuffled.
Nearly all draws are far too high to win, and a first pass skips those above a bar. That is exact
wherever a lower draw turns up. The rare text with a sample that found none is sampled again in
full.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column
from quotewright.llm.corpus import materialize_distinct_ids
from quotewright.sources.scratch import materialize_measured

SAMPLES = 64

_TERM = r"[\p{L}\p{M}\p{N}]+"
# Each sample is written as four hex digits, so different samples agree once in 65,536 times.
_DIGITS = 4
_SAMPLE_MASK = 16**_DIGITS - 1
# A draw holds ``ln a`` in units of this fraction, and below that the sample's own digits.
_LOG_SCALE = 2**40
# The least ``a`` of a text is exponential, at the rate of its total weight. So among n terms it is
# under a bar of 12 / n in all but 6 of a million samples. The number affects only the speed.
_FIRST_BAR = 12


def fingerprint_texts(
    rows: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = SAMPLES,
    rows_of: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The ``keys`` and the ``fingerprint`` of each whole ``text``.

    Texts with the same terms and counts have the same fingerprint. That includes all texts without
    letters or digits, and null. Null is a key like any other. Rows that share their keys give one
    fingerprint, in which each term has its highest weight, so repeating a row changes nothing.
    Texts of any length count whole. Other columns are ignored, and an empty table gives an empty
    result.

    The few texts that are sampled again are found by reading ``rows`` once more. Where that is
    costly, ``rows_of`` can make just those rows, or a few more, from a table of their keys.
    """
    inner = [f"key_{number}" for number in range(len(keys))]

    def sample(table: DataFrame, bar: float) -> DataFrame:
        return _compute_minhash_samples(
            table.select(*keys, "text").toDF(*inner, "text"), inner, samples, bar
        )

    first, found = materialize_measured(
        sample(rows, _FIRST_BAR), unsettled=F.expr("count_if(NOT settled)")
    )
    sampled = first.filter("settled")
    if found["unsettled"]:
        unsettled = first.filter("NOT settled").select(*inner).toDF(*keys)
        wanted = materialize_distinct_ids(unsettled, width=len(keys))
        source = (rows_of(unsettled) if rows_of else rows).select(*keys, "text")
        same = [source[key].eqNullSafe(wanted[key]) for key in keys]
        sampled = sampled.union(
            sample(source.join(wanted, same, "left_semi"), math.inf)
        )
    return sampled.select(*inner, F.lower(F.hex("samples"))).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Expression, right: Expression) -> Column:
    """The share of samples that two fingerprints have in common; null if either is null."""
    pattern = F.lit(f".{{{_DIGITS}}}")
    ours, theirs = (
        F.regexp_extract_all(as_column(side), pattern, 0) for side in (left, right)
    )
    agreed = F.filter(F.zip_with(ours, theirs, lambda a, b: a == b), lambda same: same)
    return F.array_size(agreed) * _DIGITS / F.length(as_column(left))


def _compute_minhash_samples(
    texts: DataFrame, keys: Sequence[str], samples: int, bar: float
) -> DataFrame:
    """The ``samples`` among the draws under the bar, which are ``settled`` if each found one."""

    def digits(draw: Column) -> Column:
        return F.lpad(F.hex(draw.bitwiseAND(_SAMPLE_MASK)), _DIGITS, "0")

    least = [
        F.expr(f"min(if(sample = {number}, draw, NULL))") for number in range(samples)
    ]
    under_bar = f"shiftright(draw, {4 * _DIGITS}) + 1 <= log_bar * {_LOG_SCALE}"
    return (
        _generate_draws(_compute_term_weights(texts, keys, bar), samples)
        .groupBy(*keys)
        .agg(F.array(*least).alias("least"), F.min("log_bar").alias("log_bar"))
        .select(
            *keys,
            F.unhex(F.array_join(F.transform("least", digits), "")).alias("samples"),
            F.expr(f"forall(least, draw -> {under_bar}) IS TRUE AS settled"),
        )
    )


def _compute_term_weights(
    rows: DataFrame, keys: Sequence[str], bar: float
) -> DataFrame:
    """One row per distinct ``term`` (a hash) of each text, numbered in ``run``, with its weight."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_TERM), 0
    )
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    # In the sorted hashes, the count of a term is the distance from its run's start to the next.
    # A text without terms gets one run, of the term 0.
    run_starts = """filter(sequence(0, greatest(size(hashes), 1)),
        i -> i = 0 OR i >= size(hashes) OR hashes[i] <> hashes[i - 1])"""
    return (
        rows.select(*keys, hashes.alias("hashes"))
        .selectExpr(*keys, "hashes", f"{run_starts} AS starts")
        .selectExpr(
            *keys, "hashes", "starts", "explode(sequence(0, size(starts) - 2)) AS run"
        )
        .withColumn("count", F.expr("starts[run + 1] - starts[run]"))
        .withColumn("weight", F.expr("if(count > 1, 1 + ln(count), 1)"))
        .withColumn("bar", bar / (F.size("starts") - 1))
        # Passing through a generator keeps these from being worked out again for every sample.
        .selectExpr(
            *keys,
            "run",
            f"""stack(1, coalesce(get(hashes, starts[run]), 0), if(count > 1, ln(weight), 0),
                ln(bar), bar * weight) AS (term, log_weight, log_bar, scaled_bar)""",
        )
    )


def _generate_draws(terms: DataFrame, samples: int) -> DataFrame:
    """Each term's ``draw`` for each ``sample`` that it may win: ``ln a``, then a hash of the pair.

    A text's very first draw always stays, so that no text goes missing.
    """

    def uniform(bits: str, part: int) -> str:
        return (
            f"((shiftrightunsigned({bits}, {16 * part}) & 65535) + 0.5D) * {2.0**-16}D"
        )

    bits = "xxhash64(term, sample)"
    # A product of two uniform numbers is exp(-x) for an x from Gamma(2, 1).
    for_r, for_c = (
        f"({uniform(bits, part)} * {uniform(bits, part + 1)})" for part in (0, 2)
    )
    level = f"floor(log_a * {_LOG_SCALE})"
    pair = f"xxhash64(term, sample, t) & {_SAMPLE_MASK}"
    return (
        terms.withColumn("sample", F.explode(F.lit(list(range(samples)))))
        # Without any logarithm, a >= c * exp(-r) / S >= (1 - exp(-c)) * exp(-r) / S.
        .filter(f"(1 - {for_c}) * {for_r} <= scaled_bar OR run + sample = 0")
        .withColumn("r", F.expr(f"-ln({for_r})"))
        .withColumn("b", F.expr(uniform("xxhash64(sample, term)", 0)))
        .withColumn("t", F.expr("if(log_weight = 0, 0, floor(log_weight / r + b))"))
        .withColumn("log_a", F.expr(f"ln(-ln({for_c})) - r * (t - b + 1)"))
        .filter("log_a <= log_bar OR run + sample = 0")
        .withColumn("draw", F.expr(f"shiftleft({level}, {4 * _DIGITS}) | ({pair})"))
    )
