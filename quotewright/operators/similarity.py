"""Text similarity joins that find the best matches without comparing all pairs."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewright.operators.joins import anti_join, skew_join, semi_join
from quotewright.operators.ranking import first_per_group, top_per_group
from quotewright.sources.scratch import materialize, materialize_measured

# Sets up to this size are matched by enumerating subsets: 22 for six words and 386 for ten, at a
# threshold of 0.6.
SHORT_SET = 10

# Number of rarest words probed to find a query's initial match. Only affects performance.
_FIRST_WORDS = 3

# Posting lists up to this length are searched exhaustively. Longer lists are bucketed by MinHash
# band, with enough bands that a pair at the threshold is missed with probability <= _MISS_RATE.
_SHORT_LIST = 16
_MISS_RATE = 0.001


def find_within_one_edit(
    queries: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Return the top ``candidate`` values within edit distance 1 of each distinct query ``text``.

    Both inputs have an alphanumeric ``text`` column. The result adds ``distance`` (0 or 1) and
    ``rank``, ordered by distance and then by candidate.

    Two texts are within one edit if and only if they share a pattern with at most one wildcard. All
    candidates for a pattern are equally distant from a query that is not among them, so keeping the
    first ``count`` per pattern bounds the join without changing the result.
    """
    prefix = "left(text, at)"
    suffix = "substr(text, at + 2)"
    substitution = f"if(at = length(text), text, concat({prefix}, '?', {suffix}))"
    insertion = f"concat({prefix}, '?', substr(text, at + 1))"
    deletion = f"concat({prefix}, {suffix})"

    def explode_positions(df: DataFrame) -> DataFrame:
        return df.filter("text <> ''").selectExpr(
            "*", "explode(sequence(0, length(text))) AS at"
        )

    candidate_patterns = explode_positions(candidates).selectExpr(
        f"{substitution} AS pattern", "text AS candidate_text", "candidate"
    )
    top_candidates = top_per_group(
        candidate_patterns, ["pattern"], ["candidate"], count, "place"
    )
    query_patterns = explode_positions(queries).selectExpr(
        "text", f"explode(array({substitution}, {insertion}, {deletion})) AS pattern"
    )
    # Spark's size estimate ignores the fan-out of an explode, so prevent a broadcast join.
    pairs = query_patterns.join(top_candidates.hint("merge"), "pattern").selectExpr(
        "text", "candidate", "CAST(text <> candidate_text AS int) AS distance"
    )
    return top_per_group(
        pairs.distinct(), ["text"], ["distance", "candidate"], count, "rank"
    )


def find_most_similar_set(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``candidate`` with the highest ``similarity`` to each query's set of ``words``.

    Sets are sorted arrays of distinct words. Similarity is the Jaccard index, and matches below
    ``threshold`` are dropped. Sets are deduplicated first. Candidate pairs are joined on 64-bit
    hashes, and their similarity is then computed from the actual words.

    Short sets are matched without pairwise comparison. When either set is long, the query's rarest
    words provide an initial match, and its other words are probed only if they could still improve
    on it. For frequent words, only sets that also share a MinHash band are compared, which misses
    at most one match in a thousand.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    query_sets = _materialize_with_sizes(queries.select("words").distinct())
    candidate_sets = _materialize_with_sizes(
        candidates.groupBy("words").agg(F.min("candidate").alias("candidate"))
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("id", "candidate_id").distinct()
        sets = candidate_sets.selectExpr(
            "id AS candidate_id", "words AS candidate_words", "candidate"
        )
        joined = skew_join(
            skew_join(pairs, sets, ["candidate_id"], "inner"),
            query_sets,
            ["id"],
            "inner",
        )
        with_overlap = joined.withColumn(
            "shared", F.size(F.array_intersect("words", "candidate_words"))
        )
        similarity = "shared / (size + size(candidate_words) - shared) AS similarity"
        return with_overlap.selectExpr("id", "words", "candidate", similarity)

    def select_best_matches(matches: DataFrame) -> DataFrame:
        return first_per_group(matches, ["words"], [F.desc("similarity"), "candidate"])

    probes, postings = _build_prefix_indexes(query_sets, candidate_sets, threshold)
    frequent_words, metrics = materialize_measured(
        postings.groupBy("word").count().filter(f"count > {_SHORT_LIST}"),
        longest=F.max("count"),
    )
    frequent_words = frequent_words.select("word")
    short_postings = anti_join(postings, frequent_words)
    rarest_probes = top_per_group(
        probes, ["id"], [F.desc("rest")], _FIRST_WORDS, "rarity"
    )
    initial_pairs = _generate_subset_pairs(
        query_sets, candidate_sets, threshold
    ).unionByName(
        _word_pairs(
            rarest_probes.withColumn("beat", F.lit(0.0)), short_postings, threshold
        )
    )
    initial_matches = materialize(select_best_matches(score_pairs(initial_pairs)))
    bounded_probes = probes.join(
        initial_matches.selectExpr("id", "similarity AS beat"), "id", "left"
    )
    bounded_probes = bounded_probes.fillna({"beat": 0.0})
    pairs = _word_pairs(bounded_probes, short_postings, threshold)
    if metrics["longest"]:
        banded_indexes = (
            _explode_minhash_bands(
                semi_join(entries, frequent_words), sets, threshold, metrics["longest"]
            )
            for entries, sets in (
                (bounded_probes, query_sets),
                (postings, candidate_sets),
            )
        )
        pairs = pairs.union(_word_pairs(*banded_indexes, threshold))
    additional_matches = score_pairs(pairs)
    return (
        select_best_matches(initial_matches.unionByName(additional_matches))
        .filter(F.col("similarity") >= threshold)
        .drop("id")
    )


def _materialize_with_sizes(sets: DataFrame) -> DataFrame:
    with_metadata = sets.selectExpr("*", "size(words) AS size", "xxhash64(words) AS id")
    return materialize(with_metadata).filter("size > 0")


def _generate_subset_pairs(
    asked: DataFrame, candidate_sets: DataFrame, threshold: float
) -> DataFrame:
    """Pair each sufficiently large subset of a short query with its smallest candidate superset.

    Of all sets that share exactly those words with a query, the smallest is the most similar.
    """
    masked_words = (
        f"if(getbit(mask, {i}) = 1, get(words, {i}), NULL)" for i in range(SHORT_SET)
    )
    signature = f"xxhash64({', '.join(masked_words)}) AS subset"

    def explode_subsets(sets: DataFrame) -> DataFrame:
        return (
            sets.filter(f"size <= {SHORT_SET}")
            .selectExpr("*", "explode(sequence(1, shiftleft(1, size) - 1)) AS mask")
            .filter(F.expr("bit_count(mask) / size") >= threshold)
            .selectExpr("id", "size", signature)
        )

    # Pack size and id into one number to keep a hash aggregation and break ties deterministically.
    smallest_set_id = F.expr(
        "min_by(id, shiftleft(bigint(size), 56) + (id >>> 8)) AS candidate_id"
    )
    subset_index = (
        explode_subsets(candidate_sets).groupBy("subset").agg(smallest_set_id)
    )
    return (
        explode_subsets(asked)
        .join(subset_index.hint("merge"), "subset")
        .select("id", "candidate_id")
    )


def _build_prefix_indexes(
    asked: DataFrame, candidate_sets: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Build prefix-filter probes and postings for all sets large enough to match a long set.

    A set's prefix consists of its rarest words, and two matching sets share at least one of them.
    ``rest`` counts a word plus the more frequent words in its set, which bounds the overlap when
    that word is the rarest one two sets share. Among candidates with the same suffix after a word,
    the smallest is therefore the best match, and only that one is indexed. This deduplicates the
    postings of texts that differ in their rare words but repeat the same boilerplate.
    """
    min_size = math.ceil(Fraction(str(threshold)) * (SHORT_SET + 1))

    def explode_words(sets: DataFrame) -> DataFrame:
        return sets.filter(f"size >= {min_size}").selectExpr(
            "id", "size", "explode(words) word"
        )

    word_counts = explode_words(candidate_sets).groupBy("word").count()
    frequency_window = Window.partitionBy("id").orderBy(
        F.desc_nulls_last("count"), "word"
    )

    def select_prefix_words(sets: DataFrame) -> DataFrame:
        return (
            skew_join(explode_words(sets), word_counts, ["word"])
            .withColumn("rest", F.row_number().over(frequency_window))
            .withColumn(
                "rest_hash", F.bit_xor(F.xxhash64("word")).over(frequency_window)
            )
            .filter(F.isnotnull("count") & (F.expr("rest / size") >= threshold))
        )

    postings = first_per_group(
        select_prefix_words(candidate_sets), ["word", "rest_hash"], ["size", "id"]
    )
    probes = select_prefix_words(asked).withColumn("is_query", F.lit(True))
    combined = materialize(
        probes.unionByName(postings.withColumn("is_query", F.lit(False)))
    )
    return combined.filter("is_query"), combined.filter("NOT is_query")


def _explode_minhash_bands(
    entries: DataFrame, sets: DataFrame, threshold: float, longest: int
) -> DataFrame:
    """Repeat each entry for every MinHash band of its set, hashing the band key into its ``word``.

    Band width grows with the logarithm of the ``longest`` posting list, so that collisions between
    sets at a quarter of the threshold similarity stay rare however long the lists get.
    """
    band_width = 1 + math.ceil(math.log(longest, 4 / threshold))
    num_bands = math.ceil(-math.log(_MISS_RATE) / threshold**band_width)
    minhash_exprs = (f"min(xxhash64(member, band, {row}))" for row in range(band_width))
    band_keys = (
        sets.join(entries, "id", "left_semi")
        .repartition("id")
        .selectExpr("id", "explode(transform(words, word -> xxhash64(word))) AS member")
        .withColumn("band", F.explode(F.expr(f"sequence(1, {num_bands})")))
        .groupBy("id", "band")
        .agg(F.expr(f"xxhash64({', '.join(minhash_exprs)}) AS key"))
    )
    # Spark's size estimate ignores the fan-out of an explode, so prevent a broadcast join.
    banded = entries.join(band_keys.hint("merge"), "id")
    return banded.withColumn("word", F.xxhash64("word", "key")).hint("merge")


def _word_pairs(probes: DataFrame, postings: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a word, include a long set and could score higher than ``beat``."""
    query_entries = probes.filter("rest / size > beat").selectExpr(
        "*",
        f"explode(if(size > {SHORT_SET}, array(true, false), array(true))) AS is_long",
    )
    candidate_entries = postings.selectExpr(
        "word",
        f"size > {SHORT_SET} AS is_long",
        "id AS candidate_id",
        "size AS candidate_size",
        "rest AS candidate_rest",
    )
    max_overlap = "least(rest, candidate_rest)"
    max_similarity = F.expr(f"{max_overlap} / (size + candidate_size - {max_overlap})")
    return (
        skew_join(query_entries, candidate_entries, ["word", "is_long"], "inner")
        .filter((max_similarity >= threshold) & (max_similarity > F.col("beat")))
        .select("id", "candidate_id")
    )
