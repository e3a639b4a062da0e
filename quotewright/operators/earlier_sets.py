"""Exact set similarity join that finds each set's most similar predecessor by prefix filtering.

Set members are sorted by ascending frequency. The rarest member shared by two similar sets is in
the prefix of both, and all other shared members come after it. From that member on, sets with the
same size and suffix are interchangeable, and only the latest can be the best match. To avoid an
all-pairs comparison, each set is joined to the distinct suffixes indexed by its prefix members
rather than to the sets that contain them, and an as-of join picks the latest set for each suffix.

A very frequent member (say, in a third of all sets) sorts last and starts only a few distinct
suffixes, and duplicate sets add no new ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.operators.asof import asof_join
from quotewright.operators.joins import skew_join, semi_join
from quotewright.operators.ranking import first_per_group
from quotewright.operators.sliced_window import group_sum, over_groups, running_sum
from quotewright.sources.scratch import materialize


def find_most_similar_prior(members: DataFrame, threshold: float) -> DataFrame:
    """Return each set's most similar ``prior`` with Jaccard similarity >= ``threshold``, if any.

    ``members`` has one row per set ``id`` and ``member``, with the set's ``time``; all must be
    non-null. Sets are ordered by time and id, and similarity ties go to the latest set. The result
    also includes the set's ``size``, the ``prior_size`` and the intersection size, ``shared``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    members = materialize(members.select("id", "time", "member"))
    pairs = _generate_candidate_pairs(
        _build_prefix_index(members, threshold), threshold
    )
    pair_members = skew_join(pairs, members.drop("time"), ["id"], "inner")
    overlaps = (
        semi_join(pair_members, members.selectExpr("id AS prior", "member"))
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared"))
    )
    similarity = F.expr("shared / (size + prior_size - shared)")
    order_by = [similarity.desc(), F.desc("prior_time"), F.desc("prior")]
    best_matches = first_per_group(
        overlaps.filter(similarity >= threshold), ["id"], order_by
    )
    return best_matches.drop("prior_time")


def _build_prefix_index(members: DataFrame, threshold: float) -> DataFrame:
    """Index each set's prefix: the members that could be the rarest one shared with a similar set.

    ``rest`` is the length of the suffix starting there; ``tail`` hashes that suffix and set size.
    """
    frequency = members.groupBy("member").agg(F.count("*").alias("frequency"))
    ranked = over_groups(
        skew_join(members, frequency, ["member"], "inner"),
        ["id"],
        [F.desc("frequency"), "member"],
        size=group_sum(F.lit(1)),
        rest=running_sum(F.lit(1)),
        digest=running_sum("CAST(xxhash64(member) AS decimal(20,0))"),
    )
    return materialize(
        ranked.filter(F.expr("rest / size") >= threshold).selectExpr(
            "id",
            "time",
            "member",
            "size",
            "rest",
            "xxhash64(member, size, digest) AS tail",
        )
    )


def _generate_candidate_pairs(prefix_index: DataFrame, threshold: float) -> DataFrame:
    """Pair each set with the latest ``prior`` for every suffix that could meet ``threshold``."""
    suffixes = prefix_index.groupBy("member", "tail").agg(
        F.min("size").alias("prior_size"), F.min("rest").alias("prior_rest")
    )
    max_overlap = F.least("rest", "prior_rest")
    max_similarity = max_overlap / (F.col("size") + F.col("prior_size") - max_overlap)
    probes = skew_join(prefix_index.drop("tail"), suffixes, ["member"], "inner").filter(
        max_similarity >= threshold
    )
    latest_priors = asof_join(
        probes.select("member", "tail", "id", "time", "size", "prior_size"),
        prefix_index.selectExpr("member", "tail", "id AS prior", "time AS prior_time"),
        ["member", "tail"],
        # Sort each probe just before its own index entry so that a set cannot match itself.
        row_time="struct(time, id, false AS listed)",
        event_time="struct(prior_time AS time, prior AS id, true AS listed)",
    )
    matched = latest_priors.filter("prior IS NOT NULL")
    return matched.select("id", "size", "prior", "prior_size", "prior_time").distinct()
