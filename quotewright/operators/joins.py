"""Join and union helpers for DataFrames with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.sources.scratch import materialize

_ROUTING_COLUMN = "_route"


def skew_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``other`` so that Spark can split hot keys across tasks.

    Spark broadcasts ``other`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails when ``other`` is aggregated by the
    join key or a window over the key follows. Adding the key's hash to the join columns leaves the
    result unchanged but gives the join its own partitioning, so both conditions always hold.
    """
    key_hash = F.hash(*on)
    hashed = df.withColumn(_ROUTING_COLUMN, key_hash)
    return hashed.join(
        other.withColumn(_ROUTING_COLUMN, key_hash), [*on, _ROUTING_COLUMN], how
    ).drop(_ROUTING_COLUMN)


def copartitioned_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    partition_id: Column,
    num_partitions: int,
) -> DataFrame:
    """Join in ``num_partitions`` partitions assigned by ``partition_id``, a function of the keys.

    A downstream step that needs the same partitioning can then reuse the join's shuffle.
    """
    left, right = (
        side.withColumn(_ROUTING_COLUMN, partition_id).repartitionById(
            num_partitions, _ROUTING_COLUMN
        )
        for side in (df, other)
    )
    return left.join(right, [*on, _ROUTING_COLUMN], how).drop(_ROUTING_COLUMN)


def skew_join_condition(left_on: Sequence[str], right_on: Sequence[str]) -> Column:
    """Build a ``skew_join``-style condition for join keys named differently on each side."""
    left_on, right_on = (
        [*keys, f"hash({', '.join(keys)})"] for keys in (left_on, right_on)
    )
    return F.expr(
        " AND ".join(f"{a} = {b}" for a, b in zip(left_on, right_on, strict=True))
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match ``keys`` on all of its columns. Keys should be distinct."""
    return _filtered(df, keys, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys``, including those with a null key."""
    return _filtered(df, keys, "left_anti")


def semi_join_reduce(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``semi_join`` to reduce ``df`` before joining it to other large tables.

    Spark cannot estimate the selectivity of a short key list and would shuffle the other tables in
    full. Materializing the result in that case gives it a known size, so it can be broadcast.
    """
    filtered = semi_join(df, keys)
    return materialize(filtered) if is_short_list(keys, df) else filtered


def is_short_list(keys: DataFrame, df: DataFrame, ratio: int = 1000) -> bool:
    """Check if ``df`` is too big to broadcast and at least ``ratio`` times the size of ``keys``."""
    return not fits_broadcast(df) and estimate_size_bytes(
        keys
    ) * ratio <= estimate_size_bytes(df)


def prefilter_if_broadcastable(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large table by ``keys`` if no shuffle is needed. An exact join must follow.

    A broadcastable key list saves most of the work. A larger one would require an extra shuffle
    of the raw rows, which costs more than it saves.
    """
    should_prefilter = is_short_list(keys, df, ratio=10) and fits_broadcast(keys)
    return semi_join(df, keys) if should_prefilter else df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates. ``fill_missing`` allows missing columns."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on the source files. Joins greatly inflate it."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def _filtered(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_aliases = [f"_listed_{name}" for name in keys.columns]
    return df.join(
        keys.toDF(*key_aliases), skew_join_condition(keys.columns, key_aliases), how
    )
