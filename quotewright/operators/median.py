"""Exact medians and quantiles of decimals, without collecting a group's values in one task."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from quotewright.functions.columns import exprs
from quotewright.operators.sliced_window import group_sum, over_groups, running_sum


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``value_count``, ``lowest``, ``median`` and ``highest`` per group, ignoring nulls.

    For an even count the median is the unrounded mean of the two middle values. Spark's built-in
    ``median`` uses doubles and buffers each group in memory; this ranks distinct values instead.
    """
    lower_middle = f"min({value}) FILTER (WHERE 2 * reached >= total)"
    upper_middle = f"min({value}) FILTER (WHERE 2 * reached > total)"
    return (
        _build_cumulative_histogram(df, keys, value)
        .groupBy(*keys)
        .agg(
            *exprs(
                "max(total) AS value_count",
                f"min({value}) AS lowest",
                f"({lower_middle} + {upper_middle}) * 0.5 AS median",
                f"max({value}) AS highest",
            )
        )
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **probabilities: Decimal
) -> DataFrame:
    """Return ``value_count`` and one quantile column per named probability for each group.

    Each quantile is the smallest value whose cumulative distribution reaches that probability.
    """
    quantile_exprs = (
        f"min({value}) FILTER (WHERE reached >= {probability} * total) AS {name}"
        for name, probability in probabilities.items()
    )
    agg_exprs = exprs("max(total) AS value_count", *quantile_exprs)
    return _build_cumulative_histogram(df, keys, value).groupBy(*keys).agg(*agg_exprs)


def _build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    histogram = df.filter(f"{value} IS NOT NULL").groupBy(*keys, value).count()
    return over_groups(
        histogram, keys, [value], reached=running_sum("count"), total=group_sum("count")
    )
