"""Test that joins, windows and medians match baseline results while splitting hot keys across tasks."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotewright.operators.asof import asof_join
from quotewright.operators.joins import (
    anti_join,
    skew_join,
    prefilter_if_broadcastable,
    semi_join,
)
from quotewright.operators.median import exact_median
from quotewright.operators.ranking import top_per_group
from quotewright.operators.sliced_window import (
    group_sum,
    last_before,
    next_values,
    over_groups,
    over_large_groups,
    running_sum,
)
from quotewright.sources.scratch import materialize
from tests.builders import settings
from tests.comparison import (
    assert_same_rows,
    final_plan,
    collect_sorted_rows,
    working_tables,
)


def skewed(spark, num_rows):
    """Build a skewed DataFrame in which half the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 97 END AS key"
    return spark.range(0, num_rows, numPartitions=8).selectExpr(
        key_expr, "id", "id % 11 - 3 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.alone
def test_skew_join_splits_hot_key_between_aggregate_and_window(at_scale, how):
    df = skewed(at_scale, 100_000)
    lookup_df = df.groupBy("key").count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(at_scale, skew_conf):
        baseline_df = top_per_group(
            df.join(lookup_df, "key", how), ["key"], ["id"], 3, "rank"
        )
        result_df = top_per_group(
            skew_join(df, lookup_df, ["key"], how), ["key"], ["id"], 3, "rank"
        )
        assert "skew=true" not in final_plan(baseline_df)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(baseline_df)
        if how != "left_anti":
            assert "skew=true" in final_plan(result_df)
            assert "Partial" in final_plan(result_df)


def test_semi_join_and_anti_join_are_complementary(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None)], "n int, key string"
    )
    keys_df = spark.createDataFrame([("a",), (None,)], "key string")
    assert collect_sorted_rows(semi_join(df, keys_df)) == [(1, "a"), (2, "a")]
    assert collect_sorted_rows(anti_join(df, keys_df)) == [(3, "b"), (4, None)]


def test_prefilter_applies_only_within_broadcast_threshold(spark):
    df = spark.range(10**7)
    assert prefilter_if_broadcastable(df, spark.range(10)).count() == 10
    assert prefilter_if_broadcastable(df, spark.range(10**9)) is df


@pytest.mark.parametrize(("rows", "slices"), [(600, 1), (600, 7), (60, 40), (0, 4)])
@pytest.mark.parametrize("over", [over_groups, over_large_groups])
@pytest.mark.alone
def test_sliced_windows_match_native_window_functions(at_scale, over, rows, slices):
    df = skewed(at_scale, rows).withColumn(
        "sparse", F.expr("if(id % 50 = 4, id, NULL)")
    )
    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = df.select(
        "*",
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy("key")),
        F.last("sparse", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.collect_list("id").over(window.rowsBetween(1, 5)),
    )
    with settings(at_scale, {"spark.sql.shuffle.partitions": str(slices)}):
        result_df = over(
            df,
            ["key"],
            [F.desc("id")],
            running=running_sum("value"),
            total=group_sum("value"),
            previous=last_before("sparse"),
            following=next_values("id", 5),
        )
        assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.alone
def test_over_groups_splits_hot_key_across_partitions(at_scale):
    with settings(at_scale, {"spark.sql.shuffle.partitions": "20"}):
        result_df = over_groups(
            skewed(at_scale, 40_000), ["key"], ["id"], n=running_sum("1")
        )
        partition_stats = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("n"), F.max("n"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 4_000
    assert max(row[2] for row in partition_stats) > 20_000


@pytest.mark.alone
def test_only_large_groups_are_shuffled_twice(at_scale):
    df = skewed(at_scale, 4000)
    uniform_df = over_groups(df.filter("key > 0"), ["key"], ["id"], n=running_sum("1"))
    assert final_plan(uniform_df).count("Exchange") == 1
    with working_tables() as materialized_dfs:
        over_groups(df, ["key"], ["id"], n=running_sum("1"))
    assert collect_sorted_rows(materialized_dfs[-1].select("key").distinct()) == [(0,)]


def test_over_groups_result_is_unchanged_after_shuffle_output_loss(at_scale):
    result_df = over_groups(
        skewed(at_scale, 5000), ["key"], ["id"], n=running_sum("value")
    )
    expected = collect_sorted_rows(result_df)
    spark_env = at_scale.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(result_df) == expected


def test_over_groups_skips_slicing_for_small_tables(spark):
    result_df = over_groups(
        materialize(skewed(spark, 10)), ["key"], ["id"], n=running_sum("1")
    )
    assert "_slice" not in final_plan(result_df)
    assert collect_sorted_rows(result_df.filter("key = 0"), "id", "n") == [
        (0, 1),
        (2, 2),
        (4, 3),
        (6, 4),
        (8, 5),
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(at_scale, forward):
    rng = random.Random(5)
    keys = ["hot"] * 4 + ["a", "b", None]
    times = [*range(12), *[6] * 8, None]
    rows = [(rng.choice([*keys, "lone"]), rng.choice(times), n) for n in range(200)]
    events = [(rng.choice(keys), rng.choice(times), n) for n in range(40)]

    def find_nearest_event(key, time):
        sign = -1 if forward else 1
        key_matches = [
            e for e in events if e[0] == key and None not in (key, time, e[1])
        ]
        candidates = [event for event in key_matches if sign * event[1] <= sign * time]
        return max(
            candidates, key=lambda e: (sign * e[1], e[2]), default=(None, None, None)
        )[1:]

    joined_df = asof_join(
        at_scale.createDataFrame(rows, "key string, asked int, row_no int"),
        at_scale.createDataFrame(events, "key string, happened int, event_no int"),
        ["key"],
        row_time="asked",
        event_time="happened",
        ties=["event_no"],
        forward=forward,
    )
    assert_same_rows(
        joined_df.collect(), [(*row, *find_nearest_event(*row[:2])) for row in rows]
    )


def test_asof_join_rejects_conflicting_column_names(spark):
    df = skewed(spark, 1)
    with pytest.raises(ValueError, match="id, value"):
        asof_join(df, df, ["key"], row_time="id", event_time="id")


def test_median_is_exact_beyond_double_precision(at_scale):
    rng = random.Random(2)
    decimals = [Decimal(10**15) + Decimal(n) / 10**6 for n in range(40)]
    rows = [(rng.choice("aaaabcdefg"), rng.choice(decimals)) for _ in range(300)]
    rows += [("one", decimals[0]), ("two", decimals[0]), ("two", decimals[1])] + [
        ("same", decimals[3])
    ] * 50
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = at_scale.createDataFrame(
        [*rows, ("one", None)], "key string, value decimal(28,6)"
    )
    assert_same_rows(
        exact_median(df, ["key"], "value").collect(),
        [
            (key, len(v), min(v), statistics.median(v), max(v))
            for key, v in groups.items()
        ],
    )
