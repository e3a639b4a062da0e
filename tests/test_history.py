"""Tests for job history, sales history and the trimmed average cost."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotewright import Erp, Lookback, TrimRule
from quotewright.plans import average_cost, costs, history, profile, profile_sql
from quotewright.plans.requests import part_keys
from tests.builders import ErpBuilder, settings
from tests.comparison import assert_matches_sql, final_plan, collect_sorted_rows

NOON_LOOKBACK = Lookback(datetime(2025, 6, 24, 12))

# Case name -> (unit costs from newest to oldest, expected average, expected job count).
TRIM_CASES = {
    "NO JOB": ([], None, None),
    "ONE JOB": ([10], None, None),
    "CHEAPEST GOES": ([10, 20], 20, 1),
    "DEAREST STAYS BELOW TEN": ([10, 20, 900], 460, 2),
    "NINE JOBS": ([*range(1, 10)], Decimal("5.5"), 8),
    "TEN JOBS": ([*range(1, 10), 900], Decimal("5.5"), 8),
    "ELEVENTH IGNORED": ([*range(1, 11), "0.5"], Decimal("5.5"), 8),
    "UNKNOWN RANKS FIRST": ([None, 10, 20], 15, 2),
    "UNKNOWN IS COUNTED": ([None, None, 10, 20], 15, 3),
    "ONLY UNKNOWN": ([None, None], None, 1),
}


def add_jobs(builder, part, unit_costs):
    builder.request(part).item(part)
    for age_days, cost in enumerate(unit_costs):
        builder.job(part, cost, f"2025-01-{28 - age_days}")
    return builder


def test_trimmed_average_keeps_ranks_two_to_nine_of_latest_ten_jobs(spark):
    builder = ErpBuilder()
    for part, (unit_costs, _, _) in TRIM_CASES.items():
        add_jobs(builder, part, unit_costs)
    actual = collect_sorted_rows(
        average_cost.average_cost(builder.erp(spark)),
        "PartNumber",
        "Average_Cost",
        "JobCount",
    )
    assert actual == sorted((part, *case[1:]) for part, case in TRIM_CASES.items())


def test_jobs_are_ranked_per_part_but_averaged_per_revision(spark):
    builder = ErpBuilder().request("P").item("P", "A").item("P", "B")
    builder.job("P", 10, revision="A").job("P", 30, revision="a ").job(
        "P", 20, revision="B"
    )
    actual = collect_sorted_rows(
        average_cost.average_cost(builder.erp(spark)),
        "Revision",
        "Average_Cost",
        "JobCount",
    )
    assert actual == [("A", 30, 1), ("B", 20, 1)]


def test_trim_rule_is_configurable(spark):
    erp = add_jobs(ErpBuilder(), "P", [7, 1, 2, 4, 100]).erp(spark)
    rule = TrimRule(newest=3, first_rank=1, last_rank=2)
    assert collect_sorted_rows(
        average_cost.average_cost(erp, rule=rule), "Average_Cost"
    ) == [(Decimal("1.5"),)]
    rolling_df = average_cost.rolling_average_cost(erp, rule)
    assert collect_sorted_rows(rolling_df, "unit_cost", "prior_average") == [
        (1, 3),
        (2, 52),
        (4, 100),
        (7, 1.5),
        (100, None),
    ]


def test_lot_size_curve_is_numerically_stable_for_near_equal_lots_and_large_sums(spark):
    builder = ErpBuilder().job("CLOSE", 100, quantity="9.99999")
    builder.job("CLOSE", 2100, quantity=10).job("CLOSE", 2100, quantity=10)
    for lot_size in [10**9, 9 * 10**9] * 2000:
        builder.job("HUGE", 100 * lot_size, quantity=lot_size)
    close_row, huge_row = collect_sorted_rows(
        costs.lot_size_cost_curve(builder.erp(spark))
    )
    assert close_row[-2:] == pytest.approx((2100 - 2e9, 2e8), rel=0, abs=1e-6)
    assert huge_row[-1] == pytest.approx(100)


def test_job_at_lookback_cutoff_is_listed_but_not_averaged(spark):
    builder = (
        ErpBuilder()
        .request("P")
        .job("P", 1, "2020-06-24 11:59:59")
        .job("P", 2, "2020-06-24 12:00")
    )
    builder.job("P", 3, "2030-01-01", status="Closed  ")
    erp = builder.erp(spark)
    assert collect_sorted_rows(
        history.manufacturing_history(erp, lookback=NOON_LOOKBACK), "Labor"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        average_cost.average_cost_trail(erp, NOON_LOOKBACK), "unit_cost"
    ) == [(3,)]


def test_missing_costs_and_zero_quantities_produce_nulls(spark):
    builder = (
        ErpBuilder().request("P").job("P", 5, has_costs=False).job("P", 5, other=None)
    )
    builder.job("P", 5, quantity=0).job("P", 5, quantity=-3)
    actual = collect_sorted_rows(
        history.manufacturing_history(builder.erp(spark)),
        "Labor",
        "TotalCost",
        "UnitCost",
    )
    assert actual == [
        (None, None, None),
        (5, None, None),
        (5, 5, None),
        (5, 5, Decimal("-1.666667")),
    ]


def test_sales_history_uses_last_release_and_sales_releases_returns_all(spark):
    erp = (
        ErpBuilder()
        .request("P")
        .sale("P", 2, 100, 80)
        .sale("P", 0, 7)
        .sale("P", 5)
        .erp(spark)
    )
    assert collect_sorted_rows(
        history.sales_history(erp), "UnitPrice", "TotalValue"
    ) == [(0, 7), (40, 80)]
    releases_df = history.sales_releases(erp, condition="OrderedQty > 0")
    assert collect_sorted_rows(releases_df, "UnitPrice", "TotalValue") == [
        (80, 160),
        (100, 200),
    ]


def test_jobs_due_filters_by_due_date_and_optional_condition(spark):
    builder = (
        ErpBuilder()
        .job("A", 1, None, due_at="2025-06-14 12:00")
        .job("B", 1, due_at="2025-06-14 11:00")
    )
    builder.job(None, 2, due_at="2031-01-01").job(
        "D", 1, due_at="2025-06-20", status="OPEN"
    )
    erp = builder.erp(spark)
    assert collect_sorted_rows(
        history.jobs_due(erp, NOON_LOOKBACK.as_of, days=10), "PartNumber"
    ) == [(None,), ("A",)]
    assert (
        history.jobs_due(erp, NOON_LOOKBACK.as_of, 10, F.col("Labor") > 1).count() == 1
    )


def test_union_over_disjoint_part_lists_matches_full_history(spark, odd_dir):
    erp = Erp.from_folder(spark, odd_dir)
    parts_df = part_keys(erp.rfq)
    predicate = F.col("part_number") < "P-10"
    for query in (
        history.manufacturing_history,
        history.sales_history,
        average_cost.average_cost,
    ):
        union_df = query(erp, parts_df.filter(predicate)).union(
            query(erp, parts_df.filter(~predicate))
        )
        assert collect_sorted_rows(union_df) == collect_sorted_rows(query(erp))


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    history.builds_by_revision_query(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(fact_rel,2020-07-01T00:00)" in plan
    assert "ReadSchema: struct<part_number:string>" in plan
    assert "fddue_date" not in plan


@pytest.mark.alone
def test_small_part_lookup_does_not_shuffle_large_tables(spark, data_dir):
    erp = Erp.from_folder(spark, data_dir)
    sales_counts_df = (
        erp.order_lines.groupBy("part_number")
        .count()
        .filter("count BETWEEN 10 AND 30")
        .dropna()
    )
    parts = [min(sales_counts_df.collect()).part_number]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}):
        summary_df = profile.part_summary(profile.look_up_profiles(erp, parts, erp.rfq))
        assert_matches_sql(
            summary_df, profile_sql.named_part_summary_sql(parts), data_dir
        )
        plan = final_plan(summary_df)
    assert "hashpartitioning(job_no" not in plan
    assert re.search(r"BroadcastHashJoin \[fsono#\d+, fenumber#\d+.*LeftSemi", plan)
