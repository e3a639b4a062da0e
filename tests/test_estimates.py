"""Test that sketch-based estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from quotewright import Erp
from quotewright.jobs import sales_sketches
from quotewright.plans import costs, facts_sql, workload
from tests.builders import make_erp
from tests.comparison import collect_sorted_rows, sql_rows

EXACT_DISTINCT = f"""
SELECT period, count(*), count(DISTINCT part_number), count(DISTINCT fcustno)
FROM (
    SELECT *, unnest([strftime(forderdate, '%Y-%m'), strftime(forderdate, '%Y'), 'ALL']) AS period
    FROM {facts_sql.DATED_ORDER_LINES}
)
GROUP BY period ORDER BY period
"""
EXACT_BUILDS = f"""
SELECT year(fact_rel), part_number, count(*), sum(count(*)) OVER (PARTITION BY year(fact_rel))
FROM {facts_sql.JOBS}
WHERE status IN ('CLOSED', 'RELEASED') AND part_number IS NOT NULL AND fact_rel IS NOT NULL
GROUP BY year(fact_rel), part_number
"""
SORTED_COSTS = f"""
SELECT part_number, list(unit_cost ORDER BY unit_cost) FROM {facts_sql.COSTED_JOBS} GROUP BY 1
"""


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(actual, exact):
    estimates = {
        (year, part): (estimate, total) for year, part, estimate, total in actual
    }
    assert len(estimates) == len(actual) and set(estimates) <= {
        row[:2] for row in exact
    }
    for year, part, job_count, total in exact:
        if (year, part) in estimates:
            estimate, reported_total = estimates[year, part]
            assert (
                job_count >= 0.001 * total
                and abs(estimate - job_count) <= 0.001 * total
            )
            assert reported_total == total
        else:
            assert job_count < 0.002 * total


def test_distinct_counts_per_period(spark, folder):
    actual = collect_sorted_rows(sales_sketches.distinct_counts_query(spark, folder))
    for estimate, exact in zip(actual, sql_rows(EXACT_DISTINCT, folder), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.02, abs=0)


def test_quantiles_are_observed_costs_within_rank_tolerance(spark, folder):
    exact = dict(sql_rows(SORTED_COSTS, folder))
    actual = costs.unit_cost_quantiles_query(spark, folder).collect()
    assert sorted(row.part_number for row in actual) == sorted(exact)
    for part, count, *quantiles in actual:
        assert count == len(exact[part]) and quantiles == sorted(quantiles)
        for probability, cost in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = bisect_left(exact[part], cost) + 1
            max_rank = bisect_right(exact[part], cost)
            tolerance = 1 + 0.01 * count
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_most_built_parts_within_error_bounds(spark, folder):
    actual = collect_sorted_rows(workload.most_built_parts_query(spark, folder))
    assert_heavy_hitters(actual, sql_rows(EXACT_BUILDS, folder))


def test_most_built_parts_when_cardinality_exceeds_sketch_capacity(spark):
    part_expr = "if(id % 3 = 0, 'HOT', if(id % 333 = 1, 'WARM', string(id % 150001)))"
    jobs = spark.range(0, 400_000, numPartitions=4).selectExpr(
        f"if(id % 1100 = 2, 'COOL', {part_expr}) AS fpartno",
        "'CLOSED' AS fstatus",
        "TIMESTAMP_NTZ '2024-05-01' AS fact_rel",
    )
    jobs = make_erp(spark).stored("jomast").unionByName(jobs, allowMissingColumns=True)
    actual = collect_sorted_rows(
        workload.most_built_parts(Erp.from_frames(spark, jomast=jobs))
    )
    exact = jobs.groupBy("fpartno").count().filter("count > 100").collect()
    assert [row[1] for row in actual] == ["HOT", "WARM"]
    assert_heavy_hitters(
        actual, [(2024, part, count, 400_000) for part, count in exact]
    )
