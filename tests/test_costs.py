"""Hand-computed test cases for cost and workload analyses, covering ties, nulls and boundaries."""

from datetime import date
from decimal import Decimal

from quotewright.plans import costs, workload
from tests.builders import ErpBuilder
from tests.comparison import collect_sorted_rows


def test_cost_trend_windows_span_calendar_quarters_including_gaps(spark):
    builder = (
        ErpBuilder().job("A", 10, "2023-03-31").job("A", 20, "2023-01-01", quantity=4)
    )
    builder.job("A", 2, "2023-12-31").job("A", 7, "2024-01-01").job(
        "A", 1, "2025-04-01"
    )
    builder.job("A", None)
    assert collect_sorted_rows(
        costs.cost_trend(builder.erp(spark)).drop("part_number")
    ) == [
        (date(2023, 1, 1), 2, 6, 6, None, None),
        (date(2023, 10, 1), 1, 2, Decimal("5.333333"), None, None),
        (date(2024, 1, 1), 1, 7, Decimal("4.5"), 6, 1),
        (date(2025, 4, 1), 1, 1, 1, None, None),
    ]


def test_anomaly_requires_over_five_deviations_and_at_least_ten_jobs(spark):
    builder = ErpBuilder().job("FEW", 1, "2020-07-01")
    for part, amounts in (
        ("A", (4, 9, 9, 10, 10, 10, 11, 11, 11, 15)),
        ("FLAT", (*[1] * 9, 2)),
        ("FEW", (*[1] * 8, 99)),
    ):
        for amount in amounts:
            builder.job(part, amount)
    assert collect_sorted_rows(
        costs.cost_anomalies(builder.erp(spark)).drop("fjobno")
    ) == [
        ("A", 4, 10, 1, "LOW"),
        ("FLAT", 2, 1, 0, "HIGH"),
    ]


def test_quantiles_are_observed_costs_with_18_digit_precision(spark):
    builder = ErpBuilder().job("DEAR", "987654321123.45", quantity=7)
    for amount in range(1, 21):
        builder.job("A", amount)
    assert collect_sorted_rows(costs.unit_cost_quantiles(builder.erp(spark))) == [
        ("A", 20, 2, 10, 18),
        ("DEAR", 1, *[Decimal("141093474446.207143")] * 3),
    ]


def test_effective_standard_cost_is_latest_entry_even_if_null(spark):
    builder = (
        ErpBuilder()
        .job("A", 10, quantity=3)
        .job("A", 1, "2025-01-01")
        .job("A", 1, "2023-12-31")
    )
    builder.job("A", 1, revision=None)
    entries = [
        ("Default", 2024, 9),
        ("Default", 2024, "2.005"),
        ("East", 2024, 7),
        ("Default", 2025, None),
    ]
    for change_id, (facility, year, cost) in enumerate(entries):
        item = {
            "part_number": "a",
            "revision": "01",
            "facility": facility,
            "standard_cost": cost,
        }
        builder.tables["inmast_changes"].append(
            item | {"change_id": change_id, "changed_at": f"{year}-01-01"}
        )
    result_df = costs.standard_cost_variance(builder.erp(spark))
    assert collect_sorted_rows(
        result_df, "fjobno", "standard_cost", "unit_variance", "total_variance"
    ) == [
        ("000001", Decimal("2.005"), Decimal("1.328333"), Decimal("3.99")),
        *((f"00000{number}", None, None, None) for number in (2, 3, 4)),
    ]


def test_stock_jobs_with_null_customer_are_grouped_separately_from_subtotals(spark):
    builder = ErpBuilder().job("A", 5, customer_no="C1").job("A", 2, other=None)
    builder.job("A", 9, "2020-07-01", has_costs=False).job("A", 9, status="OPEN")
    columns = (
        "grain",
        "customer_no",
        "release_year",
        "job_count",
        "labor",
        "incomplete_jobs",
    )
    assert collect_sorted_rows(costs.cost_breakdown(builder.erp(spark)), *columns) == [
        ("CUSTOMER", None, None, 2, 2, 2),
        ("CUSTOMER", "C1", None, 1, 5, 0),
        ("CUSTOMER_YEAR", None, 2020, 1, 0, 1),
        ("CUSTOMER_YEAR", None, 2024, 1, 2, 1),
        ("CUSTOMER_YEAR", "C1", 2024, 1, 5, 0),
        ("TOTAL", None, None, 3, 7, 2),
        ("YEAR", None, 2020, 1, 0, 1),
        ("YEAR", None, 2024, 2, 7, 1),
    ]


def test_revisions_are_ordered_by_first_build_then_name(spark):
    builder = (
        ErpBuilder()
        .job("A", 8, "2020-01-01", revision="Z")
        .job("A", 4, "2025-01-01", revision="z ")
    )
    builder.job("A", 7, revision="02").job("A", 10, revision="002", quantity=4)
    builder.job("A", 1, revision=None)
    result_df = costs.revision_cost_change(builder.erp(spark))
    assert collect_sorted_rows(
        result_df, "revision", "unit_cost", "previous_revision", "cost_change"
    ) == [
        ("002", Decimal("2.5"), "Z", Decimal("-3.5")),
        ("02", 7, "002", Decimal("4.5")),
        ("Z", 6, None, None),
    ]


def test_job_is_active_from_release_date_through_due_date(spark):
    builder = (
        ErpBuilder()
        .job("A", 1, "2020-01-01", due_at="2021-05-23")
        .job("A", 1, due_at="2023-12-31")
    )
    builder.job("A", 1, "2024-01-01 18:00", due_at="2024-01-01", quantity=5).job("A", 1)
    builder.job("a", 1, due_at="2024-01-02", quantity=None)
    builder.job(None, 1, "2025-07-01", due_at="2026-01-01")
    daily_load = collect_sorted_rows(workload.daily_job_load(builder.erp(spark)))
    assert len(daily_load) == 1501
    assert [row for row in daily_load if row[1:] != (0, 0, 0)] == [
        (date(2021, 5, 23), 1, 1, 1),
        (date(2024, 1, 1), 2, 5, 1),
        (date(2024, 1, 2), 1, 0, 1),
        (date(2025, 7, 1), 1, 1, 0),
    ]
