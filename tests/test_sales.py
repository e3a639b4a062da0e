"""Test the sales analyses against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime
from decimal import Decimal

from quotewright.plans import sales
from tests.builders import ErpBuilder
from tests.comparison import collect_sorted_rows


def test_customer_part_sales_uses_latest_name_and_latest_nonzero_price(spark):
    builder = (
        ErpBuilder()
        .request("A")
        .sale("A", 3, 10, order_no="1", customer_name="Old name")
    )
    builder.sale("A", 1, 7, order_no="1", order_line="002").sale(
        "A", None, 0, ordered_at="2025-01-01"
    )
    builder.sale("A", 1, 9, customer_no=None).sale(
        "A", 1, 9, ordered_at="2020-06-30"
    ).sale("A", 9)
    period = datetime(2024, 1, 1), datetime(2025, 1, 1)
    assert collect_sorted_rows(sales.customer_part_sales(builder.erp(spark))) == [
        ("A", "C1", None, 3, 2, 4, 17, *period, Decimal("3.333333"))
    ]


def test_price_spread_weights_by_quantity_and_breaks_ties_by_lowest_customer_no(spark):
    builder = (
        ErpBuilder()
        .sale("A", 1, 10)
        .sale("A", 9, 10)
        .sale("A", 1, 99, customer_no=None)
    )
    for customer, price in (("C2", 2), ("C4", 5), ("C3", 5), ("C0", 0)):
        builder.sale("A", 1, price, customer_no=customer)
    builder.sale("A", 1, 1, ordered_at="2023-12-31")
    assert collect_sorted_rows(sales.customer_price_spread(builder.erp(spark))) == [
        ("A", 2024, 4, "C1", 2, "C3", 5, 3)
    ]


def test_realized_margin_uses_latest_costed_job_as_of_sale_date(spark):
    builder = (
        ErpBuilder()
        .sale("A", 2, 20)
        .sale("A", 1, 9, ordered_at="2023-12-31")
        .sale("A", 1, 0)
    )
    builder.job("A", 3, job_no="J1").job("A", 12, job_no="J2").job(
        "A", None, job_no="J3"
    )
    builder.job("A", 1, "2024-01-01 00:00:01")
    margins_df = sales.realized_margins(builder.erp(spark))
    assert collect_sorted_rows(margins_df, "price", "job_number", "unit_margin") == [
        (9, None, None),
        (10, "J2", -2),
    ]


def test_abc_class_changes_when_preceding_revenue_share_reaches_threshold(spark):
    builder = (
        ErpBuilder().sale("GONE", 1, 5).sale("GONE", 1, -5).sale("UNKNOWN", 1, None)
    )
    for part, revenue in (("B", 40), ("A", 40), ("C", 15), ("D", 5)):
        builder.sale(part, 1, revenue)
    assert collect_sorted_rows(sales.abc_classes(builder.erp(spark))) == [
        ("A", 40, 1, 40, "A"),
        ("B", 40, 2, 80, "A"),
        ("C", 15, 3, 95, "B"),
        ("D", 5, 4, 100, "C"),
    ]


def test_customer_is_overdue_only_after_max_reorder_interval(spark):
    builder = ErpBuilder().sale("ONCE", 1)
    for part, days in (
        ("A", ("06-08", "06-11", "06-11 09:00", "06-21", "07-01")),
        ("B", ("06-10", "06-20")),
    ):
        for day in days:
            builder.sale(part, 1, ordered_at=f"2025-{day}")
    assert collect_sorted_rows(sales.reorder_intervals(builder.erp(spark))) == [
        ("A", "C1", 3, date(2025, 6, 21), Decimal("6.5"), 10, 10, False),
        ("B", "C1", 2, date(2025, 6, 20), 10, 10, 11, True),
    ]


def test_cumulative_surplus_includes_years_with_only_builds_or_only_orders(spark):
    builder = (
        ErpBuilder()
        .job("A", 1, "2020-07-01", quantity=10)
        .job("A", 1, "2020-06-30", quantity=99)
    )
    builder.sale("A", 4).sale("A", -1).job(
        "A", 1, "2026-01-01", quantity=None, status="RELEASED"
    )
    builder.job("A", 1, status="OPEN").sale("B", 2).sale(None, 2)
    assert collect_sorted_rows(sales.built_versus_sold(builder.erp(spark))) == [
        ("A", 2020, 10, 0, 10),
        ("A", 2024, 0, 3, 7),
        ("A", 2026, 0, 0, 7),
        ("B", 2024, 0, 2, -2),
    ]
