"""Hand-calculated test cases for the quoting analyses, covering ties, nulls and boundary values."""

from decimal import Decimal

from quotewright.plans import matching, profile, quoting
from tests.builders import ErpBuilder
from tests.comparison import collect_sorted_rows


def test_quote_totals_deduplicate_parts_using_first_quantity(spark):
    builder = (
        ErpBuilder()
        .request("A", quantity="10.9")
        .request("a ", quantity=500)
        .request("FREE")
    )
    builder.request(None).request(" ", quote_no=2).request(
        "A", quantity=None, quote_no=3
    )
    builder.item("A").job("A", 1).job("A", "62.5").sale("A", 1, 100).sale("FREE", 1, 0)
    assert collect_sorted_rows(quoting.quote_totals(builder.erp(spark))) == [
        (1, 4, 2, 1, 1000, 625, Decimal("0.38"), "Medium"),
        (2, 1, 0, 0, 0, 0, 0, "Low"),
        (3, 1, 1, 1, 0, 0, 0, "Low"),
    ]


def test_risk_matrix_includes_all_cells_and_subtotals(spark):
    builder = ErpBuilder().request("LOSS", quantity=100).request("BIG").request("NEW")
    builder.item("LOSS").job("LOSS", 1).job("LOSS", 20).sale("LOSS", 6, 60).sale(
        "BIG", 1, 60_000
    )
    cells = collect_sorted_rows(
        quoting.risk_matrix(profile.part_profiles(builder.erp(spark)))
    )
    assert len(cells) == 25
    assert [cell for cell in cells if cell[2:] != (0, 0, 0, 0)] == [
        ("ALL", "ALL", 3, 61_000, 10_010, 1),
        ("ALL", "Low", 2, 1000, 10, 1),
        ("ALL", "Medium", 1, 60_000, 10_000, 0),
        ("Low", "ALL", 1, 0, 0, 0),
        ("Low", "Low", 1, 0, 0, 0),
        ("Medium", "ALL", 1, 1000, 10, 1),
        ("Medium", "Low", 1, 1000, 10, 1),
        ("Very High", "ALL", 1, 60_000, 10_000, 0),
        ("Very High", "Medium", 1, 60_000, 10_000, 0),
    ]


def test_last_price_uses_latest_paid_sale_as_of_request_time(spark):
    builder = (
        ErpBuilder()
        .request("A", customer_no="C1")
        .request("A")
        .request("B", customer_no="C1")
    )
    request_time_kwargs = {"ordered_at": "2025-06-01", "customer_no": "C2"}
    builder.sale("A", 3, 10, order_no="1").sale(
        "A", 1, 0, order_no="2", ordered_at="2025-01-01"
    )
    builder.sale("A", 1, 5, order_no="3", **request_time_kwargs).sale(
        "A", 1, 6, order_no="4", **request_time_kwargs
    )
    builder.sale("A", 1, 7, order_no="4", order_line="002")
    builder.sale("A", 1, 99, ordered_at="2025-06-01 00:00:01").request("")
    columns = "line_no", "customer_price", "customer_order", "any_price", "any_order"
    assert collect_sorted_rows(quoting.last_prices(builder.erp(spark)), *columns) == [
        (1, Decimal("3.333333"), "1", 6, "4"),
        (2, None, None, 6, "4"),
        (3, None, None, None, None),
    ]


def test_quote_conversion_matches_orders_zero_to_ninety_days_after_request(spark):
    builder = ErpBuilder()
    for received_at in (
        "2025-04-01 23:00",
        "2025-01-01",
        "2024-12-31 23:59",
        "2025-04-02",
    ):
        builder.request("A", customer_no="C1", received_at=received_at)
    builder.request("A", customer_no="C2", received_at="2025-04-01").request("A")
    builder.sale("A", 1, order_no="9", ordered_at="2025-04-01").sale(
        "A", 1, ordered_at=None
    )
    builder.sale("a", None, order_no="8", ordered_at="2025-04-01")
    conversion_df = quoting.quote_conversion(builder.erp(spark))
    assert collect_sorted_rows(
        conversion_df, "line_no", "won", "order_number", "days_to_order"
    ) == [
        (1, True, "8", 0),
        (2, True, "8", 90),
        *((line_no, False, None, None) for line_no in (3, 4, 5)),
    ]


def test_available_stock_is_allocated_in_line_order(spark):
    builder = (
        ErpBuilder()
        .request("A", quantity=0)
        .request("A", quantity=4)
        .request("A", quantity=99)
    )
    builder.request("A", quantity="3.5", quote_no=2).request("A", quote_no=3).request(
        "OWED"
    )
    builder.item("A", on_hand=5, on_order=3).item("A", "02", booked=2).item(
        "OWED", booked=9
    )
    assert collect_sorted_rows(quoting.stock_coverage(builder.erp(spark))) == [
        (2, "A", 4, 6, 4, 0),
        (4, "A", Decimal("3.5"), 6, 2, Decimal("1.5")),
        (5, "A", 1, 6, 0, 1),
        (6, "OWED", 1, 0, 0, 1),
    ]


def test_price_breaks_have_inclusive_lower_bounds_and_round_median_half_up(spark):
    builder = (
        ErpBuilder()
        .request("A")
        .sale("A", "9.9", 99)
        .sale("A", 10, 10)
        .sale("A", 10, "10.00001")
    )
    builder.sale("A", 1000, 500, ordered_at="2020-07-01").sale(
        "A", 100, 1, ordered_at="2020-06-30"
    )
    builder.sale("A", 100, 0).sale("A", -100, 5).sale("UNASKED", 1, 1)
    assert collect_sorted_rows(quoting.quantity_price_breaks(builder.erp(spark))) == [
        ("A", 0, 1, 10, 10, 10),
        ("A", 10, 2, 1, Decimal("1.000001"), Decimal("1.000001")),
        ("A", 1000, 1, *[Decimal("0.5")] * 3),
    ]


def test_rfq_lines_are_classified_by_first_matching_rule(spark):
    builder = ErpBuilder().request(" ").request("a").request("A", None).request("SOLD")
    builder.request("LISTED", "02").request("OLD")
    builder.job("A", 1, "2020-07-01").job("", 1).sale("SOLD", 1).item("LISTED")
    builder.job("OLD", 1, "2020-06-30").job("OLD", 1, status="OPEN")
    columns = "line_no", "line_class", "in_master", "revision_in_master", "builds"
    assert collect_sorted_rows(
        matching.classify_rfq_lines(builder.erp(spark)), *columns
    ) == [
        (1, "NO_PART", False, False, 0),
        (2, "REPEAT", False, False, 1),
        (3, "OTHER_REVISION", False, False, 1),
        (4, "KNOWN", False, False, 0),
        (5, "KNOWN", True, False, 0),
        (6, "NEW", False, False, 0),
    ]
