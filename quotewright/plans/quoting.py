"""Quote preparation and follow-up: totals, price guidance, stock coverage and conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions import money
from quotewright.functions.columns import exprs, coalesce_zero
from quotewright.functions.dates import day_of
from quotewright.functions.risk import RISK_LEVELS, potential_revenue_risk
from quotewright.operators.asof import asof_join
from quotewright.operators.joins import skew_join
from quotewright.operators.median import exact_median
from quotewright.operators.sliced_window import over_groups, running_sum
from quotewright.plans import facts
from quotewright.plans.profile import part_profiles, price_book
from quotewright.plans.requests import lines_with_part, part_keys, scope_to_parts
from quotewright.settings import Lookback
from quotewright.sources.erp import Erp
from quotewright.sources.literals import literal_dataframe

# Attribution window: an order within this many days of receiving the request is a conversion.
CONVERSION_DAYS = 90

# Inclusive lower bounds of the order quantity bands used for price breaks.
QUANTITY_BANDS = (0, 10, 100, 1000)


def quote_totals(erp: Erp, lookback: Lookback = Lookback()) -> DataFrame:
    """Compute each request's potential revenue at current prices, plus cost, margin and risk.

    Each part counts once per request, using its first quantity, since later ones are alternatives.
    Unpriced parts are excluded from both revenue and cost.
    """
    erp.require("rfq", *facts.HISTORY_TABLES)
    requested_parts = erp.rfq.groupBy("quote_no", "part_number").agg(
        F.expr("count(*) AS lines"),
        money.whole_units("min_by(quantity, line_no)").alias("units"),
    )
    prices = price_book(erp, part_keys(erp.rfq), lookback).filter("unit_price > 0")
    return (
        skew_join(requested_parts, prices, ["part_number"])
        .groupBy("quote_no")
        .agg(
            *exprs(
                "sum(lines) AS line_count",
                "count_if(part_number <> '') AS part_count",
                "count(unit_price) AS priced_parts",
            ),
            money.round_money(coalesce_zero("sum(units * unit_price)")).alias(
                "potential_revenue"
            ),
            money.round_money(coalesce_zero("sum(units * unit_cost)")).alias(
                "estimated_cost"
            ),
        )
        .withColumns(
            {
                "margin": money.margin("estimated_cost", "potential_revenue"),
                "risk": potential_revenue_risk("potential_revenue"),
            }
        )
    )


def risk_matrix(profiles: DataFrame) -> DataFrame:
    """Aggregate profiles by both risk ratings, including empty cells and ``ALL`` subtotals."""
    rating_columns = ("RiskByPotential", "RiskByAvgAnnual")
    cells = profiles.groupBy(*rating_columns).agg(
        *exprs(
            "count(*) AS parts",
            "sum(PotentialRevenue) AS potential",
            "sum(AvgAnnualRevenue) AS annual",
            "count_if(estimatedmargin < 0) AS losses",
        )
    )
    grid = literal_dataframe(
        profiles.sparkSession,
        [(potential, annual) for potential in RISK_LEVELS for annual in RISK_LEVELS],
        "RiskByPotential string, RiskByAvgAnnual string",
    )
    return (
        cells.unionByName(grid, allowMissingColumns=True)
        .cube(*rating_columns)
        .agg(
            coalesce_zero("sum(parts)").alias("parts"),
            money.round_money(coalesce_zero("sum(potential)")).alias(
                "potential_revenue"
            ),
            money.round_money(coalesce_zero("sum(annual)")).alias("avg_annual_revenue"),
            coalesce_zero("sum(losses)").alias("loss_making_parts"),
        )
        .fillna("ALL", subset=rating_columns)
        .withColumnsRenamed(
            {
                "RiskByPotential": "risk_by_potential",
                "RiskByAvgAnnual": "risk_by_avg_annual",
            }
        )
    )


def last_prices(erp: Erp) -> DataFrame:
    """Return the last price paid for each RFQ line's part, by its customer and by any customer.

    Only sales up to the time the request was received are considered, regardless of revision or age.
    """
    erp, parts = scope_to_parts(erp.require("rfq", *facts.SALES_TABLES))
    # Explode each row into a per-customer and a global scope so one as-of join does both lookups.
    scope = (
        "explode(array(array(customer_no), CAST(array() AS array<string>))) AS scope"
    )
    rfq_lines = lines_with_part(erp.rfq).selectExpr(
        "line_no", "part_number", "customer_no", "received_at", scope
    )
    sales = (
        facts.filter_priced_sales(facts.get_sales(erp, parts=parts))
        .selectExpr(
            "part_number", "price", "order_no", "order_line", "ordered_at", scope
        )
        .filter("size(scope) = 0 OR get(scope, 0) IS NOT NULL")
    )
    matches = asof_join(
        rfq_lines,
        sales,
        ["part_number", "scope"],
        row_time="received_at",
        event_time="ordered_at",
        ties=["order_no", F.desc("order_line")],
    )
    return matches.groupBy("line_no", "part_number", "customer_no").agg(
        *(
            F.expr(
                f"max({column}) FILTER (WHERE size(scope) = {scope_size}) AS {prefix}_{suffix}"
            )
            for prefix, scope_size in (("customer", 1), ("any", 0))
            for suffix, column in (
                ("price", "price"),
                ("order", "order_no"),
                ("date", "ordered_at"),
            )
        )
    )


def with_quote_conversion(
    erp: Erp, lines: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Keep lines with a customer and part, adding ``won``, ``order_number`` and ``days_to_order``."""
    join_keys = ["part_number", "customer_no"]
    with_next_order = asof_join(
        lines_with_part(lines).filter("customer_no IS NOT NULL"),
        facts.get_dated_order_lines(erp).select(*join_keys, "order_no", "ordered_at"),
        join_keys,
        row_time=day_of("received_at"),
        event_time=day_of("ordered_at"),
        ties=[F.desc("ordered_at"), F.desc("order_no")],
        forward=True,
    )
    days_to_order = "datediff(ordered_at, received_at)"
    return with_next_order.selectExpr(
        *lines.columns,
        f"({days_to_order} <= {days:d}) IS TRUE AS won",
        f"if({days_to_order} <= {days:d}, order_no, NULL) AS order_number",
        f"if({days_to_order} <= {days:d}, {days_to_order}, NULL) AS days_to_order",
    )


def quote_conversion(erp: Erp, days: int = CONVERSION_DAYS) -> DataFrame:
    """Flag RFQ lines that the same customer ordered within ``days``, with the days to order."""
    lines = erp.require("rfq", "somast", "soitem").rfq.select(
        "line_no", "quote_no", "customer_no", "part_number", "received_at"
    )
    source, _ = scope_to_parts(erp)
    return with_quote_conversion(source, lines, days).drop("received_at")


def stock_coverage(erp: Erp) -> DataFrame:
    """Allocate each part's available stock to requests in input order and report the shortfall.

    Available stock is on hand plus on order minus booked, across all revisions and facilities. Each
    request is allocated once per part, using its first positive quantity. Shortfalls must be built.
    """
    erp, _ = scope_to_parts(erp.require("rfq", "inmast"))
    demands = (
        lines_with_part(erp.rfq)
        .filter("quantity > 0")
        .groupBy("quote_no", "part_number")
        .agg(*exprs("min(line_no) AS line_no", "min_by(quantity, line_no) AS quantity"))
        .drop("quote_no")
    )
    net_stock = "sum(coalesce(on_hand, 0) + coalesce(on_order, 0) - coalesce(booked, 0)) AS free"
    with_stock = skew_join(
        demands,
        erp.items.groupBy("part_number").agg(F.expr(net_stock)),
        ["part_number"],
    )
    cumulative_demand = over_groups(
        with_stock, ["part_number"], ["line_no"], asked=running_sum("quantity")
    )
    allocated = "least(quantity, greatest(free - (asked - quantity), 0))"
    return cumulative_demand.selectExpr(
        "line_no",
        "part_number",
        "quantity",
        "CAST(greatest(free, 0) AS decimal(28,5)) AS available",
        f"CAST({allocated} AS decimal(15,5)) AS allocated",
        f"CAST(quantity - {allocated} AS decimal(15,5)) AS shortfall",
    )


def quantity_price_breaks(
    erp: Erp,
    parts: DataFrame | None = None,
    lookback: Lookback = Lookback(),
    bands: Sequence[int] = QUANTITY_BANDS,
) -> DataFrame:
    """Compute the minimum, median and maximum sale price per part and quantity band."""
    erp, parts = scope_to_parts(erp, parts, lookback.start)
    sales = facts.get_sales(erp, parts=parts, since=lookback.start)
    band_exprs = (
        f"if(quantity >= {band:d}, {band:d}, NULL)"
        for band in sorted(bands, reverse=True)
    )
    banded_sales = facts.filter_priced_sales(sales).withColumn(
        "band_from", F.coalesce(*exprs(*band_exprs))
    )
    return exact_median(banded_sales, ["part_number", "band_from"], "price").selectExpr(
        "part_number",
        "band_from",
        "value_count AS line_count",
        "lowest AS min_price",
        "CAST(median AS decimal(28,6)) AS median_price",
        "highest AS max_price",
    )


def quote_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each RFQ in ``data_dir``."""
    return quote_totals(Erp.from_folder(spark, data_dir))


def risk_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk matrix for the requested parts in ``data_dir``."""
    return risk_matrix(part_profiles(Erp.from_folder(spark, data_dir)))


def last_prices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last prices paid as of each RFQ line in ``data_dir``."""
    return last_prices(Erp.from_folder(spark, data_dir))


def quote_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion outcome for each RFQ line in ``data_dir``."""
    return quote_conversion(Erp.from_folder(spark, data_dir))


def stock_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock coverage for the RFQ lines in ``data_dir``."""
    return stock_coverage(Erp.from_folder(spark, data_dir))


def quantity_price_breaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices by quantity band for the requested parts in ``data_dir``."""
    erp = Erp.from_folder(spark, data_dir)
    return quantity_price_breaks(erp.require("rfq", *facts.SALES_TABLES))
