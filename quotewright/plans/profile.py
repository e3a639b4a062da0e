"""Part profiles: one row per requested part with the metrics an estimator needs.

Derives prices, margins and risk ratings from the ERP data aggregated by ``part_facts``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions import money
from quotewright.functions.columns import exprs, coalesce_zero
from quotewright.functions.risk import annual_revenue_risk, potential_revenue_risk
from quotewright.operators.joins import semi_join
from quotewright.operators.ranking import top_per_group
from quotewright.plans import facts
from quotewright.plans.part_facts import (
    RECENT_SALES_LIMIT,
    part_facts,
    quoted_sale_columns,
)
from quotewright.plans.requests import (
    first_request_per_part,
    part_keys_from_numbers,
    scope_to_parts,
)
from quotewright.settings import DEFAULT_REVISION, Lookback, TrimRule
from quotewright.sources.erp import Erp

NESTED_COLUMNS = ("BuildsByRevision", "RecentSalesOrders", "AnnualRevenue")

_MARGIN_METRICS = """PartNumber CurrentRevision RFQQty RecentUnitPrice PotentialRevenue
    AvgCostCurrentRev RecentUnitCost RecentTotalValue UnitMargin TotalMargin""".split()
_MARGIN_PROFILE = (
    """PartNumber CurrentRevision TotalBuilds BuildsByRevision AvgCostAllRevs
    AvgCostCurrentRev RecentUnitCost RecentSalesOrders AnnualRevenue AvgAnnualRevenue RFQQty
    RecentTotalValue RecentSOQty RecentSODate RecentUnitPrice PotentialRevenue UnitMargin
    TotalMargin RiskByPotential RiskByAvgAnnual""".split()
)


def select_latest_sales(sales: DataFrame) -> DataFrame:
    """Return each part's latest sales by ``Position``, in whole units with prices rounded to cents.

    ``IsPriceBasis`` flags the latest one with a positive price, which sets the quoting price.
    """
    recency_order = [F.desc("ordered_at"), F.desc("order_no"), "order_line"]
    sale_columns = quoted_sale_columns("ordered_at", "order_no", "quantity", "amount")
    basis_position = (
        "min(if(UnitPrice > 0, Position, NULL)) OVER (PARTITION BY part_number)"
    )
    return (
        top_per_group(
            sales, ["part_number"], recency_order, RECENT_SALES_LIMIT, "Position"
        )
        .select("part_number", "Position", *sale_columns)
        .selectExpr("*", f"Position <=> {basis_position} AS IsPriceBasis")
    )


def recent_sales(
    erp: Erp, parts: DataFrame | None = None, lookback: Lookback = Lookback()
) -> DataFrame:
    """Return the five latest sales per part, flagging the one that sets the quoting price."""
    erp, parts = scope_to_parts(erp, parts, lookback.start)
    sales = facts.get_sales(erp, parts=parts, since=lookback.start)
    return select_latest_sales(sales).withColumnRenamed("part_number", "PartNumber")


def annual_revenue(
    erp: Erp, parts: DataFrame | None = None, lookback: Lookback = Lookback()
) -> DataFrame:
    """Return revenue per part and calendar year in the lookback period, or 0 if it had no sales."""
    erp, parts = scope_to_parts(erp, parts, lookback.start)
    yearly_aggs = (
        f"sum(amount) FILTER (WHERE year(ordered_at) = {year}) AS revenue_{year}"
        for year in lookback.calendar_years
    )
    sales = facts.get_sales(erp, parts=parts, since=lookback.start)
    totals = sales.groupBy("part_number").agg(*exprs(*yearly_aggs))
    return parts.join(totals, "part_number", "left").select(
        F.expr("part_number AS PartNumber"),
        F.explode(_revenue_by_year(lookback)).alias("Year", "Revenue"),
    )


def price_book(
    erp: Erp, parts: DataFrame | None = None, lookback: Lookback = Lookback()
) -> DataFrame:
    """Return each part's profile ``unit_price``, ``unit_cost`` and ``margin``, or 0 if unknown.

    If ``parts`` is None, include every part in the ERP, whether requested or not.
    """
    price = coalesce_zero("basis.UnitPrice")
    return part_facts(erp, parts, lookback).select(
        "part_number",
        price.alias("unit_price"),
        _mean_cost().alias("unit_cost"),
        _estimated_margin(price).alias("margin"),
    )


def part_profiles(
    erp: Erp, lookback: Lookback = Lookback(), rule: TrimRule = TrimRule()
) -> DataFrame:
    """Build a nested profile for each requested part, including parts missing from the ERP.

    A profile contains scalar metrics, a map of builds by revision, an array of recent sales and a
    map of revenue by year. The last column, ``SalesLines``, counts all sales in the lookback period.
    """
    requests = first_request_per_part(erp.require("rfq", *facts.HISTORY_TABLES).rfq)
    return _build_profiles(part_facts(erp, requests, lookback, rule), lookback)


def part_summary(profiles: DataFrame) -> DataFrame:
    """Return profiles as a flat table, dropping the nested columns and ``SalesLines``."""
    return profiles.drop(*NESTED_COLUMNS, "SalesLines")


def look_up_profiles(
    erp: Erp,
    part_numbers: Sequence[str],
    rfq: DataFrame | None = None,
    lookback: Lookback = Lookback(),
    rule: TrimRule = TrimRule(),
) -> DataFrame:
    """Return profiles for ``part_numbers``. An optional ``rfq`` supplies revision and quantity.

    The part filter is pushed down to database and snapshot sources.
    """
    parts = part_keys_from_numbers(erp.spark, part_numbers)
    requests = parts.withColumns(
        {"CurrentRevision": F.lit(DEFAULT_REVISION), "RFQQty": F.lit(0).cast("bigint")}
    )
    if rfq is not None:
        rfq_requests = first_request_per_part(semi_join(rfq, parts)).select(
            *requests.columns
        )
        requests = rfq_requests.unionByName(
            requests.join(rfq_requests, "part_number", "left_anti")
        )
    return _build_profiles(part_facts(erp, requests, lookback, rule, parts), lookback)


def margin_metrics(
    erp: Erp, lookback: Lookback = Lookback(), rule: TrimRule = TrimRule()
) -> DataFrame:
    """Compute each requested part's margin amounts: quoting price minus latest job unit cost.

    Margins are null for parts without a costed job. A missing price is treated as 0.
    """
    requests = first_request_per_part(erp.require("rfq", *facts.HISTORY_TABLES).rfq)
    facts_df = part_facts(erp, requests, lookback, rule)
    return facts_df.withColumns(_quote_columns() | _margin_columns()).selectExpr(
        *_MARGIN_METRICS
    )


def margin_profiles(
    erp: Erp, lookback: Lookback = Lookback(), rule: TrimRule = TrimRule()
) -> DataFrame:
    """Build a nested profile with margin amounts for each requested part.

    Recent sales include ``TotalValue`` instead of ``UnitPrice``.
    """
    requests = first_request_per_part(erp.require("rfq", *facts.HISTORY_TABLES).rfq)
    facts_df = part_facts(erp, requests, lookback, rule)
    overrides = {
        "AvgCostAllRevs": _mean_cost(),
        "RecentSalesOrders": _sales_without("UnitPrice"),
    }
    columns = _profile_columns(lookback) | _margin_columns() | overrides
    return facts_df.withColumns(columns).selectExpr(*_MARGIN_PROFILE)


def recent_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest sales for each requested part in ``data_dir``."""
    return recent_sales(
        Erp.from_folder(spark, data_dir).require("rfq", *facts.SALES_TABLES)
    )


def annual_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six calendar years of revenue for each requested part in ``data_dir``."""
    return annual_revenue(
        Erp.from_folder(spark, data_dir).require("rfq", *facts.SALES_TABLES)
    )


def part_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat profile for each requested part in ``data_dir``."""
    return part_summary(part_profiles(Erp.from_folder(spark, data_dir)))


def margin_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit and total margin for each requested part in ``data_dir``."""
    return margin_metrics(Erp.from_folder(spark, data_dir))


def _build_profiles(facts_df: DataFrame, lookback: Lookback) -> DataFrame:
    columns = (
        column.alias(name) for name, column in _profile_columns(lookback).items()
    )
    return facts_df.select(*columns)


def _quote_columns() -> dict[str, Column]:
    price = coalesce_zero("basis.UnitPrice")
    return {
        "PartNumber": F.col("part_number"),
        "RecentUnitPrice": price,
        "PotentialRevenue": money.round_money(money.extended_value("RFQQty", price)),
    }


def _profile_columns(lookback: Lookback) -> dict[str, Column]:
    num_years = len(lookback.calendar_years)
    quote_columns = _quote_columns()
    revenue = " + ".join(
        f"coalesce(revenue_{year}, 0)" for year in lookback.calendar_years
    )
    return {
        "PartNumber": quote_columns["PartNumber"],
        "CurrentRevision": F.col("CurrentRevision"),
        "TotalBuilds": F.col("total_builds"),
        "BuildsByRevision": F.map_from_entries("revision_builds"),
        "RecentSalesOrders": _sales_without("TotalValue"),
        "AnnualRevenue": _revenue_by_year(lookback),
        "AvgAnnualRevenue": money.safe_divide(revenue, F.lit(num_years), places=2),
        "RFQQty": F.col("RFQQty"),
        "RecentSOQty": coalesce_zero("basis.Qty"),
        "RecentSODate": F.col("basis.OrderDate"),
        "RecentUnitPrice": quote_columns["RecentUnitPrice"],
        "SQLCost": _mean_cost(),
        "recentSTDcost": money.round_money(coalesce_zero("first_standard_cost")),
        "PotentialRevenue": quote_columns["PotentialRevenue"],
        "estimatedmargin": _estimated_margin(quote_columns["RecentUnitPrice"]),
        "RiskByPotential": potential_revenue_risk(quote_columns["PotentialRevenue"]),
        "RiskByAvgAnnual": annual_revenue_risk(revenue, num_years),
        "SalesLines": F.col("sales_lines"),
    }


def _margin_columns() -> dict[str, Column]:
    unit_margin = (coalesce_zero("basis.UnitPrice") - F.col("last_cost")).cast(
        "decimal(28,6)"
    )
    current_revision_entry = (
        "get(filter(item_averages, entry -> entry.revision = CurrentRevision), 0)"
    )
    return {
        "AvgCostCurrentRev": F.expr(f"{current_revision_entry}.average_cost"),
        "RecentUnitCost": F.col("last_cost"),
        "RecentTotalValue": coalesce_zero("basis.TotalValue"),
        "UnitMargin": unit_margin,
        "TotalMargin": money.extended_value("RFQQty", unit_margin),
    }


def _sales_without(field: str) -> Column:
    return F.transform("sales_list", lambda sale: sale.dropFields(field))


def _revenue_by_year(lookback: Lookback) -> Column:
    entries = (
        f"{year}, CAST(coalesce(revenue_{year}, 0) AS decimal(28,5))"
        for year in lookback.calendar_years
    )
    return F.expr(f"map({', '.join(entries)})")


def _item_costs() -> tuple[Column, Column]:
    """Return the sum and count of a part's average item costs, for computing an unrounded mean."""
    total = money.array_sum(
        "transform(item_averages, entry -> entry.average_cost * entry.items)"
    )
    return total, F.expr(
        "aggregate(item_averages.items, 0L, (count, items) -> count + items)"
    )


def _mean_cost() -> Column:
    return coalesce_zero(money.safe_divide(*_item_costs(), places=2))


def _estimated_margin(price: Column) -> Column:
    # Multiply the price by the count instead of dividing the cost, to avoid rounding the mean.
    total, count = _item_costs()
    return money.margin(total, price * F.greatest(count, F.lit(1)))
