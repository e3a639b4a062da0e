"""Intermediate steps from the order tables to the quoted price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions import dates, money
from quotewright.plans import facts, matching, profile
from quotewright.settings import Lookback
from quotewright.sources.erp import Erp

_LINE = facts.ORDER_LINE_KEY


def line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's extended value (quantity times line price)."""
    line_value = money.extended_value("quantity", "line_price").alias("line_value")
    return Erp.from_folder(spark, data_dir).order_lines.select(*_LINE, line_value)


def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's reporting day, quarter and year."""
    return Erp.from_folder(spark, data_dir).orders.select(
        "order_no",
        dates.day_of("ordered_at").alias("order_day"),
        dates.quarter_start("ordered_at").alias("order_quarter"),
        F.year("ordered_at").alias("order_year"),
    )


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order line per part, as shown in the part match."""
    lines_df = Erp.from_folder(spark, data_dir).order_lines.filter(
        "part_number IS NOT NULL"
    )
    return matching.get_latest_order_lines(lines_df).select("part_number", *_LINE)


def releases_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every release with its release number, part and customer."""
    releases_df = facts.get_all_releases(Erp.from_folder(spark, data_dir))
    return releases_df.select(
        *_LINE, "release_no", "part_number", "customer_no", "amount"
    )


def last_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of the last release for each released order line."""
    return facts.last_releases(Erp.from_folder(spark, data_dir).releases)


def all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that qualify as sales, with no part or date filter."""
    sales_df = facts.get_sales(Erp.from_folder(spark, data_dir))
    return sales_df.select(*_LINE, "part_number", "ordered_at", "quantity", "amount")


def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's unit price as listed in the history and quoted price per whole unit."""
    return all_sales(spark, data_dir).select(
        *_LINE,
        money.unit_price("amount", "quantity").alias("listed_price"),
        money.quoted_price("amount", money.whole_units("quantity")).alias(
            "quoted_price"
        ),
    )


def price_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale used as the price basis for each part that has one."""
    sales_df = facts.get_sales(Erp.from_folder(spark, data_dir), since=Lookback().start)
    return (
        profile.select_latest_sales(sales_df)
        .filter("IsPriceBasis")
        .drop("IsPriceBasis")
    )
