"""Intermediate steps from RFQ lines to parts, items and BOM positions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions import codes, money
from quotewright.operators.joins import skew_join, semi_join
from quotewright.plans import bom_explosion, matching, requests
from quotewright.settings import DEFAULT_AS_OF
from quotewright.sources.erp import Erp

_ITEM = ("part_number", "revision", "facility")


def part_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw RFQ part number with its normalized form."""
    raw_df = (
        Erp.from_folder(spark, data_dir)
        .stored("rfq")
        .selectExpr("part_number AS typed")
    )
    return raw_df.distinct().withColumn("part_number", codes.normalize_code("typed"))


def lines_with_part_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFQ lines that have a part number."""
    lines_df = requests.lines_with_part(Erp.from_folder(spark, data_dir).rfq)
    return lines_df.select("line_no", "part_number")


def line_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each RFQ line's requested quantity and its quoted quantity in whole units."""
    units = money.whole_units("quantity").alias("units")
    return Erp.from_folder(spark, data_dir).rfq.select("line_no", "quantity", units)


def part_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct part numbers used to filter the histories."""
    return requests.part_keys(Erp.from_folder(spark, data_dir).rfq)


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first RFQ line per part, which sets the profile's revision and quantity."""
    rfq_df = Erp.from_folder(spark, data_dir).rfq
    keys_df = requests.first_request_per_part(rfq_df).selectExpr(
        "FirstLineNo AS line_no"
    )
    return semi_join(rfq_df, keys_df).select(
        "part_number", "line_no", "quote_no", "revision", "quantity"
    )


def item_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item master as used by the analyses, with normalized column names."""
    return Erp.from_folder(spark, data_dir).items


def items_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's base price and standard cost, rounded to cents as in a profile."""
    amounts = (
        money.round_money(name).alias(name) for name in ("base_price", "standard_cost")
    )
    return item_master(spark, data_dir).select(*_ITEM, *amounts)


def quoted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item master rows that match a requested part number and revision."""
    erp = Erp.from_folder(spark, data_dir)
    requested_df = erp.rfq.select("part_number", "revision").distinct()
    return semi_join(erp.items, requested_df).select(*_ITEM, "description")


def items_with_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the part match for every part in the item master, requested or not."""
    erp = Erp.from_folder(spark, data_dir)
    return matching.part_match(erp, erp.items.select("part_number").distinct())


def made_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that the BOM report treats as manufactured in house."""
    return bom_explosion.filter_manufactured_items(item_master(spark, data_dir)).select(
        *_ITEM
    )


def bom_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated BOM rows."""
    return Erp.from_folder(spark, data_dir).bom.distinct()


def labelled_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BOM positions with the parent formatted as in the BOM report."""
    return bom_positions(spark, data_dir).withColumn(
        "parent", codes.parent_label("parent")
    )


def costed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-level BOM: each assembly's direct manufactured components with costs."""
    erp = Erp.from_folder(spark, data_dir)
    since = DEFAULT_AS_OF - timedelta(days=bom_explosion.COST_LOOKBACK_DAYS)
    costs_df = bom_explosion.component_costs(erp, since)
    costed_df = skew_join(
        erp.bom.distinct(), costs_df, bom_explosion.COMPONENT, "inner"
    )
    return costed_df.select(*erp.bom.columns, "standard_cost", "average_cost")


def level_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exploded BOM positions per quoted assembly and level."""
    exploded_df = bom_explosion.explode_bom(Erp.from_folder(spark, data_dir)).rows
    return exploded_df.groupBy("root_part", "root_rev", "level").count()
