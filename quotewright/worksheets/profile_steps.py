"""Individual metrics and sections of the part profile."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.plans import profile, rendering
from quotewright.sources.erp import Erp


def build_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested part's build count."""
    return _piece(spark, data_dir, "TotalBuilds")


def revision_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each profile's builds-by-revision map into one row per revision."""
    return _piece(spark, data_dir, "explode(BuildsByRevision) AS (Revision, Builds)")


def mean_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested part's average cost across its revisions."""
    return _piece(spark, data_dir, "SQLCost")


def standard_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard cost selected for each requested part."""
    return _piece(spark, data_dir, "recentSTDcost")


def yearly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested part's average annual revenue."""
    return _piece(spark, data_dir, "AvgAnnualRevenue")


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested part's estimated margin with the underlying price and cost."""
    return _piece(spark, data_dir, "RecentUnitPrice", "SQLCost", "estimatedmargin")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested part's two risk ratings with the underlying revenue amounts."""
    return _piece(
        spark,
        data_dir,
        "PotentialRevenue",
        "RiskByPotential",
        "AvgAnnualRevenue",
        "RiskByAvgAnnual",
    )


def sales_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each profile's recent sales into one row per sale, with a zero-based index."""
    entries_df = _piece(
        spark, data_dir, "posexplode(RecentSalesOrders) AS (entry, sale)"
    )
    return entries_df.select("PartNumber", "entry", "sale.*")


def sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each requested part's recent sales as a text table."""
    recent_sales_df = _piece(spark, data_dir, "RecentSalesOrders")
    return recent_sales_df.select(
        "PartNumber",
        rendering.format_sales_table("RecentSalesOrders").alias("sales_table"),
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each requested part's JSON document without exporting it."""
    return rendering.render_profile_json(
        profile.part_profiles(Erp.from_folder(spark, data_dir))
    )


def price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, cost and margin for every part with a price or a cost, requested or not."""
    return profile.price_book(Erp.from_folder(spark, data_dir)).filter(
        "unit_price > 0 OR unit_cost <> 0"
    )


def _piece(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return profile.part_profiles(Erp.from_folder(spark, data_dir)).selectExpr(
        "PartNumber", *columns
    )
