"""Render part profiles as JSON documents or human-readable text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column
from quotewright.plans.profile import part_profiles
from quotewright.settings import Lookback
from quotewright.sources.erp import Erp

# Sales table layout. The extra tabs align the values under the longer column headers.
_TABLE_HEADING = "OrderDate\tOrderedQty\tSalesOrderNumber\tUnitPrice\n"
_TABLE_LINE = "%s\t%s\t\t%s\t\t\t%s\n"
_MISSING = "N/A"

_TEXT = (
    "Part %s\n"
    "Builds: %s in the last %s years, at an average unit cost of %s\n"
    "Sales lines in that time: %s. The newest:\n"
    "%s"
)


def render_profile_json(profiles: DataFrame) -> DataFrame:
    """Serialize each profile to a JSON object in ``summary_json``, including null fields."""
    fields = [name for name in profiles.columns if name != "SalesLines"]
    document = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return profiles.select("PartNumber", document.alias("summary_json"))


def format_sales_table(recent_sales: Expression) -> Column:
    """Format a profile's recent sales as a tab-separated table with a header row."""

    def format_line(sale: Column) -> Column:
        order_no = F.when(sale["SONumber"] != "", sale["SONumber"]).otherwise(_MISSING)
        cells = (sale["OrderDate"], sale["Qty"], order_no, sale["UnitPrice"])
        return F.format_string(_TABLE_LINE, *(cell.cast("string") for cell in cells))

    lines = F.transform(as_column(recent_sales), format_line)
    return F.concat(F.lit(_TABLE_HEADING), F.array_join(lines, ""))


def render_profile_texts(
    profiles: DataFrame, lookback: Lookback = Lookback()
) -> DataFrame:
    """Render each profile as a short ``summary_text``, alongside the metrics it reports."""
    text = F.format_string(
        _TEXT,
        "PartNumber",
        "TotalBuilds",
        F.lit(lookback.years),
        F.col("SQLCost").cast("string"),
        "SalesLines",
        "sales_table",
    )
    return profiles.select(
        "PartNumber",
        "TotalBuilds",
        "SQLCost",
        "SalesLines",
        format_sales_table("RecentSalesOrders").alias("sales_table"),
    ).withColumn("summary_text", text)


def part_summary_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text summary for each requested part in ``data_dir``."""
    return render_profile_texts(part_profiles(Erp.from_folder(spark, data_dir)))
