"""Manufacturing and sales history reports.

Where a function takes ``parts``, it is a DataFrame of distinct normalized ``part_number`` values
and defaults to the parts on the RFQ. The part filter is pushed down to a database or snapshot.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, exprs
from quotewright.functions.dates import timestamp_ntz_literal
from quotewright.functions.money import extended_value, unit_cost, unit_price
from quotewright.operators.joins import semi_join_reduce, prefilter_if_broadcastable
from quotewright.plans import facts
from quotewright.plans.requests import scope_to_parts
from quotewright.settings import DEFAULT_AS_OF, Lookback
from quotewright.sources.erp import Erp

# Default lookback period for the jobs due report.
DUE_LOOKBACK_DAYS = 1500

_JOB_COLUMNS = (
    "job_no AS JobNumber",
    "part_number AS PartNumber",
    "revision AS Revision",
    "due_at AS DueDate",
    "quantity AS Quantity",
    "customer_no AS Customer",
    "status AS Status",
)
_SHOP_COSTS = (
    "labor AS Labor",
    "material AS Material",
    "overhead AS Overhead",
    "setup AS Setup",
)
_ORDER_COLUMNS = (
    "order_no AS SalesOrderNumber",
    "customer_no AS CustomerNumber",
    "customer_name AS CustomerName",
    "part_number AS PartNumber",
)
_LINE_COLUMNS = ("status AS ItemStatus", "quantity AS OrderedQty")


def manufacturing_history(
    erp: Erp, parts: DataFrame | None = None, lookback: Lookback = Lookback()
) -> DataFrame:
    """Return the parts' closed and released jobs in the lookback period, with their costs.

    Jobs without recorded costs are included. The total is null if any cost bucket is missing,
    because a partial sum would understate the cost.
    """
    erp, parts = scope_to_parts(erp, parts, lookback.start)
    jobs = semi_join_reduce(facts.get_builds(erp, lookback.start), parts)
    return facts.with_costs(erp, jobs).select(
        *exprs(*_JOB_COLUMNS, "released_at AS ReleaseDate"),
        *exprs(*_SHOP_COSTS, "subcontract AS Subcontract", "other AS Other"),
        F.expr("CAST(total_cost AS decimal(28,5)) AS TotalCost"),
        unit_cost().alias("UnitCost"),
    )


def sales_history(
    erp: Erp, parts: DataFrame | None = None, lookback: Lookback = Lookback()
) -> DataFrame:
    """Return the parts' order lines in the lookback period, with customer, value and unit price."""
    erp, parts = scope_to_parts(erp, parts, lookback.start)
    return facts.get_sales(erp, parts=parts, since=lookback.start).select(
        *exprs(*_ORDER_COLUMNS, "revision AS Revision", *_LINE_COLUMNS),
        unit_price("amount", "quantity").alias("UnitPrice"),
        *exprs("amount AS TotalValue", "ordered_at AS OrderDate"),
    )


def builds_by_revision(
    erp: Erp, parts: DataFrame | None = None, lookback: Lookback = Lookback()
) -> DataFrame:
    """Count builds by part and revision. ``TotalBuilds`` includes jobs with a null revision."""
    erp, parts = scope_to_parts(erp, parts, lookback.start)
    return (
        prefilter_if_broadcastable(facts.get_builds(erp, lookback.start), parts)
        .groupBy("part_number", "revision")
        .agg(F.expr("count(*) AS Builds"))
        .withColumn(
            "TotalBuilds", F.sum("Builds").over(Window.partitionBy("part_number"))
        )
        .join(parts, "part_number", "left_semi")
        .filter("revision IS NOT NULL")
        .selectExpr(
            "part_number AS PartNumber", "revision AS Revision", "Builds", "TotalBuilds"
        )
    )


def jobs_due(
    erp: Erp,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = DUE_LOOKBACK_DAYS,
    condition: Expression | None = None,
) -> DataFrame:
    """Return closed and released jobs for all parts, due in the last ``days`` days or later.

    ``condition`` is an optional filter on the output columns.
    """
    due_filter = F.col("due_at") >= timestamp_ntz_literal(as_of - timedelta(days=days))
    jobs = facts.with_costs(erp, facts.filter_started_jobs(erp.jobs).filter(due_filter))
    report = jobs.selectExpr(*_JOB_COLUMNS, *_SHOP_COSTS, "subcontract AS Sub")
    return report if condition is None else report.filter(condition)


def sales_releases(erp: Erp, condition: Expression | None = None) -> DataFrame:
    """Return all order line releases, optionally filtered by ``condition`` on the output columns.

    Unlike ``sales_history``, this report treats a release's amount as a unit price.
    """
    report = facts.get_all_releases(erp).select(
        *exprs(*_ORDER_COLUMNS, *_LINE_COLUMNS, "amount AS UnitPrice"),
        extended_value("quantity", "amount").alias("TotalValue"),
        F.expr("ordered_at AS OrderDate"),
    )
    return report if condition is None else report.filter(condition)


def manufacturing_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five years of jobs for the requested parts in ``data_dir``."""
    return manufacturing_history(
        Erp.from_folder(spark, data_dir).require("rfq", *facts.JOB_TABLES)
    )


def sales_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five years of sales for the requested parts in ``data_dir``."""
    return sales_history(
        Erp.from_folder(spark, data_dir).require("rfq", *facts.SALES_TABLES)
    )


def builds_by_revision_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return build counts by revision for the requested parts in ``data_dir``."""
    return builds_by_revision(Erp.from_folder(spark, data_dir).require("rfq", "jomast"))


def jobs_due_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs in ``data_dir`` due in the last 1,500 days or later."""
    return jobs_due(Erp.from_folder(spark, data_dir).require(*facts.JOB_TABLES))


def sales_releases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order releases in ``data_dir``."""
    return sales_releases(Erp.from_folder(spark, data_dir).require(*facts.SALES_TABLES))
