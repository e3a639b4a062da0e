"""Definitions of builds, costed jobs and sales, shared by all analyses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.codes import CLOSED, RELEASED
from quotewright.functions.dates import timestamp_ntz_literal
from quotewright.functions.money import safe_divide, total_cost, unit_cost
from quotewright.operators.joins import semi_join_reduce, prefilter_if_broadcastable
from quotewright.operators.ranking import first_per_group
from quotewright.sources.erp import Erp

JOB_TABLES = ("jomast", "jopact")
SALES_TABLES = ("somast", "soitem", "sorels")
HISTORY_TABLES = ("inmast", *JOB_TABLES, *SALES_TABLES)

ORDER_LINE_KEY = ["order_no", "order_line"]


def filter_started_jobs(jobs: DataFrame) -> DataFrame:
    """Keep only jobs that entered production, meaning their status is closed or released."""
    return jobs.filter(f"status IN ('{CLOSED}', '{RELEASED}')")


def get_builds(erp: Erp, since: datetime) -> DataFrame:
    """Return started jobs released at or after ``since``."""
    return filter_started_jobs(erp.jobs).filter(
        F.col("released_at") >= timestamp_ntz_literal(since)
    )


def with_costs(erp: Erp, jobs: DataFrame, how: str = "left") -> DataFrame:
    """Add the six cost buckets and ``total_cost``. An inner join drops jobs without a cost row.

    The total is computed before the join, so most analyses shuffle one column instead of six.
    """
    costs = erp.job_costs.withColumn("total_cost", total_cost())
    if how == "left":
        # Spark can broadcast a small jobs table in an inner join, but not in a left join.
        costs = prefilter_if_broadcastable(costs, jobs.select("job_no"))
    return jobs.join(costs, "job_no", how)


def get_costed_jobs(erp: Erp, after: datetime | None = None) -> DataFrame:
    """Return closed jobs with a part, release date, positive quantity and complete costs.

    Adds ``total_cost`` and ``unit_cost`` for use in cost statistics. If ``after`` is given, only
    jobs released strictly later are included.
    """
    jobs = erp.require(*JOB_TABLES).jobs.filter(
        f"status = '{CLOSED}' AND quantity > 0"
        " AND part_number IS NOT NULL AND released_at IS NOT NULL"
    )
    if after is not None:
        jobs = jobs.filter(F.col("released_at") > timestamp_ntz_literal(after))
    costed_jobs = with_costs(erp, jobs, "inner").filter("total_cost IS NOT NULL")
    return costed_jobs.withColumn("unit_cost", unit_cost())


def with_dated_header(
    erp: Erp, lines: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Add customer and date to order lines, dropping those whose header is missing or undated."""
    ordered_at = F.col("ordered_at")
    date_filter = (
        ordered_at.isNotNull()
        if since is None
        else ordered_at >= timestamp_ntz_literal(since)
    )
    return lines.join(erp.orders.filter(date_filter), "order_no")


def get_dated_order_lines(erp: Erp, since: datetime | None = None) -> DataFrame:
    """Return order lines of any status, released or not, joined to their dated header."""
    return with_dated_header(erp, erp.order_lines, since)


def get_all_releases(erp: Erp) -> DataFrame:
    """Return all releases, inner-joined to their order line and header."""
    return erp.releases.join(
        erp.order_lines.join(erp.orders, "order_no"), ORDER_LINE_KEY
    )


def last_releases(releases: DataFrame) -> DataFrame:
    """Return the ``amount`` of each order line's highest-numbered release.

    Later releases supersede earlier ones, so amounts are never summed. Ties on release number are
    broken by the largest amount.
    """
    latest = first_per_group(
        releases, ORDER_LINE_KEY, [F.desc("release_no"), F.desc("amount")]
    )
    return latest.select(*ORDER_LINE_KEY, "amount")


def get_sales(
    erp: Erp, *, parts: DataFrame | None = None, since: datetime | None = None
) -> DataFrame:
    """Return dated, released order lines that have a part number, with the last release amount."""
    lines = erp.require(*SALES_TABLES).order_lines.filter("part_number IS NOT NULL")
    releases = erp.releases
    if parts is not None:
        lines = semi_join_reduce(lines, parts)
        releases = prefilter_if_broadcastable(releases, lines.select(*ORDER_LINE_KEY))
    return with_dated_header(erp, lines, since).join(
        last_releases(releases), ORDER_LINE_KEY
    )


def filter_priced_sales(sales: DataFrame) -> DataFrame:
    """Filter out free items, returns and credits, and add the unit ``price``."""
    return sales.filter("quantity > 0 AND amount > 0").withColumn(
        "price", safe_divide("amount", "quantity")
    )
