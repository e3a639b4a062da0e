"""Shop workload analysis: daily job load and the most frequently built parts per year."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.plans import facts
from quotewright.plans.history import DUE_LOOKBACK_DAYS
from quotewright.settings import DEFAULT_AS_OF
from quotewright.sources.erp import Erp


def daily_job_load(
    erp: Erp, as_of: datetime = DEFAULT_AS_OF, days: int = DUE_LOOKBACK_DAYS
) -> DataFrame:
    """Count the active jobs, units and distinct parts on each day of the lookback window.

    A job is active from its release date to its due date. Instead of exploding it into one row per
    day, a sweep line adds its load on the first day and subtracts it after the last. A part is
    active while its running job count is positive. The final running sums operate on one row per
    calendar day, regardless of the number of jobs.
    """
    first_day = f"DATE '{(as_of - timedelta(days=days)).date()}'"
    job_intervals = (
        facts.filter_started_jobs(erp.jobs)
        .filter("released_at IS NOT NULL AND due_at IS NOT NULL")
        .selectExpr(
            "part_number",
            "quantity",
            f"greatest(datediff(released_at, {first_day}), 0) AS first",
            f"least(datediff(due_at, {first_day}), {days:d}) AS last",
        )
        .filter("first <= last")
    )
    part_deltas = (
        job_intervals.selectExpr(
            "part_number",
            "stack(2, first, 1, quantity, last + 1, -1, -quantity) AS (day, jobs, units)",
        )
        .groupBy("part_number", "day")
        .agg(*exprs("sum(jobs) AS jobs", "sum(units) AS units"))
        .selectExpr(
            "*", "sum(jobs) OVER (PARTITION BY part_number ORDER BY day) AS balance"
        )
        .selectExpr(
            "day",
            "jobs",
            "units",
            "if(part_number IS NULL, 0, int(balance > 0) - int(balance - jobs > 0)) AS parts",
        )
    )
    date_spine = erp.spark.range(0, days + 1, numPartitions=1).selectExpr(
        "int(id) AS day", "0 AS jobs", "0 AS units", "0 AS parts"
    )
    return (
        part_deltas.unionByName(date_spine)
        .filter(F.col("day") <= days)
        .groupBy("day")
        .agg(*exprs("sum(jobs) AS jobs", "sum(units) AS units", "sum(parts) AS parts"))
        .selectExpr(
            f"date_add({first_day}, day) AS work_day",
            "sum(jobs) OVER (ORDER BY day) AS job_count",
            "CAST(sum(units) OVER (ORDER BY day) AS decimal(28,5)) AS units",
            "sum(parts) OVER (ORDER BY day) AS part_count",
        )
    )


def most_built_parts(erp: Erp, share: float = 0.002) -> DataFrame:
    """Find the parts with at least ``share`` of a year's jobs, using approximate counts.

    Only one frequent-items sketch per year is shuffled. It overestimates by less than a quarter of
    ``share``, so a threshold of three quarters gives no false negatives and excludes every part
    with less than half of ``share``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, got {share}")
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    return (
        facts.filter_started_jobs(erp.jobs)
        .filter("part_number IS NOT NULL AND released_at IS NOT NULL")
        .groupBy(F.expr("year(released_at) AS release_year"))
        .agg(
            *exprs(
                "count(*) AS year_jobs",
                f"approx_top_k(part_number, {top_k}, {max_items_tracked}) AS frequent",
            )
        )
        .selectExpr(
            "release_year",
            "inline(frequent) AS (part_number, approx_jobs)",
            "year_jobs",
        )
        .filter(F.col("approx_jobs") >= F.col("year_jobs") * (0.75 * share))
    )


def daily_job_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily job load over the 1,500-day lookback window for a data folder."""
    return daily_job_load(Erp.from_folder(spark, data_dir))


def most_built_parts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently built parts per year in a data folder."""
    return most_built_parts(Erp.from_folder(spark, data_dir))
