"""Store scheduled revenue risk ratings by date and compare them between runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.errors import InputError
from quotewright.functions.columns import coalesce_zero
from quotewright.functions.dates import timestamp_ntz_literal, years_before
from quotewright.functions.money import safe_divide
from quotewright.functions.risk import annual_revenue_risk
from quotewright.plans import facts
from quotewright.plans.requests import part_keys
from quotewright.session import map_concurrently
from quotewright.settings import Lookback
from quotewright.sources import files
from quotewright.sources.erp import Erp
from quotewright.sources.formats import read_dataset, write_dataset
from quotewright.sources.scratch import scratch_path

RATING_SCHEMA = "part_number string, avg_revenue decimal(28,2), risk string"


def compute_revenue_ratings(erp: Erp, lookback: Lookback = Lookback()) -> DataFrame:
    """Compute each requested part's average annual revenue and risk rating at ``as_of``.

    Orders dated on or after ``as_of`` are excluded so that past runs are reproducible.
    """
    parts = part_keys(erp.rfq)
    revenue_by_part = (
        facts.get_sales(erp, parts=parts, since=lookback.start)
        .filter(F.col("ordered_at") < timestamp_ntz_literal(lookback.as_of))
        .groupBy("part_number")
        .agg(F.expr("sum(amount) AS revenue"))
    )
    revenue = coalesce_zero("revenue")
    num_years = len(lookback.calendar_years)
    return parts.join(revenue_by_part, "part_number", "left").select(
        "part_number",
        safe_divide(revenue, F.lit(num_years), places=2).alias("avg_revenue"),
        annual_revenue_risk(revenue, num_years).alias("risk"),
    )


def store_run(erp: Erp, folder: str, lookback: Lookback = Lookback()) -> None:
    """Write the ratings to their ``as_of`` date partition, overwriting only that partition."""
    write_dataset(
        compute_revenue_ratings(erp, lookback), _run_path(folder, lookback.as_of.date())
    )


def compare_risk_runs(
    spark: SparkSession, folder: str, old_date: date, new_date: date
) -> DataFrame:
    """Return the parts present in both stored runs whose risk rating changed."""

    def read_run(run_date: date, prefix: str) -> DataFrame:
        if not files.exists(spark, _run_path(folder, run_date)):
            raise InputError(f"There is no run of {run_date} in {folder}")
        ratings = read_dataset(spark, _run_path(folder, run_date), RATING_SCHEMA)
        return ratings.toDF("part_number", f"{prefix}_avg_revenue", f"{prefix}_risk")

    return (
        read_run(old_date, "old")
        .join(read_run(new_date, "new"), "part_number")
        .filter("old_risk <> new_risk")
        .select(
            "part_number", "old_avg_revenue", "new_avg_revenue", "old_risk", "new_risk"
        )
    )


def yearly_risk_changes(
    erp: Erp, folder: str, lookback: Lookback = Lookback()
) -> DataFrame:
    """Store the runs for ``as_of`` and one year earlier, and return the ratings that changed."""
    erp.require("rfq", *facts.SALES_TABLES)
    last_year = Lookback(years_before(lookback.as_of, 1), lookback.years)
    map_concurrently(
        erp.spark, lambda period: store_run(erp, folder, period), (last_year, lookback)
    )
    return compare_risk_runs(
        erp.spark, folder, last_year.as_of.date(), lookback.as_of.date()
    )


def risk_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested parts in ``data_dir`` whose revenue risk changed year over year."""
    return yearly_risk_changes(
        Erp.from_folder(spark, data_dir), scratch_path(spark, "risk-runs")
    )


def _run_path(folder: str, run_date: date) -> str:
    return files.join_path(folder, "ratings", f"as_of={run_date.isoformat()}")
