"""Forecast the quarterly unit cost of each regularly built part.

A forecast evaluates the part's cost curve at mid-quarter and at its average lot size. The curve
is fitted on individual jobs, because quarterly costs also fluctuate with the lot sizes that
happened to be ordered.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.functions.dates import (
    timestamp_ntz_literal,
    quarter_start,
    years_before,
)
from quotewright.models import cost_curves, fitting
from quotewright.plans import facts
from quotewright.plans.costs import quarterly_costs
from quotewright.settings import DEFAULT_AS_OF
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize, materialize_measured, scratch_path


def train(
    erp: Erp,
    model_dir: str,
    first_quarter: datetime = years_before(DEFAULT_AS_OF, 1),
    horizon: int = 4,
    min_quarters: int = 4,
) -> DataFrame:
    """Forecast ``horizon`` quarters, starting with the one that contains ``first_quarter``.

    Training uses only earlier jobs, and a part needs jobs in at least ``min_quarters`` earlier
    quarters. If a forecast quarter already has jobs, its ``actual_cost`` is included, and the
    evaluation compares the error with a naive baseline that repeats the last quarter's cost.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    start = quarter_start(timestamp_ntz_literal(first_quarter))
    jobs = materialize(
        facts.get_costed_jobs(erp)
        .filter("total_cost > 0")
        .select("part_number", "quantity", "released_at", "setup", "total_cost")
    )
    is_training = F.to_date("released_at") < start
    eligible_parts = (
        quarterly_costs(jobs.filter(is_training))
        .groupBy("part_number")
        .agg(
            *exprs(
                "count(*) AS quarters", "max_by(unit_cost, quarter_start) AS last_cost"
            )
        )
        .filter(F.col("quarters") >= min_quarters)
    )
    forecast_quarters = F.sequence(
        start, F.add_months(start, 3 * (horizon - 1)), F.expr("INTERVAL 3 MONTHS")
    )
    mid_quarter = fitting.years_since(first_quarter, "date_add(quarter_start, 45)")
    forecasts, metrics = materialize_measured(
        eligible_parts.join(
            cost_curves.fit_curves(jobs.filter(is_training), first_quarter),
            "part_number",
        )
        .withColumn("quarter_start", F.explode(forecast_quarters))
        .withColumn("forecast_cost", cost_curves.unit_cost_at(mid_quarter, "lot_size"))
        .join(
            quarterly_costs(jobs.filter(~is_training)),
            ["part_number", "quarter_start"],
            "left",
        )
        .selectExpr(
            "part_number",
            "quarter_start",
            "forecast_cost",
            "unit_cost AS actual_cost",
            "last_cost",
        ),
        known_quarters=F.expr("count(actual_cost)"),
        model_error=fitting.median_relative_error("forecast_cost", "actual_cost"),
        baseline_error=fitting.median_relative_error("last_cost", "actual_cost"),
    )
    fitting.report_evaluation(erp.spark, model_dir, metrics)
    return forecasts.drop("last_cost")


def cost_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last four quarters in ``data_dir``, training on prior years."""
    return train(Erp.from_folder(spark, data_dir), scratch_path(spark, "cost-forecast"))
