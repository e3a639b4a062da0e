"""Model each part's cost as a function of lot size and date. The other cost models build on this.

Job cost is a setup cost per lot plus a cost per piece. The piece cost follows a per-part
exponential trend, since learning effects make some parts cheaper while others get more expensive.
A trend fitted on few or closely spaced jobs is unreliable, so it is shrunk toward the global drift.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column, exprs
from quotewright.models import fitting
from quotewright.sources.scratch import materialize_measured

CURVE_SCHEMA = """part_number string, jobs bigint, lot_size double, piece_cost double,
    piece_trend double, setup_cost double, setup_trend double"""

# Prior weight of the global drift: equal to eight jobs, each a year from the part's mean job date.
_DRIFT_WEIGHT = 8


def fit_curves(jobs: DataFrame, origin: datetime, **extra_aggs: Column) -> DataFrame:
    """Fit one cost curve per part from the costed ``jobs``, with costs as of ``origin``.

    ``extra_aggs`` are additional per-part aggregates, computed in the same pass.
    """
    regr_args = "log_piece_cost, years"
    features_df = jobs.withColumns(
        {
            "years": fitting.years_since(origin, "released_at"),
            "log_piece_cost": F.expr("ln(double(total_cost - setup) / quantity)"),
        }
    )
    part_stats, global_stats = materialize_measured(
        features_df.groupBy("part_number").agg(
            *exprs(
                "count(*) AS jobs",
                "avg(double(quantity)) AS lot_size",
                "avg(years) AS middle",
            ),
            *exprs(
                *(
                    f"regr_{name}({regr_args}) AS {name}"
                    for name in ("avgx", "avgy", "sxx", "sxy")
                )
            ),
            fitting.robust_mean("setup").alias("setup"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        ),
        # Use only within-part variation, so a shift in the part mix is not mistaken for drift.
        drift=F.expr("coalesce(sum(sxy) / (sum(sxx) + 1), 0)"),
    )
    drift = F.lit(global_stats["drift"])
    trend = (F.col("sxy") + drift * _DRIFT_WEIGHT) / (F.col("sxx") + _DRIFT_WEIGHT)
    return part_stats.select(
        "part_number",
        "jobs",
        "lot_size",
        fitting.bounded_exp(F.col("avgy") - trend * F.col("avgx")).alias("piece_cost"),
        F.coalesce(trend, drift).alias("piece_trend"),
        fitting.bounded_exp(F.log("setup") - drift * F.col("middle")).alias(
            "setup_cost"
        ),
        drift.alias("setup_trend"),
        *extra_aggs,
    )


def piece_cost_at(years: Expression) -> Column:
    """Return a curve's cost per piece at ``years`` from its origin."""
    return F.col("piece_cost") * fitting.bounded_exp(
        F.col("piece_trend") * as_column(years)
    )


def setup_cost_at(years: Expression) -> Column:
    """Return a curve's setup cost per lot at ``years`` from its origin."""
    return F.col("setup_cost") * fitting.bounded_exp(
        F.col("setup_trend") * as_column(years)
    )


def unit_cost_at(years: Expression, lot_size: Expression) -> Column:
    """Return a curve's unit cost for a positive ``lot_size``. The result is finite and positive."""
    return piece_cost_at(years) + setup_cost_at(years) / as_column(lot_size)
