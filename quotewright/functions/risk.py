"""Risk ratings based on the revenue at stake in a quote."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column

# The four risk levels and the lower bounds of the top three.
RISK_LEVELS = ("Low", "Medium", "High", "Very High")
POTENTIAL_REVENUE_BANDS = (1_000, 10_000, 50_000)
ANNUAL_REVENUE_BANDS = (10_000, 50_000, 250_000)


def risk_level(amount: Expression, thresholds: Sequence[int]) -> Column:
    """Map an amount to a risk level, using the thresholds as inclusive lower bounds."""
    amount = as_column(amount)
    rating = F.when(amount < thresholds[0], RISK_LEVELS[0])
    for level, upper_bound in zip(RISK_LEVELS[1:-1], thresholds[1:], strict=True):
        rating = rating.when(amount < upper_bound, level)
    return rating.when(amount.isNotNull(), RISK_LEVELS[-1])


def potential_revenue_risk(revenue: Expression) -> Column:
    """Return the risk level for a quote's potential revenue."""
    return risk_level(revenue, POTENTIAL_REVENUE_BANDS)


def annual_revenue_risk(total_revenue: Expression, calendar_years: int) -> Column:
    """Return the risk level for average annual revenue, scaling thresholds to avoid rounding."""
    return risk_level(
        total_revenue,
        [threshold * calendar_years for threshold in ANNUAL_REVENUE_BANDS],
    )
