"""Exact decimal arithmetic for costs, prices and margins. Every result is rounded once, half up."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column, coalesce_zero

# The six categories of actual cost booked on a job.
COST_BUCKETS = ("labor", "material", "overhead", "setup", "subcontract", "other")

# With an operand of this type, Spark rounds a quotient or product to exactly six decimal places.
# Shifting the decimal point first applies that single rounding at a different scale. Rounding the
# result afterwards would cause double rounding errors for values just below a midpoint.
_WIDE_DECIMAL_TYPE = "decimal(38,6)"
_WIDE_DECIMAL_SCALE = 6


def safe_divide(
    numerator: Expression, denominator: Expression, places: int = 6
) -> Column:
    """Divide and round to ``places`` decimals (at most six); return null for a zero denominator."""
    numerator = as_column(numerator).cast(_WIDE_DECIMAL_TYPE)
    denominator = as_column(denominator)
    scale_factor = 10 ** (_WIDE_DECIMAL_SCALE - places)
    if scale_factor == 1:
        quotient = F.try_divide(numerator, denominator)
    else:
        quotient = F.try_divide(numerator, denominator * scale_factor) * scale_factor
    return quotient.cast(f"decimal(28,{places})")


def scaled_quantity(quantity: Expression, factor: Expression) -> Column:
    """Multiply a quantity by a factor, rounding to the five decimal places used for quantities."""
    shifted_quantity = (as_column(quantity) * Decimal("0.1")).cast(_WIDE_DECIMAL_TYPE)
    return (shifted_quantity * as_column(factor) * 10).cast("decimal(28,5)")


def exact_mean(value: Expression) -> Column:
    """Average a group's non-null values to six decimal places; return null if there are none."""
    value = as_column(value)
    return safe_divide(F.sum(value), F.count(value))


def array_sum(amounts: Expression) -> Column:
    """Sum an array of non-null amounts to six decimal places; return 0 if it is empty."""
    return F.aggregate(
        as_column(amounts),
        F.lit(0).cast(_WIDE_DECIMAL_TYPE),
        lambda acc, x: (acc + x).cast(_WIDE_DECIMAL_TYPE),
    )


def round_money(amount: Expression) -> Column:
    """Round an amount to the nearest cent."""
    return as_column(amount).cast("decimal(28,2)")


def whole_units(quantity: Expression) -> Column:
    """Truncate a quantity toward zero to whole units, treating null as 0."""
    return coalesce_zero(as_column(quantity).cast("bigint"))


def total_cost() -> Column:
    """Sum a job's six cost buckets; return null if any bucket is null."""
    # The sum always fits in 18 digits, the maximum decimal precision that Spark stores in a long.
    return F.expr(f"CAST({' + '.join(COST_BUCKETS)} AS decimal(18,5))")


def booked_cost() -> Column:
    """Sum the costs booked to date in a job's six cost buckets, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({bucket}, 0)" for bucket in COST_BUCKETS))


def unit_cost(
    total: Expression = "total_cost", quantity: Expression = "quantity"
) -> Column:
    """Return a job's cost per unit produced, or null if the total is null or the quantity is 0."""
    return safe_divide(total, quantity)


def unit_price(amount: Expression, quantity: Expression) -> Column:
    """Return an order line's amount per unit ordered, or 0 if the quantity is 0."""
    quantity = as_column(quantity)
    return F.when(quantity == 0, 0).otherwise(safe_divide(amount, quantity))


def quoted_price(amount: Expression, units: Expression) -> Column:
    """Return the quoted price per whole unit, rounded to cents; 0 unless ``units`` is positive."""
    units = as_column(units)
    return F.when(units > 0, safe_divide(amount, units, places=2)).otherwise(0)


def extended_value(quantity: Expression, price: Expression) -> Column:
    """Multiply quantity by price without rounding."""
    return as_column(quantity) * as_column(price)


def margin(cost: Expression, revenue: Expression) -> Column:
    """Return the gross margin ratio to two decimal places; 0 unless revenue is positive."""
    revenue = as_column(revenue)
    return F.when(
        revenue > 0, safe_divide(revenue - as_column(cost), revenue, places=2)
    ).otherwise(0)
