"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for use in ``agg`` or alongside other columns."""
    return [F.expr(expression) for expression in expressions]


def coalesce_zero(value: Expression) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))
