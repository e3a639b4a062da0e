"""Normalization of part numbers, revisions, statuses and other codes to match ERP comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column

# ERP codes in normalized form.
CLOSED = "CLOSED"
RELEASED = "RELEASED"
DEFAULT_FACILITY = "DEFAULT"
PURCHASED = "Y"


def normalize_code(code: Expression) -> Column:
    """Uppercase a code and trim trailing spaces. Leading characters remain significant."""
    return (
        F.expr(normalized_sql(code))
        if isinstance(code, str)
        else F.upper(F.rtrim(code))
    )


def normalized_sql(code: str) -> str:
    """Return ``normalize_code`` as SQL, which is much faster to pass to Spark for many columns."""
    return f"upper(rtrim({code}))"


def strip_non_alphanumeric(code: Expression) -> Column:
    """Remove all characters except A-Z and 0-9 from a normalized code."""
    return F.regexp_replace(as_column(code), "[^A-Z0-9]", "")


def parent_label(part_number: Expression) -> Column:
    """Format an assembly's part number as the label preceding a component in the BOM report."""
    return F.concat(as_column(part_number), F.lit(" - "))
