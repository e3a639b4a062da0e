"""Helpers for tokenizing descriptions and sanitizing free text for export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column

# Matches any character outside the Char production of XML 1.0.
_INVALID_XML_CHARS = (
    r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
)


def words(text: Expression) -> Column:
    """Return the distinct lowercase ASCII alphanumeric tokens, in order of first occurrence."""
    normalized = F.lower(
        F.regexp_replace(F.coalesce(as_column(text), F.lit("")), "[^A-Za-z0-9]+", " ")
    )
    return F.array_distinct(F.array_remove(F.split(normalized, " "), ""))


def sanitize_text(text: Expression) -> Column:
    """Sanitize text so that it round-trips through CSV, JSON and XML.

    XML disallows most control characters and normalizes line endings, and many CSV readers treat
    empty strings as null. Invalid characters are therefore removed, line endings are converted to
    LF and empty strings become null.
    """
    xml_safe_text = F.regexp_replace(as_column(text), _INVALID_XML_CHARS, "")
    return F.nullif(F.regexp_replace(xml_safe_text, r"\r\n?", "\n"), F.lit(""))
