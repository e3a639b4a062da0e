"""Strict parsing of CSV text stored in a column.

Spark's CSV source assumes one schema for all files and silently repairs malformed quoting. Each
buyer uses a different schema, and truncated files must be rejected, so these expressions parse the
text instead. The splitting patterns use possessive quantifiers, so matching never backtracks or
overflows the stack, regardless of file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewright.functions.columns import Expression, as_column

_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD = f'{_UNCLOSED_QUOTED_FIELD}"'
_UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"(?:\r?\n|\z)"

_PLAIN_NUMBER = r"\A *(-?[0-9]{1,10}(?:\.[0-9]{1,5})?) *\z"


def strip_byte_order_mark(text: Expression) -> Column:
    """Remove the leading byte order mark that spreadsheet programs add."""
    return F.regexp_replace(as_column(text), r"\A\x{FEFF}", "")


def has_valid_quoting(text: Expression) -> Column:
    """Check that every quoted field is closed and followed by a comma or the end of the line."""
    return as_column(text).rlike(rf"\A(?:{_RECORD}{_LINE_END})*+\z")


def has_unclosed_quote(line: Expression) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return as_column(line).rlike(rf"\A(?:{_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z")


def split_records(text: Expression) -> Column:
    """Split correctly quoted CSV text into records, dropping line terminators and empty lines."""
    records = F.regexp_extract_all(as_column(text), F.lit(rf"\G({_RECORD}){_LINE_END}"))
    return F.array_remove(records, "")


def fields(record: Expression) -> Column:
    """Split a record into fields, preserving their quotes."""
    terminated = F.concat(as_column(record), F.lit(","))
    return F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD}),"))


def unquote(field: Expression) -> Column:
    """Strip enclosing quotes and unescape doubled quotes if the field starts with a quote."""
    field = as_column(field)
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_quantity(text: Expression) -> Column:
    """Parse a quantity as a decimal; return null for values like ``TBD``, ``5-10`` or ``1,200``."""
    return F.regexp_extract(as_column(text), _PLAIN_NUMBER, 1).try_cast("decimal(15,5)")
