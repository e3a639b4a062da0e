"""Input table schemas, mapping ERP source columns to the canonical names used in analyses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from quotewright.errors import InputError
from quotewright.functions.codes import normalized_sql


@dataclass(frozen=True)
class FieldType:
    """A logical type: its target SQL type and the source types that may be cast to it."""

    sql_type: str
    accepts: tuple[type[DataType], ...]
    is_code: bool = False


_STRINGS = (StringType, CharType, VarcharType)

TEXT = FieldType("string", _STRINGS)
CODE = FieldType("string", _STRINGS, is_code=True)
NUMBER = FieldType("bigint", (IntegralType,))
MONEY = FieldType("decimal(17,5)", (NumericType,))
QUANTITY = FieldType("decimal(15,5)", (NumericType,))
TIME = FieldType("timestamp_ntz", (TimestampNTZType, TimestampType, DateType))


@dataclass(frozen=True)
class Field:
    """Maps a source column (``stored``) to its canonical ``name``. May be absent if optional."""

    stored: str
    name: str
    kind: FieldType
    optional: bool = False


_ITEM_KEY = (
    Field("fpartno", "part_number", CODE),
    Field("frev", "revision", CODE),
    Field("fac", "facility", CODE),
)
_POSITION = (
    Field("fparent", "parent", CODE),
    Field("fparentrev", "parent_rev", CODE),
    Field("fcomponent", "component", CODE),
    Field("fcomprev", "component_rev", CODE),
    Field("fqty", "quantity", QUANTITY),
)
_JOB_NUMBER = Field("fjobno", "job_no", TEXT)
_JOB = (
    _JOB_NUMBER,
    Field("fpartno", "part_number", CODE),
    Field("fpartrev", "revision", CODE),
    Field("fstatus", "status", CODE),
    Field("fquantity", "quantity", QUANTITY),
    Field("fcus_id", "customer_no", TEXT),
    Field("fact_rel", "released_at", TIME),
    Field("fddue_date", "due_at", TIME),
)
_COSTS = (
    Field("flabact", "labor", MONEY),
    Field("fmatlact", "material", MONEY),
    Field("fovhdact", "overhead", MONEY),
    Field("fsetupact", "setup", MONEY),
    Field("fsubact", "subcontract", MONEY),
    Field("fothract", "other", MONEY),
)
_ORDER_NUMBER = Field("fsono", "order_no", TEXT)
_ORDER_LINE = Field("fenumber", "order_line", TEXT)
_CHANGE = (
    Field("change_id", "change_id", NUMBER),
    Field("changed_at", "changed_at", TIME),
)

TABLES: dict[str, tuple[Field, ...]] = {
    "inmast": (
        *_ITEM_KEY,
        Field("fdescript", "description", TEXT),
        Field("fcpurchase", "purchased", CODE),
        Field("fprice", "base_price", MONEY),
        Field("fstdcost", "standard_cost", MONEY),
        Field("fonhand", "on_hand", QUANTITY),
        Field("fonorder", "on_order", QUANTITY),
        Field("fbook", "booked", QUANTITY),
        Field("fdisplcost", "unit_labor", MONEY),
        Field("fdispmcost", "unit_material", MONEY),
        Field("fdispocost", "unit_overhead", MONEY),
    ),
    "inboms": _POSITION,
    "draft_boms": _POSITION,
    "jomast": _JOB,
    "jopact": (_JOB_NUMBER, *_COSTS),
    "somast": (
        _ORDER_NUMBER,
        Field("fcustno", "customer_no", TEXT),
        Field("fcompany", "customer_name", TEXT),
        Field("forderdate", "ordered_at", TIME),
    ),
    "soitem": (
        _ORDER_NUMBER,
        _ORDER_LINE,
        Field("fpartno", "part_number", CODE),
        Field("fpartrev", "revision", CODE),
        Field("fcitemstatus", "status", CODE),
        Field("fquantity", "quantity", QUANTITY),
        Field("fprice", "line_price", MONEY),
    ),
    "sorels": (
        _ORDER_NUMBER,
        _ORDER_LINE,
        Field("frelease", "release_no", TEXT),
        Field("fnetprice", "amount", MONEY),
    ),
    "inmast_changes": (*_CHANGE, *_ITEM_KEY, Field("fstdcost", "standard_cost", MONEY)),
    "job_changes": (
        *_CHANGE,
        Field("op", "op", TEXT),
        Field("sent_at", "sent_at", TIME),
        *_JOB,
        *_COSTS,
    ),
    "rfq": (
        Field("line_no", "line_no", NUMBER),
        Field("quote_no", "quote_no", NUMBER, optional=True),
        Field("customer_no", "customer_no", TEXT, optional=True),
        Field("received_at", "received_at", TIME, optional=True),
        Field("part_number", "part_number", CODE),
        Field("revision", "revision", CODE, optional=True),
        Field("quantity", "quantity", QUANTITY, optional=True),
        Field("description", "description", TEXT, optional=True),
    ),
    "rfq_files": (
        Field("file_id", "file_id", NUMBER),
        Field("file_name", "file_name", TEXT),
        Field("csv_text", "csv_text", TEXT),
    ),
}

# The tables of the ERP database itself, as opposed to its change feeds and the RFQs.
ERP_TABLES = ("inmast", "inboms", "jomast", "jopact", "somast", "soitem", "sorels")

# Tables with a part number in fpartno, and their child tables mapped to (parent, join keys).
PART_TABLES = ("inmast", "jomast", "soitem")
DEPENDENT_TABLES = {
    "jopact": ("jomast", ("fjobno",)),
    "somast": ("soitem", ("fsono",)),
    "sorels": ("soitem", ("fsono", "fenumber")),
}

# The part lookup column for each table. BOM lines are looked up by their parent assembly.
PART_COLUMNS = {**dict.fromkeys(PART_TABLES, "fpartno"), "inboms": "fparent"}

# The date columns used to filter jobs and orders to a lookback window.
DATE_COLUMNS = {"jomast": "fact_rel", "somast": "forderdate"}


def stored_schema(table: str) -> str:
    """Return a table's schema as a DDL string, using the source column names."""
    return ", ".join(f"{field.stored} {field.kind.sql_type}" for field in TABLES[table])


def check_columns(table: str, df: DataFrame) -> None:
    """Raise ``InputError`` listing any missing required columns and incompatible column types."""
    column_types = {column.name.lower(): column.dataType for column in df.schema}
    errors = []
    for field in TABLES[table]:
        actual = column_types.get(field.stored)
        if actual is None and not field.optional:
            errors.append(f"{field.stored} is missing")
        elif actual is not None and not isinstance(actual, field.kind.accepts):
            errors.append(
                f"{field.stored} is {actual.simpleString()}, not {field.kind.sql_type}"
            )
    if errors:
        raise InputError(
            f"Table {table}: {'; '.join(errors)}. It has: {', '.join(column_types)}"
        )


def conform(
    table: str, df: DataFrame, *, normalize: bool = True, rename: bool = True
) -> DataFrame:
    """Validate ``df`` against a table's schema, then select and cast the declared columns.

    By default, codes are normalized and columns are renamed to their canonical names. Streaming
    DataFrames are also supported.
    """
    check_columns(table, df)
    input_columns = {name.lower() for name in df.columns}

    def build_select_expr(field: Field) -> str:
        source = field.stored if field.stored in input_columns else "NULL"
        expr = f"CAST({source} AS {field.kind.sql_type})"
        if normalize and field.kind.is_code:
            expr = normalized_sql(expr)
        return f"{expr} AS {field.name if rename else field.stored}"

    return df.selectExpr(*map(build_select_expr, TABLES[table]))
