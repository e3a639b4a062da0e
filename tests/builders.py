"""Build test input tables from row dicts keyed by normalized column name."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quotewright import Erp
from quotewright.functions.money import COST_BUCKETS
from quotewright.sources.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "decimal(17,5)": pa.decimal128(17, 5),
    "decimal(15,5)": pa.decimal128(15, 5),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Convert rows to the source schema. Missing values are null; timestamps may be ISO strings."""
    columns = {}
    for field in TABLES[table]:
        dtype = _ARROW_TYPES[field.kind.sql_type]
        columns[field.stored] = pa.array(
            [_coerce_value(row.get(field.name), dtype) for row in rows], dtype
        )
    return pa.table(columns)


def write_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def make_erp(spark, **tables: list[dict]) -> Erp:
    """Create an ``Erp`` backed by in-memory tables. Omitted tables are empty."""
    return Erp(
        spark,
        lambda name: spark.createDataFrame(arrow_table(name, tables.get(name, []))),
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    """Override Spark session config for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class ErpBuilder:
    """Fluent builder for ERP test data. Methods that add rows return the builder for chaining."""

    def __init__(self):
        self.tables = {table: [] for table in TABLES}
        self._numbers = count(1)

    def item(self, part, revision="01", **values):
        """Add a manufactured item in the default facility."""
        row = {
            "part_number": part,
            "revision": revision,
            "facility": "Default",
            "purchased": "N",
        }
        self.tables["inmast"].append(row | values)
        return self

    def request(self, part, revision="01", quantity=1, **values):
        """Add an RFQ line with the next line number."""
        row = {
            "line_no": next(self._numbers),
            "quote_no": 1,
            "received_at": "2025-06-01",
        }
        request_fields = {
            "part_number": part,
            "revision": revision,
            "quantity": quantity,
        }
        self.tables["rfq"].append(row | request_fields | values)
        return self

    def job(self, part, cost, released_at="2024-01-01", *, has_costs=True, **values):
        """Add a closed job for one unit, with its entire cost booked as labor."""
        row = {
            "job_no": f"{next(self._numbers):06d}",
            "part_number": part,
            "revision": "01",
        }
        row |= {"status": "CLOSED", "quantity": 1, "released_at": released_at}
        row |= dict.fromkeys(COST_BUCKETS, 0) | {"labor": cost} | values
        self.tables["jomast"].append(row)
        if has_costs:
            self.tables["jopact"].append(row)
        return self

    def sale(self, part, quantity, *amounts, ordered_at="2024-01-01", **values):
        """Add an order line with one release per amount, plus its order header if missing."""
        row = {
            "order_no": f"{next(self._numbers):06d}",
            "order_line": "001",
            "customer_no": "C1",
        }
        row |= {
            "part_number": part,
            "quantity": quantity,
            "ordered_at": ordered_at,
        } | values
        if all(
            header["order_no"] != row["order_no"] for header in self.tables["somast"]
        ):
            self.tables["somast"].append(row)
        self.tables["soitem"].append(row)
        for release_no, amount in enumerate(amounts):
            self.tables["sorels"].append(
                row | {"release_no": f"{release_no:03d}", "amount": amount}
            )
        return self

    def uses(self, parent, component, quantity=1):
        """Add a BOM position linking a parent and a component, both at revision 01."""
        edge = {
            "parent": parent,
            "parent_rev": "01",
            "component": component,
            "component_rev": "01",
        }
        self.tables["inboms"].append(edge | {"quantity": quantity})
        return self

    def erp(self, spark) -> Erp:
        """Build an ``Erp`` from the collected rows."""
        return make_erp(spark, **self.tables)


def _coerce_value(value, dtype):
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    return value
