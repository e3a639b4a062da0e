"""Access to the input tables used by every analysis."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cached_property, partial
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotewright.errors import InputError
from quotewright.session import map_concurrently
from quotewright.sources import jdbc
from quotewright.sources.files import join_path
from quotewright.sources.schemas import DEPENDENT_TABLES, check_columns, conform
from quotewright.sources.scratch import materialize


def table_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory within a data folder."""
    return join_path(folder, f"{table}.parquet")


class Erp:
    """The ERP tables, their change feeds and the RFQs, each loaded and validated on first use.

    The properties return conformed tables, with readable column names, declared types and
    normalized codes. ``stored`` returns the raw source table. A source that supports filter
    pushdown by part supplies ``select_parts``, which ``for_parts`` delegates to.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        select_parts: Callable[[DataFrame, datetime | None], Erp] | None = None,
    ):
        self.spark = spark
        self._select_parts = select_parts
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._opening: dict[str, Lock] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Erp:
        """Create a source from tables stored as ``<folder>/<table>.parquet``."""
        return cls(spark, lambda table: spark.read.parquet(table_path(folder, table)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Erp:
        """Create a source from the ``<database>.<table>`` tables in the session catalog."""
        return cls(spark, lambda table: spark.table(f"{database}.{table}"))

    @classmethod
    def from_database(cls, spark: SparkSession) -> Erp:
        """Create a source from the JDBC database configured in the session settings."""

        def select_parts(parts: DataFrame, since: datetime | None) -> Erp:
            return cls(
                spark, lambda table: jdbc.read_part_rows(spark, table, parts, since)
            )

        return cls(spark, partial(jdbc.read_table, spark), select_parts)

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Erp:
        """Create a source from existing DataFrames, keyed by source table name."""

        def raise_missing_table(table: str) -> DataFrame:
            raise InputError(f"Table {table} was not supplied")

        return cls(spark, raise_missing_table).with_tables(**tables)

    def with_tables(self, **tables: DataFrame) -> Erp:
        """Return a copy with some tables overridden, such as the RFQ with lines from a CSV file."""
        return self.with_readers({name: partial(tables.get, name) for name in tables})

    def with_readers(self, readers: Mapping[str, Callable[[], DataFrame]]) -> Erp:
        """Like ``with_tables``, but load the overrides lazily."""

        def open_table(table: str) -> DataFrame:
            return readers[table]() if table in readers else self.stored(table)

        def select_parts(parts: DataFrame, since: datetime | None) -> Erp:
            # A table that depends on an overridden one may need rows that pushdown would drop.
            children = (
                table
                for table, (parent, _) in DEPENDENT_TABLES.items()
                if parent in readers
            )
            unfiltered = {
                table: partial(combined.stored, table)
                for table in (*readers, *children)
            }
            # Likewise, the source cannot filter lines by date if their headers were overridden.
            scoped = self._select_parts(parts, None if "somast" in readers else since)
            return scoped.with_readers(unfiltered)

        combined = Erp(self.spark, open_table, self._select_parts and select_parts)
        return combined

    def for_parts(self, parts: DataFrame, since: datetime | None = None) -> Erp:
        """Push a filter on any number of normalized ``part_number`` values down to the source.

        A database or snapshot then returns only those parts' items, direct BOM positions, jobs and
        order lines, plus the related costs, headers and releases. With ``since`` it may omit older
        or undated jobs and orders. Plain file sources do not support this and return all rows, so
        callers must still filter. Calling this method again on the result is a no-op.
        """
        if self._select_parts is None:
            return self
        part_keys = materialize(parts.select("part_number").dropna().distinct())
        return self._select_parts(part_keys, since)

    def require(self, *tables: str) -> Erp:
        """Open and validate the tables eagerly, so that a job fails fast on invalid input."""
        map_concurrently(
            self.spark, self.stored, [t for t in tables if t not in self._opened]
        )
        return self

    def stored(self, table: str) -> DataFrame:
        """Return a raw source table after validating its columns."""
        with self._opening.setdefault(table, Lock()):
            if table not in self._opened:
                try:
                    df = self._open_table(table)
                except AnalysisException as error:
                    raise InputError(
                        f"Table {table} cannot be read: {error}"
                    ) from error
                check_columns(table, df)
                self._opened[table] = df
        return self._opened[table]

    def _conformed(self, table: str) -> DataFrame:
        return conform(table, self.stored(table))

    @cached_property
    def items(self) -> DataFrame:
        """The item master: one row per part, revision and facility."""
        return self._conformed("inmast")

    @cached_property
    def item_changes(self) -> DataFrame:
        """The standard cost change log, with the effective timestamp of each change."""
        return self._conformed("inmast_changes")

    @cached_property
    def bom(self) -> DataFrame:
        """The bills of materials: one row per position of a component in an assembly."""
        return self._conformed("inboms")

    @cached_property
    def draft_bom(self) -> DataFrame:
        """The BOM positions that estimators have drafted for newly quoted items."""
        return self._conformed("draft_boms")

    @cached_property
    def jobs(self) -> DataFrame:
        """Manufacturing jobs."""
        return self._conformed("jomast")

    @cached_property
    def job_costs(self) -> DataFrame:
        """The six actual cost components for a job's entire lot; at most one row per job."""
        return self._conformed("jopact")

    @cached_property
    def job_changes(self) -> DataFrame:
        """The CDC feed of job inserts, updates and deletes, each with a full row image."""
        return self._conformed("job_changes")

    @cached_property
    def orders(self) -> DataFrame:
        """Sales order headers."""
        return self._conformed("somast")

    @cached_property
    def order_lines(self) -> DataFrame:
        """Sales order lines."""
        return self._conformed("soitem")

    @cached_property
    def releases(self) -> DataFrame:
        """Order line releases, each with its net amount."""
        return self._conformed("sorels")

    @cached_property
    def rfq(self) -> DataFrame:
        """Request for quote (RFQ) lines. ``line_no`` gives their input order."""
        return self._conformed("rfq")

    @cached_property
    def rfq_files(self) -> DataFrame:
        """RFQ files pending ingestion, each as a single CSV string."""
        return self._conformed("rfq_files")
