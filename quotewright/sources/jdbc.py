"""Read ERP tables from a relational database over JDBC.

Connection settings come from the session configuration and are never hardcoded. Every
``spark.quotewright.jdbc.<option>`` setting is passed to Spark's JDBC source as ``<option>``:
``url``, ``user``, ``password`` and so on. ``spark.quotewright.jdbc.<table>.<option>`` overrides an
option for one table, such as ``numPartitions``, or ``dbtable`` if the table has a different name.
By default a table is read in ``numPartitions`` ranges of its first key column, balanced using row
counts from the database. Set ``partitionColumn`` or ``partitionExpression`` to override this.

Set ``ignoresCase`` to ``true`` if the database ignores case and trailing spaces when comparing part
numbers, as SQL Server does by default. Lookups then filter on the raw column and can use an index.
Otherwise the column is wrapped in ``UPPER(RTRIM())``, and every query is a full scan.

Jobs and order lines can be heavily skewed by part. Rows are therefore counted for each batch of
parts first, and a batch that exceeds ``rowsPerStatement`` is split into job or order number ranges,
with one task per range. Set that option to 0 to skip the count.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import batched, pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from quotewright.errors import ConfigurationError, InputError
from quotewright.sources.files import join_path
from quotewright.sources.key_ranges import KeyCounter
from quotewright.sources.schemas import (
    DATE_COLUMNS,
    DEPENDENT_TABLES,
    ERP_TABLES,
    PART_COLUMNS,
    TABLES,
)
from quotewright.sources.scratch import iter_values, materialize, scratch_path

SETTING_PREFIX = "spark.quotewright.jdbc."

# Maximum part numbers per IN list, and maximum parallel statements per Spark job.
PARTS_PER_STATEMENT = 500
STATEMENTS_PER_JOB = 32

# Padding for the pushed-down lookback filter, as the database and Spark time zones may differ.
ZONE_MARGIN = timedelta(days=2)

_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
    "numPartitions": "8",
    "rowsPerStatement": "1000000",
}

# Spark only partitions reads on numeric or date columns, but most ERP tables have only string keys.
# This option takes an integer expression in the database's SQL dialect that maps each row to a
# partition 0 .. n-1, where {n} is the partition count: for example ABS(CHECKSUM(fjobno) % {n}).
_PARTITION_EXPRESSION = "partitionExpression"
# Spark's built-in partitioning options. Count queries omit them, as they lack the partition column.
_RANGE_OPTIONS = {"partitionColumn", "lowerBound", "upperBound"}


def is_configured(spark: SparkSession) -> bool:
    """Return whether the session has a JDBC URL configured."""
    return bool(spark.conf.get(f"{SETTING_PREFIX}url", None))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table from the configured database, with column pruning and date filter pushdown."""
    source = _Table(spark, table)
    return source.read(source.ranges())


def read_part_rows(
    spark: SparkSession, table: str, parts: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Read the rows for distinct, normalized part numbers, pushing the filter to the database.

    ``parts`` can be any size. Queries run in batches and the results are staged in a scratch table,
    so rows are fetched once no matter how often a report uses them. Jobs and orders well before
    ``since`` are filtered out at the source, along with their costs, lines and releases. Tables
    that cannot be filtered by part are read in full.
    """
    if table not in PART_COLUMNS and table not in DEPENDENT_TABLES:
        return read_table(spark, table)
    source = _Table(spark, table)
    staging_dir = scratch_path(spark, table)
    staged_df = None
    batches = batched(
        _PartFilter(source, since).predicates(iter_values(parts)), STATEMENTS_PER_JOB
    )
    for batch_id, predicates in enumerate(batches):
        statement_id = F.spark_partition_id() + batch_id * STATEMENTS_PER_JOB
        df = source.read(list(predicates)).withColumn("_statement", statement_id)
        staged_df = materialize(df, join_path(staging_dir, str(batch_id)))
    if staged_df is None:
        return source.whole.limit(0)
    df = spark.read.schema(staged_df.schema).parquet(
        staging_dir, recursiveFileLookup=True
    )
    if table in DEPENDENT_TABLES:
        # Deduplicate: an order header is fetched by every statement that matches one of its parts.
        window = Window.partitionBy(*DEPENDENT_TABLES[table][1]).orderBy("_statement")
        df = df.withColumn("_statement", F.rank().over(window)).filter("_statement = 1")
    return df.drop("_statement")


class _PartFilter:
    """Builds part number predicates. Child tables are filtered through their parent, ``owner``."""

    def __init__(self, source: "_Table", since: datetime | None):
        parent_table, self.link = DEPENDENT_TABLES.get(source.table, (source.table, ()))
        self.source = source
        self.owner = _Table(source.spark, parent_table) if self.link else source
        self.recent = self._recent(since) if since else []

    def predicates(self, parts: Iterable[str]) -> Iterator[str]:
        """Yield one predicate per batch of parts, or one per key range for an oversized batch."""
        column = self.owner.text(PART_COLUMNS[self.owner.table])
        part_expr = column if self.owner.ignores_case else f"UPPER(RTRIM({column}))"
        part_batches = batched(
            map(self.source.dialect.compileValue, parts), PARTS_PER_STATEMENT
        )
        in_clauses = (f"{part_expr} IN ({', '.join(batch)})" for batch in part_batches)
        for clause_batch in batched(in_clauses, STATEMENTS_PER_JOB):
            splits = self._splits(clause_batch)
            for i, in_clause in enumerate(clause_batch):
                conditions = [in_clause, *self.recent]
                if self.link:
                    conditions = [
                        self.owner.has_row_for(self.source, self.link, conditions)
                    ]
                where = " AND ".join(conditions)
                yield from [f"{where} AND {split}" for split in splits.get(i, ())] or [
                    where
                ]

    def _recent(self, since: datetime) -> list[str]:
        """Build the lookback predicates for ``owner``. Order lines use the order header's date."""
        if self.owner.table in DATE_COLUMNS:
            return [self.owner.not_before(since)]
        if self.owner.table != "soitem":
            return []
        headers = _Table(self.source.spark, "somast")
        return [
            headers.has_row_for(self.owner, [headers.key], [headers.not_before(since)])
        ]

    def _splits(self, lists: Sequence[str]) -> dict[int, list[str]]:
        """Map the index of each IN clause over the row limit to its job or order number ranges."""
        source = self.source
        owner = self.owner
        limit = self.source.rows_per_statement
        part_col = PART_COLUMNS[owner.table]
        if not limit or owner.key == part_col:
            return {}
        date_filter = " AND ".join(self.recent) or "1 = 1"
        count_query = f"""(
            SELECT {owner.text(part_col)} AS {owner.quoted(part_col)}, COUNT(*) AS row_total
            FROM {owner.aliased} WHERE {date_filter} GROUP BY {owner.text(part_col)}
        ) {owner.alias}"""
        oversized_df = (
            owner.spark.read.jdbc(
                owner.url,
                count_query,
                predicates=list(lists),
                properties=owner.undivided,
            )
            .toDF("part", "size")
            .groupBy(F.spark_partition_id())
            .agg(F.sum("size").alias("size"))
            .filter(F.col("size") > limit)
        )
        return {
            i: source.key_ranges(
                owner.key_bounds(
                    ceil(row_count / limit), f"{lists[i]} AND {date_filter}"
                )
            )
            for i, row_count in oversized_df.collect()
        }


class _Table:
    """A JDBC table, with helpers for building SQL fragments against it."""

    def __init__(self, spark: SparkSession, table: str):
        if not is_configured(spark):
            raise ConfigurationError(f"Set {SETTING_PREFIX}url to read from a database")
        self.spark = spark
        self.table = table
        self.options = _jdbc_options(spark, table)
        self.expression = self.options.pop(_PARTITION_EXPRESSION, None)
        self.ignores_case = self.options.pop("ignoresCase", "false").lower() == "true"
        self.rows_per_statement = int(self.options.pop("rowsPerStatement"))
        self.key = TABLES[table][0].stored
        self.url, dbtable = self.options.pop("url"), self.options.pop("dbtable", table)
        self.alias = f"{table}_rows"
        self.aliased = f"(SELECT * FROM {dbtable}) {self.alias}"
        self.dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        self.whole = spark.read.jdbc(self.url, dbtable, properties=self.options)
        self.undivided = {
            key: self.options[key] for key in self.options.keys() - _RANGE_OPTIONS
        }

    def read(self, predicates: list[str]) -> DataFrame:
        """Read one partition per predicate, or the full table if there are no predicates."""
        if not predicates:
            return self.whole
        return self.spark.read.jdbc(
            self.url, self.aliased, predicates=predicates, properties=self.options
        )

    def quoted(self, column: str) -> str:
        """Return the quoted column identifier, using the database's casing."""
        return self.dialect.quoteIdentifier(self._field(column).name)

    def text(self, column: str) -> str:
        """Return a qualified string column, casting LOBs to VARCHAR so they can be compared."""
        name = f"{self.alias}.{self.quoted(column)}"
        is_lob = "LOB" in self._field(column).metadata.get("jdbcClientType", "").upper()
        return f"CAST({name} AS VARCHAR(4000))" if is_lob else name

    def not_before(self, since: datetime) -> str:
        """Build the lower-bound date predicate, using JDBC escape syntax for portability."""
        column = DATE_COLUMNS[self.table]
        is_date = isinstance(self._field(column).dataType, DateType)
        cutoff = (since - ZONE_MARGIN).date().isoformat()
        literal = f"{{d '{cutoff}'}}" if is_date else f"{{ts '{cutoff} 00:00:00'}}"
        return f"{self.alias}.{self.quoted(column)} >= {literal}"

    def has_row_for(
        self, other: "_Table", keys: Sequence[str], conditions: Sequence[str]
    ) -> str:
        """Build an EXISTS subquery with ``conditions``, correlated to ``other`` on ``keys``."""
        joins = (f"{self.text(column)} = {other.text(column)}" for column in keys)
        return f"EXISTS (SELECT 1 FROM {self.aliased} WHERE {' AND '.join([*joins, *conditions])})"

    def ranges(self) -> list[str]:
        """Return the partition predicates for a full read, unless Spark handles partitioning."""
        count = int(self.options["numPartitions"])
        if (
            count < 2
            or "partitionColumn" in self.options
            or self.table not in ERP_TABLES
        ):
            return []
        if self.expression:
            return _range_predicates(
                f"({self.expression.format(n=count)})", range(1, count)
            )
        return self.key_ranges(self.key_bounds(count))

    def key_bounds(self, count: int, condition: str = "1 = 1") -> list[str]:
        """Compute bounds on the first key column that split matching rows into balanced ranges."""

        def run_query(query: str) -> DataFrame:
            return self.spark.read.jdbc(self.url, query, properties=self.undivided)

        to_sql = self.dialect.compileValue
        key = self.text(self.key)
        return KeyCounter(
            self.spark, run_query, to_sql, self.aliased, key, condition
        ).bounds(count)

    def key_ranges(self, bounds: Sequence[str]) -> list[str]:
        """Build range predicates on the first key column, or none if ``bounds`` is empty."""
        literals = list(map(self.dialect.compileValue, bounds))
        return _range_predicates(self.text(self.key), literals) if literals else []

    def _field(self, column: str) -> StructField:
        for field in self.whole.schema:
            if field.name.lower() == column:
                return field
        raise InputError(f"Table {self.table}: {column} is missing")


def _range_predicates(value: str, bounds: Sequence[str | int]) -> list[str]:
    """Build disjoint range predicates that cover every row. The first and last are unbounded."""
    return [
        f"({value} < {bounds[0]} OR {value} IS NULL)",
        *(f"({value} >= {low} AND {value} < {high})" for low, high in pairwise(bounds)),
        f"{value} >= {bounds[-1]}",
    ]


def _jdbc_options(spark: SparkSession, table: str) -> dict[str, str]:
    global_options, table_options = {}, {}
    for key, value in spark.conf.getAll.items():
        if key.startswith(SETTING_PREFIX):
            scope, _, option = key.removeprefix(SETTING_PREFIX).rpartition(".")
            if not scope:
                global_options[option] = value
            elif scope == table:
                table_options[option] = value
    return {**_DEFAULT_OPTIONS, **global_options, **table_options}
