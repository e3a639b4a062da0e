"""Copy the ERP tables into a cleaned snapshot so that analyses do not query the live system."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.errors import InputError, OutputError
from quotewright.functions.dates import timestamp_ntz_literal
from quotewright.operators import merges
from quotewright.session import map_concurrently
from quotewright.sources import jdbc
from quotewright.sources.erp import Erp
from quotewright.sources.literals import literal_dataframe
from quotewright.sources.schemas import (
    DATE_COLUMNS,
    DEPENDENT_TABLES,
    ERP_TABLES,
    PART_COLUMNS,
    conform,
    stored_schema,
)
from quotewright.sources.scratch import scratch_path
from quotewright.sources.store import Store, Table

# Control total inputs per table: (key column for the distinct count, measure to sum).
CONTROLS = {
    "inmast": ("fpartno", "fstdcost"),
    "inboms": ("fparent", "fqty"),
    "jomast": ("fpartno", "fquantity"),
    "jopact": ("fjobno", "fmatlact"),
    "somast": ("fcustno", "0"),
    "soitem": ("fpartno", "fquantity"),
    "sorels": ("fsono", "fnetprice"),
}

# Join keys between the large tables.
JOIN_KEYS = {
    "jomast": ("fjobno",),
    "jopact": ("fjobno",),
    "somast": ("fsono",),
    "soitem": ("fsono",),
    "sorels": ("fsono", "fenumber"),
}

# Lookup column for filtering each table by part: the part number or a related job or order number.
LOOKUP_KEYS = {
    **PART_COLUMNS,
    **{table: join_keys[0] for table, (_, join_keys) in DEPENDENT_TABLES.items()},
}

TABLES = {
    **{
        table: Table(stored_schema(table), together=key, order=(key,))
        for table, key in LOOKUP_KEYS.items()
    },
    "control_totals": Table(
        "table_name string, row_count bigint, distinct_keys bigint, control_total decimal(28,5)"
    ),
}


def resolve_source(spark: SparkSession, data_dir: str | None) -> Erp:
    """Return the JDBC source if the session configures one, or else the tables in ``data_dir``."""
    if jdbc.is_configured(spark):
        return Erp.from_database(spark)
    if data_dir is None:
        raise InputError(f"Name a data folder or set {jdbc.SETTING_PREFIX}url")
    return Erp.from_folder(spark, data_dir)


def control_totals(table: str, df: DataFrame) -> DataFrame:
    """Return one row of totals to reconcile a table copy (codes normalized) with its source."""
    key, measure = CONTROLS[table]
    return df.selectExpr(
        f"'{table}' AS table_name",
        "count(*) AS row_count",
        f"count(DISTINCT {key}) AS distinct_keys",
        f"CAST(coalesce(sum({measure}), 0) AS decimal(28,5)) AS control_total",
    )


def load_snapshot(source: Erp, folder: str) -> DataFrame:
    """Copy all seven tables with their codes normalized, and return the control totals.

    The snapshot is committed only if every table's row count, when read back, matches its source.
    Until then, and after any failure, readers continue to see the previous snapshot.
    """
    source.require(*ERP_TABLES)
    snapshot = Store(source.spark, folder, TABLES)

    def copy_table(table: str) -> tuple:
        copied = snapshot.replace(
            table, conform(table, source.stored(table), rename=False)
        )
        totals = control_totals(table, copied).first()
        if totals.row_count != (expected := source.stored(table).count()):
            raise OutputError(
                f"Copied {totals.row_count} rows of {table}, but it has {expected}"
            )
        return tuple(totals)

    with snapshot.commit():
        control_rows = map_concurrently(source.spark, copy_table, ERP_TABLES)
        schema = TABLES["control_totals"].schema
        return snapshot.replace(
            "control_totals", literal_dataframe(source.spark, control_rows, schema)
        )


def open_snapshot(spark: SparkSession, folder: str) -> Erp:
    """Open the latest committed snapshot as a source for the analyses.

    Filtering by part prunes the partitions of the item, BOM, job and order line tables. The job and
    order numbers within the date range are then used to prune the remaining tables.
    """
    snapshot = Store(spark, folder)
    full_erp = Erp.from_frames(spark).with_readers(
        {t: partial(snapshot.read, t) for t in ERP_TABLES}
    )

    def select_parts(parts: DataFrame, since: datetime | None) -> Erp:
        def get_lookup_keys(table: str) -> DataFrame:
            if table in PART_COLUMNS:
                return parts.toDF(LOOKUP_KEYS[table])
            parent_table = (
                "somast" if since and table == "sorels" else DEPENDENT_TABLES[table][0]
            )
            return filtered_erp.stored(parent_table).select(LOOKUP_KEYS[table])

        def read_filtered(table: str) -> DataFrame:
            df = merges.read_by_keys(snapshot, table, get_lookup_keys(table))
            if since and table in DATE_COLUMNS:
                return df.filter(
                    F.col(DATE_COLUMNS[table]) >= timestamp_ntz_literal(since)
                )
            return df

        filtered_erp = full_erp.with_readers(
            {table: partial(read_filtered, table) for table in LOOKUP_KEYS}
        )
        return filtered_erp

    return Erp(spark, full_erp.stored, select_parts)


def create_bucketed_tables(source: Erp, database: str, buckets: int) -> Erp:
    """Copy the seven tables into a new catalog database, bucketed on their join keys.

    Bucketing performs the analyses' largest shuffles once, up front, which is worthwhile for an
    extract that many reports will read.
    """
    spark = source.require(*ERP_TABLES).spark
    spark.sql("CREATE DATABASE IDENTIFIER(:name)", args={"name": database})

    def copy_table(table: str) -> None:
        df = conform(table, source.stored(table), rename=False)
        writer = df.write
        if keys := JOIN_KEYS.get(table):
            writer = (
                df.repartition(buckets, *keys)
                .write.bucketBy(buckets, *keys)
                .sortBy(*keys)
            )
        writer.saveAsTable(f"{database}.{table}", format="parquet")

    map_concurrently(spark, copy_table, ERP_TABLES)
    return Erp.from_catalog(spark, database)


def snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a snapshot of the configured database or ``data_dir`` and return its control totals."""
    return load_snapshot(
        resolve_source(spark, data_dir), scratch_path(spark, "snapshot")
    )
