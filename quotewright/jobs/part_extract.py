"""Extract the subset of ERP data needed to run reports for a given set of parts."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.functions.codes import normalize_code
from quotewright.jobs.snapshot import resolve_source, control_totals
from quotewright.operators.joins import semi_join, union_all
from quotewright.plans import facts
from quotewright.plans.requests import part_keys
from quotewright.session import map_concurrently
from quotewright.sources.erp import Erp, table_path
from quotewright.sources.formats import write_and_reopen
from quotewright.sources.schemas import DEPENDENT_TABLES, PART_TABLES, conform
from quotewright.sources.scratch import materialize, scratch_path


def write_extract(source: Erp, parts: DataFrame, folder: str) -> DataFrame:
    """Copy the items, jobs and order lines for ``parts``, plus the related job costs and orders.

    ``parts`` must contain distinct, normalized ``part_number`` values. Rows are copied unchanged
    into a folder that ``Erp.from_folder`` can read. Returns the control totals of the written
    tables.
    """
    parts = materialize(parts.select("part_number"))
    source = source.for_parts(parts).require(*facts.HISTORY_TABLES)
    written: dict[str, DataFrame] = {}

    def copy_table(table: str) -> None:
        source_df = source.stored(table)
        if table in PART_TABLES:
            keyed_df = source_df.withColumn("part_number", normalize_code("fpartno"))
            filtered_df = semi_join(keyed_df, parts).drop("part_number")
        else:
            parent_table, join_keys = DEPENDENT_TABLES[table]
            filtered_df = semi_join(
                source_df, written[parent_table].select(*join_keys).distinct()
            )
        written[table] = write_and_reopen(filtered_df, table_path(folder, table))

    for tables in (PART_TABLES, DEPENDENT_TABLES):
        map_concurrently(source.spark, copy_table, tables)
    return union_all(
        control_totals(table, conform(table, written[table], rename=False))
        for table in facts.HISTORY_TABLES
    )


def part_extract_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parts requested in ``data_dir`` from that folder or the configured database."""
    parts = part_keys(Erp.from_folder(spark, data_dir).rfq)
    return write_extract(
        resolve_source(spark, data_dir), parts, scratch_path(spark, "extract")
    )
