"""Output steps: sorting, unioning, counting and exporting results."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.jobs.bom_report import BOM_COST_ORDER
from quotewright.jobs.history_report import (
    MANUFACTURING,
    SALES,
    HistoryReport,
    record_counts,
)
from quotewright.operators.joins import union_all
from quotewright.plans import bom_explosion, history, matching, profile, requests
from quotewright.sources.erp import Erp
from quotewright.sources.formats import write_and_reopen
from quotewright.sources.literals import empty_dataframe
from quotewright.sources.scratch import scratch_path


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufacturing history in the report's sort order."""
    return history.manufacturing_history_query(spark, data_dir).orderBy(
        *MANUFACTURING.order()
    )


def ordered_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BOM costs in the report's sort order."""
    return bom_explosion.bom_cost_query(spark, data_dir).orderBy(*BOM_COST_ORDER)


def combined_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the matches for parts requested once with those for parts requested repeatedly."""
    erp = Erp.from_folder(spark, data_dir)
    requests_df = requests.first_request_per_part(erp.rfq)
    groups = {
        "ONCE": requests_df.filter("RFQLines = 1"),
        "REPEATEDLY": requests_df.filter("RFQLines > 1"),
    }
    return union_all(
        matching.part_match(erp, parts_df).selectExpr(f"'{label}' AS asked", "*")
        for label, parts_df in groups.items()
    )


def listing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct parts in the two listings that cover all parts."""
    erp = Erp.from_folder(spark, data_dir)
    listings = {
        "Jobs Due": history.jobs_due(erp),
        "Sales Releases": history.sales_releases(erp),
    }
    return union_all(record_counts(df, name) for name, df in listings.items())


def jobs_due_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the jobs-due listing as CSV and read it back."""
    jobs_due_df = history.jobs_due_query(spark, data_dir)
    return write_and_reopen(jobs_due_df, scratch_path(spark, "jobs-due"), "csv")


def summary_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened profiles as JSON and read them back."""
    summary_df = profile.part_summary_query(spark, data_dir)
    return write_and_reopen(summary_df, scratch_path(spark, "summary"), "json")


def reported_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history report as CSV and read back its sales history."""
    report = HistoryReport(spark, scratch_path(spark, "history-report"))
    written = report.write(Erp.from_folder(spark, data_dir), file_format="csv")
    return report.read(SALES) if written else empty_dataframe(spark, SALES.schema)
