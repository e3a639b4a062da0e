"""Build a history report incrementally by appending the new parts in each batch of RFQ lines."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.dates import timestamp_ntz_literal
from quotewright.jobs.history_report import (
    SECTIONS,
    SUMMARY_SCHEMA,
    ReportSection,
    record_counts,
)
from quotewright.operators import merges
from quotewright.operators.joins import union_all
from quotewright.plans import facts
from quotewright.plans.requests import part_keys
from quotewright.session import map_concurrently
from quotewright.settings import DEFAULT_AS_OF, Lookback, TrimRule
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize, scratch_path
from quotewright.sources.store import Store, Table

TABLES = {
    **{section.name: Table(section.schema) for section in SECTIONS},
    # Track parts with no history too, so later batches do not look them up again.
    "covered_parts": Table("part_number string, batch_no int", together="part_number"),
    "batches": Table(f"batch_no int, {SUMMARY_SCHEMA}"),
}


def open_report(spark: SparkSession, folder: str) -> Store:
    """Open the report store: three datasets, ``covered_parts`` and the counts in ``batches``."""
    return Store(spark, folder, TABLES)


def append_batch(
    report: Store,
    erp: Erp,
    rfq_lines: DataFrame,
    batch_no: int,
    lookback: Lookback = Lookback(),
    rule: TrimRule = TrimRule(),
) -> None:
    """Append history for the parts in normalized ``rfq_lines`` that are not yet in the report.

    Appends are atomic and idempotent. Every batch uses the first batch's lookback and trim rule,
    so the result matches a report written in a single run. Small files are compacted as batches
    are appended, so the file count scales with data size rather than the number of batches.
    """
    if report.version:
        if not report.read("batches").filter(F.col("batch_no") == batch_no).isEmpty():
            return
        lookback = Lookback(
            datetime.fromisoformat(report.notes["as_of"]), report.notes["years"]
        )
        rule = TrimRule(**report.notes.get("rule", {}))
    erp.require(*facts.HISTORY_TABLES)
    batch_no_col = F.lit(batch_no)
    rfq_parts = materialize(part_keys(rfq_lines))
    new_parts = rfq_parts.join(
        merges.read_matching_partitions(report, "covered_parts", rfq_parts),
        "part_number",
        "left_anti",
    )
    with report.commit(
        as_of=lookback.as_of.isoformat(), years=lookback.years, rule=asdict(rule)
    ):
        parts = report.append(
            "covered_parts", new_parts.withColumn("batch_no", batch_no_col)
        )
        source = erp.for_parts(parts, lookback.start)

        def append_section(section: ReportSection) -> DataFrame:
            appended = report.append(
                section.name, section.rows(source, parts, lookback, rule)
            )
            return record_counts(appended, section.category)

        counts = union_all(map_concurrently(erp.spark, append_section, SECTIONS))
        report.append("batches", counts.withColumn("batch_no", batch_no_col))


def appended_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process prior years' RFQ lines, then the current year's, and return the counts per batch."""
    erp = Erp.from_folder(spark, data_dir).require("rfq", *facts.HISTORY_TABLES)
    report = open_report(spark, scratch_path(spark, "growing-report"))
    is_prior_year = F.col("received_at") < timestamp_ntz_literal(
        datetime(DEFAULT_AS_OF.year, 1, 1)
    )
    append_batch(report, erp, erp.rfq.filter(is_prior_year), batch_no=1)
    append_batch(report, erp, erp.rfq.filter(~is_prior_year), batch_no=2)
    return report.read("batches")
