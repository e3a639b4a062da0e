"""Write the history report: jobs, sales and costs for the requested parts, plus a summary.

Each report has its own folder. Completed datasets are checkpointed in ``_progress``, and the
``_FINISHED.json`` marker is written last. A failed run is therefore never mistaken for a complete
report, and a rerun resumes where it stopped. To rebuild the report from newer data in the same
folder, call ``withdraw`` first.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.errors import InputError, OutputError
from quotewright.functions.columns import exprs
from quotewright.operators.joins import union_all
from quotewright.plans import facts
from quotewright.plans.average_cost import average_cost
from quotewright.plans.history import manufacturing_history, sales_history
from quotewright.plans.requests import part_keys
from quotewright.session import map_concurrently
from quotewright.settings import Lookback, TrimRule
from quotewright.sources import files
from quotewright.sources.erp import Erp
from quotewright.sources.formats import read_dataset, write_dataset
from quotewright.sources.literals import literal_dataframe, empty_dataframe
from quotewright.sources.scratch import materialize_measured, scratch_path

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = "Category string, Records bigint, Unique_Parts bigint"

_COMPLETION_MARKER = "_FINISHED.json"


@dataclass(frozen=True)
class ReportSection:
    """Definition of one dataset in the report."""

    name: str
    category: str
    build: Callable[..., DataFrame]
    schema: str
    newest_first_by: tuple[str, ...] = ()
    averages_costs: bool = False

    def rows(
        self, erp: Erp, parts: DataFrame, lookback: Lookback, rule: TrimRule
    ) -> DataFrame:
        """Build this section's dataset for the given parts."""
        if self.averages_costs:
            return self.build(erp, parts, lookback, rule)
        return self.build(erp, parts, lookback)

    def order(self) -> list[Column]:
        """Return the sort order: part number ascending, then newest first."""
        return [F.asc("PartNumber"), *map(F.desc, self.newest_first_by)]


MANUFACTURING = ReportSection(
    "manufacturing_history",
    "Manufacturing History",
    manufacturing_history,
    """JobNumber string, PartNumber string, Revision string, DueDate timestamp_ntz,
    Quantity decimal(15,5), Customer string, Status string, ReleaseDate timestamp_ntz,
    Labor decimal(17,5), Material decimal(17,5), Overhead decimal(17,5), Setup decimal(17,5),
    Subcontract decimal(17,5), Other decimal(17,5), TotalCost decimal(28,5),
    UnitCost decimal(28,6)""",
    ("ReleaseDate", "JobNumber"),
)
SALES = ReportSection(
    "sales_history",
    "Sales History",
    sales_history,
    """SalesOrderNumber string, CustomerNumber string, CustomerName string, PartNumber string,
    Revision string, ItemStatus string, OrderedQty decimal(15,5), UnitPrice decimal(28,6),
    TotalValue decimal(17,5), OrderDate timestamp_ntz""",
    ("OrderDate", "SalesOrderNumber"),
)
COSTS = ReportSection(
    "cost_analysis",
    "Cost Analysis",
    average_cost,
    """PartNumber string, Revision string, Description string, StandardCost decimal(17,5),
    Average_Cost decimal(28,6), JobCount bigint""",
    averages_costs=True,
)
SECTIONS = (MANUFACTURING, SALES, COSTS)


def record_counts(df: DataFrame, category: str) -> DataFrame:
    """Return a summary row with the dataset's row count and exact distinct part count."""
    return df.select(
        F.lit(category).alias("Category"),
        *exprs("count(*) AS Records", "count(DISTINCT PartNumber) AS Unique_Parts"),
    )


def report_summary(erp: Erp, lookback: Lookback = Lookback()) -> DataFrame:
    """Compute the report summary without writing any output."""
    parts = part_keys(erp.require("rfq", *facts.HISTORY_TABLES).rfq)
    erp = erp.for_parts(parts, lookback.start)
    return union_all(
        record_counts(section.build(erp, parts, lookback), section.category)
        for section in SECTIONS
    )


class HistoryReport:
    """Writes, resumes and reads a history report stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(
        self,
        erp: Erp,
        lookback: Lookback = Lookback(),
        file_format: str = "parquet",
        sections: Sequence[ReportSection] = SECTIONS,
        rule: TrimRule = TrimRule(),
    ) -> bool:
        """Write any missing ``sections`` and return whether the report is complete.

        Nothing is written if no parts are requested. To keep its datasets consistent, a resumed
        report retains its original ``as_of`` and rejects different parts, years, rules or formats.
        """
        erp.require("rfq", *facts.HISTORY_TABLES)
        parts, fingerprint = materialize_measured(
            part_keys(erp.rfq),
            part_count=F.expr("count(*)"),
            part_hash=F.expr("bit_xor(xxhash64(part_number))"),
        )
        if not fingerprint["part_count"]:
            logger.warning("The RFQ names no part, so there is nothing to report")
            return False
        options = {"years": lookback.years, "rule": asdict(rule), "format": file_format}
        as_of = self._begin(fingerprint | options, lookback)
        lookback = Lookback(as_of, lookback.years)
        if self.is_finished():
            logger.warning(
                "The report as of %s is finished, so nothing was recomputed", as_of
            )
        # All sections share the same source data for these parts.
        source = erp.for_parts(parts, lookback.start)

        def write_section(section: ReportSection) -> None:
            self._write(
                section, section.rows(source, parts, lookback, rule), file_format
            )

        missing = [
            section for section in sections if self._progress(section.name) is None
        ]
        map_concurrently(self.spark, write_section, missing)
        if not self.is_finished() and all(
            self._progress(section.name) for section in SECTIONS
        ):
            write_dataset(
                self.summary(), files.join_path(self.folder, "summary"), file_format
            )
            self._publish(
                files.join_path(self.folder, _COMPLETION_MARKER),
                self._progress("parameters"),
            )
        return self.is_finished()

    def is_finished(self) -> bool:
        """Return whether all datasets and the summary have been written."""
        return (
            files.read_json(
                self.spark, files.join_path(self.folder, _COMPLETION_MARKER)
            )
            is not None
        )

    def withdraw(self) -> None:
        """Null out the marker and checkpoints so the next ``write`` overwrites every dataset."""
        steps = [*(section.name for section in SECTIONS), "parameters"]
        for path in [
            files.join_path(self.folder, _COMPLETION_MARKER),
            *map(self._step_file, steps),
        ]:
            if files.exists(self.spark, path):
                files.write_json(self.spark, path, None)

    def summary(self) -> DataFrame:
        """Return row and part counts per dataset, with zeros for empty or unwritten datasets."""
        summary_rows = []
        for section in SECTIONS:
            counts = self._progress(section.name) or {"Records": 0, "Unique_Parts": 0}
            summary_rows.append(
                (section.category, counts["Records"], counts["Unique_Parts"])
            )
        return literal_dataframe(self.spark, summary_rows, SUMMARY_SCHEMA)

    def read(self, section: ReportSection) -> DataFrame:
        """Read the dataset of a completed section."""
        counts = self._progress(section.name)
        if counts is None:
            raise InputError(
                f"The report in {self.folder} has no finished {section.name}"
            )
        if not counts["Records"]:
            return empty_dataframe(self.spark, section.schema)
        path = files.join_path(self.folder, section.name)
        return read_dataset(
            self.spark, path, section.schema, self._progress("parameters")["format"]
        )

    def coverage(self, parts: DataFrame) -> DataFrame:
        """Count the rows for each of ``parts`` in every completed dataset."""
        count_columns = dict(
            zip(
                SECTIONS, ("manufacturing_rows", "sales_rows", "cost_rows"), strict=True
            )
        )
        section_dfs = [
            self.read(section).selectExpr("PartNumber", f"'{name}' AS counted_in")
            for section, name in count_columns.items()
            if self._progress(section.name)
        ]
        requested_df = parts.selectExpr(
            "part_number AS PartNumber", "'wanted' AS counted_in"
        )
        count_exprs = (
            f"count_if(counted_in = '{name}') AS {name}"
            for name in count_columns.values()
        )
        return (
            union_all([requested_df, *section_dfs])
            .groupBy("PartNumber")
            .agg(*exprs(*count_exprs, "any(counted_in = 'wanted') AS wanted"))
            .filter("wanted")
            .drop("wanted")
        )

    def _begin(self, parameters: dict[str, Any], lookback: Lookback) -> datetime:
        """Save the parameters, or validate them against the first run's, and return ``as_of``."""
        saved = self._progress("parameters")
        if saved is None:
            self._record(
                "parameters", {**parameters, "as_of": lookback.as_of.isoformat()}
            )
            return lookback.as_of
        if mismatched := [
            name for name, value in parameters.items() if saved.get(name) != value
        ]:
            raise OutputError(
                f"{self.folder} holds a report with another {', '.join(mismatched)}; "
                "choose a new folder or start afresh"
            )
        logger.info("Continuing the report as of %s", saved["as_of"])
        return datetime.fromisoformat(saved["as_of"])

    def _write(self, section: ReportSection, df: DataFrame, file_format: str) -> None:
        path = files.join_path(self.folder, section.name)
        # Persist so that the count, sort sampling and write do not each recompute the joins.
        df.persist()
        try:
            counts = record_counts(df, section.category).first().asDict()
            if counts["Records"] or files.exists(self.spark, path):
                write_dataset(df, path, file_format, section.order())
        finally:
            df.unpersist()
        self._record(section.name, counts)
        logger.info("%(Category)s: %(Records)d rows for %(Unique_Parts)d parts", counts)

    def _step_file(self, step: str) -> str:
        return files.join_path(self.folder, "_progress", f"{step}.json")

    def _progress(self, step: str) -> dict[str, Any] | None:
        return files.read_json(self.spark, self._step_file(step))

    def _record(self, step: str, content: dict[str, Any]) -> None:
        self._publish(self._step_file(step), content)

    def _publish(self, path: str, content: dict[str, Any]) -> None:
        is_invalidated = (
            files.exists(self.spark, path) and files.read_json(self.spark, path) is None
        )
        (files.write_json if is_invalidated else files.publish_json)(
            self.spark, path, content
        )


def report_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of the three report datasets for the requested parts in ``data_dir``."""
    return report_summary(Erp.from_folder(spark, data_dir))


def history_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for ``data_dir`` and return its summary."""
    report = HistoryReport(spark, scratch_path(spark, "history-report"))
    report.write(Erp.from_folder(spark, data_dir))
    return report.summary()


def resumed_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report in two runs, manufacturing first, and return its row counts per part."""
    erp = Erp.from_folder(spark, data_dir)
    folder = scratch_path(spark, "history-report")
    HistoryReport(spark, folder).write(erp, sections=[MANUFACTURING])
    resumed = HistoryReport(spark, folder)
    resumed.write(erp)
    return resumed.coverage(part_keys(erp.rfq))
