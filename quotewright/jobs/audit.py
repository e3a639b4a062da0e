"""Referential integrity checks for ERP tables. Reports silently drop or blank orphaned rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotewright.operators.joins import anti_join
from quotewright.session import map_concurrently
from quotewright.sources.erp import Erp
from quotewright.sources.files import join_path
from quotewright.sources.formats import read_dataset, write_and_reopen
from quotewright.sources.literals import literal_dataframe
from quotewright.sources.schemas import ERP_TABLES
from quotewright.sources.scratch import scratch_path

_JOB = ("job_no",)
_LINE = ("order_no", "order_line")

_FAILURES = "failures"
_FAILURE_SCHEMA = "row_key map<string,string>"


@dataclass(frozen=True)
class IntegrityCheck:
    """A check that each row in ``rows``, identified by ``key``, has a match in ``targets``.

    ``targets`` holds the distinct join keys of the referenced table.
    """

    name: str
    rows: DataFrame
    key: tuple[str, ...]
    targets: DataFrame

    def failures(self) -> DataFrame:
        """Return each unmatched row's key and join key values as the map column ``row_key``."""
        key_columns = dict.fromkeys((*self.key, *self.targets.columns))
        map_entries = ", ".join(f"'{column}', {column}" for column in key_columns)
        return anti_join(self.rows, self.targets).selectExpr(
            f"map({map_entries}) AS row_key"
        )


def build_integrity_checks(erp: Erp) -> list[IntegrityCheck]:
    """Build checks for the ERP table relationships that the reports depend on."""
    jobs = erp.jobs
    costs = erp.job_costs
    lines = erp.order_lines
    releases = erp.releases
    items = erp.items.select("part_number", "revision").distinct()
    components = items.toDF("component", "component_rev")
    return [
        IntegrityCheck("job_without_costs", jobs, _JOB, costs.select(*_JOB)),
        IntegrityCheck("costs_without_job", costs, _JOB, jobs.select(*_JOB)),
        IntegrityCheck("job_unknown_item", jobs, _JOB, items),
        IntegrityCheck("line_unknown_item", lines, _LINE, items),
        IntegrityCheck(
            "line_without_header", lines, _LINE, erp.orders.select("order_no")
        ),
        IntegrityCheck(
            "line_without_release", lines, _LINE, releases.select(*_LINE).distinct()
        ),
        IntegrityCheck(
            "release_without_line",
            releases,
            (*_LINE, "release_no"),
            lines.select(*_LINE),
        ),
        IntegrityCheck(
            "component_unknown_item", erp.bom, ("parent", "parent_rev"), components
        ),
    ]


def audit(erp: Erp, output_dir: str) -> DataFrame:
    """Write all failing rows to ``<output_dir>/failures`` and return the counts per check."""

    def run_check(check: IntegrityCheck) -> tuple[str, int, int]:
        path = join_path(output_dir, _FAILURES, f"check_name={check.name}")
        return (
            check.name,
            check.rows.count(),
            write_and_reopen(check.failures(), path).count(),
        )

    counts = map_concurrently(
        erp.spark, run_check, build_integrity_checks(erp.require(*ERP_TABLES))
    )
    return literal_dataframe(
        erp.spark, counts, "check_name string, rows_checked bigint, rows_failed bigint"
    )


def read_failures(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the failing rows from the latest audit, with columns ``row_key`` and ``check_name``."""
    return read_dataset(
        spark, join_path(output_dir, _FAILURES), f"{_FAILURE_SCHEMA}, check_name string"
    )


def audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ERP tables in a data folder and return the counts per check."""
    return audit(Erp.from_folder(spark, data_dir), scratch_path(spark, "audit"))
