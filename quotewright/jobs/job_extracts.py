"""Derive a job change feed by diffing two full extracts, for an ERP with no change log."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotewright.errors import InputError
from quotewright.operators.differences import diff_tables
from quotewright.operators.joins import copartitioned_join
from quotewright.plans import facts
from quotewright.sources.erp import Erp
from quotewright.sources.files import join_path
from quotewright.sources.formats import read_dataset, write_and_reopen, write_dataset
from quotewright.sources.schemas import TABLES, conform
from quotewright.sources.store import TaskAssignment

# The job columns and six cost columns, using the ERP's source column names.
_FIELDS = list(
    dict.fromkeys(field for table in facts.JOB_TABLES for field in TABLES[table])
)
_SCHEMA = ", ".join(f"{field.stored} {field.kind.sql_type}" for field in _FIELDS)


def build_job_extract(
    erp: Erp, partitioning: TaskAssignment | None = None
) -> DataFrame:
    """Left join jobs to their costs, preserving the ERP's column names and raw values.

    Pass a store's ``partitioning`` by job number to avoid another shuffle when writing the result.
    """
    jobs, costs = (
        conform(table, erp.stored(table), normalize=False, rename=False)
        for table in facts.JOB_TABLES
    )
    if partitioning is None:
        return jobs.join(costs, "fjobno", "left")
    return copartitioned_join(jobs, costs, ["fjobno"], "left", *partitioning)


def store_extract(jobs: DataFrame, folder: str, label: str) -> None:
    """Write a full extract under a label, such as its date."""
    columns = (field.stored for field in _FIELDS)
    write_dataset(jobs.select(*columns), join_path(folder, "extracts", label))


def read_extract(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Read the extract stored under ``label``."""
    try:
        return read_dataset(spark, join_path(folder, "extracts", label), _SCHEMA)
    except AnalysisException as error:
        raise InputError(f"{folder} holds no extract {label}") from error


def write_changes(
    spark: SparkSession, folder: str, old_label: str, new_label: str
) -> DataFrame:
    """Write the diff of two stored extracts to ``<folder>/changes/<new_label>`` and return it.

    No row is emitted for a job whose codes were only reformatted, whose changes were reverted, or
    that was inserted and then deleted between the extracts.
    """
    code_columns = [field.stored for field in _FIELDS if field.kind.is_code]
    old_df, new_df = (
        read_extract(spark, folder, label) for label in (old_label, new_label)
    )
    changes = diff_tables(old_df, new_df, "fjobno", code_columns)
    return write_and_reopen(changes, join_path(folder, "changes", new_label))
