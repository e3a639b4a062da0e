"""Match RFQs against the item master and write the matches as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.operators.joins import skew_join
from quotewright.plans.matching import part_match
from quotewright.settings import DEFAULT_KEY_COLUMN
from quotewright.sources import rfq_csv
from quotewright.sources.erp import Erp
from quotewright.sources.files import join_path
from quotewright.sources.formats import write_and_reopen, write_dataset
from quotewright.sources.scratch import scratch_path


def write_part_match(erp: Erp, folder: str) -> DataFrame:
    """Write the RFQ's matches to ``<folder>/matches`` and read them back."""
    matches = part_match(erp.require("rfq", "inmast", "soitem"))
    return write_and_reopen(matches, join_path(folder, "matches"), "csv")


def write_file_matches(
    erp: Erp, files: DataFrame, folder: str, key_column: str = DEFAULT_KEY_COLUMN
) -> DataFrame:
    """Match a batch of raw RFQ files and return the written matches, tagged with ``file_id``.

    Matches are written to ``<folder>/matches`` and invalid files are listed in
    ``<folder>/rejected``. Parts are deduplicated across files, so each is matched only once.
    """
    erp.require("inmast", "soitem")
    parsed = rfq_csv.parse_files(files, key_column)
    rejected_files = parsed.verdicts.filter(F.col("status") != rfq_csv.OK)
    rejection_report = rejected_files.select("file_id", "file_name", "status", "reason")
    write_dataset(rejection_report, join_path(folder, "rejected"), "csv")
    file_parts = parsed.parts.toDF("file_id", "FPARTNO").distinct()
    matches = part_match(
        erp, file_parts.selectExpr("FPARTNO AS part_number").distinct()
    )
    file_matches = skew_join(file_parts, matches, ["FPARTNO"], "inner").select(
        "file_id", *matches.columns
    )
    return write_and_reopen(file_matches, join_path(folder, "matches"), "csv")


def part_match_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the RFQ in ``data_dir`` and return the matches read back from CSV."""
    return write_part_match(
        Erp.from_folder(spark, data_dir), scratch_path(spark, "part-match")
    )


def file_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all pending RFQ files in ``data_dir`` and return the matches read back from CSV."""
    erp = Erp.from_folder(spark, data_dir)
    return write_file_matches(erp, erp.rfq_files, scratch_path(spark, "file-matches"))
