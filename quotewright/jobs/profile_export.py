"""Export part profiles as JSON documents indexed by part number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.errors import InputError
from quotewright.functions.columns import exprs
from quotewright.plans.profile import margin_profiles, part_profiles
from quotewright.plans.rendering import render_profile_json
from quotewright.plans.requests import part_keys_from_numbers
from quotewright.sources import files
from quotewright.sources.erp import Erp
from quotewright.sources.formats import write_dataset
from quotewright.sources.scratch import materialize, scratch_path

# About 10 MB of JSON per file, which bounds the data scanned by a single part lookup.
DOCUMENTS_PER_FILE = 10_000

_DOCUMENTS = "profiles"
_INDEX = "profile_index"
_COMPLETION_MARKER = "_FINISHED.json"


def write_documents(
    profiles: DataFrame, folder: str, documents_per_file: int = DOCUMENTS_PER_FILE
) -> None:
    """Write profiles as JSON Lines to ``<folder>/profiles``, overwriting any previous export.

    One file per part would not scale, and part numbers make poor file names. Instead, documents
    are sorted by part and split into files of bounded size. The Parquet table
    ``<folder>/profile_index`` stores the ``first_part`` and ``last_part`` of each ``file_name``.
    """
    spark = profiles.sparkSession
    path = files.reserve_output_path(spark, files.join_path(folder, _DOCUMENTS))
    # Materialize first: the sort samples its input, which would compute the profiles twice.
    sorted_df = (
        materialize(render_profile_json(profiles))
        .orderBy("PartNumber")
        .select("summary_json")
    )
    sorted_df.write.option("maxRecordsPerFile", documents_per_file).mode(
        "overwrite"
    ).text(path)
    part_ranges = (
        _read_json_documents(spark, path, "_metadata.file_name")
        .groupBy("file_name")
        .agg(*exprs("min(PartNumber) AS first_part", "max(PartNumber) AS last_part"))
    )
    write_dataset(
        materialize(part_ranges), files.join_path(folder, _INDEX), order=["first_part"]
    )
    files.publish_json(
        spark, files.join_path(path, _COMPLETION_MARKER), {"index": _INDEX}
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported documents as ``PartNumber`` and ``summary_json`` columns."""
    return _read_json_documents(spark, files.join_path(folder, _DOCUMENTS))


def find_document(spark: SparkSession, folder: str, part_number: str) -> str | None:
    """Return a part's document, or None. Reads only the index and at most one data file."""
    if not files.exists(spark, files.join_path(folder, _DOCUMENTS, _COMPLETION_MARKER)):
        raise InputError(f"There is no finished profile export in {folder}")
    part_key = F.lit(part_keys_from_numbers(spark, [part_number]).first().part_number)
    index = spark.read.parquet(files.join_path(folder, _INDEX))
    entry = index.filter(
        part_key.between(F.col("first_part"), F.col("last_part"))
    ).first()
    if entry is None:
        return None
    documents = _read_json_documents(
        spark, files.join_path(folder, _DOCUMENTS, entry.file_name)
    )
    document = documents.filter(F.col("PartNumber") == part_key).first()
    return document.summary_json if document else None


def profile_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles of the requested parts in ``data_dir`` and return the documents."""
    folder = scratch_path(spark, "profiles")
    write_documents(part_profiles(Erp.from_folder(spark, data_dir)), folder)
    return read_documents(spark, folder)


def margin_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the requested parts' profiles, including margins, and return the documents."""
    folder = scratch_path(spark, "margin-profiles")
    write_documents(margin_profiles(Erp.from_folder(spark, data_dir)), folder)
    return read_documents(spark, folder).withColumnRenamed(
        "summary_json", "margin_json"
    )


def _read_json_documents(
    spark: SparkSession, path: str, *extra_exprs: str
) -> DataFrame:
    return spark.read.text(path).selectExpr(
        "get_json_object(value, '$.PartNumber') AS PartNumber",
        "value AS summary_json",
        *extra_exprs,
    )
