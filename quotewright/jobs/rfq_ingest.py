"""Ingest RFQ files of any layout into a single table of RFQ lines."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.operators import merges
from quotewright.operators.joins import semi_join
from quotewright.session import map_concurrently
from quotewright.settings import DEFAULT_KEY_COLUMN
from quotewright.sources import csv_records, listing, rfq_csv
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize_counted, scratch_path, scratch_scope
from quotewright.sources.store import Store, Table

QUARANTINE = Table(
    "file_id bigint, file_name string, status string, reason string, csv_text string"
)

TABLES = {
    "lines": Table(
        """file_id bigint, record_no bigint, part_number string, revision string,
        description string, quantity_text string, quantity decimal(15,5)"""
    ),
    "quarantine": QUARANTINE,
    "files": Table(
        "file_id bigint, file_name string, status string", together="file_id div 1000"
    ),
}


def open_ingest_store(spark: SparkSession, folder: str) -> Store:
    """Open the store of ingested ``lines``, rejected files (``quarantine``) and all ``files``."""
    return Store(spark, folder, TABLES)


def ingest_files(
    store: Store, files: DataFrame, key_column: str = DEFAULT_KEY_COLUMN
) -> int:
    """Ingest files whose ``file_id`` is not yet in the store and return their count.

    ``files`` is the table of pending files, or a folder read with ``rfq_csv.read_csv_files``. Each
    file is ingested atomically. Rejected files are quarantined with a reason for manual correction.
    """
    with scratch_scope(store.spark):
        parsed = rfq_csv.parse_files(files, key_column)
        ingested = merges.read_matching_partitions(store, "files", parsed.verdicts)
        new_files, count = materialize_counted(
            parsed.verdicts.join(ingested, "file_id", "left_anti")
        )
        new_rows = {
            "lines": semi_join(parsed.lines, new_files.select("file_id")),
            "quarantine": semi_join(parsed.rejected, new_files.select("file_id")),
            "files": new_files,
        }
        if count:
            with store.commit():
                map_concurrently(
                    store.spark, lambda item: store.append(*item), new_rows.items()
                )
    return count


def ingest_folder(store: Store, path: str, key_column: str = DEFAULT_KEY_COLUMN) -> int:
    """Incrementally run ``ingest_files`` on a folder or glob without rereading ingested files.

    The file listing is first anti-joined with the ingested files. New files are then committed in
    batches, so a failure in a large backlog loses only the current batch.
    """
    spark = store.spark
    with scratch_scope(spark):
        listed_files = rfq_csv.with_file_id(listing.list_files(spark, path))
        new_files = listed_files.join(
            merges.read_matching_partitions(store, "files", listed_files),
            "file_id",
            "left_anti",
        )
        return sum(
            ingest_files(store, csv_records.read_listed(spark, uris), key_column)
            for uris in listing.iter_batches(new_files)
        )


def rfq_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending RFQ files in ``data_dir`` and return the stored lines."""
    store = open_ingest_store(spark, scratch_path(spark, "rfq-inbox"))
    ingest_files(store, Erp.from_folder(spark, data_dir).rfq_files)
    return store.read("lines")
