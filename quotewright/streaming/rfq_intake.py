"""Streaming ingestion of RFQ files into a running list of requested parts."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.columns import exprs
from quotewright.jobs.rfq_ingest import QUARANTINE
from quotewright.operators import merges
from quotewright.operators.joins import semi_join
from quotewright.operators.ranking import first_per_group
from quotewright.settings import DEFAULT_KEY_COLUMN
from quotewright.sources import csv_records, listing, rfq_csv
from quotewright.sources.files import to_glob_pattern
from quotewright.sources.scratch import scratch_path, scratch_scope
from quotewright.sources.store import Store, Table
from quotewright.streaming.runner import start_store_updates, read_table_stream

# How often to scan a watched folder for files that Spark's file source skips.
SWEEP_INTERVAL = timedelta(hours=1)

TABLES = {
    "parts": Table(
        "part_number string, file_count bigint, record_count bigint",
        key=("part_number",),
        together="part_number",
    ),
    "contents": Table("digest string", key=("digest",), together="digest"),
    "quarantine": Table(
        QUARANTINE.schema, key=("file_id",), together="file_id div 1000"
    ),
}


def open_intake(spark: SparkSession, folder: str) -> Store:
    """Open the store of requested ``parts``, ingested digests (``contents``) and ``quarantine``."""
    return Store(spark, folder, TABLES)


def start_intake(
    files: DataFrame,
    folder: str,
    key_column: str = DEFAULT_KEY_COLUMN,
    interval: str | None = None,
) -> StreamingQuery:
    """Count the files and records that request each part, from a stream of incoming RFQ files.

    Buyers resend files, so files are deduplicated by content regardless of name. Invalid files are
    quarantined without stopping the stream.
    """
    store = open_intake(files.sparkSession, folder)
    return start_store_updates(
        files,
        store,
        lambda batch: _ingest_files(store, batch, key_column),
        interval=interval,
    )


def watch_csv_folder(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    key_column: str = DEFAULT_KEY_COLUMN,
    interval: str | None = None,
    sweep_every: timedelta = SWEEP_INTERVAL,
) -> StreamingQuery:
    """Run the same ingestion as ``start_intake`` on CSV files that land in ``input_dir``.

    Each batch reads only the files that Spark reports as new. Spark skips files that are empty or
    start with ``_``, so the folder is scanned for those at startup, and again in the first batch
    after ``sweep_every`` has elapsed. They contribute no parts and only need to be quarantined.
    """
    store, last_scan_time = open_intake(spark, folder), time.monotonic()
    if not (
        skipped_files := csv_records.files_without_lines(spark, input_dir)
    ).isEmpty():
        with scratch_scope(spark), store.commit():
            _ingest_files(store, skipped_files, key_column)

    def process_batch(batch: DataFrame) -> None:
        nonlocal last_scan_time
        # Deduplicate paths: Spark delivers a batch's files twice if any file name has brackets.
        lines = csv_records.read_listed(
            spark, [row.path for row in batch.distinct().collect()]
        )
        if time.monotonic() - last_scan_time >= sweep_every.total_seconds():
            lines = lines.unionByName(csv_records.files_without_lines(spark, input_dir))
            last_scan_time = time.monotonic()
        _ingest_files(store, lines, key_column)

    pattern = to_glob_pattern(spark, input_dir)
    reader = spark.readStream.schema(spark.read.load(pattern, "binaryFile").schema)
    file_stream = reader.load(
        pattern, "binaryFile", maxFilesPerTrigger=listing.MAX_BATCH_FILES
    )
    uris = file_stream.select(F.input_file_name().alias("path"))
    return start_store_updates(uris, store, process_batch, interval=interval)


def intake_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's RFQ files and return the list of requested parts."""
    folder = scratch_path(spark, "rfq-intake")
    start_intake(
        read_table_stream(spark, data_dir, "rfq_files"), folder
    ).awaitTermination()
    return open_intake(spark, folder).read("parts")


def _ingest_files(store: Store, files: DataFrame, key_column: str) -> None:
    parsed = rfq_csv.parse_files(files, key_column)
    is_valid = F.col("status") == rfq_csv.OK
    merges.upsert(store, "quarantine", parsed.verdicts.filter(~is_valid))
    unique_files = first_per_group(
        parsed.verdicts.filter(is_valid), ["digest"], ["file_id"]
    )
    new_files = unique_files.join(
        merges.read_matching_partitions(store, "contents", unique_files),
        "digest",
        "left_anti",
    )
    part_records = semi_join(
        parsed.parts, merges.upsert(store, "contents", new_files).select("file_id")
    )
    count_aggs = exprs(
        "count(DISTINCT file_id) AS file_count", "count(*) AS record_count"
    )
    merges.accumulate(
        store, "parts", part_records.groupBy("part_number").agg(*count_aggs)
    )
