"""Structured Streaming sources and exactly-once table sinks."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotewright.errors import InputError, OutputError
from quotewright.sources import files
from quotewright.sources.erp import table_path
from quotewright.sources.schemas import conform, stored_schema
from quotewright.sources.scratch import scratch_scope
from quotewright.sources.store import Store

# Caps the micro-batch input size so that a backlog is processed and committed incrementally.
MAX_BATCH_BYTES = 64 * 1024**3

_CHECKPOINT_DIR = "_checkpoint"
_STREAM_METADATA_FILE = "_stream.json"
_ROWS_DIR = "rows"


def read_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read existing and new Parquet files at ``path`` as a normalized stream of ``table``.

    The schema of existing files is validated. An empty directory is allowed.
    """
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise InputError(f"Table {table} cannot be read: {error}") from error
        schema = stored_schema(table)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob matching this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return conform(table, reader.parquet(path))


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in ``data_dir`` as a stream."""
    return read_stream(spark, table_path(data_dir, table), table)


def start_store_updates(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame], object],
    *,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a store exactly once via ``apply_batch``.

    The batch ID is committed atomically with the batch's changes. If Spark replays a batch after
    a failure, either none of it was committed, or all of it was and the batch is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_id", -1):
            # Upstream stateful operators only commit their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.commit(batch_id=batch_id):
            apply_batch(batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return _start_query(store.spark, writer, store.path, interval)


def append_rows(
    df: DataFrame, path: str, *, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once via the file sink's metadata log."""
    writer = df.writeStream.format("parquet").option(
        "path", files.join_path(path, _ROWS_DIR)
    )
    return _start_query(df.sparkSession, writer, path, interval)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the rows committed by ``append_rows``."""
    return spark.read.schema(schema).parquet(files.join_path(path, _ROWS_DIR))


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. "1 minute"), or ``availableNow`` if unset.

    Committed batches are skipped by ID. A new checkpoint would restart IDs at 0 and have its rows
    skipped, so only the query that first wrote the output may write to it.
    """
    checkpoint_dir, metadata_path = (
        files.join_path(path, name) for name in (_CHECKPOINT_DIR, _STREAM_METADATA_FILE)
    )
    owner = files.read_json(spark, metadata_path)
    checkpoint_metadata = (
        files.read_json(spark, files.join_path(checkpoint_dir, "metadata")) or {}
    )
    if owner and owner["id"] != checkpoint_metadata.get("id"):
        raise OutputError(
            f"{path} was written by stream {owner['id']}, whose checkpoint is gone; "
            "restore it or choose a new folder"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
    if not owner:
        files.publish_json(spark, metadata_path, {"id": query.id})
    return query
