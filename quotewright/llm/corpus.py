"""Read corpus tables and filter documents by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.sources.files import join_path
from quotewright.sources.scratch import materialize_counted

# Id lists up to this size (16 MB) are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, e.g. ``documents``, ``pages`` or ``conversations``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows of ``docs`` whose ``doc_id`` is in the single-column ``ids``. Nulls never match."""
    return _join_on_doc_id(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``filter_by_ids`` would drop."""
    return _join_on_doc_id(docs, ids, "left_anti")


def materialize_distinct_ids(ids: DataFrame, width: int = 1) -> DataFrame:
    """Deduplicate and materialize ``ids``, adding a broadcast hint if the result is small enough.

    Each row counts as ``width`` ids toward the broadcast threshold.
    """
    distinct_ids, count = materialize_counted(ids.distinct())
    return (
        F.broadcast(distinct_ids)
        if count * width <= MAX_BROADCAST_IDS
        else distinct_ids
    )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = materialize_distinct_ids(ids.toDF("doc_id"))
    return docs.join(distinct_ids, docs["doc_id"] == distinct_ids["doc_id"], how)
