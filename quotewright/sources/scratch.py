"""Scratch tables in the cluster's shared checkpoint directory.

Iterative and multi-pass operators truncate their lineage by writing a Parquet table there. The
table survives executor loss and gives the optimizer accurate size statistics for planning joins.
Each application creates its own subdirectory, which is deleted when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotewright.errors import ConfigurationError
from quotewright.sources.files import join_path, resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_VALUES_AT_ONCE = 100_000

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise ConfigurationError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for temporary data needed only while this application runs."""
    parent_dir = _scope_folder.get() or _application_folder(spark)
    return join_path(parent_dir, f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread wrote inside the block.

    Streams wrap each micro-batch in a scope so that scratch tables do not accumulate indefinitely.
    """
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = resolve(spark, scope_dir)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, path: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols), path), observation.get


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_measured(df, rows_written=F.expr("count(*)"))
    return materialized_df, metrics["rows_written"]


def iter_values(df: DataFrame) -> Iterator[Any]:
    """Iterate over a single-column DataFrame one partition at a time to bound driver memory.

    Used for keys and file names that must be passed explicitly to a Spark reader.
    """
    materialized_df, row_count = materialize_counted(df)
    partitioned_df = materialized_df.repartition(row_count // _VALUES_AT_ONCE + 1)
    return (value for (value,) in partitioned_df.toLocalIterator())


def _application_folder(spark: SparkSession) -> str:
    parent_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent_dir)
    with _application_folders_lock:
        if key not in _application_folders:
            app_dir = join_path(parent_dir, f"quotewright-{uuid.uuid4().hex}")
            file_system, hadoop_path = resolve(spark, app_dir)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _application_folders[key] = app_dir
        return _application_folders[key]
