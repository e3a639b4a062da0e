"""Helpers for paths and small control files on any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

from quotewright.errors import OutputError


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Return a glob for Spark's readers: escape an existing path, and leave any other as is."""
    return escape_glob(path) if exists(spark, path) else path


def list_underscore_files(spark: SparkSession, path: str) -> list[str]:
    """List the URIs of the files named ``_...`` for a file path, folder or glob."""
    fs, _ = resolve(spark, path)
    name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("_*")
    pattern = to_glob_pattern(spark, path)
    matches = (
        fs.globStatus(resolve(spark, glob)[1], name_filter) or ()
        for glob in (pattern, join_path(pattern, "_*"))
    )
    return [
        s.getPath().toUri().toString()
        for statuses in matches
        for s in statuses
        if s.isFile()
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON control file, or return None if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a JSON control file, overwriting any existing content."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON control file atomically to prevent partial reads. It must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, target = resolve(spark, path)
    if fs.exists(target) or not fs.rename(resolve(spark, temp_path)[1], target):
        raise OutputError(
            f"{path} exists already; is another run writing to the same folder?"
        )


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Reserve an output path with a sibling marker file, and return the path.

    A rerun overwrites its previous output. The marker ensures that nothing else is overwritten:
    a non-empty folder without one, such as a mistyped path, is rejected.
    """
    fs, hadoop_path = resolve(spark, path)
    marker = join_path(
        hadoop_path.getParent().toString() or ".",
        f".{hadoop_path.getName()}.quotewright",
    )
    if not exists(spark, marker):
        if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
            raise OutputError(f"{path} holds files that this library did not write")
        write_json(spark, marker, {"output": hadoop_path.getName()})
    return path
