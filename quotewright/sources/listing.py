"""List files as a DataFrame, so new files can be found with a join instead of a full read."""

import re
from collections.abc import Iterator
from itertools import batched
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotewright.errors import InputError
from quotewright.sources import files
from quotewright.sources.scratch import iter_values

# Target number of paths per partition of a listing.
NAMES_PER_TASK = 5000

# Maximum files read and committed per batch; the rest are deferred to the next batch.
MAX_BATCH_FILES = 10_000

# Non-data files left by writers and file systems: job markers, checksums and partial copies.
_MARKER = re.compile(
    r"_SUCCESS|_(started|committed)_\d+|_(common_)?metadata|\..*|.*\._COPYING_"
)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the file URIs matching a file path, directory or glob, in a ``path`` column.

    Includes empty files and files named ``_...``, which Spark's readers skip. Listing uses Spark's
    file index, which runs on the executors when a glob covers many directories. The paths are then
    distributed across tasks without passing through Python or being embedded in a query plan.
    """
    try:
        df = spark.read.load(files.to_glob_pattern(spark, path), "binaryFile")
    except AnalysisException as error:
        raise InputError(f"Cannot find RFQ file {path}") from error
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    visible_uris = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(uri_seq)
    underscore_uris = files.list_underscore_files(spark, path)
    hidden_uris = [
        uri for uri in underscore_uris if not _MARKER.fullmatch(_file_name(uri))
    ]
    return create_listing(spark, visible_uris).union(create_listing(spark, hidden_uris))


def create_listing(spark: SparkSession, uris: Any) -> DataFrame:
    """Create a DataFrame with a ``path`` column from a Python or Java list of URIs."""
    jrdd = spark._jsc.parallelize(uris, len(uris) // NAMES_PER_TASK + 1)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(jrdd.rdd(), encoder), spark
    ).toDF("path")


def iter_batches(listing_df: DataFrame) -> Iterator[list[str]]:
    """Iterate over a listing of any size in batches of at most ``MAX_BATCH_FILES`` URIs."""
    return map(list, batched(iter_values(listing_df.select("path")), MAX_BATCH_FILES))


def is_hidden(uri: str) -> bool:
    """Return whether the file name starts with an underscore, so Spark's readers skip it."""
    return _file_name(uri).startswith("_")


def uri_to_pattern(uri: str) -> str:
    """Convert a URI to an escaped glob that makes Spark read only that file."""
    return files.escape_glob(unquote(uri))


def _file_name(uri: str) -> str:
    return uri.rpartition("/")[2]
