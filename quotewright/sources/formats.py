"""Write results for downstream systems and read them back losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewright.sources.files import reserve_output_path

# Escape quotes by doubling (RFC 4180) and preserve whitespace. Spark's defaults do neither.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_XML = {"rowTag": "row"}
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, **_MICROSECONDS},
    "json": {"ignoreNullFields": "false", **_MICROSECONDS},
    "xml": {**_XML, **_MICROSECONDS, "rootTag": "rows"},
}
_READ_OPTIONS = {
    "parquet": {},
    # Missing fields are always read as null. A random null sentinel stops Spark from also
    # reading quoted empty strings as null, since a blank revision is a valid value.
    "csv": {
        **_CSV,
        **_MICROSECONDS,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    },
    "json": _MICROSECONDS,
    "xml": {**_XML, **_MICROSECONDS, "ignoreSurroundingSpaces": "false"},
}

FORMATS = tuple(_WRITE_OPTIONS)


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    order: Sequence[Column | str] = (),
) -> None:
    """Write a dataset to a folder, overwriting only the output of a previous run.

    With ``order``, the rows are globally sorted when the files are read in name order.
    """
    _check_format(file_format)
    reserve_output_path(df.sparkSession, path)
    # Rows with equal sort keys would all go to one task, so break ties by row hash to avoid skew.
    output_df = df.orderBy(*order, F.xxhash64(*df.columns)) if order else df
    output_df.write.save(
        path, file_format, mode="overwrite", **_WRITE_OPTIONS[file_format]
    )


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the output of ``write_dataset``, failing on records that do not match the schema."""
    _check_format(file_format)
    return spark.read.load(
        path, file_format, schema, mode="FAILFAST", **_READ_OPTIONS[file_format]
    )


def write_and_reopen(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a dataset and read it back with the same schema."""
    write_dataset(df, path, file_format)
    return read_dataset(df.sparkSession, path, df.schema, file_format)


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
