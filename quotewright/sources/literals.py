"""Small literal DataFrames, built in the JVM to avoid starting a Python worker."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from numeric and string literals, such as summary metrics."""
    row_array = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed_array = row_array.cast(ArrayType(StructType.fromDDL(schema)))
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_array))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return literal_dataframe(spark, [], schema).limit(0)
