"""Export the cost analysis in the formats used by downstream systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.text import sanitize_text
from quotewright.operators.joins import union_all
from quotewright.plans.average_cost import average_cost_query
from quotewright.session import map_concurrently
from quotewright.sources.files import join_path
from quotewright.sources.formats import write_and_reopen
from quotewright.sources.scratch import materialize, scratch_path

EXPORT_FORMATS = ("csv", "json", "xml")


def export_to_formats(
    df: DataFrame, folder: str, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Write ``df`` to ``<folder>/<format>`` and read it back, tagged with ``export_format``.

    String columns are sanitized first so that every format holds the same values.
    """
    sanitized_cols = {
        name: sanitize_text(df[name]) for name, dtype in df.dtypes if dtype == "string"
    }
    sanitized_df = materialize(df.withColumns(sanitized_cols))

    def write_format(file_format: str) -> DataFrame:
        written_df = write_and_reopen(
            sanitized_df, join_path(folder, file_format), file_format
        )
        return written_df.select(F.lit(file_format).alias("export_format"), "*")

    return union_all(map_concurrently(df.sparkSession, write_format, formats))


def cost_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cost analysis for ``data_dir`` as CSV, JSON and XML, and return their union."""
    return export_to_formats(
        average_cost_query(spark, data_dir), scratch_path(spark, "cost-export")
    )
