"""Derive the requested parts from RFQ lines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.errors import InputError
from quotewright.functions.codes import normalize_code
from quotewright.functions.columns import exprs
from quotewright.functions.money import whole_units
from quotewright.settings import DEFAULT_KEY_COLUMN, DEFAULT_REVISION
from quotewright.sources.erp import Erp
from quotewright.sources.schemas import conform


def lines_with_part(rfq: DataFrame) -> DataFrame:
    """Return the normalized RFQ lines whose part number is neither null nor blank."""
    return rfq.filter("part_number <> ''")


def part_keys(rfq: DataFrame) -> DataFrame:
    """Return the distinct ``part_number`` values of normalized RFQ lines."""
    return lines_with_part(rfq).select("part_number").distinct()


def resolve_part_keys(erp: Erp, parts: DataFrame | None) -> DataFrame:
    """Return the keys in ``parts`` (already distinct and normalized), or all RFQ keys if None."""
    return part_keys(erp.rfq) if parts is None else parts.select("part_number")


def scope_to_parts(
    erp: Erp, parts: DataFrame | None = None, since: datetime | None = None
) -> tuple[Erp, DataFrame]:
    """Return the source scoped to ``resolve_part_keys`` and ``since``, along with the part keys."""
    parts = resolve_part_keys(erp, parts)
    return erp.for_parts(parts, since), parts


def part_keys_from_numbers(
    spark: SparkSession, part_numbers: Sequence[str]
) -> DataFrame:
    """Build part keys from user input. Values are passed as literals, so need no escaping."""
    raw_number = F.explode(F.lit(list(part_numbers)).cast("array<string>")).alias(
        "typed"
    )
    raw_df = spark.range(0, 1, numPartitions=1).select(raw_number)
    return raw_df.select(normalize_code("typed").alias("part_number")).distinct()


def first_request_per_part(
    rfq: DataFrame, default_revision: str = DEFAULT_REVISION
) -> DataFrame:
    """Like ``requested_parts``, but for already normalized lines and keyed by ``part_number``."""
    revision = F.when(
        F.expr("count(revision) > 0"), F.expr("min_by(revision, line_no)")
    )
    return (
        lines_with_part(rfq)
        .groupBy("part_number")
        .agg(
            *exprs("count(*) AS RFQLines", "min(line_no) AS FirstLineNo"),
            revision.otherwise(default_revision).alias("CurrentRevision"),
            whole_units("min_by(quantity, line_no)").alias("RFQQty"),
        )
    )


def requested_parts(
    rfq: DataFrame,
    key_column: str = DEFAULT_KEY_COLUMN,
    default_revision: str = DEFAULT_REVISION,
) -> DataFrame:
    """Return one row per part in a raw RFQ, with its first line's revision and integer quantity.

    Lines are ordered by ``line_no``. The ``revision`` and ``quantity`` columns are optional.
    The default revision applies only if none of the part's lines has one.
    """
    if key_column not in rfq.columns:
        raise InputError(
            f"The RFQ has no column {key_column}; it has: {', '.join(rfq.columns)}"
        )
    if key_column.lower() != "part_number":
        rfq = rfq.drop("part_number").withColumnRenamed(key_column, "part_number")
    requests = first_request_per_part(conform("rfq", rfq), default_revision)
    return requests.withColumnRenamed("part_number", "PartNumber")


def requested_parts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parts requested by the RFQ in a data folder."""
    return requested_parts(Erp.from_folder(spark, data_dir).stored("rfq"))
