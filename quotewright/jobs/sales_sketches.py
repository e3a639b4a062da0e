"""Estimate distinct parts and customers for any period from monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.plans import facts
from quotewright.sources.erp import Erp
from quotewright.sources.files import join_path
from quotewright.sources.formats import read_dataset, write_dataset
from quotewright.sources.scratch import scratch_path

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

_SKETCHES_DIR = "monthly_sketches"
_SCHEMA = "month string, line_count bigint, parts binary, customers binary"


def store_monthly_sketches(erp: Erp, folder: str) -> None:
    """Aggregate order lines to one row per month and write to ``<folder>/monthly_sketches``."""
    # HLL sketches ignore empty strings, so prefix every code to count blanks as a distinct value.
    sketch_exprs = (
        f"hll_sketch_agg(concat('#', {column}), {_HLL_PRECISION_BITS}) AS {alias}"
        for column, alias in (("part_number", "parts"), ("customer_no", "customers"))
    )
    monthly_sketches = (
        facts.get_dated_order_lines(erp.require("somast", "soitem"))
        .groupBy(F.expr("trunc(ordered_at, 'month') AS month"))
        .agg(*exprs("count(*) AS line_count", *sketch_exprs))
        .withColumn("month", F.date_format("month", "yyyy-MM"))
    )
    write_dataset(monthly_sketches, join_path(folder, _SKETCHES_DIR))


def estimate_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, yearly and overall (ALL) distinct counts using only the stored sketches."""
    return (
        read_dataset(spark, join_path(folder, _SKETCHES_DIR), _SCHEMA)
        .selectExpr(
            "*",
            "explode(array(month, substring_index(month, '-', 1), 'ALL')) AS period",
        )
        .groupBy("period")
        .agg(
            *exprs(
                "sum(line_count) AS line_count",
                "hll_sketch_estimate(hll_union_agg(parts)) AS approx_parts",
                "hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers",
            )
        )
    )


def sketch_and_count(erp: Erp, folder: str) -> DataFrame:
    """Store the monthly sketches and return the estimates for all periods."""
    store_monthly_sketches(erp, folder)
    return estimate_distinct_counts(erp.spark, folder)


def distinct_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct parts and customers per period for the orders in ``data_dir``."""
    return sketch_and_count(
        Erp.from_folder(spark, data_dir), scratch_path(spark, "sales-sketches")
    )
