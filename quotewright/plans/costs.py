"""Analyses of actual job costs: over time, by revision and lot size, and against standard cost."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewright.functions.codes import DEFAULT_FACILITY
from quotewright.functions.columns import exprs
from quotewright.functions.dates import quarter_index, quarter_start
from quotewright.functions.money import COST_BUCKETS, safe_divide
from quotewright.operators.asof import asof_join
from quotewright.operators.joins import skew_join
from quotewright.operators.median import exact_median, exact_quantiles
from quotewright.plans import facts
from quotewright.settings import Lookback
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize


def quarterly_costs(jobs: DataFrame) -> DataFrame:
    """Aggregate costed jobs by part and calendar quarter, and compute ``unit_cost``."""
    return (
        jobs.groupBy("part_number", quarter_start("released_at").alias("quarter_start"))
        .agg(
            *exprs(
                "count(*) AS job_count",
                "sum(total_cost) AS spent",
                "sum(quantity) AS made",
            )
        )
        .withColumn("unit_cost", safe_divide("spent", "made"))
    )


def cost_trend(erp: Erp) -> DataFrame:
    """Return each part's quarterly and trailing four-quarter unit cost and year-over-year change.

    The windows use range frames over calendar quarters, so quarters without jobs still count.
    """
    quarter_window = Window.partitionBy("part_number").orderBy("quarter")
    trailing_window = quarter_window.rangeBetween(-3, 0)
    return (
        quarterly_costs(facts.get_costed_jobs(erp))
        .withColumn("quarter", quarter_index("quarter_start"))
        .select(
            "part_number",
            "quarter_start",
            "job_count",
            "unit_cost",
            safe_divide(
                F.sum("spent").over(trailing_window),
                F.sum("made").over(trailing_window),
            ).alias("trailing_cost"),
            F.max("unit_cost")
            .over(quarter_window.rangeBetween(-4, -4))
            .alias("year_ago_cost"),
        )
        .selectExpr(
            "*", "CAST(unit_cost - year_ago_cost AS decimal(28,6)) AS yearly_change"
        )
    )


def cost_anomalies(
    erp: Erp,
    lookback: Lookback = Lookback(),
    min_jobs: int = 10,
    mad_threshold: int = 5,
) -> DataFrame:
    """Return jobs whose unit cost is an outlier for their part.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median.
    Medians are used because the outliers themselves would distort a mean. Parts with fewer than
    ``min_jobs`` jobs are skipped.
    """
    part_key = ["part_number"]
    jobs = materialize(
        facts.get_costed_jobs(erp, after=lookback.start).select(
            "job_no", "part_number", "unit_cost"
        )
    )
    medians = exact_median(jobs, part_key, "unit_cost").filter(
        F.col("value_count") >= min_jobs
    )
    deviations = materialize(
        skew_join(
            jobs,
            medians.selectExpr(*part_key, "median AS median_cost"),
            part_key,
            "inner",
        ).selectExpr("*", "abs(unit_cost - median_cost) AS difference")
    )
    mad = exact_median(deviations, part_key, "difference").selectExpr(
        *part_key, "median AS deviation"
    )
    return (
        skew_join(deviations, mad, part_key, "inner")
        .filter(F.col("difference") > F.col("deviation") * mad_threshold)
        .selectExpr(
            "job_no AS fjobno",
            "part_number",
            "unit_cost",
            "CAST(median_cost AS decimal(30,8)) AS median_cost",
            "CAST(deviation AS decimal(30,8)) AS median_deviation",
            "if(unit_cost > median_cost, 'HIGH', 'LOW') AS direction",
        )
    )


def unit_cost_quantiles(erp: Erp) -> DataFrame:
    """Return the 10th, 50th and 90th percentile unit cost of each part.

    Each is an exact observed value. Spark's quantile summary would keep only fifteen digits.
    """
    probabilities = {f"p{percent}": Decimal(percent) / 100 for percent in (10, 50, 90)}
    quantiles = exact_quantiles(
        facts.get_costed_jobs(erp), ["part_number"], "unit_cost", **probabilities
    )
    return quantiles.withColumnRenamed("value_count", "job_count")


def standard_cost_variance(erp: Erp, facility: str = DEFAULT_FACILITY) -> DataFrame:
    """Compare each costed job with the standard cost in effect when it was released."""
    erp.require(*facts.JOB_TABLES, "inmast_changes")
    item_key = ["part_number", "revision"]
    jobs = facts.get_costed_jobs(erp)
    item_changes = erp.item_changes.filter(F.col("facility") == facility)
    return asof_join(
        jobs.select(
            "job_no", *item_key, "released_at", "quantity", "total_cost", "unit_cost"
        ),
        item_changes.select(
            *item_key, "changed_at", "change_id", "standard_cost"
        ).distinct(),
        item_key,
        row_time="released_at",
        event_time="changed_at",
        ties=["change_id"],
    ).selectExpr(
        "job_no AS fjobno",
        *item_key,
        "unit_cost",
        "standard_cost",
        "CAST(unit_cost - standard_cost AS decimal(28,6)) AS unit_variance",
        "CAST(total_cost - standard_cost * quantity AS decimal(28,2)) AS total_variance",
    )


def cost_breakdown(erp: Erp, lookback: Lookback = Lookback()) -> DataFrame:
    """Sum the six cost buckets by customer and year, with subtotals for each and a grand total.

    Make-to-stock jobs have a null customer and form their own group; ``grain`` distinguishes that
    group from a subtotal. ``incomplete_jobs`` counts the jobs with missing costs.
    """
    jobs = facts.with_costs(
        erp.require(*facts.JOB_TABLES), facts.get_builds(erp, lookback.start)
    )
    # Pre-aggregate, because the cube expands every input row into four.
    pre_aggregated = jobs.groupBy(
        "customer_no", F.expr("year(released_at) AS release_year")
    ).agg(
        F.expr("count(*) AS jobs"),
        F.expr("count_if(total_cost IS NULL) AS incomplete"),
        *exprs(*(f"sum({bucket}) AS {bucket}" for bucket in COST_BUCKETS)),
    )
    totals = pre_aggregated.cube("customer_no", "release_year").agg(
        *exprs(
            "elt(int(grouping_id()) + 1, 'CUSTOMER_YEAR', 'CUSTOMER', 'YEAR', 'TOTAL') AS grain",
            "sum(jobs) AS job_count",
            *(
                f"CAST(coalesce(sum({b}), 0) AS decimal(28,5)) AS {b}"
                for b in COST_BUCKETS
            ),
            "sum(incomplete) AS incomplete_jobs",
        )
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def revision_cost_change(erp: Erp) -> DataFrame:
    """Compare each revision's unit cost with the previous one's, ordered by first build date."""
    revision_window = "OVER (PARTITION BY part_number ORDER BY first_built, revision)"
    return (
        facts.get_costed_jobs(erp)
        .filter("revision IS NOT NULL")
        .groupBy("part_number", "revision")
        .agg(
            *exprs("count(*) AS job_count", "min(released_at) AS first_built"),
            safe_divide("sum(total_cost)", "sum(quantity)").alias("unit_cost"),
        )
        .selectExpr(
            "*",
            f"lag(revision) {revision_window} AS previous_revision",
            f"lag(unit_cost) {revision_window} AS previous_cost",
        )
        .selectExpr(
            "*", "CAST(unit_cost - previous_cost AS decimal(28,6)) AS cost_change"
        )
    )


def lot_size_cost_curve(
    erp: Erp, lookback: Lookback = Lookback(), min_jobs: int = 3
) -> DataFrame:
    """Fit each part's job cost as ``lot_cost`` plus ``piece_cost`` per unit, by least squares.

    The fit can estimate the cost of a quantity that was never built. A part needs at least
    ``min_jobs`` jobs and two distinct lot sizes.
    """
    # Use exact integer sums for the slope: doubles lose precision when lot sizes are nearly equal.
    # Fall back to doubles only when a part has so many jobs that the sums overflow.
    x, y = (
        f"CAST({name} * 100000 AS decimal(18,0))" for name in ("quantity", "total_cost")
    )

    def co_moment(a: str, b: str) -> str:
        products = f"try_multiply(count(*), try_sum({a} * {b}))"
        return f"double(try_subtract({products}, try_multiply(try_sum({a}), try_sum({b}))))"

    exact_slope = f"try_divide({co_moment(x, y)}, {co_moment(x, x)})"
    slope = f"coalesce({exact_slope}, regr_slope(total_cost, quantity))"
    return (
        facts.get_costed_jobs(erp, after=lookback.start)
        .groupBy("part_number")
        .agg(
            *exprs(
                "count(*) AS job_count",
                "min(quantity) AS min_qty",
                "max(quantity) AS max_qty",
                f"(sum(total_cost) - {slope} * sum(quantity)) / count(*) AS lot_cost",
                f"{slope} AS piece_cost",
            )
        )
        .filter(f"job_count >= {min_jobs:d} AND min_qty < max_qty")
    )


def cost_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly cost trend of each part in ``data_dir``."""
    return cost_trend(Erp.from_folder(spark, data_dir))


def cost_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs in ``data_dir`` whose unit cost is an outlier."""
    return cost_anomalies(Erp.from_folder(spark, data_dir))


def unit_cost_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit cost percentiles of each part in ``data_dir``."""
    return unit_cost_quantiles(Erp.from_folder(spark, data_dir))


def standard_cost_variance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance from standard cost of each costed job in ``data_dir``."""
    return standard_cost_variance(Erp.from_folder(spark, data_dir))


def cost_breakdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five years of job costs in ``data_dir`` by customer and year."""
    return cost_breakdown(Erp.from_folder(spark, data_dir))


def revision_cost_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost changes between revisions of each part in ``data_dir``."""
    return revision_cost_change(Erp.from_folder(spark, data_dir))


def lot_size_cost_curve_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed and variable cost of each part in ``data_dir`` with enough job history."""
    return lot_size_cost_curve(Erp.from_folder(spark, data_dir))
