"""Actual average cost per part, computed as a trimmed mean over its latest closed jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewright.functions.codes import CLOSED
from quotewright.functions.dates import timestamp_ntz_literal
from quotewright.functions.money import exact_mean, safe_divide, unit_cost
from quotewright.operators.joins import skew_join, semi_join_reduce, semi_join
from quotewright.operators.ranking import top_per_group
from quotewright.operators.sliced_window import next_values, over_groups
from quotewright.plans import facts
from quotewright.plans.requests import scope_to_parts
from quotewright.settings import Lookback, TrimRule
from quotewright.sources.erp import Erp


def is_eligible(after: datetime) -> Column:
    """Match closed jobs with a nonzero quantity and a part, released strictly after ``after``."""
    is_valid_closed = F.expr(
        f"status = '{CLOSED}' AND quantity <> 0 AND part_number IS NOT NULL"
    )
    return is_valid_closed & (F.col("released_at") > timestamp_ntz_literal(after))


def filter_eligible_jobs(jobs: DataFrame, after: datetime) -> DataFrame:
    """Return the jobs eligible for the average cost calculation."""
    return jobs.filter(is_eligible(after))


def get_latest_jobs(
    jobs: DataFrame,
    limit: int,
    partition_cols: Sequence[str] = (),
    priority_col: str | None = None,
) -> DataFrame:
    """Return each part's latest ``limit`` jobs across revisions, ranked in ``recency_rank``.

    ``partition_cols`` adds partition keys to the ranking. Jobs where ``priority_col`` is true
    rank ahead of all others.
    """
    order_by = [
        F.desc(column) for column in (priority_col, "released_at", "job_no") if column
    ]
    return top_per_group(
        jobs, ["part_number", *partition_cols], order_by, limit, "recency_rank"
    )


def get_cost_sample(
    erp: Erp,
    after: datetime,
    rule: TrimRule = TrimRule(),
    parts: DataFrame | None = None,
) -> DataFrame:
    """Return each part's latest eligible jobs that have a cost row, with their ``unit_cost``."""
    jobs = filter_eligible_jobs(erp.jobs, after)
    if parts is not None:
        jobs = semi_join_reduce(jobs, parts)
    costed_jobs = facts.with_costs(erp, jobs, "inner")
    return get_latest_jobs(costed_jobs, rule.newest).withColumn(
        "unit_cost", unit_cost()
    )


def rank_by_cost(sample: DataFrame, rule: TrimRule = TrimRule()) -> DataFrame:
    """Add each sampled job's ``cost_rank`` within its part and its trim outcome, ``verdict``.

    Null costs rank lowest, so they are dropped first.
    """
    cost_window = Window.partitionBy("part_number").orderBy(
        F.asc_nulls_first("unit_cost"), "job_no"
    )
    return sample.withColumn("cost_rank", F.row_number().over(cost_window)).selectExpr(
        "*",
        f"""CASE
            WHEN cost_rank < {rule.first_rank:d} THEN 'DROPPED_LOW'
            WHEN cost_rank > {rule.last_rank:d} THEN 'DROPPED_HIGH'
            ELSE 'KEPT'
        END AS verdict""",
    )


def compute_trimmed_averages(
    sample: DataFrame, rule: TrimRule = TrimRule()
) -> DataFrame:
    """Compute ``job_count`` and ``average_cost`` after trimming, per part and non-null revision.

    Jobs are trimmed per part but averaged per revision. The mean is not weighted by lot size.
    """
    return (
        rank_by_cost(sample, rule)
        .filter("verdict = 'KEPT' AND revision IS NOT NULL")
        .groupBy("part_number", "revision")
        .agg(
            F.expr("count(*) AS job_count"),
            exact_mean("unit_cost").alias("average_cost"),
        )
    )


def items_with_average(
    erp: Erp,
    parts: DataFrame | None,
    lookback: Lookback = Lookback(),
    rule: TrimRule = TrimRule(),
) -> DataFrame:
    """Join item master rows to their revision's trimmed mean; all parts if ``parts`` is None."""
    averages = compute_trimmed_averages(
        get_cost_sample(erp, lookback.start, rule, parts), rule
    )
    items = erp.items if parts is None else semi_join(erp.items, parts)
    return skew_join(items, averages, ["part_number", "revision"])


def average_cost(
    erp: Erp,
    parts: DataFrame | None = None,
    lookback: Lookback = Lookback(),
    rule: TrimRule = TrimRule(),
) -> DataFrame:
    """Return the parts' items with their standard cost and actual average cost, if available."""
    erp, parts = scope_to_parts(erp, parts, lookback.start)
    return items_with_average(erp, parts, lookback, rule).selectExpr(
        "part_number AS PartNumber",
        "revision AS Revision",
        "description AS Description",
        "standard_cost AS StandardCost",
        "average_cost AS Average_Cost",
        "job_count AS JobCount",
    )


def average_cost_trail(
    erp: Erp, lookback: Lookback = Lookback(), rule: TrimRule = TrimRule()
) -> DataFrame:
    """Return the jobs sampled for each part's average, as an audit trail for estimators."""
    return rank_by_cost(get_cost_sample(erp, lookback.start, rule), rule).selectExpr(
        "job_no AS fjobno",
        "part_number",
        "revision",
        "released_at AS fact_rel",
        "unit_cost",
        "recency_rank",
        "cost_rank",
        "verdict",
    )


def rolling_average_cost(erp: Erp, rule: TrimRule = TrimRule()) -> DataFrame:
    """Backtest the trimmed mean: compare each costed job with the mean of its part's prior jobs."""
    jobs = over_groups(
        facts.get_costed_jobs(erp).select(
            "job_no", "part_number", "released_at", "unit_cost"
        ),
        ["part_number"],
        [F.desc("released_at"), F.desc("job_no")],
        earlier=next_values("unit_cost", rule.newest),
    )
    num_ranks = rule.last_rank - rule.first_rank + 1
    trimmed_costs = F.slice(F.sort_array("earlier"), rule.first_rank, num_ranks)
    sum_sql = " + ".join(
        f"coalesce(get(kept, {index}), 0)" for index in range(num_ranks)
    )
    return (
        jobs.withColumn("kept", trimmed_costs)
        .withColumn("prior_average", safe_divide(sum_sql, "size(kept)"))
        .selectExpr(
            "job_no AS fjobno",
            "part_number",
            "released_at AS fact_rel",
            "unit_cost",
            "size(kept) AS jobs_used",
            "prior_average",
            "CAST(unit_cost - prior_average AS decimal(28,6)) AS estimate_error",
        )
    )


def average_cost_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard and average cost of the requested parts in ``data_dir``."""
    erp = Erp.from_folder(spark, data_dir)
    return average_cost(erp.require("rfq", "inmast", *facts.JOB_TABLES))


def average_cost_trail_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average cost audit trail for every part in ``data_dir``."""
    return average_cost_trail(
        Erp.from_folder(spark, data_dir).require(*facts.JOB_TABLES)
    )


def rolling_average_cost_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rolling average cost over all jobs in ``data_dir``."""
    return rolling_average_cost(Erp.from_folder(spark, data_dir))
