"""Intermediate steps from the job tables to the average cost."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions import money
from quotewright.functions.codes import RELEASED
from quotewright.functions.dates import timestamp_ntz_literal
from quotewright.operators.joins import semi_join
from quotewright.plans import average_cost, facts, history
from quotewright.plans.bom_explosion import COST_LOOKBACK_DAYS
from quotewright.plans.requests import part_keys
from quotewright.settings import DEFAULT_AS_OF, Lookback
from quotewright.sources.erp import Erp

_SINCE = Lookback().start
_BOM_COSTS_SINCE = DEFAULT_AS_OF - timedelta(days=COST_LOOKBACK_DAYS)
_JOB = ("job_no", "part_number", "revision")


def started_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs whose normalized status is RELEASED or CLOSED."""
    return facts.filter_started_jobs(Erp.from_folder(spark, data_dir).jobs).select(
        *_JOB, "status"
    )


def recent_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the started jobs within the five-year lookback window."""
    return facts.get_builds(Erp.from_folder(spark, data_dir), _SINCE).select(
        *_JOB, "released_at"
    )


def days_left_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each build with the number of days until it leaves the lookback window."""
    days_left = F.datediff("released_at", timestamp_ntz_literal(_SINCE))
    return recent_builds(spark, data_dir).withColumn("days_left", days_left)


def requested_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all jobs for the requested parts, regardless of status or date."""
    erp = Erp.from_folder(spark, data_dir)
    return semi_join(erp.jobs, part_keys(erp.rfq)).select(*_JOB, "status")


def overdue_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs-due listing filtered to open jobs past their due date."""
    is_overdue = (F.col("Status") == RELEASED) & (
        F.col("DueDate") < timestamp_ntz_literal(DEFAULT_AS_OF)
    )
    return history.jobs_due(Erp.from_folder(spark, data_dir), condition=is_overdue)


def booked_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job with its lot size and booked costs, if any."""
    erp = Erp.from_folder(spark, data_dir)
    return facts.with_costs(erp, erp.jobs).select(
        "job_no", "quantity", *money.COST_BUCKETS
    )


def job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's total cost, which is null if any of the six cost buckets is null."""
    return booked_costs(spark, data_dir).select(
        "job_no", money.total_cost().alias("total_cost")
    )


def job_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's unit cost, which is null if the total is null or the quantity is zero."""
    unit_cost = money.unit_cost(money.total_cost()).alias("unit_cost")
    return booked_costs(spark, data_dir).select("job_no", unit_cost)


def fully_costed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed jobs with complete costs, which are the input to the cost statistics."""
    return facts.get_costed_jobs(Erp.from_folder(spark, data_dir)).select(
        *_JOB, "unit_cost"
    )


def averaging_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs eligible for averaging: closed, nonzero quantity, in the last five years."""
    jobs_df = Erp.from_folder(spark, data_dir).jobs
    return average_cost.filter_eligible_jobs(jobs_df, _SINCE).select(*_JOB, "quantity")


def bom_costing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs eligible for averaging within the BOM report's 730-day lookback window."""
    jobs_df = Erp.from_folder(spark, data_dir).jobs
    return average_cost.filter_eligible_jobs(jobs_df, _BOM_COSTS_SINCE).select(
        *_JOB, "released_at"
    )


def sampled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's ten latest eligible jobs that have a cost row."""
    sample_df = average_cost.get_cost_sample(Erp.from_folder(spark, data_dir), _SINCE)
    return sample_df.select(*_JOB, "unit_cost", "recency_rank")


def trimmed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled jobs included in the trimmed mean."""
    ranked_df = average_cost.rank_by_cost(sampled_jobs(spark, data_dir))
    return ranked_df.filter("verdict = 'KEPT'").select(*_JOB, "unit_cost", "cost_rank")


def revision_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed mean cost per revision, including revisions not in the item master."""
    return average_cost.compute_trimmed_averages(sampled_jobs(spark, data_dir))


def item_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item master row with its standard and average cost."""
    items_df = average_cost.items_with_average(
        Erp.from_folder(spark, data_dir), parts=None
    )
    return items_df.select(
        "part_number", "revision", "facility", "standard_cost", "average_cost"
    )
