"""Trimmed average cost per part and revision, updated incrementally as jobs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.money import unit_cost
from quotewright.operators import merges
from quotewright.plans import facts
from quotewright.plans.average_cost import (
    filter_eligible_jobs,
    get_latest_jobs,
    compute_trimmed_averages,
)
from quotewright.settings import Lookback, TrimRule
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import scratch_path
from quotewright.sources.store import Store, Table
from quotewright.streaming.runner import start_store_updates, read_table_stream

_SAMPLE_COLUMNS = ("job_no", "revision", "released_at", "unit_cost")

TABLES = {
    # The job stream is append-only, so only the latest few jobs per part need to be stored.
    "samples": Table(
        """part_number string, jobs array<struct<job_no: string, revision: string,
        released_at: timestamp_ntz, unit_cost: decimal(28,6)>>""",
        key=("part_number",),
        together="part_number",
    ),
    "averages": Table(
        "part_number string, revision string, job_count bigint, average_cost decimal(28,6)",
        key=("part_number", "revision"),
        together="part_number",
    ),
}


def start_averages(
    jobs: DataFrame,
    erp: Erp,
    folder: str,
    lookback: Lookback = Lookback(),
    rule: TrimRule = TrimRule(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of trimmed average costs, regardless of job arrival order.

    A revision's row is deleted when newer jobs evict its last retained job from the sample.
    """
    store = Store(erp.spark, folder, TABLES)
    cutoff = store.pin("after", lookback.start)

    def process_batch(batch: DataFrame) -> None:
        new_jobs = facts.with_costs(erp, batch, "inner").withColumn(
            "unit_cost", unit_cost()
        )
        existing = merges.read_matching_rows(
            store, "samples", batch.select("part_number").distinct()
        )
        candidates = new_jobs.select("part_number", *_SAMPLE_COLUMNS).unionByName(
            existing.selectExpr("part_number", "inline(jobs)")
        )
        samples = merges.upsert(
            store,
            "samples",
            get_latest_jobs(candidates, rule.newest)
            .groupBy("part_number")
            .agg(F.collect_list(F.struct(*_SAMPLE_COLUMNS)).alias("jobs")),
        )
        averages = compute_trimmed_averages(
            samples.selectExpr("part_number", "inline(jobs)"), rule
        )
        merges.replace_rows(store, "averages", samples.select("part_number"), averages)

    return start_store_updates(
        filter_eligible_jobs(jobs, cutoff), store, process_batch, interval=interval
    )


def read_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the average costs as of the last committed batch."""
    return Store(spark, folder, TABLES).read("averages")


def live_averages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's jobs and return the averages."""
    folder = scratch_path(spark, "average-cost")
    jobs = read_table_stream(spark, data_dir, "jomast")
    start_averages(jobs, Erp.from_folder(spark, data_dir), folder).awaitTermination()
    return read_averages(spark, folder)
