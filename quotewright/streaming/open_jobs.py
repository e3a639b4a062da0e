"""Work in progress per part, updated incrementally from the job change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.codes import RELEASED
from quotewright.functions.columns import exprs
from quotewright.functions.money import booked_cost
from quotewright.operators import merges
from quotewright.plans import facts
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import scratch_path
from quotewright.sources.store import Store, Table, range_bucket_expr
from quotewright.streaming.runner import start_store_updates, read_table_stream

_JOB_SCHEMA = """job_no string, change_id bigint, part_number string, quantity decimal(15,5),
    cost decimal(28,5), due_at timestamp_ntz"""

TABLES = {
    # All open jobs and every job that has changed. part_number is null unless the job is open.
    "jobs": Table(_JOB_SCHEMA, key=("job_no",), together=range_bucket_expr("job_no")),
    "jobs_by_part": Table(
        _JOB_SCHEMA, key=("part_number", "job_no"), together="part_number"
    ),
    "open_work": Table(
        """part_number string, open_jobs bigint, open_qty decimal(28,5), cost_so_far decimal(28,5),
        next_due timestamp_ntz""",
        key=("part_number",),
        together="part_number",
    ),
}


def start_open_jobs(
    changes: DataFrame, erp: Erp, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the count, quantity, cost and next due date of released jobs per part.

    The first run loads the open jobs from the ERP tables. Each batch then recomputes the totals of
    parts that gain or lose a job, because the next due date cannot be derived from deltas.
    """
    store = Store(erp.spark, folder, TABLES)
    if not store.version:
        released = erp.require(*facts.JOB_TABLES).jobs.filter(
            F.col("status") == RELEASED
        )
        snapshot = facts.with_costs(erp, released).selectExpr(
            "*", "NULL change_id", "'I' op"
        )
        with store.commit():
            jobs = store.replace("jobs", _job_states(snapshot)).filter(
                "part_number IS NOT NULL"
            )
            store.replace(
                "open_work", _totals_by_part(store.replace("jobs_by_part", jobs))
            )

    def process_batch(batch: DataFrame) -> None:
        upserted = merges.upsert_latest(store, "jobs", batch, version=["change_id"])
        affected_parts = merges.sync_secondary_index(
            store, "jobs_by_part", upserted, "part_number"
        )
        totals = _totals_by_part(
            merges.read_matching_rows(store, "jobs_by_part", affected_parts)
        )
        merges.replace_rows(store, "open_work", affected_parts, totals)

    return start_store_updates(
        _job_states(changes), store, process_batch, interval=interval
    )


def read_open_work(spark: SparkSession, folder: str) -> DataFrame:
    """Read the work in progress as of the last committed batch."""
    return Store(spark, folder, TABLES).read("open_work")


def open_jobs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's job changes and return the work in progress."""
    folder = scratch_path(spark, "open-jobs")
    changes = read_table_stream(spark, data_dir, "job_changes")
    start_open_jobs(
        changes, Erp.from_folder(spark, data_dir), folder
    ).awaitTermination()
    return read_open_work(spark, folder)


def _job_states(changes: DataFrame) -> DataFrame:
    return changes.select(
        "job_no",
        "change_id",
        F.expr(
            f"if(op <> 'D' AND status = '{RELEASED}', part_number, NULL) AS part_number"
        ),
        "quantity",
        booked_cost().alias("cost"),
        "due_at",
    )


def _totals_by_part(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("part_number").agg(
        *exprs(
            "count(*) AS open_jobs",
            "coalesce(sum(quantity), 0) AS open_qty",
            "sum(cost) AS cost_so_far",
            "min(due_at) AS next_due",
        )
    )
