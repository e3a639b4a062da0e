"""Maintain a table of jobs and their costs from the ERP's change feed."""

from pyspark.sql import DataFrame, SparkSession

from quotewright.errors import InputError
from quotewright.jobs.feeds import split_into_batches
from quotewright.jobs.job_extracts import build_job_extract
from quotewright.operators import merges
from quotewright.plans import facts
from quotewright.sources.erp import Erp
from quotewright.sources.schemas import conform
from quotewright.sources.scratch import scratch_path, scratch_scope
from quotewright.sources.store import Store, Table, range_bucket_expr

# Deleted jobs are kept as tombstones so that late-arriving updates cannot restore them.
TABLES = {
    "jobs": Table(
        """fjobno string, fpartno string, fpartrev string, fstatus string, fquantity decimal(15,5),
        fcus_id string, fact_rel timestamp_ntz, fddue_date timestamp_ntz, flabact decimal(17,5),
        fmatlact decimal(17,5), fovhdact decimal(17,5), fsetupact decimal(17,5),
        fsubact decimal(17,5), fothract decimal(17,5), last_change_id bigint, deleted boolean""",
        key=("fjobno",),
        together=range_bucket_expr("fjobno"),
    )
}

# Estimated size of a stored job. The store corrects an underestimate at the cost of a second write.
_BYTES_PER_JOB = 50


class JobLedger:
    """Stores jobs with the ERP's column names and raw values, plus the last applied change ID."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder, TABLES)

    def initialize(self, erp: Erp) -> None:
        """Run the initial load from the job tables. Does nothing if the ledger already exists."""
        if self.store.version:
            return
        estimated_bytes = erp.stored("jomast").count() * _BYTES_PER_JOB
        with self.store.commit():
            jobs = build_job_extract(erp, self.store.make_room("jobs", estimated_bytes))
            ledger_df = jobs.selectExpr("*", "NULL last_change_id", "false deleted")
            self.store.replace("jobs", ledger_df, placed=True)

    def merge(self, changes: DataFrame) -> None:
        """Upsert raw change feed rows, reading and rewriting only the affected partitions.

        The highest ``change_id`` per job is kept, so duplicate and out-of-order changes are safe.
        """
        if not self.store.version:
            raise InputError("Initialize the ledger before merging changes into it")
        updates_df = conform(
            "job_changes", changes, normalize=False, rename=False
        ).selectExpr("*", "change_id AS last_change_id", "op = 'D' AS deleted")
        with scratch_scope(self.store.spark), self.store.commit():
            merges.upsert_latest(
                self.store, "jobs", updates_df, version=["last_change_id"]
            )

    def read(self) -> DataFrame:
        """Return the current jobs, excluding tombstones."""
        return self.store.read("jobs").filter("NOT deleted").drop("deleted")


def job_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load jobs from ``data_dir``, merge changes in two batches by send date and return the jobs."""
    erp = Erp.from_folder(spark, data_dir).require(*facts.JOB_TABLES, "job_changes")
    ledger = JobLedger(spark, scratch_path(spark, "job-ledger"))
    ledger.initialize(erp)
    for batch in split_into_batches(
        erp.stored("job_changes"), "unix_date(date(sent_at))", runs=2
    ):
        ledger.merge(batch)
    return ledger.read()
