"""Incrementally refresh stored average costs for the parts affected by job changes."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.errors import InputError
from quotewright.functions.money import COST_BUCKETS, total_cost, unit_cost
from quotewright.operators import merges
from quotewright.operators.joins import semi_join
from quotewright.plans import facts
from quotewright.plans.average_cost import (
    get_cost_sample,
    filter_eligible_jobs,
    get_latest_jobs,
    compute_trimmed_averages,
)
from quotewright.settings import Lookback, TrimRule
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize, scratch_path, scratch_scope
from quotewright.sources.store import Store, Table, range_bucket_expr

_CHANGE = """job_no string, change_id bigint, op string, part_number string, revision string,
    status string, quantity decimal(15,5), released_at timestamp_ntz, """ + ", ".join(
    f"{bucket} decimal(17,5)" for bucket in COST_BUCKETS
)

TABLES = {
    "averages": Table(
        "part_number string, revision string, average_cost decimal(28,6), job_count bigint",
        key=("part_number", "revision"),
        together="part_number",
    ),
    # The latest change for each job modified since the ERP tables were extracted.
    "changes": Table(_CHANGE, key=("job_no",), together=range_bucket_expr("job_no")),
    "changes_by_part": Table(
        _CHANGE, key=("part_number", "job_no"), together="part_number"
    ),
}


class AverageCostTable:
    """Trimmed average cost per part and revision, based on an ERP extract and later changes."""

    def __init__(self, erp: Erp, folder: str):
        self.erp = erp.require(*facts.JOB_TABLES)
        self.store = Store(erp.spark, folder, TABLES)

    def initialize(
        self, lookback: Lookback = Lookback(), rule: TrimRule = TrimRule()
    ) -> None:
        """Compute all averages once. Later refreshes reuse the same cutoff and trim rule."""
        if self.store.version:
            return
        sample = get_cost_sample(
            self.erp, self.store.pin("after", lookback.start), rule
        )
        with self.store.commit(rule=asdict(rule)):
            self.store.replace("averages", compute_trimmed_averages(sample, rule))

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply normalized job changes and return the old and new value of every average.

        A change affects both the job's current part and its previous part. These are recomputed
        from all their jobs, because removing a job can bring an older one into the sample.
        """
        if not self.store.version:
            raise InputError("Initialize the averages before refreshing them")
        old_averages = self.read()
        with scratch_scope(self.erp.spark), self.store.commit():
            applied = merges.upsert_latest(
                self.store, "changes", changes, version=["change_id"]
            )
            changed_parts = merges.sync_secondary_index(
                self.store, "changes_by_part", applied, "part_number"
            )
            base_jobs = self.erp.jobs.join(
                applied.filter("replaced IS NULL"), "job_no", "left_semi"
            )
            parts = materialize(
                changed_parts.union(base_jobs.select("part_number")).dropna().distinct()
            )
            merges.replace_rows(self.store, "averages", parts, self._averages(parts))
        return compare_averages(old_averages, self.read())

    def read(self) -> DataFrame:
        """Return the stored averages."""
        return self.store.read("averages")

    def _averages(self, parts: DataFrame) -> DataFrame:
        cutoff = datetime.fromisoformat(self.store.notes["after"])
        rule = TrimRule(**self.store.notes["rule"])
        base_jobs = materialize(
            semi_join(filter_eligible_jobs(self.erp.jobs, cutoff), parts)
        )
        overrides = merges.read_matching_partitions(self.store, "changes", base_jobs)
        unchanged_jobs = base_jobs.join(overrides, "job_no", "left_anti")
        changes = merges.read_matching_rows(
            self.store, "changes_by_part", parts
        ).filter("op <> 'D'")
        # In the feed, a job with no cost row has nulls in all six cost columns.
        changed_jobs = filter_eligible_jobs(
            changes.dropna(how="all", subset=COST_BUCKETS), cutoff
        )
        current_jobs = facts.with_costs(self.erp, unchanged_jobs, "inner").unionByName(
            changed_jobs.withColumn("total_cost", total_cost()),
            allowMissingColumns=True,
        )
        sample = get_latest_jobs(current_jobs, rule.newest).withColumn(
            "unit_cost", unit_cost()
        )
        return compute_trimmed_averages(sample, rule)


def compare_averages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join two snapshots of the averages and label each row ADDED, REMOVED, CHANGED or SAME."""

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {c: f"{prefix}_{c}" for c in ("average_cost", "job_count")}
        )

    joined = prefix_metrics(old, "old").join(
        prefix_metrics(new, "new"), ["part_number", "revision"], "full"
    )
    change_expr = """CASE
        WHEN old_job_count IS NULL THEN 'ADDED'
        WHEN new_job_count IS NULL THEN 'REMOVED'
        WHEN old_job_count = new_job_count AND old_average_cost <=> new_average_cost THEN 'SAME'
        ELSE 'CHANGED'
    END"""
    return joined.withColumn("change", F.expr(change_expr))


def cost_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize averages from ``data_dir``, apply its job changes and return the comparison."""
    erp = Erp.from_folder(spark, data_dir).require(*facts.JOB_TABLES, "job_changes")
    table = AverageCostTable(erp, scratch_path(spark, "average-costs"))
    table.initialize()
    return table.refresh(erp.job_changes)
