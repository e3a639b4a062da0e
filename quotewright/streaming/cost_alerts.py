"""Alerts for jobs that close far above their standard cost."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.codes import CLOSED, DEFAULT_FACILITY
from quotewright.functions.money import total_cost, unit_cost
from quotewright.operators.joins import skew_join
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize, scratch_path
from quotewright.streaming.runner import append_rows, read_appended, read_table_stream

SCHEMA = """change_id bigint, fjobno string, part_number string, revision string,
    changed_at timestamp_ntz, unit_cost decimal(28,6), standard_cost decimal(17,5)"""


def start_cost_alerts(
    changes: DataFrame,
    erp: Erp,
    folder: str,
    factor: Decimal = Decimal(2),
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert for each change that closes a job above ``factor`` times its standard cost.

    Redelivered changes are deduplicated using Spark's state store, which holds only the IDs of the
    few changes that raised an alert. Standard costs are read once at startup.
    """
    join_keys = ["part_number", "revision"]
    standard_costs = materialize(
        erp.items.filter(f"facility = '{DEFAULT_FACILITY}' AND standard_cost > 0")
        .groupBy(*join_keys)
        .agg(F.expr("max(standard_cost) AS standard_cost"))
    )
    closed_jobs = changes.filter(
        f"op <> 'D' AND status = '{CLOSED}' AND quantity > 0"
    ).select(
        "change_id",
        F.expr("job_no AS fjobno"),
        *join_keys,
        "changed_at",
        unit_cost(total_cost()).alias("unit_cost"),
    )
    overruns = skew_join(closed_jobs, standard_costs, join_keys, "inner").filter(
        F.col("unit_cost") > F.col("standard_cost") * factor
    )
    return append_rows(
        overruns.dropDuplicates(["change_id"]), folder, interval=interval
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts raised so far."""
    return read_appended(spark, folder, SCHEMA)


def cost_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's job changes and return the alerts."""
    folder = scratch_path(spark, "cost-alerts")
    changes = read_table_stream(spark, data_dir, "job_changes")
    start_cost_alerts(
        changes, Erp.from_folder(spark, data_dir), folder
    ).awaitTermination()
    return read_alerts(spark, folder)
