"""Yearly revenue per customer, updated incrementally as order releases arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.columns import exprs
from quotewright.operators import merges
from quotewright.plans import facts
from quotewright.settings import Lookback
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import scratch_path
from quotewright.sources.store import Store, Table, range_bucket_expr
from quotewright.streaming.runner import start_store_updates, read_table_stream

TABLES = {
    "last_releases": Table(
        "order_no string, order_line string, release_no string, amount decimal(17,5)",
        key=("order_no", "order_line"),
        together=range_bucket_expr("order_no"),
    ),
    "revenue": Table(
        "customer_no string, order_year int, line_count bigint, revenue decimal(28,5)",
        key=("customer_no", "order_year"),
        together="customer_no, order_year",
    ),
}


def start_release_revenue(
    releases: DataFrame,
    erp: Erp,
    folder: str,
    lookback: Lookback = Lookback(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of released line counts and revenue per customer and year.

    A line's revenue is the amount of its latest release. A newer release adds the delta from the
    one it replaces and an older release is ignored, so totals are never fully recomputed.
    """
    store = Store(erp.require("somast", "soitem").spark, folder, TABLES)
    cutoff = store.pin("since", lookback.start)

    def process_batch(batch: DataFrame) -> None:
        upserted = merges.upsert_latest(
            store, "last_releases", batch, ["release_no", "amount"]
        )
        lines = upserted.join(erp.order_lines, facts.ORDER_LINE_KEY)
        deltas = (
            facts.with_dated_header(erp, lines, cutoff)
            .filter("customer_no IS NOT NULL")
            .groupBy("customer_no", F.expr("year(ordered_at) AS order_year"))
            .agg(
                *exprs(
                    "count_if(replaced IS NULL) AS line_count",
                    "sum(coalesce(amount, 0) - coalesce(replaced.amount, 0)) AS revenue",
                )
            )
        )
        merges.accumulate(store, "revenue", deltas)

    return start_store_updates(releases, store, process_batch, interval=interval)


def read_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the revenue as of the last committed batch."""
    return Store(spark, folder, TABLES).read("revenue")


def release_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's releases and return the revenue per customer and year."""
    folder = scratch_path(spark, "release-revenue")
    releases = read_table_stream(spark, data_dir, "sorels")
    start_release_revenue(
        releases, Erp.from_folder(spark, data_dir), folder
    ).awaitTermination()
    return read_revenue(spark, folder)
