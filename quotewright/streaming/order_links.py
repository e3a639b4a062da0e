"""Link each order line to its originating RFQ line, with both inputs arriving as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.dates import day_of
from quotewright.operators import merges
from quotewright.operators.asof import asof_join
from quotewright.operators.joins import skew_join
from quotewright.plans.quoting import CONVERSION_DAYS
from quotewright.plans.requests import lines_with_part
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize, scratch_path
from quotewright.sources.store import Store, Table, range_bucket_expr
from quotewright.streaming.runner import start_store_updates, read_table_stream

PART_CUSTOMER_KEY = ["part_number", "customer_no"]

TABLES = {
    "quotes": Table(
        """part_number string, customer_no string, line_no bigint, quote_no bigint,
        received_at timestamp_ntz""",
        key=("line_no", "received_at"),
        together="trunc(date(received_at), 'week')",
    ),
    "order_lines": Table(
        """part_number string, customer_no string, order_no string, order_line string,
        ordered_at timestamp_ntz""",
        key=("order_no", "order_line", "ordered_at"),
        together="trunc(date(ordered_at), 'week')",
    ),
    "links": Table(
        """fsono string, fenumber string, part_number string, customer_no string, line_no bigint,
        quote_no bigint, days_to_order int""",
        key=("fsono", "fenumber"),
        together=range_bucket_expr("fsono"),
    ),
}


def link_to_quotes(order_lines: DataFrame, quotes: DataFrame, days: int) -> DataFrame:
    """Join each order line to its customer's latest RFQ for the part, at most ``days`` earlier."""
    return (
        asof_join(
            order_lines,
            quotes,
            PART_CUSTOMER_KEY,
            row_time=day_of("ordered_at"),
            event_time=day_of("received_at"),
            ties=["received_at", F.desc("line_no")],
        )
        .selectExpr(
            "order_no AS fsono",
            "order_line AS fenumber",
            *PART_CUSTOMER_KEY,
            "line_no",
            "quote_no",
            "datediff(ordered_at, received_at) AS days_to_order",
        )
        .filter(F.col("days_to_order") <= days)
    )


def start_order_links(
    quotes: DataFrame,
    orders: DataFrame,
    erp: Erp,
    folder: str,
    days: int = CONVERSION_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of links between a stream of order headers and a stream of RFQ lines.

    A stream-stream join would emit every matching pair and could not retract any. Instead, both
    sides are stored, and each batch links its new order lines plus those its new quotes may affect.
    A link is therefore only ever replaced by a better match.
    """
    store = Store(erp.spark, folder, TABLES)
    combined_stream = (
        lines_with_part(quotes)
        .select(*PART_CUSTOMER_KEY, "line_no", "quote_no", "received_at")
        .unionByName(orders.filter("ordered_at IS NOT NULL"), allowMissingColumns=True)
        .filter("customer_no IS NOT NULL")
    )

    def process_batch(batch: DataFrame) -> None:
        new_quotes = merges.upsert(store, "quotes", batch.filter("order_no IS NULL"))
        lookahead_ranges = _date_ranges(new_quotes, "received_at", days_after=days)
        affected_lines = _read_within_ranges(
            store, "order_lines", "ordered_at", lookahead_ranges
        )
        headers = batch.filter("order_no IS NOT NULL").select(
            "order_no", "customer_no", "ordered_at"
        )
        batch_lines = erp.order_lines.filter("part_number <> ''").join(
            headers, "order_no"
        )
        new_lines = merges.upsert(
            store, "order_lines", batch_lines.select(*affected_lines.columns)
        )
        lines = materialize(new_lines.union(affected_lines))
        lookback_ranges = _date_ranges(lines, "ordered_at", days_before=days)
        candidates = _read_within_ranges(
            store, "quotes", "received_at", lookback_ranges
        )
        merges.upsert(store, "links", link_to_quotes(lines, candidates, days))

    return start_store_updates(combined_stream, store, process_batch, interval=interval)


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read the links as of the last committed batch."""
    return Store(spark, folder, TABLES).read("links")


def order_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's RFQ lines and orders, and return the links."""
    folder = scratch_path(spark, "order-links")
    quotes, orders = (
        read_table_stream(spark, data_dir, table) for table in ("rfq", "somast")
    )
    start_order_links(
        quotes, orders, Erp.from_folder(spark, data_dir), folder
    ).awaitTermination()
    return read_links(spark, folder)


def _date_ranges(
    df: DataFrame, time_col: str, days_before: int = 0, days_after: int = 0
) -> DataFrame:
    """Return the date range per part and customer, padded by the given days at each end."""
    return df.groupBy(*PART_CUSTOMER_KEY).agg(
        F.date_sub(F.min(day_of(time_col)), days_before).alias("first_day"),
        F.date_add(F.max(day_of(time_col)), days_after).alias("last_day"),
    )


def _read_within_ranges(
    store: Store, table_name: str, time_col: str, ranges: DataFrame
) -> DataFrame:
    """Read rows within the date range for their part and customer, pruning partitions by week."""
    weeks_expr = f"explode(sequence(trunc(first_day, 'week'), last_day, INTERVAL 7 DAYS)) AS {time_col}"
    df = merges.read_matching_partitions(
        store, table_name, ranges.selectExpr(weeks_expr)
    )
    in_range = day_of(time_col).between(F.col("first_day"), F.col("last_day"))
    return (
        skew_join(df, ranges, PART_CUSTOMER_KEY, "inner")
        .filter(in_range)
        .select(*df.columns)
    )
