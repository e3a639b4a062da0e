"""Weekly demand for each part, by the week in which a request was received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions.columns import exprs
from quotewright.functions.dates import week_start
from quotewright.operators import merges
from quotewright.plans.requests import lines_with_part
from quotewright.sources.scratch import scratch_path
from quotewright.sources.store import Store, Table
from quotewright.streaming.runner import start_store_updates, read_table_stream

PART_WEEK_KEY = ("part_number", "week_start")
_REQUEST_KEY = (*PART_WEEK_KEY, "quote_no")

TABLES = {
    "demand": Table(
        """part_number string, week_start date, line_count bigint, quote_count bigint,
        max_quantity decimal(15,5)""",
        key=PART_WEEK_KEY,
        together="week_start",
    ),
}


def start_demand(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of line count, distinct request count and max quantity per part and week.

    Streaming does not support distinct counts, so a stateful aggregation counts lines per request.
    A request is new when its count in the batch equals its running count. Unlike
    ``dropDuplicates``, this pre-aggregates skewed requests before the shuffle. Each batch adds its
    lines and new requests to the affected weeks, however old they are.
    """
    store = Store(lines.sparkSession, folder, TABLES)
    weekly_lines = lines_with_part(lines).withColumn(
        "week_start", week_start("received_at")
    )
    running_counts = weekly_lines.groupBy(*_REQUEST_KEY).agg(
        F.expr("count(*) AS so_far")
    )
    combined_stream = weekly_lines.select(*_REQUEST_KEY, "quantity").unionByName(
        running_counts, allowMissingColumns=True
    )
    request_aggs = exprs(
        "count_if(so_far IS NULL) AS arrived",
        "max(so_far) AS so_far",
        "max(quantity) AS quantity",
    )
    weekly_aggs = exprs(
        "sum(arrived) AS line_count",
        "count_if(arrived = so_far) AS quote_count",
        "max(quantity) AS max_quantity",
    )

    def process_batch(batch: DataFrame) -> None:
        deltas = (
            batch.groupBy(*_REQUEST_KEY)
            .agg(*request_aggs)
            .groupBy(*PART_WEEK_KEY)
            .agg(*weekly_aggs)
        )
        merges.accumulate(store, "demand", deltas, max_quantity=F.max)

    return start_store_updates(
        combined_stream, store, process_batch, interval=interval, output_mode="update"
    )


def read_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weekly demand as of the last committed batch."""
    return Store(spark, folder, TABLES).read("demand")


def demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's RFQ lines and return the weekly demand."""
    folder = scratch_path(spark, "rfq-demand")
    start_demand(read_table_stream(spark, data_dir, "rfq"), folder).awaitTermination()
    return read_demand(spark, folder)
