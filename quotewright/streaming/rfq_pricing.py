"""Initial price, cost and risk estimates for each incoming RFQ line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewright.functions import money
from quotewright.functions.columns import coalesce_zero
from quotewright.functions.risk import potential_revenue_risk
from quotewright.operators.joins import skew_join
from quotewright.plans import facts
from quotewright.plans.profile import price_book
from quotewright.settings import Lookback
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize, scratch_path
from quotewright.streaming.runner import append_rows, read_appended, read_table_stream

SCHEMA = """line_no bigint, part_number string, quantity bigint, unit_price decimal(28,2),
    unit_cost decimal(28,2), margin decimal(28,2), potential_revenue decimal(28,2), risk string"""


def price_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Price batch or streaming RFQ lines from a price book. Unknown parts default to zero."""
    units = money.whole_units("quantity")
    revenue = money.round_money(
        money.extended_value(units, coalesce_zero("unit_price"))
    )
    return skew_join(lines, prices.filter("part_number <> ''"), ["part_number"]).select(
        "line_no",
        "part_number",
        units.alias("quantity"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("unit_price", "unit_cost", "margin")
        ),
        revenue.alias("potential_revenue"),
        potential_revenue_risk(revenue).alias("risk"),
    )


def start_pricing(
    lines: DataFrame,
    erp: Erp,
    folder: str,
    lookback: Lookback = Lookback(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each priced line to a table.

    Any part may be requested, so the price book covers all parts. It is computed once at startup,
    not per batch; restart the stream to pick up newer history.
    """
    prices = materialize(
        price_book(erp.require(*facts.HISTORY_TABLES), lookback=lookback)
    )
    return append_rows(price_lines(lines, prices), folder, interval=interval)


def read_priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines priced so far."""
    return read_appended(spark, folder, SCHEMA)


def pricing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's RFQ lines and return the priced lines."""
    folder = scratch_path(spark, "rfq-pricing")
    lines = read_table_stream(spark, data_dir, "rfq")
    start_pricing(lines, Erp.from_folder(spark, data_dir), folder).awaitTermination()
    return read_priced_lines(spark, folder)
