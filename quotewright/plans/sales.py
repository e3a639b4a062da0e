"""Sales analysis by customer, price, margin, revenue share and order frequency."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewright.functions.columns import exprs
from quotewright.functions.dates import day_of, timestamp_ntz_literal
from quotewright.functions.money import safe_divide
from quotewright.operators.asof import asof_join
from quotewright.operators.sliced_window import (
    group_sum,
    over_large_groups,
    running_sum,
)
from quotewright.plans import facts
from quotewright.plans.requests import scope_to_parts
from quotewright.settings import DEFAULT_AS_OF, Lookback
from quotewright.sources.erp import Erp


def customer_part_sales(
    erp: Erp, parts: DataFrame | None = None, lookback: Lookback = Lookback()
) -> DataFrame:
    """Aggregate volume, revenue, order date range and last price per part and customer.

    The spelling of a customer's name varies over time, so the name on the latest order is used.
    """
    erp, parts = scope_to_parts(erp, parts, lookback.start)
    sales = facts.get_sales(erp, parts=parts, since=lookback.start)
    order_totals = (
        sales.filter("customer_no IS NOT NULL")
        .groupBy(
            "part_number", "customer_no", "order_no", "ordered_at", "customer_name"
        )
        .agg(
            *exprs(
                "count(*) AS lines",
                "sum(quantity) AS units",
                "sum(amount) AS value",
                """min_by(struct(amount, quantity), order_line)
                    FILTER (WHERE amount > 0 AND quantity > 0) AS first_priced""",
            )
        )
    )
    recency_key = "struct(ordered_at, order_no)"
    return (
        order_totals.groupBy("part_number", "customer_no")
        .agg(
            *exprs(
                f"max_by(customer_name, {recency_key}) AS customer_name",
                "sum(lines) AS line_count",
                "count(*) AS order_count",
                "CAST(coalesce(sum(units), 0) AS decimal(28,5)) AS quantity",
                "CAST(coalesce(sum(value), 0) AS decimal(28,5)) AS revenue",
                "min(ordered_at) AS first_order",
                "max(ordered_at) AS last_order",
                f"max_by(first_priced, {recency_key}) FILTER (WHERE first_priced IS NOT NULL) AS sale",
            )
        )
        .withColumn("last_price", safe_divide("sale.amount", "sale.quantity"))
        .drop("sale")
    )


def customer_price_spread(erp: Erp) -> DataFrame:
    """Find the customers with the lowest and highest average unit price per part and year.

    Groups with fewer than two customers are excluded.
    """
    prices = (
        facts.filter_priced_sales(facts.get_sales(erp))
        .filter("customer_no IS NOT NULL")
        .groupBy("part_number", F.expr("year(ordered_at) AS order_year"), "customer_no")
        .agg(safe_divide("sum(amount)", "sum(quantity)").alias("price"))
    )
    return (
        prices.groupBy("part_number", "order_year")
        .agg(
            *exprs(
                "count(*) AS customers",
                "min(struct(price, customer_no)).customer_no AS low_customer",
                "min(price) AS low_price",
                "min(struct(-price, customer_no)).customer_no AS high_customer",
                "max(price) AS high_price",
                "CAST(max(price) - min(price) AS decimal(28,6)) AS spread",
            )
        )
        .filter("customers >= 2")
    )


def realized_margins(erp: Erp) -> DataFrame:
    """Compute each priced sale's unit margin using the part's latest job cost as of the order."""
    erp.require(*facts.JOB_TABLES, *facts.SALES_TABLES)
    priced_sales = facts.filter_priced_sales(facts.get_sales(erp))
    return asof_join(
        priced_sales.select(
            *facts.ORDER_LINE_KEY, "part_number", "ordered_at", "price"
        ),
        facts.get_costed_jobs(erp).select(
            "part_number", "job_no", "released_at", "unit_cost"
        ),
        ["part_number"],
        row_time="ordered_at",
        event_time="released_at",
        ties=["job_no"],
    ).selectExpr(
        "order_no AS fsono",
        "order_line AS fenumber",
        "part_number",
        "ordered_at AS forderdate",
        "price",
        "job_no AS job_number",
        "unit_cost",
        "CAST(price - unit_cost AS decimal(28,6)) AS unit_margin",
    )


def abc_classes(
    erp: Erp,
    lookback: Lookback = Lookback(),
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank parts with positive revenue and assign ABC classes by cumulative revenue share.

    Class A runs up to and including the part at which the cumulative share reaches ``a_share``,
    and class B likewise up to ``b_share``. The remaining parts are class C.
    """
    revenues = (
        facts.get_sales(erp, since=lookback.start)
        .groupBy("part_number")
        .agg(F.expr("CAST(sum(amount) AS decimal(28,5)) AS revenue"))
        .filter("revenue > 0")
    )
    ranked = over_large_groups(
        revenues.withColumn("portfolio", F.lit(0)),
        ["portfolio"],
        [F.desc("revenue"), "part_number"],
        revenue_rank=running_sum("1"),
        through=running_sum("revenue"),
        overall=group_sum("revenue"),
    )
    cumulative, total = (
        F.col(name).cast("decimal(28,5)") for name in ("through", "overall")
    )
    prior_sum = cumulative - F.col("revenue")
    abc_class = F.when(prior_sum < total * a_share, "A").when(
        prior_sum < total * b_share, "B"
    )
    return ranked.select(
        "part_number",
        "revenue",
        "revenue_rank",
        cumulative.alias("cumulative_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def reorder_intervals(erp: Erp, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compute the days between orders per part and customer, and flag overdue reorders.

    A pair is ``overdue`` if the time from its last order to ``as_of`` exceeds every earlier gap.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    # The collected set is bounded by the number of calendar days, not the number of orders.
    histories = (
        facts.get_dated_order_lines(erp.require("somast", "soitem"))
        .filter(F.col("ordered_at") < as_of_ts)
        .filter("part_number IS NOT NULL AND customer_no IS NOT NULL")
        .groupBy("part_number", "customer_no")
        .agg(F.sort_array(F.collect_set(day_of("ordered_at"))).alias("days"))
        .filter("size(days) >= 2")
    )
    gaps = "transform(slice(days, 2, size(days)), (day, index) -> datediff(day, days[index]))"
    middle_sum = "gaps[int((size(gaps) - 1) / 2)] + gaps[int(size(gaps) / 2)]"
    return histories.withColumns(
        {
            "gaps": F.sort_array(F.expr(gaps)),
            "days_silent": F.datediff(as_of_ts, F.array_max("days")),
        }
    ).selectExpr(
        "part_number",
        "customer_no",
        "bigint(size(days)) AS order_days",
        "array_max(days) AS last_order",
        f"CAST(({middle_sum}) * 0.5 AS decimal(10,1)) AS median_gap",
        "array_max(gaps) AS longest_gap",
        "days_silent",
        "days_silent > array_max(gaps) AS overdue",
    )


def built_versus_sold(erp: Erp, lookback: Lookback = Lookback()) -> DataFrame:
    """Compare units built and units ordered per part and year, with the cumulative surplus."""
    erp.require("jomast", "somast", "soitem")
    builds = facts.get_builds(erp, lookback.start).selectExpr(
        "part_number", "year(released_at) AS calendar_year", "quantity AS built"
    )
    order_lines = facts.get_dated_order_lines(erp, since=lookback.start).selectExpr(
        "part_number", "year(ordered_at) AS calendar_year", "quantity AS ordered"
    )
    surplus = "sum(built_qty - ordered_qty) OVER (PARTITION BY part_number ORDER BY calendar_year)"
    return (
        builds.unionByName(order_lines, allowMissingColumns=True)
        .filter("part_number IS NOT NULL")
        .groupBy("part_number", "calendar_year")
        .agg(
            *exprs(
                "CAST(coalesce(sum(built), 0) AS decimal(28,5)) AS built_qty",
                "CAST(coalesce(sum(ordered), 0) AS decimal(28,5)) AS ordered_qty",
            )
        )
        .selectExpr("*", f"CAST({surplus} AS decimal(28,5)) AS running_surplus")
    )


def customer_part_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by customer for the requested parts in a data folder."""
    return customer_part_sales(
        Erp.from_folder(spark, data_dir).require("rfq", *facts.SALES_TABLES)
    )


def customer_price_spread_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly price spread between customers for all parts in a data folder."""
    return customer_price_spread(Erp.from_folder(spark, data_dir))


def realized_margins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin of every priced sale in a data folder."""
    return realized_margins(Erp.from_folder(spark, data_dir))


def abc_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC revenue class of every sold part in a data folder."""
    return abc_classes(Erp.from_folder(spark, data_dir))


def reorder_intervals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reorder intervals for all repeat orders in a data folder."""
    return reorder_intervals(Erp.from_folder(spark, data_dir))


def built_versus_sold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units built versus units ordered for all parts in a data folder."""
    return built_versus_sold(Erp.from_folder(spark, data_dir))
